"""Helpers shared by the corpus operators: saved tables, gapless numbering, word hashes."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Hashable
from types import ModuleType

import numpy as np
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import new_work_dir

MIX = np.uint64(0x9E3779B97F4A7C15)  # the 64-bit golden ratio, an odd multiplier that spreads bits
CACHED_WORDS = 400_000  # words that one worker remembers before it starts afresh


def work_path(spark: SparkSession, label: str) -> str:
    """A new shared folder that Spark deletes when the session's JVM ends."""
    path = new_work_dir(spark, label)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared working folder and read them back.

    The table cuts the lineage: losing an executor later on repeats no earlier
    stage, and every reader sees the same rows.
    """
    path = work_path(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_row_id(rows: DataFrame, name: str = "row") -> DataFrame:
    """Add a number that tells rows apart even where their own ids repeat; save the result to keep it."""
    return rows.withColumn(name, F.monotonically_increasing_id())


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in tasks that share a large group.

    Rows are dealt into hash buckets; a bucket's first number is the count of
    the group's rows in the buckets before it. ``rows`` is read twice, so it
    must give the same rows each time.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy(*group, "_bucket").count()
             .select(*group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    within = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(first, [*group, "_bucket"])
            .withColumn(name, (F.col("_first") + F.col("_within")).cast("long"))
            .drop("_bucket", "_first", "_within"))


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str)
                   else doc_id.cast("string").cast("binary")) % 5 == 0


class WordHashes(dict):
    """64-bit hashes of words, remembered while a task runs."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` words; an array shorter than that gives one hash of all its words."""
    size = min(size, len(words))
    if size == 0:
        return words[:0]
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out *= MIX
        out += words[k:len(words) - size + 1 + k]
        out ^= out >> np.uint64(29)
    return out * MIX


def shared_with_tasks(spark: SparkSession, thing) -> Callable:
    """Broadcast an object of this package; gives a function that opens it in a task.

    Its class travels along, so executors need no copy of the library.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(thing))
    return lambda: pickle.loads(packed.value)


def kept_by_process(key: Hashable, make: Callable):
    """What ``make`` gives, made once in a worker process.

    A task's functions arrive anew each time, so it is kept where modules are.
    """
    kept = vars(sys.modules.setdefault("tributary_kept", ModuleType("tributary_kept"))).setdefault("things", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` labelled rows (doc_id and the label) that models may learn from, all if there are fewer.

    The rows are chosen by a hash of their id, so the same ones come each time.
    """
    usable = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out("doc_id"))
              .dropDuplicates(["doc_id"]))
    share = min(1.0, most / max(1, usable.count()))
    return usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
