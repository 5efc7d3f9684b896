"""Target tables: create, append, overwrite, partition-wise upsert rewrite.

Targets are Parquet tables in the session catalog with an explicit location,
so a new session re-registers them over the files already there. Writes go
through ``insertInto`` after selecting the table's columns by name, so the
declared column order, types and partitioning always win over the batch's.

Parquet tables have no atomic commit. A copy-on-write upsert therefore stages
the merged rows of the affected partitions first, then replaces exactly those
partitions from the staged copy. Rewrites are staged in a folder beside the
table's own, named after it, so whoever writes to the table or reads it with
``read_table`` finds a rewrite that a crash cut short and finishes it first.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.merge import (
    Clause,
    merge_inserts,
    merge_outcomes,
    partitions_to_rewrite,
    repeated_keys,
    upsert_written,
)
from tributary.operators.shape import conform, enforce_required

CODECS = {"zstd", "snappy", "gzip", "lz4", "none", "uncompressed"}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Run what follows with one session setting changed."""
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def overwrite_mode(spark: SparkSession, mode: str):
    """Run writes with ``partitionOverwriteMode`` set to ``static`` or ``dynamic``."""
    return setting(spark, "spark.sql.sources.partitionOverwriteMode", mode)


def by_bucket(spark: SparkSession):
    """Scan bucketed tables one bucket per task, so that what is written from them stays grouped by bucket."""
    return setting(spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: Sequence[str] = (), compression: str = "zstd", bucket_by: Sequence[str] = (),
                 buckets: int = 0) -> DataFrame:
    """Create the table at ``location`` if the catalog lacks it; keep existing files and rows.

    Plain DDL registers the files already at the location instead of
    deleting them, and recovering partitions makes their rows visible again.
    Partition columns come last in the table, as Spark stores them.

    With ``bucket_by`` (the merge keys) every partition's rows lie in ``buckets``
    groups of files by a hash of these columns. Upserts and merges then shuffle
    the batch alone, never the table. Choose ``buckets`` so that one bucket of
    the whole table fits a task; a table keeps its number for good.
    """
    codec = compression or "zstd"
    if codec not in CODECS:
        raise ValueError(f"unknown compression codec {codec!r}")
    for p in partition_by:
        if p not in schema.fieldNames():
            raise ValueError(f"partition column {p!r} is not declared")
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        parts = f"PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
        groups = f"CLUSTERED BY ({', '.join(map(_quote, bucket_by))}) INTO {buckets} BUCKETS" if bucket_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"OPTIONS (compression {_sql_literal(codec)}) {parts} {groups} LOCATION {_sql_literal(location)}"
        )
        if partition_by and path_exists(spark, location):
            spark.catalog.recoverPartitions(name)
    return spark.table(name)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists, asked of the file system that holds it."""
    _, path, fs = _hadoop_fs(spark, location)
    return fs.exists(path)


def has_partition_folders(spark: SparkSession, location: str, column: str) -> bool:
    """Whether the files below ``location`` lie in folders named for values of ``column``."""
    _, path, fs = _hadoop_fs(spark, location)
    return any(st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(path))


def table_layout(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns as they read back: position, name, type, partition flag."""
    columns = spark.catalog.listColumns(name)
    rows = [(i + 1, c.name, T._parse_datatype_string(c.dataType).simpleString(), bool(c.isPartition))
            for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def bucketing(spark: SparkSession, name: str) -> tuple[int, list[str]]:
    """The number of buckets (0 without any) and the columns that choose a row's bucket."""
    columns = [c.name for c in spark.catalog.listColumns(name) if c.isBucket]
    if not columns:
        return 0, []
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
    return int(detail["data_type"]), columns


def empty_partition_values(df: DataFrame, partition_by: Sequence[str], reject: bool) -> DataFrame:
    """Handle empty-string partition values, which a partitioned table reads back as null.

    With ``reject`` the write fails on the first one; otherwise they are
    stored as null explicitly, so what is written is what reads back.
    """
    out = df
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    for p in texts.intersection(partition_by):
        empty = F.col(p) == F.lit("")
        if reject:
            value = F.raise_error(F.lit(f"empty string in partition column {p}")).cast("string")
        else:
            value = F.lit(None).cast("string")
        out = out.withColumn(p, F.when(empty, value).otherwise(F.col(p)))
    return out


def prepare(spark: SparkSession, df: DataFrame, name: str, required: Sequence[str] = (),
            reject_empty_partitions: bool = False) -> DataFrame:
    """The batch in the table's layout, checked: required columns, partition values."""
    table = spark.table(name)
    rows = conform(df, table.schema)
    if required:
        rows = enforce_required(rows, required)
    return empty_partition_values(rows, partition_columns(spark, name), reject_empty_partitions)


def laid_out(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    The rebalance hint lets adaptive execution cut the shuffle into evenly
    sized tasks: small partitions share a task, a hot partition value is split
    over several, so each partition gets a few well-sized files instead of one
    file per input task. Rows for a bucketed table are grouped by bucket.
    """
    buckets, keys = bucketing(spark, name)
    if buckets:
        return rows.repartition(buckets, *keys)
    parts = partition_columns(spark, name)
    return rows.hint("rebalance", *parts) if parts else rows


def append(spark: SparkSession, df: DataFrame, name: str, required: Sequence[str] = (),
           reject_empty_partitions: bool = False) -> None:
    """Add the batch to the table, matching columns by name; no deduplication."""
    recover_rewrites(spark, name)
    rows = prepare(spark, df, name, required, reject_empty_partitions)
    laid_out(spark, rows, name).write.insertInto(name)


def overwrite(spark: SparkSession, df: DataFrame, name: str, required: Sequence[str] = (),
              reject_empty_partitions: bool = False) -> None:
    """Replace every row of the table; the declared schema and partitioning stay."""
    recover_rewrites(spark, name)
    rows = prepare(spark, df, name, required, reject_empty_partitions)
    with overwrite_mode(spark, "static"):
        laid_out(spark, rows, name).write.insertInto(name, overwrite=True)


def _partition_values(df: DataFrame, column: str) -> list:
    """The column's distinct values as text, null for null."""
    return [r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()]


def _in_partitions(column: str, values: list):
    """Rows of these partitions; a test of the partition column alone, so others are not scanned."""
    named = [v for v in values if v is not None]
    found = F.col(column).cast("string").isin(named) if named else F.lit(False)
    return F.when(F.col(column).isNull(), F.lit(None in values)).otherwise(found)


def _hadoop_fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file through the file system (no Spark job)."""
    _, path, fs = _hadoop_fs(spark, location)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, location: str) -> str:
    jvm, path, fs = _hadoop_fs(spark, location)
    stream = fs.open(path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _rewrites(spark: SparkSession, name: str) -> str:
    """The folder beside the table's own in which its rewrites are staged."""
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return detail["data_type"].rstrip("/") + "_rewrites"


def recover_rewrites(spark: SparkSession, name: str) -> None:
    """Finish the table's rewrites that were staged in full but not applied in full.

    Every write calls this before it changes anything, so no other rows can
    have come to the table since the crash. What a crashed run staged stays on
    disk, marked as applied: only the run that made a folder removes it.
    """
    _, path, fs = _hadoop_fs(spark, _rewrites(spark, name))
    if not fs.exists(path):
        return
    for staging in sorted(st.getPath().toString() for st in fs.listStatus(path)):
        if (path_exists(spark, os.path.join(staging, "manifest.json"))
                and not path_exists(spark, os.path.join(staging, "applied"))):
            finish_rewrite(spark, name, staging)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows, after finishing a rewrite that a crash cut short."""
    recover_rewrites(spark, name)
    return spark.table(name)


@contextmanager
def _staging(spark: SparkSession, name: str):
    """A new folder for one rewrite of the table; it goes when the rewrite has ended well."""
    parts = partition_columns(spark, name)
    if len(parts) > 1:
        raise ValueError("a rewrite needs a table with at most one partition column")
    recover_rewrites(spark, name)
    staging = os.path.join(_rewrites(spark, name), f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")
    with by_bucket(spark):
        yield staging, parts
    _, path, fs = _hadoop_fs(spark, staging)  # made by this run
    fs.delete(path, True)


def _apply(spark: SparkSession, name: str, staging: str, rows: DataFrame, affected: list) -> None:
    """Stage the rows of the affected partitions (of the whole table if it has none), then put them in place."""
    rows.write.parquet(os.path.join(staging, "rows"))
    write_text(spark, os.path.join(staging, "manifest.json"), json.dumps({"values": affected}))
    finish_rewrite(spark, name, staging)


def upsert_rewrite(spark: SparkSession, winners: DataFrame, name: str, keys: Sequence[str],
                   required: Sequence[str] = ()) -> list:
    """Copy-on-write upsert touching only the partitions the batch affects.

    The affected partitions are those a winner lands in and those holding a
    target row whose key has a winner (its old copy must go). The winners are
    written once, so every step sees the same ones; the merged rows and then
    the list of partitions are staged beside them and applied with
    ``finish_rewrite``. Other partitions' files are never touched. A table
    without partitions is replaced whole. Returns the affected partitions'
    values as text.
    """
    with _staging(spark, name) as (staging, parts):
        prepare(spark, winners, name, required).write.parquet(os.path.join(staging, "winners"))
        target = spark.table(name)
        winners = spark.read.schema(target.schema).parquet(os.path.join(staging, "winners"))
        affected = []
        if parts:
            affected = _partition_values(partitions_to_rewrite(target, winners, keys, parts[0]), parts[0])
            target = target.where(_in_partitions(parts[0], affected))
        if affected or not parts and not winners.isEmpty():
            _apply(spark, name, staging, upsert_written(target, winners, keys), affected)
    return affected


def replace(spark: SparkSession, rows: DataFrame, name: str) -> None:
    """Replace every row of the table by ``rows``, which may come from the table itself.

    Unlike ``overwrite`` this stages the rows first, so a crash loses nothing.
    """
    with _staging(spark, name) as (staging, parts):
        rows = prepare(spark, rows, name)
        grouped = laid_out(spark, rows, name) if bucketing(spark, name)[0] else rows
        grouped.write.parquet(os.path.join(staging, "prepared"))
        rows = spark.read.schema(rows.schema).parquet(os.path.join(staging, "prepared"))
        held = _partition_values(spark.table(name).union(rows.select(*spark.table(name).columns)), parts[0]) if parts else []
        _apply(spark, name, staging, rows, held)


def merge_rewrite(spark: SparkSession, source: DataFrame, name: str, keys: Sequence[str],
                  when_matched: Sequence[Clause] = (), when_not_matched: Sequence[Clause] = (),
                  when_not_matched_by_source: Sequence[Clause] = (), required: Sequence[str] = ()) -> list:
    """Apply merge clauses to the stored table, rewriting only partitions in which a row changes.

    Clauses mean the same as in ``tributary.operators.merge.merge``. A
    partition is rewritten if a row of it is deleted or gets another value, or
    if a row is inserted or moves there; a merge that changes nothing writes
    nothing. Raises before it writes if several source rows match one target
    row. Returns the rewritten partitions' values as text; a table without
    partitions is replaced whole if any row changes.
    """
    with _staging(spark, name) as (staging, parts):
        source.write.parquet(os.path.join(staging, "source"))
        source = spark.read.schema(source.schema).parquet(os.path.join(staging, "source"))
        target = spark.table(name)
        twice = repeated_keys(source, keys)
        if not twice.isEmpty() and not target.select(*keys).join(twice, list(keys), "left_semi").isEmpty():
            raise ValueError("merge: several source rows match one target row")
        prepare(spark, merge_inserts(target, source, keys, when_not_matched), name, required).write.parquet(
            os.path.join(staging, "inserts"))
        inserts = spark.read.schema(target.schema).parquet(os.path.join(staging, "inserts"))

        def outcomes(rows: DataFrame) -> DataFrame:
            after = merge_outcomes(rows, source, keys, when_matched, when_not_matched_by_source)
            kept = empty_partition_values(after.select("old", F.col("new").isNotNull().alias("_kept"), "new.*"), parts, False)
            return kept.select("old", F.when(F.col("_kept"), F.struct(*target.columns)).alias("new"))

        changed = outcomes(target).where(~F.col("old").eqNullSafe(F.col("new")))
        affected = []
        if parts:
            p = parts[0]
            values = changed.select(F.explode(F.array(
                F.struct(F.col(f"old.{p}").alias(p), F.lit(True).alias("_in")),
                F.struct(F.col(f"new.{p}").alias(p), F.col("new").isNotNull().alias("_in")))).alias("_v")).where("_v._in")
            affected = _partition_values(values.select(f"_v.{p}").union(inserts.select(p)), p)
            target = target.where(_in_partitions(p, affected))
        if affected or not parts and not (inserts.isEmpty() and changed.isEmpty()):
            rows = outcomes(target).where(F.col("new").isNotNull()).select("new.*")
            _apply(spark, name, staging, rows.unionByName(inserts), affected)
    return affected


def finish_rewrite(spark: SparkSession, name: str, staging: str) -> None:
    """Apply a staged rewrite: replace each affected partition with its staged rows.

    Idempotent, so a run that crashed during the apply is completed by calling
    it again with the same staging folder.
    """
    affected = json.loads(read_text(spark, os.path.join(staging, "manifest.json")))["values"]
    table = spark.table(name)
    parts = partition_columns(spark, name)
    staged = spark.read.schema(table.schema).parquet(os.path.join(staging, "rows")).select(*table.columns)
    if not bucketing(spark, name)[0]:  # rows of a bucketed table were staged bucket by bucket
        staged = laid_out(spark, staged, name)
    with overwrite_mode(spark, "dynamic" if parts else "static"):
        staged.write.insertInto(name, overwrite=True)
    emptied = set(affected).difference(_partition_values(staged, parts[0])) if parts else ()
    empty_select = ", ".join(f"CAST(NULL AS {table.schema[c].dataType.simpleString()}) AS {_quote(c)}"
                             for c in table.columns if c not in parts)

    def clear(value) -> None:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({_quote(parts[0])} = {_sql_literal(value)}) "
                  f"SELECT {empty_select} WHERE false")

    with overwrite_mode(spark, "static"):
        for value in emptied:  # one after the other: writes to one table share its folder of temporary files
            clear(value)
    write_text(spark, os.path.join(staging, "applied"), "")
    spark.catalog.refreshTable(name)
