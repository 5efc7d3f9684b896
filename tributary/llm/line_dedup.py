"""Removal of passages that several documents share, line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import saved

PASSAGE_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"
SUMMED_BITS = (1 << 40) - 1  # hashes this short can be summed over any text


def document_key(docs: DataFrame) -> Column:
    """Tells documents apart also where their ids repeat; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    """Lines as numbers: hashes and word counts of all that stands before a line in its document.

    ``hashes`` sums the hashes of the lines before, ``pairs`` those of the
    pairs of neighbours that begin before, ``inner`` those that also end there.
    Their differences are rolling hashes: they tell what stands between two
    lines whatever comes before. An empty line closes every document.
    """
    line = (docs.select(document_key(docs).alias("key"), "doc_id",
                        F.posexplode(F.concat(F.split("text", "\n"), F.array(F.lit("")))).alias("pos", "line"))
            .select("key", "doc_id", "pos", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(WORD)).alias("words"))
            .repartition("key").dropDuplicates(["key", "pos"]))
    order = Window.partitionBy("key").orderBy("pos")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    pair = F.xxhash64("hash", F.lead("hash").over(order)).bitwiseAND(F.lit(SUMMED_BITS))

    def total(value: str) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long")

    return (line.withColumn("pair", pair).withColumn("short", F.col("hash").bitwiseAND(F.lit(SUMMED_BITS)))
            .select("key", "doc_id", "pos", total("words").alias("words"), total("short").alias("hashes"),
                    total("pair").alias("pairs"), F.lag("pair").over(order).alias("last_pair"))
            .withColumn("inner", F.col("pairs") - F.coalesce("last_pair", F.lit(0))).drop("last_pair"))


def _chunks(lines: DataFrame, words: int) -> DataFrame:
    """Runs of whole lines that just reach ``words`` words: one from every line on, one up to every line.

    Where a chunk ends depends on its own lines alone, so a passage gives the
    same chunks wherever it stands, and they cover it from end to end.
    """
    here = F.struct("pos", "hashes", "pairs", "inner")
    ahead = Window.partitionBy("key").orderBy(F.desc("words")).rangeBetween(Window.unboundedPreceding, -words)
    behind = Window.partitionBy("key").orderBy("words").rangeBetween(Window.unboundedPreceding, -words)
    found = lines.select("key", "doc_id", here.alias("here"), F.min(here).over(ahead).alias("next"),
                         F.max(here).over(behind).alias("first"))
    found = found.select("key", "doc_id", F.explode(F.array(
        F.struct(F.col("here").alias("start"), F.col("next").alias("stop")),
        F.struct(F.col("first").alias("start"), F.col("here").alias("stop")))).alias("c"))
    return (found.where(F.col("c.start").isNotNull() & F.col("c.stop").isNotNull())
            .select("key", "doc_id", F.col("c.start.pos").alias("start"), F.col("c.stop.pos").alias("stop"),
                    F.struct((F.col("c.stop.pos") - F.col("c.start.pos")).alias("lines"),
                             (F.col("c.stop.hashes") - F.col("c.start.hashes")).alias("hashes"),
                             (F.col("c.stop.inner") - F.col("c.start.pairs")).alias("pairs")).alias("chunk")))


def _repeated_lines(lines: DataFrame, words: int) -> DataFrame:
    """Every line of the documents that hold a passage of an earlier one: key, pos and, for
    lines of such a passage, the earlier document's key and line (else null)."""
    chunks = _chunks(lines, words)
    first = (chunks.groupBy("chunk")
             .agg(F.min(F.struct("doc_id", "key", "start")).alias("first"), F.min("key").alias("a"), F.max("key").alias("b"))
             .where("a <> b").select("chunk", "first"))
    marks = (chunks.join(first, "chunk").where(F.col("key") != F.col("first.key"))
             .groupBy("key", F.col("start").alias("pos"))
             .agg(F.max(F.struct("stop", F.col("first.key").alias("key"), (F.col("first.start") - F.col("start")).alias("shift")))
                  .alias("mark")))
    so_far = Window.partitionBy("key").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    cover = (lines.select("key", "pos").join(marks, ["key", "pos"], "left")
             .withColumn("mark", F.max("mark").over(so_far)).withColumn("covered", F.col("mark.stop") > F.col("pos"))
             .withColumn("any", F.max("covered").over(Window.partitionBy("key"))).where("any"))
    return cover.select("key", "pos", F.when(F.col("covered"), F.col("mark.key")).alias("from_key"),
                        F.when(F.col("covered"), F.col("pos") + F.col("mark.shift")).alias("from_pos"))


def remove_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents without the passages that an earlier document has: all columns, and ``removed_lines``.

    A passage is a run of whole lines with ``words`` words or more. It stays in
    the document with the least doc_id that holds it, also where that one
    repeats it; every other document loses those lines once they have been
    compared with the earlier document's, byte by byte. Shorter runs stay, so
    common short lines do no harm. Documents can end up with an empty text;
    null texts stay null. Rows with equal doc_id and text count as one document.
    ``n_chars``, if there, follows the text; a column ``removed_lines`` is replaced.
    """
    lines = saved(_lines(docs.where(F.col("text").isNotNull())), "lines")
    repeated = saved(_repeated_lines(lines, words), "repeated-lines")
    wanted = (repeated.where(F.col("from_key").isNotNull()).select("from_key", "from_pos").distinct()
              .groupBy("from_key").agg(F.collect_list("from_pos").alias("wanted")))
    texts = docs.where(F.col("text").isNotNull()).select(document_key(docs).alias("from_key"), "text")
    earlier = (texts.join(wanted, "from_key").withColumn("lines", F.split("text", "\n"))
               .select("from_key", F.explode(F.transform("wanted", lambda p: F.struct(
                   p.alias("from_pos"), F.get("lines", p).alias("line")))).alias("l"))
               .select("from_key", "l.*").distinct())
    fates = (repeated.where(F.col("from_key").isNotNull()).join(earlier, ["from_key", "from_pos"]).select("key", "pos", "line")
             .union(repeated.where(F.col("from_key").isNull()).select("key", "pos", F.lit(None).cast("string")))
             .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("pos", "line"))).alias("_passage_fates")))
    joined = docs.withColumn("_passage_key", document_key(docs)).join(fates.withColumnRenamed("key", "_passage_key"), "_passage_key", "left")
    own = F.split("text", "\n")
    kept = F.filter(F.arrays_zip(own.alias("own"), F.slice("_passage_fates", 1, F.size(own)).alias("fate")),
                    lambda x: F.coalesce(x["own"] != x["fate"]["line"], F.lit(True)))
    joined = joined.withColumn("_passage_kept", F.when(F.col("_passage_fates").isNotNull(), F.transform(kept, lambda x: x["own"])))
    out = {"text": F.when(F.col("_passage_kept").isNull(), F.col("text")).otherwise(F.array_join("_passage_kept", "\n")),
           "removed_lines": F.when(F.col("_passage_kept").isNull(), 0).otherwise(F.size(own) - F.size("_passage_kept"))}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.when(F.col("_passage_kept").isNull(), F.col("n_chars")).otherwise(F.length(F.array_join("_passage_kept", "\n")))
    return joined.withColumns(out).select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
