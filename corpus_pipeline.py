"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and all documents that the
stage before it kept. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontaminate, line_dedup, near_duplicates, packing, quality_model, tokens
from tributary.llm.common import saved, with_row_id
from tributary.llm.queries import KEEP_SCORE


ROW = "_pipeline_row"


def keyed(docs: DataFrame, label: str) -> DataFrame:
    """The documents with a number for each row, so that rows are judged one by one where ids repeat."""
    return saved(with_row_id(docs, ROW), label)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that a model learned from the labelled ones does not reject."""
    model = quality_model.fit(docs, spark.read.parquet(f"{root}/labels.parquet"), "n_chars")
    scored = quality_model.score_quality(docs, model, "n_chars")
    return scored.where(F.col("quality_score") >= KEEP_SCORE).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that an earlier document has; documents that held nothing else go."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    return cleaned.where((F.col("removed_lines") == 0) | (F.col("text") != "")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its two-word shingles, the least doc_id.

    One changed word costs two such shingles, so edited copies are found, too.
    Rows with equal id and text are one document.
    """
    rows = keyed(docs.dropDuplicates(["doc_id", "text"]), "unlike-rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle=2)
    first = (groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
             .groupBy("component_id").agg(F.min(F.struct("doc_id", ROW))[ROW].alias(ROW)))
    return rows.join(first, ROW, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    rows = keyed(docs, "numbered-rows")
    overlap = decontaminate.benchmark_overlap(rows.select(F.col(ROW).alias("doc_id"), "text"),
                                              spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = overlap.where("contaminated").select(F.col("doc_id").alias(ROW))
    return rows.join(hit, ROW, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048: one row per piece with its place."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
