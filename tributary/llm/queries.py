"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    byte_pairs,
    decontaminate,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    sharding,
    tokens,
)
from tributary.llm.common import held_out, work_path

KEEP_SCORE = 0.3  # quality from which a document counts as good


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; one row per piece."""
    packed = packing.pack_documents(documents(spark, root), tokens.default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place every document on one of eight shards by its id, and show where a ninth would take it."""
    placed = sharding.place_documents(documents(spark, root), sharding.uniform_tree(8), sharding.uniform_tree(9))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to ORC files in id order and locate it in what they hold."""
    path = work_path(spark, "token-files")
    tokens.write_token_files(documents(spark, root), path, tokens.default_tokenizer())
    return tokens.token_spans(spark, path)


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a ranked vocabulary and decode it again; hashes of both."""
    ranks = byte_pairs.default_ranks()
    encoded = byte_pairs.encode_documents(documents(spark, root).select("doc_id", "text"), ranks)
    counted = encoded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                             F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    decoded = byte_pairs.decode_documents(counted, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text_bytes", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Measure how much of every document repeats benchmark items, in windows of 13 words."""
    found = decontaminate.benchmark_overlap(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share four fifths of their two-word shingles; one of each group is kept."""
    return near_duplicates.near_duplicates(documents(spark, root), shingle=2)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by base checks and by rules learned from labelled ones."""
    judged = quality_rules.judge_quality(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality with a model learned outside the held-out fifth."""
    docs = documents(spark, root)
    model = quality_model.fit(docs, spark.read.parquet(f"{root}/labels.parquet"), "n_chars")
    scored = quality_model.score_quality(docs.select("doc_id", "text", "n_chars"), model, "n_chars")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Tell every document's language from profiles learned outside the held-out fifth."""
    docs = documents(spark, root)
    found = language.detect_language(docs, language.learn_profiles(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the article of every web page."""
    return html_text.extract_text(spark.read.parquet(f"{root}/pages.parquet"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has."""
    return line_dedup.remove_repeated_passages(documents(spark, root))
