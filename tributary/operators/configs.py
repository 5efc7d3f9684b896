"""Validate configured load jobs before running any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_TYPES = ["csv", "parquet", "iceberg"]
FILE_SOURCE_TYPES = ["csv", "parquet"]
SOURCE_MODES = ["inc", "full"]
SINK_MODES = ["append", "overwrite", "merge"]
TABLE_TYPES = ["COW", "MOR"]
COMPRESSION_CODECS = ["zstd", "snappy", "gzip", "lz4", "none"]


def _missing(c) -> F.Column:
    return c.isNull() | (F.trim(c) == F.lit(""))


def job_problems(configs: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """One row per configured job with its sorted problem codes and whether it is valid."""
    return with_problems(configs, schema_fields).select("job_name", "problems", "valid")


def with_problems(configs: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """The configuration rows, in table order, with ``problems`` and ``valid`` added.

    Nulls mean defaults. Source types compare case-insensitively; modes, table
    types and codecs exactly. Both tables are small, fixed configuration, so
    the list of declared schemas and the name counts are broadcast.
    """
    configs = configs.withColumn("_row", F.monotonically_increasing_id())
    schemas = F.broadcast(schema_fields.select("schema_name").distinct().withColumn("_known", F.lit(True)))
    names = configs.groupBy("job_name").agg(F.count(F.lit(1)).alias("_copies"))
    rows = configs.join(schemas, "schema_name", "left").join(F.broadcast(names), "job_name", "left")

    stype = F.lower(F.col("source_type"))
    checks = {
        "bad_source_type": ~stype.isin(SOURCE_TYPES),
        "bad_source_mode": F.col("source_mode").isNotNull() & ~F.col("source_mode").isin(SOURCE_MODES),
        "missing_source": (stype.isin(FILE_SOURCE_TYPES) & _missing(F.col("source_path")))
        | ((stype == F.lit("iceberg")) & _missing(F.col("source_table"))),
        "bad_sink_mode": F.col("sink_mode").isNotNull() & ~F.col("sink_mode").isin(SINK_MODES),
        "bad_table_type": F.col("table_type").isNotNull() & ~F.col("table_type").isin(TABLE_TYPES),
        "missing_merge_keys": (F.col("sink_mode") == F.lit("merge"))
        & (F.col("merge_keys").isNull() | (F.size("merge_keys") == 0)),
        "bad_compression": F.col("compression").isNotNull() & ~F.col("compression").isin(COMPRESSION_CODECS),
        "bad_checkpoint_path": F.col("commit_checkpoint")
        & (F.col("checkpoint_path").isNull() | ~F.col("checkpoint_path").contains("/")),
        "empty_partition_column": F.col("partition_column") == F.lit(""),
        "missing_target": F.col("target_table").isNull(),
        "unknown_schema": F.col("_known").isNull(),
        "duplicate_job_name": F.col("_copies") > 1,
    }
    codes = F.array_sort(F.array_compact(F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks.items()])))
    out = rows.select(*[c for c in configs.columns], codes.alias("problems"))
    return out.withColumn("valid", F.size("problems") == 0).orderBy("_row").drop("_row")
