"""A stored table of totals per order that follows the line items load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.sinks import progress, tables, totals

JOB = "order_totals"
SCHEMA = (T.StructType().add("l_orderkey", "long").add("lines", "long").add("net", "double")
          .add("last_shipdate", "timestamp_ntz").add("loads", "long").add("last_load", "long"))


def create(spark: SparkSession, name: str, location: str, buckets: int | None = None) -> None:
    """Create the table if it is missing, laid out by order key (default: as many buckets as shuffle partitions)."""
    tables.ensure_table(spark, name, SCHEMA, location, bucket_by=["l_orderkey"],
                        buckets=buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


def add_lines(spark: SparkSession, lines: DataFrame, load: int, name: str, progress_path: str, commit: bool = True) -> bool:
    """Add the line items of load number ``load`` and record it; False if it was recorded before.

    Loads come in ascending order. One that was written but not recorded may
    be repeated: its lines count once.
    """
    done = progress.read_version_progress(spark, progress_path).where(F.col("job_name") == JOB).first()
    if done is not None and done["snapshot_id"] >= load:
        return False
    added = lines.groupBy("l_orderkey").agg(
        F.count("*").alias("lines"), F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net"),
        F.max("l_shipdate").cast("timestamp_ntz").alias("last_shipdate"), F.lit(1).alias("loads"))
    totals.add_load(spark, added, name, ["l_orderkey"], load, sums=["lines", "net", "loads"], latest=["last_shipdate"])
    if commit:
        progress.commit_version(spark, progress_path, JOB, spark.range(1).select(
            F.lit(load).cast("long").alias("snapshot_id"), F.current_timestamp().cast("timestamp_ntz").alias("made_current_at")))
    return True
