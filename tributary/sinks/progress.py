"""Progress records: the file ledger and table-version progress.

A run commits progress after its write. File progress is the exact list of
file versions the run read, appended to the ledger under one new batch id, so
what the next run sees as pending never depends on a clock. Version progress
records the last snapshot of a change log a job consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.landing import VERSION_COLUMNS
from tributary.schema import LEDGER_SCHEMA, VERSION_PROGRESS_SCHEMA


def next_batch_id(ledger: DataFrame, job_name: str) -> int:
    """One more than the job's greatest batch id (1 for a new job)."""
    top = ledger.where(F.col("job_name") == F.lit(job_name)).agg(F.max("batch_id")).first()[0]
    return 1 if top is None else int(top) + 1


def commit_files(spark: SparkSession, ledger_path: str, files: DataFrame, job_name: str) -> int:
    """Append the versions a run read to the ledger under a new batch id; returns the id.

    The ledger is an append-only Parquet folder, so a failed commit leaves at
    most an extra file that a retry of the same batch makes redundant.
    """
    ledger = read_ledger(spark, ledger_path)
    batch_id = next_batch_id(ledger, job_name)
    committed = ledger.agg(F.max("committed_at")).first()[0]
    now = F.current_timestamp().cast("timestamp_ntz")
    when = now if committed is None else F.greatest(now, F.lit(committed) + F.expr("INTERVAL 1 MICROSECOND"))
    rows = files.select(*VERSION_COLUMNS).distinct().select(
        F.lit(job_name).alias("job_name"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        *VERSION_COLUMNS, when.alias("committed_at"))
    rows.write.mode("append").parquet(ledger_path)
    return batch_id


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger, or an empty one when nothing was committed yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def commit_version(spark: SparkSession, progress_path: str, job_name: str, snapshot: DataFrame) -> None:
    """Record the snapshot (one-row DataFrame of id and commit time) a job consumed through."""
    snapshot.select(F.lit(job_name).alias("job_name"), "snapshot_id", "made_current_at") \
        .write.mode("append").parquet(progress_path)


def read_version_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """Per job, the latest snapshot it recorded (by commit time, then id)."""
    try:
        rows = spark.read.schema(VERSION_PROGRESS_SCHEMA).parquet(progress_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], VERSION_PROGRESS_SCHEMA)
        raise
    latest = rows.groupBy("job_name").agg(F.max(F.struct("made_current_at", "snapshot_id")).alias("_p"))
    return latest.select("job_name", F.col("_p.snapshot_id").alias("snapshot_id"),
                         F.col("_p.made_current_at").alias("made_current_at"))
