"""Merge-on-read writes: stamped appends to a change log, commits to its history, compaction.

Rows are written first, stamped with a fresh snapshot id, and become visible
only when that id is appended to the history. A run that dies in between
leaves rows that every reader ignores, never a half-visible batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import changelog
from tributary.operators.changelog import current_state
from tributary.operators.dedupe import top_per_group
from tributary.schema import KEY_COLUMNS, SILVER_SCHEMA, SNAPSHOTS_SCHEMA
from tributary.sinks import tables
from tributary.sinks.tables import has_partition_folders, path_exists


def new_snapshot_id() -> int:
    """A random positive 63-bit id; ids carry no order."""
    return uuid.uuid4().int >> 65


def _commit_time(history: DataFrame):
    last = history.agg(F.max("made_current_at")).first()[0]
    now = F.current_timestamp().cast("timestamp_ntz")
    return now if last is None else F.greatest(now, F.lit(last) + F.expr("INTERVAL 1 MICROSECOND"))


def commit_snapshot(spark: SparkSession, history_path: str, snapshot_id: int, operation: str) -> DataFrame:
    """Append one committed snapshot to the history; returns it as a one-row DataFrame."""
    if path_exists(spark, history_path):
        history = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(history_path)
    else:  # the first write creates the history
        history = spark.createDataFrame([], SNAPSHOTS_SCHEMA)
    row = spark.range(1).select(F.lit(snapshot_id).cast("bigint").alias("snapshot_id"),
                                _commit_time(history).alias("made_current_at"),
                                F.lit(operation).alias("operation"))
    # Fix the commit time once, so the recorded row and the returned one agree.
    fixed = spark.createDataFrame([tuple(row.first())], SNAPSHOTS_SCHEMA)
    fixed.write.mode("append").parquet(history_path)
    return fixed


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """A change log of any layout: snapshot_id, the columns it was written with, deleted."""
    log = spark.read.parquet(log_path)
    rest = [c for c in log.columns if c not in ("snapshot_id", "deleted")]
    return log.select(F.col("snapshot_id").cast("bigint").alias("snapshot_id"), *rest, "deleted")


def read_snapshots(spark: SparkSession, log_path: str, snapshot_ids: Sequence[int], schema: T.StructType) -> DataFrame:
    """The log's rows of a few snapshots, in the columns of ``schema`` (that of ``read_log``).

    Where the log has a folder per snapshot, only theirs are listed and read,
    so the work does not depend on how long the log is.
    """
    if not has_partition_folders(spark, log_path, "snapshot_id"):
        return read_log(spark, log_path).where(F.col("snapshot_id").isin(list(snapshot_ids))).select(*schema.fieldNames())
    folders = [f"{log_path.rstrip('/')}/snapshot_id={i}" for i in snapshot_ids]
    held = [f for f in folders if path_exists(spark, f)]  # a snapshot without rows has none
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", log_path).parquet(*held).select(*schema.fieldNames())


def append_changes(spark: SparkSession, log_path: str, history_path: str, rows: DataFrame,
                   deleted=None, operation: str = "append", schema: T.StructType = SILVER_SCHEMA) -> int:
    """Append rows to the log under a new snapshot, then commit it; returns the snapshot id.

    ``deleted`` is a boolean column marking delete records (default: none),
    ``schema`` the log's columns between snapshot id and delete marker.
    A new log gets one folder per snapshot, so readers of a range of snapshots
    open only theirs; a log that was written without folders stays so.
    """
    snapshot_id = new_snapshot_id()
    flag = F.lit(False) if deleted is None else deleted
    stamped = rows.select(
        F.lit(snapshot_id).cast("bigint").alias("snapshot_id"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
        flag.cast("boolean").alias("deleted"),
    )
    writer = stamped.write.mode("append")
    if not path_exists(spark, log_path) or has_partition_folders(spark, log_path, "snapshot_id"):
        writer = writer.partitionBy("snapshot_id")
    writer.parquet(log_path)
    commit_snapshot(spark, history_path, snapshot_id, operation)
    return snapshot_id


def compact(spark: SparkSession, log: str, history: str) -> None:
    """Replace the rows of a log table by one live row per key, stamped with its snapshot, and record that.

    Deleted keys and uncommitted rows are dropped. The current state stays the
    same, because every kept row keeps a committed snapshot id. ``log`` and
    ``history`` name catalog tables.
    """
    state = current_state(tables.read_table(spark, log), tables.read_table(spark, history), with_snapshot=True)
    tables.replace(spark, state.withColumn("deleted", F.lit(False)), log)
    _record(spark, history, new_snapshot_id(), "replace")


def _record(spark: SparkSession, history: str, snapshot_id: int, operation: str) -> None:
    """Commit one snapshot to a history that is a catalog table."""
    tables.append(spark, spark.range(1).select(F.lit(snapshot_id).alias("snapshot_id"),
                                               _commit_time(spark.table(history)).alias("made_current_at"),
                                               F.lit(operation).alias("operation")), history)


def undo_loads(spark: SparkSession, log: str, history: str, bad: Column) -> int:
    """Take back what the ``bad`` snapshots did to the current state, in a new snapshot; returns its id.

    Nothing is removed: past states stay as readers saw them. See
    ``tributary.operators.changelog.corrections`` for what is appended.
    """
    rows = changelog.corrections(tables.read_table(spark, log), tables.read_table(spark, history), bad)
    snapshot_id = new_snapshot_id()
    tables.append(spark, rows.withColumn("snapshot_id", F.lit(snapshot_id)), log)
    _record(spark, history, snapshot_id, "append")
    return snapshot_id


def expire_log(spark: SparkSession, log: str, history: str, moment, progress: DataFrame | None = None,
               consumers: Sequence[str] = ()) -> None:
    """Drop what no state from ``moment`` on and none of the ``consumers`` needs from a log table and its history.

    ``progress`` holds the snapshot each consumer has read up to. The log is
    replaced first: should the run end there, the older snapshots in the
    history merely have no rows, and expiring again completes the work.
    """
    snapshots = tables.read_table(spark, history)
    base = changelog.latest_snapshot(snapshots, as_of=moment) if progress is None else changelog.low_water_mark(
        snapshots, progress, consumers, moment)
    base = spark.createDataFrame(base.collect(), base.schema)  # at most one row, fixed before the tables change
    kept, rest = changelog.expire(tables.read_table(spark, log), snapshots, base)
    tables.replace(spark, kept, log)
    tables.replace(spark, rest, history)


def missed_rows(spark: SparkSession, log: str, history: str, progress: DataFrame, consumer: str,
                keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """The newest row of each key, deletes included, in snapshots after the one that ``consumer`` has read.

    Raises if some of them have expired.
    """
    snapshots = tables.read_table(spark, history)
    last = progress.where(F.col("job_name") == F.lit(consumer)).select("snapshot_id", "made_current_at")
    changelog.require_history(snapshots, last.first())
    rows = changelog.rows_between(tables.read_table(spark, log), snapshots, after=last, operations=None)
    rest = [c for c in rows.columns if c not in ("snapshot_id", *keys)]
    return top_per_group(changelog.committed_rows(rows, snapshots), keys, ["made_current_at", "snapshot_id", *rest])
