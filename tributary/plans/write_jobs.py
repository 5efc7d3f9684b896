"""Jobs that write tables and progress, then read back what they wrote.

Each function takes a session and the folder of source tables, works in a
fresh folder below the session's checkpoint root (a shared location on a
cluster), and returns the written table as it reads back. Source tables are
only read; the tables being written are copies made by the job itself.
"""

from __future__ import annotations

import functools
import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import changelog, feed, merge, shape
from tributary.operators.dedupe import latest_per_key, top_per_group
from tributary.plans import table_jobs
from tributary.plans.table_jobs import AS_OF, CSV_JOB, SAVED_MARKER_TIME
from tributary.schema import (
    BUSINESS_COLUMNS,
    CHANGES_SCHEMA,
    KEY_COLUMNS,
    LOG_SCHEMA,
    NON_KEY_COLUMNS,
    PARTITION_COLUMN,
    SNAPSHOTS_SCHEMA,
)
from tributary.session import new_work_dir, read_table, table_path
from tributary.sinks import changelog as log_sink
from tributary.sinks import progress, tables, tiers, totals
from tributary.sinks.clustered import with_file_number, write_clustered

TABLE_JOB = "orders_log_to_gold"
# Consumers of the change log and the moment up to which each has read it.
CONSUMERS = {"audit": "2024-04-01 00:00:00", "gold": "2024-09-13 00:00:00"}
REPORT_YEAR = 2024
BAD_LOADS = ("2024-06-01", "2024-07-01")  # when the loads to take back were made current: from, before
REVENUE_SCHEMA = (T.StructType().add("place", "string").add("destinationstate", "string").add("month", "string")
                  .add("lines", "long").add("priced", "long").add("revenue", "double").add("last_load", "long"))


def _name(label: str) -> str:
    return f"tributary_{label}_{uuid.uuid4().hex[:10]}"


def silver_table(spark: SparkSession, root: str, work: str, label: str, compression: str = "zstd") -> str:
    """Create an empty current-state table from the declared schema; returns its name."""
    schema = table_jobs.declared_schema_struct(spark, root)
    name = _name(label)
    tables.ensure_table(spark, name, schema, os.path.join(work, label), [PARTITION_COLUMN], compression)
    return name


def read_back(spark: SparkSession, name: str) -> DataFrame:
    """The table in declared column order (the partition column is stored last)."""
    return tables.read_table(spark, name).select(*BUSINESS_COLUMNS)


def write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the current-state table partitioned by destination state and read it back."""
    work = new_work_dir(spark, "write_partitioned")
    name = silver_table(spark, root, work, "silver")
    tables.append(spark, read_table(spark, root, "silver_orders"), name, reject_empty_partitions=True)
    return read_back(spark, name)


def write_append(spark: SparkSession, root: str) -> DataFrame:
    """Append every change record, conformed by name, to a copy of the current-state table."""
    work = new_work_dir(spark, "write_append")
    name = silver_table(spark, root, work, "silver")
    tables.append(spark, read_table(spark, root, "silver_orders"), name)
    tables.append(spark, read_table(spark, root, "order_changes"), name)
    return read_back(spark, name)


def write_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace a copy of the current-state table with the newest change per key."""
    work = new_work_dir(spark, "write_overwrite")
    name = silver_table(spark, root, work, "silver")
    tables.append(spark, read_table(spark, root, "silver_orders"), name)
    tables.overwrite(spark, table_jobs.latest_per_key(spark, root), name)
    return read_back(spark, name)


def write_compressed(spark: SparkSession, root: str) -> DataFrame:
    """Write the current-state table with the zstd codec and read it back."""
    work = new_work_dir(spark, "write_compressed")
    name = silver_table(spark, root, work, "silver", compression="zstd")
    tables.append(spark, read_table(spark, root, "silver_orders"), name)
    return read_back(spark, name)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load the change records that keep the target's declared rules; return the others from their side table.

    The side table holds every refused record with its reason codes.
    """
    work = new_work_dir(spark, "quarantine_bad_rows")
    name = silver_table(spark, root, work, "silver")
    good, bad = shape.split_quarantine(read_table(spark, root, "order_changes"))
    side = os.path.join(work, "quarantine")
    bad.write.parquet(side)
    tables.append(spark, good, name, reject_empty_partitions=True)
    return spark.read.schema(bad.schema).parquet(side)


def create_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the partitioned target from its declared schema and describe it as it reads back."""
    work = new_work_dir(spark, "create_table")
    name = silver_table(spark, root, work, "silver")
    return tables.table_layout(spark, name)


def commit_file_progress(spark: SparkSession, root: str) -> DataFrame:
    """Commit the pending file versions of the CSV job to a copy of the ledger and read it back."""
    work = new_work_dir(spark, "commit_file_progress")
    ledger_path = os.path.join(work, "load_ledger")
    read_table(spark, root, "load_ledger").write.parquet(ledger_path)
    pending = table_jobs.pending_files(spark, root)
    if not pending.isEmpty():
        progress.commit_files(spark, ledger_path, pending, CSV_JOB)
    return progress.read_ledger(spark, ledger_path)


def commit_version_progress(spark: SparkSession, root: str) -> DataFrame:
    """Record the latest snapshot of the change log as the table job's progress; read it back."""
    work = new_work_dir(spark, "commit_version_progress")
    path = os.path.join(work, "version_progress")
    latest = changelog.latest_snapshot(read_table(spark, root, "log_snapshots"))
    if not latest.isEmpty():
        progress.commit_version(spark, path, TABLE_JOB, latest)
    return progress.read_version_progress(spark, path)


def _downstream(spark: SparkSession, work: str, rows: DataFrame) -> DataFrame:
    path = os.path.join(work, "downstream")
    rows.select(*LOG_SCHEMA.fieldNames()).write.mode("append").parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _log_source(spark: SparkSession, root: str, work: str, mode: str):
    from tributary.plans.loads import LogSource

    progress_path = os.path.join(work, "version_progress")
    if mode == "inc":
        saved = changelog.latest_snapshot(read_table(spark, root, "log_snapshots"), as_of=SAVED_MARKER_TIME)
        if not saved.isEmpty():
            progress.commit_version(spark, progress_path, TABLE_JOB, saved)
    return LogSource(table_path(root, "order_log"), table_path(root, "log_snapshots"), TABLE_JOB, progress_path, mode=mode)


def scan_table(spark: SparkSession, root: str, mode: str) -> DataFrame:
    """The rows a table-source load would read from the change log, without writing them.

    ``full`` reads every committed row up to the latest snapshot; ``inc`` the
    appends after the saved snapshot (the last one made current at or before
    the saved marker time) up to the latest.
    """
    work = new_work_dir(spark, f"scan_table_{mode}")
    source = _log_source(spark, root, work, mode)
    fixed = source.fix(spark)
    if fixed is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    return source.read(spark, fixed).select(*LOG_SCHEMA.fieldNames())


def scan_table_full(spark: SparkSession, root: str) -> DataFrame:
    """Every committed change-log row, as a full table read sees them."""
    return scan_table(spark, root, "full")


def scan_table_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Change-log appends after the saved snapshot, as an incremental table read sees them."""
    return scan_table(spark, root, "inc")


def table_to_table_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Copy the change log's appends after the saved snapshot, through the latest, downstream."""
    work = new_work_dir(spark, "table_to_table_incremental")
    log, snaps = read_table(spark, root, "order_log"), read_table(spark, root, "log_snapshots")
    lo = changelog.latest_snapshot(snaps, as_of=SAVED_MARKER_TIME)
    hi = changelog.latest_snapshot(snaps)
    if hi.isEmpty() or (not lo.isEmpty() and lo.first()["snapshot_id"] == hi.first()["snapshot_id"]):
        return spark.createDataFrame([], LOG_SCHEMA)
    rows = changelog.rows_between(log, snaps, after=lo, through=hi, operations=["append"])
    if rows.isEmpty():
        return spark.createDataFrame([], LOG_SCHEMA)
    out = _downstream(spark, work, rows)
    progress.commit_version(spark, os.path.join(work, "version_progress"), TABLE_JOB, hi)
    return out


def table_to_table_full(spark: SparkSession, root: str) -> DataFrame:
    """Copy every committed change-log row up to the latest snapshot downstream."""
    work = new_work_dir(spark, "table_to_table_full")
    log, snaps = read_table(spark, root, "order_log"), read_table(spark, root, "log_snapshots")
    hi = changelog.latest_snapshot(snaps)
    if hi.isEmpty():
        return spark.createDataFrame([], LOG_SCHEMA)
    rows = changelog.rows_between(log, snaps, through=hi, operations=None)
    out = _downstream(spark, work, rows)
    progress.commit_version(spark, os.path.join(work, "version_progress"), TABLE_JOB, hi)
    return out


def table_to_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change log's appends since the saved snapshot, deletes included, into an unpartitioned table."""
    work = new_work_dir(spark, "table_to_table_upsert")
    log, snaps = read_table(spark, root, "order_log"), read_table(spark, root, "log_snapshots")
    target = read_table(spark, root, "silver_orders").select(*BUSINESS_COLUMNS)
    name = _name("downstream")
    tables.ensure_table(spark, name, target.schema, os.path.join(work, "downstream"))
    tables.append(spark, target, name)
    saved = changelog.latest_snapshot(snaps, as_of=SAVED_MARKER_TIME)
    latest = changelog.latest_snapshot(snaps)
    if latest.first() == saved.first():
        return read_back(spark, name)
    batch = changelog.rows_between(log, snaps, after=saved, through=latest)
    winners = top_per_group(changelog.committed_rows(batch, snaps), KEY_COLUMNS,
                            ["made_current_at", "snapshot_id", *NON_KEY_COLUMNS, "deleted"])
    tables.merge_rewrite(spark, winners.select(*BUSINESS_COLUMNS, "deleted"), name, KEY_COLUMNS,
                         when_matched=[merge.Clause("delete", "s.deleted"), merge.Clause("update")],
                         when_not_matched=[merge.Clause("insert", "NOT s.deleted")])
    progress.commit_version(spark, os.path.join(work, "version_progress"), TABLE_JOB, latest)
    return read_back(spark, name)


def merge_stored_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge the newest changes into the stored current-state table with clauses of the user's own.

    Delete records remove their line, a changed price or category updates only
    three columns, and unknown lines are inserted.
    """
    work = new_work_dir(spark, "merge_stored_table")
    name = silver_table(spark, root, work, "silver")
    tables.append(spark, read_table(spark, root, "silver_orders"), name)
    newest = latest_per_key(read_table(spark, root, "order_changes"), columns=["op", *BUSINESS_COLUMNS])
    differs = "NOT (t.price <=> s.price AND t.category <=> s.category)"
    taken = {c: f"s.{c}" for c in ("price", "category", PARTITION_COLUMN)}
    tables.merge_rewrite(
        spark, newest.withColumn("price", F.col("price").cast("float")), name, KEY_COLUMNS,
        when_matched=[merge.Clause("delete", "s.op = 'D'"), merge.Clause("update", differs, taken)],
        when_not_matched=[merge.Clause("insert", "s.op <> 'D'")])
    return read_back(spark, name)


def _stored_log(spark: SparkSession, root: str, work: str) -> tuple[str, str]:
    """Copies of the change log and its history as tables of their own; returns their names."""
    names = []
    for label, schema in (("order_log", LOG_SCHEMA), ("log_snapshots", SNAPSHOTS_SCHEMA)):
        names.append(_name(label))
        tables.ensure_table(spark, names[-1], schema, os.path.join(work, label))
        tables.append(spark, read_table(spark, root, label), names[-1])
    return names[0], names[1]


def expire_log_history(spark: SparkSession, root: str) -> DataFrame:
    """Take from the stored change log and its history what only older states than the retained ones need."""
    log, history = _stored_log(spark, root, new_work_dir(spark, "expire_log_history"))
    log_sink.expire_log(spark, log, history, AS_OF)
    return tables.read_table(spark, log)


def expire_and_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Expire history that no consumer needs any more, then give each consumer the newest rows it has missed."""
    work = new_work_dir(spark, "expire_and_catch_up")
    log, history = _stored_log(spark, root, work)
    path = os.path.join(work, "version_progress")
    for consumer, moment in CONSUMERS.items():
        read = changelog.latest_snapshot(spark.table(history), as_of=moment)
        if not read.isEmpty():
            progress.commit_version(spark, path, consumer, read)
    log_sink.expire_log(spark, log, history, AS_OF, progress.read_version_progress(spark, path), list(CONSUMERS))
    missed = [log_sink.missed_rows(spark, log, history, progress.read_version_progress(spark, path), consumer)
              .select(F.lit(consumer).alias("consumer"), *LOG_SCHEMA.fieldNames()) for consumer in CONSUMERS]
    return functools.reduce(DataFrame.unionByName, missed)


def distinct_lines_by_load_range(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of line keys per load, then estimate distinct lines for every range of months."""
    path = os.path.join(new_work_dir(spark, "distinct_lines_by_load_range"), "sketches")
    changelog.key_sketches(read_table(spark, root, "order_log"), read_table(spark, root, "log_snapshots")).write.parquet(path)
    return changelog.distinct_by_month_range(spark.read.parquet(path))


def cluster_current_table(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the current-state table for filters on invoice and on order date; each row with its file's number."""
    path = os.path.join(new_work_dir(spark, "cluster_current_table"), "silver")
    rows = read_table(spark, root, "silver_orders").select(*BUSINESS_COLUMNS)
    write_clustered(rows, path, "invoiceid", "orderdate")
    return with_file_number(spark.read.schema(rows.schema).parquet(path))


def month_end_report(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change log's snapshots into tiers and report lines and revenue per state at each month's end."""
    work = new_work_dir(spark, "month_end_report")
    read_table(spark, root, "order_log").repartition("snapshot_id").write.partitionBy("snapshot_id").parquet(os.path.join(work, "log"))
    log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(work, "log")).select(*LOG_SCHEMA.fieldNames())
    history = read_table(spark, root, "log_snapshots")
    tiers.merge_tiers(spark, log, history, os.path.join(work, "tiers"))
    revenue = F.sum(F.col("price").cast("double") * F.col("quantity"))
    months = []
    for month in range(1, 13):
        end = f"{REPORT_YEAR}-{month + 1:02}-01" if month < 12 else f"{REPORT_YEAR + 1}-01-01"
        last = datetime.fromisoformat(end) - timedelta(microseconds=1)
        state = tiers.state_after(spark, log, history, os.path.join(work, "tiers"), last)
        months.append(state.groupBy(F.lit(f"{REPORT_YEAR}-{month:02}-01").cast("date").alias("month"), PARTITION_COLUMN)
                      .agg(F.count("*").alias("lines"), revenue.alias("revenue")))
    return functools.reduce(DataFrame.unionByName, months)


def refresh_state_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Store the revenue report of an earlier moment, then add what changed since to the groups concerned."""
    log, history = read_table(spark, root, "order_log"), read_table(spark, root, "log_snapshots")
    name = _name("revenue")
    tables.ensure_table(spark, name, REVENUE_SCHEMA, os.path.join(new_work_dir(spark, "refresh_state_revenue"), "revenue"), ["month"])
    state = changelog.current_state(log, history, as_of=AS_OF).select(F.struct(*NON_KEY_COLUMNS).alias("new"))
    first = feed.revenue_changes(state.withColumn("old", F.lit(None).cast(state.schema["new"].dataType)))
    tables.append(spark, first.withColumn("last_load", F.lit(0)), name)
    totals.add_load(spark, feed.revenue_changes(changelog.images_since(log, history, AS_OF)), name, ["place"], 1,
                    sums=["lines", "priced", "revenue"])
    return tables.read_table(spark, name).select(
        PARTITION_COLUMN, "month", "lines", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"),
        (F.col("last_load") == 1).alias("touched"))


def undo_bad_loads(spark: SparkSession, root: str) -> DataFrame:
    """Append what takes back the bad loads' effect to the stored change log; returns the appended rows."""
    log, history = _stored_log(spark, root, new_work_dir(spark, "undo_bad_loads"))
    first, end = (F.lit(day).cast("timestamp_ntz") for day in BAD_LOADS)
    undone = log_sink.undo_loads(spark, log, history, (F.col("made_current_at") >= first) & (F.col("made_current_at") < end))
    return tables.read_table(spark, log).where(F.col("snapshot_id") == undone).select(*BUSINESS_COLUMNS, "deleted")


def purge_deleted_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Remove invoices that the source has deleted from changes, current table and log; rows removed from each."""
    work = new_work_dir(spark, "purge_deleted_invoices")
    log, _ = _stored_log(spark, root, work)
    silver, changes = silver_table(spark, root, work, "silver"), _name("changes")
    tables.append(spark, read_table(spark, root, "silver_orders"), silver)
    tables.ensure_table(spark, changes, CHANGES_SCHEMA, os.path.join(work, "changes"))
    tables.append(spark, read_table(spark, root, "order_changes"), changes)
    found, report = os.path.join(work, "found"), os.path.join(work, "purged")
    feed.deleted_groups(spark.table(changes), "invoiceid").write.parquet(found)
    held = {"removed_changes": changes, "removed_current": silver, "removed_log": log}
    feed.rows_held(spark.read.parquet(found), "invoiceid",
                   {label: spark.table(name) for label, name in held.items()}).write.parquet(report)
    purged = spark.read.parquet(report)
    for name in (silver, log, changes):  # the changes last: a run that is cut short finds the same invoices again
        tables.merge_rewrite(spark, purged.select("invoiceid"), name, ["invoiceid"], when_matched=[merge.Clause("delete")])
    return purged


def compact_log(spark: SparkSession, root: str) -> DataFrame:
    """Compact the stored change log to one live row per key and record a replace snapshot."""
    log, history = _stored_log(spark, root, new_work_dir(spark, "compact_log"))
    log_sink.compact(spark, log, history)
    return tables.read_table(spark, log).select("snapshot_id", *BUSINESS_COLUMNS)
