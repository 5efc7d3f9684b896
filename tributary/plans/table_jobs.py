"""Jobs over a folder of Parquet tables, one function per job.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame. The
tables are the order-line change feed (``order_changes``), the current-state
table (``silver_orders``), the merge-on-read change log (``order_log`` with
its history ``log_snapshots``), the landing-zone listing (``landing_files``),
the file-progress ledger (``load_ledger``) and the configuration tables
(``job_configs``, ``schema_fields``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.avro import declared_types, struct_from_declared
from tributary.operators import changelog, configs, dedupe, feed, landing, merge, shape
from tributary.schema import (
    BUSINESS_COLUMNS,
    CHANGE_TIME_COLUMN,
    FEED_COLUMNS,
    KEY_COLUMNS,
    SILVER_SCHEMA,
)
from tributary.session import read_table

# The shipped CSV job and its source folder, as the ledger names them.
CSV_JOB = "orders_raw_to_silver"
CSV_SOURCE_FOLDER = "/landing/orders/raw/"

# Cut-over between the two batches of the sequence-guarded merge, and the
# moment used for time travel and the saved table-source marker.
BATCH_SPLIT = "2024-07-01 00:00:00"
AS_OF = "2024-07-01 00:00:00"
SAVED_MARKER_TIME = "2024-09-13 00:00:00"

# The transform configured for the change feed: drop delete records.
DROP_DELETES_SQL = "SELECT * FROM temp_view WHERE op <> 'D'"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _winners(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return dedupe.latest_per_key(_t(spark, root, "order_changes"), columns=columns)


# --- deduplication and merge -------------------------------------------------

def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest change of each line key, with the nine business columns as stored."""
    return _winners(spark, root)


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change numbered within its line key, newest first."""
    return dedupe.rank_changes(_t(spark, root, "order_changes"))


def filter_rank(spark: SparkSession, root: str) -> DataFrame:
    """Keep rank 1 of every key's changes: the newest change with all its columns.

    The filter stands on the rank itself, so each task keeps its own first
    rows before the shuffle.
    """
    changes = _t(spark, root, "order_changes")
    return dedupe.latest_per_key(changes, columns=changes.columns)


def cdc_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table after upserting the newest change of every key."""
    return merge.upsert(_t(spark, root, "silver_orders"), _winners(spark, root))


def merge_match(spark: SparkSession, root: str) -> DataFrame:
    """Keys in the target, in the deduplicated feed, or both.

    A key has a winner exactly when it has any change, so only the feed's key
    columns are read and reduced to distinct keys.
    """
    changed = _t(spark, root, "order_changes").select(*KEY_COLUMNS)
    return merge.match_keys(_t(spark, root, "silver_orders"), changed)


def merge_update(spark: SparkSession, root: str) -> DataFrame:
    """Target rows whose key has a newer change, with the seven non-key columns replaced."""
    return merge.matched_updates(_t(spark, root, "silver_orders"), _winners(spark, root))


def merge_insert(spark: SparkSession, root: str) -> DataFrame:
    """Newest changes whose key is absent from the target."""
    return merge.unmatched_inserts(_t(spark, root, "silver_orders"), _winners(spark, root))


def cdc_apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the newest changes and remove keys whose newest change is a delete."""
    winners = _winners(spark, root, columns=[*BUSINESS_COLUMNS, "op"])
    return merge.apply_deletes(_t(spark, root, "silver_orders"), winners)


def merge_custom(spark: SparkSession, root: str) -> DataFrame:
    """A merge with caller-given clauses; this configuration deletes on a delete record,
    updates only when the price or category changed, and inserts everything else
    that is not a delete."""
    winners = _winners(spark, root, columns=[*BUSINESS_COLUMNS, "op"])
    changed = "NOT (t.price <=> CAST(s.price AS FLOAT)) OR NOT (t.category <=> s.category)"
    return merge.merge(
        _t(spark, root, "silver_orders"),
        winners,
        when_matched=[merge.Clause("delete", "s.op = 'D'"), merge.Clause("update", changed)],
        when_not_matched=[merge.Clause("insert", "s.op <> 'D'")],
        source_unique=True,
    )


def sequence_guarded_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the later batch only where its change is newer than the stored one."""
    changes = _t(spark, root, "order_changes")
    cols = [*BUSINESS_COLUMNS, CHANGE_TIME_COLUMN]
    split = F.lit(BATCH_SPLIT).cast("timestamp_ntz")
    first = dedupe.latest_per_key(changes.where(F.col("file_modified") < split), columns=cols)
    second = dedupe.latest_per_key(changes.where(~(F.col("file_modified") < split)), columns=cols)
    first = first.withColumn("price", F.col("price").cast("float"))
    return merge.sequence_guarded_upsert(first, second, CHANGE_TIME_COLUMN)


def merge_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys where several distinct change rows would match one target row."""
    return merge.conflicting_matches(_t(spark, root, "silver_orders"), _t(spark, root, "order_changes"),
                                     columns=BUSINESS_COLUMNS)


def partition_moves(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose newest change moves them to another destination-state partition."""
    return merge.partition_moves(_t(spark, root, "silver_orders"), _winners(spark, root))


def merge_coverage(spark: SparkSession, root: str) -> DataFrame:
    """What one upsert of the deduplicated feed does to the current-state table."""
    winners = _winners(spark, root, columns=[*BUSINESS_COLUMNS, "op"])
    return merge.merge_summary(_t(spark, root, "silver_orders"), winners)


def partition_rewrite_set(spark: SparkSession, root: str) -> DataFrame:
    """Partitions a copy-on-write upsert of the deduplicated feed must rewrite."""
    return merge.partitions_to_rewrite(_t(spark, root, "silver_orders"), _winners(spark, root))


def deleted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose newest change is a delete, and how many target rows still hold them."""
    winners = _winners(spark, root, columns=[*KEY_COLUMNS, "op", CHANGE_TIME_COLUMN])
    return feed.deleted_keys(winners, _t(spark, root, "silver_orders"))


def sequential_batch_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Replay every recorded batch, then the pending files, into an empty table.

    Each batch replaces its keys' rows with the batch's winners, so the final
    row of a key is the winner of the last batch holding it. That is one
    aggregate over (batch order, change order), not a loop over batches.
    """
    changes = _t(spark, root, "order_changes")
    ledger = _t(spark, root, "load_ledger").where(F.col("job_name") == F.lit(CSV_JOB))
    files = _t(spark, root, "landing_files")
    recorded = ledger.select(F.col("batch_id").alias("_batch"), F.col("path").alias("landing_file"),
                             F.col("modification_time").alias("file_modified")).distinct()
    sources = landing.source_versions(files, CSV_SOURCE_FOLDER)
    unrecorded = sources.join(ledger.select(*landing.VERSION_COLUMNS), landing.VERSION_COLUMNS, "left_anti")
    last = unrecorded.select(F.lit(2**63 - 1).alias("_batch"), F.col("path").alias("landing_file"),
                             F.col("modification_time").alias("file_modified")).distinct()
    batches = recorded.union(last)
    tagged = changes.join(batches, ["landing_file", "file_modified"], "inner")
    winners = dedupe.latest_per_key(tagged, order_by=["_batch", CHANGE_TIME_COLUMN, "file_modified",
                                                      "landing_file"])
    return shape.conform(winners, SILVER_SCHEMA)


# --- shaping ---------------------------------------------------------------------

def sql_transform(spark: SparkSession, root: str) -> DataFrame:
    """The configured transform (drop delete records) over the whole feed."""
    return shape.sql_transform(spark, _t(spark, root, "order_changes"), DROP_DELETES_SQL)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The nine business columns of every change record."""
    return shape.project_columns(_t(spark, root, "order_changes"))


def declared_schema_struct(spark: SparkSession, root: str, schema_name: str = "silver_orders"):
    """The declared schema of one target as a StructType (only field metadata reaches the driver)."""
    fields = declared_types(_t(spark, root, "schema_fields").where(F.col("schema_name") == schema_name))
    rows = fields.select("position", "field_name", "spark_type", "nullable").distinct().orderBy("position").collect()
    return struct_from_declared(rows)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Change records with the declared target names, order and types."""
    return shape.conform(_t(spark, root, "order_changes"), declared_schema_struct(spark, root))


def _required_columns(spark: SparkSession, root: str, schema_name: str = "silver_orders") -> list[str]:
    struct = declared_schema_struct(spark, root, schema_name)
    required = [f.name for f in struct.fields if not f.nullable]
    return list(dict.fromkeys([*KEY_COLUMNS, *required]))


def check_required(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of every required column of the current-state table."""
    return shape.check_required(_t(spark, root, "silver_orders"), _required_columns(spark, root))


def declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """Declared Avro field types mapped to table column types, unsupported ones rejected."""
    return declared_types(_t(spark, root, "schema_fields")).distinct()


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing and blank values per column of the raw change feed."""
    return shape.null_profile(_t(spark, root, "order_changes"))


# --- feed reports ----------------------------------------------------------------

def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Change records delivered more than once."""
    return feed.duplicate_deliveries(_t(spark, root, "order_changes"), FEED_COLUMNS)


def lines_as_of_change(spark: SparkSession, root: str) -> DataFrame:
    """Every change beside the version of its line that it altered."""
    return feed.lines_as_of_change(_t(spark, root, "order_changes"))


def repair_stale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that a later load left on an older change, with the row each should hold."""
    ledger = _t(spark, root, "load_ledger").where(F.col("job_name") == F.lit(CSV_JOB))
    loaded = ledger.select(F.col("batch_id").alias("_batch"), F.col("path").alias("landing_file"),
                           F.col("modification_time").alias("file_modified")).distinct()
    batches = _t(spark, root, "order_changes").join(loaded, ["landing_file", "file_modified"])
    return feed.stale_lines(batches, "_batch").withColumn("price", F.col("price").cast("float"))


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived after a newer change of the same key."""
    return feed.late_changes(_t(spark, root, "order_changes"))


def hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten keys with most change records."""
    return feed.hot_keys(_t(spark, root, "order_changes"), 10)


def partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys per destination-state partition of the current table."""
    return feed.partition_stats(_t(spark, root, "silver_orders"))


def changes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily change volume by operation."""
    return feed.changes_per_day(_t(spark, root, "order_changes"))


def revenue_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of current order lines by destination state and order month."""
    return feed.revenue_by_state_month(_t(spark, root, "silver_orders"))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct keys changed per day."""
    return feed.approx_distinct_keys(_t(spark, root, "order_changes"))


def ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate landing-delay percentiles per landing day."""
    return feed.ingest_lag_percentiles(_t(spark, root, "order_changes"))


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each line with validity intervals."""
    return feed.scd2_history(_t(spark, root, "order_changes"))


# --- change log ------------------------------------------------------------------

def current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the merge-on-read change log."""
    return changelog.current_state(_t(spark, root, "order_log"), _t(spark, root, "log_snapshots"))


def state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """State of the change log as it was at the configured moment."""
    return changelog.current_state(_t(spark, root, "order_log"), _t(spark, root, "log_snapshots"), as_of=AS_OF)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed or changed between the configured moment and the latest snapshot."""
    log, snaps = _t(spark, root, "order_log"), _t(spark, root, "log_snapshots")
    before = changelog.current_state(log, snaps, as_of=AS_OF)
    after = changelog.current_state(log, snaps)
    return changelog.snapshot_diff(before, after)


def log_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Row-level changes of every committed snapshot, with each line before and after."""
    return changelog.row_changes(_t(spark, root, "order_log"), _t(spark, root, "log_snapshots"))


def orphan_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Change-log rows of snapshots that were never committed."""
    return changelog.orphan_rows(_t(spark, root, "order_log"), _t(spark, root, "log_snapshots"))


def table_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per committed write of the change log, with rows added."""
    return changelog.load_history(_t(spark, root, "log_snapshots"), _t(spark, root, "order_log"))


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The change log's current snapshot, by commit time."""
    return changelog.latest_snapshot(_t(spark, root, "log_snapshots"))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Copy-on-write table against the change log's current state, key by key."""
    state = changelog.current_state(_t(spark, root, "order_log"), _t(spark, root, "log_snapshots"))
    return changelog.reconcile(_t(spark, root, "silver_orders"), state)


# --- landing zone and ledger -------------------------------------------------------

def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """File versions the next incremental CSV run would read."""
    files = _t(spark, root, "landing_files")
    present = landing.source_versions(landing.latest_versions(files), CSV_SOURCE_FOLDER)
    return landing.pending_files(present, _t(spark, root, "load_ledger"), CSV_JOB)


def pending_files_since(spark: SparkSession, root: str) -> DataFrame:
    """File versions the next incremental CSV run would read, with the day of their folder.

    Every date folder counts, however old: rewritten and backdated files turn
    up in folders that were read long ago.
    """
    return landing.with_folder_day(pending_files(spark, root), CSV_SOURCE_FOLDER)


def missed_files(spark: SparkSession, root: str) -> DataFrame:
    """Versions a clock-based progress marker would skip forever."""
    sources = landing.source_versions(_t(spark, root, "landing_files"), CSV_SOURCE_FOLDER)
    return landing.missed_by_clock(sources, _t(spark, root, "load_ledger"), CSV_JOB)


def rewritten_files(spark: SparkSession, root: str) -> DataFrame:
    """Files rewritten in place."""
    return landing.rewritten_files(_t(spark, root, "landing_files"))


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Change rows held by each landed file version."""
    return landing.rows_per_file(_t(spark, root, "landing_files"), _t(spark, root, "order_changes"))


def file_progress_marker(spark: SparkSession, root: str) -> DataFrame:
    """Each job's file progress as recorded in the ledger."""
    return landing.progress_by_job(_t(spark, root, "load_ledger"))


def validate_job_configs(spark: SparkSession, root: str) -> DataFrame:
    """Problems of every configured job."""
    return configs.job_problems(_t(spark, root, "job_configs"), _t(spark, root, "schema_fields"))
