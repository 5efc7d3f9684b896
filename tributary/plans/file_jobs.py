"""Loads of landed change files into tables, by mode.

Each function runs one or more loads over a landing folder, a ledger of file
progress and a target, and returns the target as it reads back (or the batch,
for previews). Paths and table names are arguments; the functions make no
assumption about where the landing zone lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.ordering import CHANGE_ORDER
from tributary.operators import changelog
from tributary.operators.landing import VERSION_COLUMNS
from tributary.operators.shape import sql_transform
from tributary.plans.loads import FileSource, TableSink, run_load
from tributary.schema import BUSINESS_COLUMNS, FEED_COLUMNS, FEED_SCHEMA, LOG_SCHEMA, SNAPSHOTS_SCHEMA
from tributary.sinks import tables
from tributary.sources import files as file_source

CSV_JOB = "orders_raw_to_silver"
PARQUET_JOB = "orders_parquet_to_bronze"
CHANGE_COLUMNS_SQL = f"SELECT op, replicadmstimestamp, {', '.join(BUSINESS_COLUMNS)} FROM temp_view"
CHANGE_DAY_SQL = (f"SELECT replicadmstimestamp, {', '.join(BUSINESS_COLUMNS)}, "
                  "CAST(replicadmstimestamp AS DATE) AS changeday FROM temp_view")


def read_target(spark: SparkSession, name: str) -> DataFrame:
    """A current-state target in declared column order."""
    return tables.read_table(spark, name).select(*BUSINESS_COLUMNS)


def csv_source(folder: str, ledger_path: str, mode: str = "inc", infer: bool = False) -> FileSource:
    """The feed's tab-separated CSV files below ``folder`` for the CSV job."""
    return FileSource(folder=folder, job_name=CSV_JOB, ledger_path=ledger_path, fmt="csv",
                      schema=None if infer else FileSource.schema, suffix=".csv", mode=mode)


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every CSV file below ``folder``, with the declared feed types."""
    return file_source.read_folder(spark, folder, "csv", FileSource.schema, suffix=".csv").select(*FEED_COLUMNS)


def scan_csv_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every CSV file below ``folder``, types inferred from the files."""
    return file_source.read_folder(spark, folder, "csv", None, suffix=".csv").select(*FEED_COLUMNS)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every Parquet file below ``folder``, with the files' own schema."""
    return file_source.read_folder(spark, folder, "parquet", suffix=".parquet").select(*FEED_COLUMNS)


def scan_files(spark: SparkSession, folder: str, ledger_path: str, mode: str) -> DataFrame:
    """The batch a CSV load would read: every present file (``full``) or only unrecorded
    versions (``inc``), feed columns plus the file each row came from."""
    source = csv_source(folder, ledger_path, mode=mode)
    fixed = source.fix(spark)
    if fixed is None:
        return spark.createDataFrame([], FileSource.schema).select(
            *FEED_COLUMNS, F.lit(None).cast("string").alias("landing_file"),
            F.lit(None).cast("timestamp_ntz").alias("file_modified"))
    return source.read(spark, fixed).select(*FEED_COLUMNS, "landing_file", "file_modified")


def incremental_upsert(spark: SparkSession, folder: str, ledger_path: str, target: str,
                       commit: bool = True) -> DataFrame:
    """The shipped job: new CSV files, newest change per key, copy-on-write upsert, ledger commit."""
    sink = TableSink(name=target, mode="merge", table_type="COW", order_by=CHANGE_ORDER)
    run_load(spark, csv_source(folder, ledger_path), sink, commit=commit)
    return read_target(spark, target)


def incremental_append(spark: SparkSession, folder: str, ledger_path: str, target: str,
                       commit: bool = True, runs: int = 1) -> DataFrame:
    """New CSV files appended to the target without deduplication (``runs`` times)."""
    for _ in range(runs):
        run_load(spark, csv_source(folder, ledger_path), TableSink(name=target, mode="append"), commit=commit)
    return read_target(spark, target)


def incremental_overwrite(spark: SparkSession, folder: str, ledger_path: str, target: str) -> DataFrame:
    """New CSV files replace the whole target; declared schema and partitioning stay."""
    run_load(spark, csv_source(folder, ledger_path), TableSink(name=target, mode="overwrite"))
    return read_target(spark, target)


def full_reload(spark: SparkSession, folder: str, ledger_path: str, target: str, mode: str) -> DataFrame:
    """Every present CSV file, regardless of progress, appended or overwriting; progress recorded."""
    run_load(spark, csv_source(folder, ledger_path, mode="full"), TableSink(name=target, mode=mode))
    return read_target(spark, target)


def parquet_to_bronze(spark: SparkSession, folder: str, ledger_path: str, bronze_path: str) -> DataFrame:
    """New Parquet change files appended, with the file each row came from, to a bronze table."""
    source = FileSource(folder=folder, job_name=PARQUET_JOB, ledger_path=ledger_path, fmt="parquet",
                        schema=None, suffix=".parquet")
    fixed = source.fix(spark)
    if fixed is not None:
        batch = source.read(spark, fixed).select(*FEED_COLUMNS, "landing_file")
        batch.write.mode("append").parquet(bronze_path)
        source.commit(spark, fixed)
    if _exists(spark, bronze_path):
        return spark.read.parquet(bronze_path)
    return spark.createDataFrame([], T.StructType(FEED_SCHEMA.fields + [T.StructField("landing_file", T.StringType())]))


def upsert_log(spark: SparkSession, folder: str, ledger_path: str, log_path: str, history_path: str) -> DataFrame:
    """Merge-on-read upsert: the batch's newest change per key appended as one new snapshot.

    Returns the log's current state: each key's row in the latest committed
    snapshot holding it, without deleted keys.
    """
    sink = TableSink(mode="merge", table_type="MOR", log_path=log_path, history_path=history_path)
    run_load(spark, csv_source(folder, ledger_path), sink)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    history = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(history_path)
    return changelog.current_state(log, history)


def bootstrap_log(spark: SparkSession, folder: str, ledger_path: str, log_path: str, history_path: str) -> DataFrame:
    """First merge-on-read load: every CSV file becomes the first snapshot of a new log; returns its state."""
    sink = TableSink(mode="merge", table_type="MOR", log_path=log_path, history_path=history_path)
    run_load(spark, csv_source(folder, ledger_path, mode="full"), sink, transform=CHANGE_COLUMNS_SQL)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return changelog.current_state(log, spark.read.schema(SNAPSHOTS_SCHEMA).parquet(history_path))


def parquet_upsert_by_day(spark: SparkSession, folder: str, first_files: DataFrame, ledger_path: str,
                          target: str) -> DataFrame:
    """Upsert ``first_files``, then all other Parquet files, into a table partitioned by the day of change.

    ``first_files`` holds file versions (path, modification_time, length).
    Progress is recorded after each of the two writes.
    """
    source = FileSource(folder=folder, job_name=PARQUET_JOB, ledger_path=ledger_path, fmt="parquet",
                        schema=None, suffix=".parquet")
    sink = TableSink(name=target, mode="merge", table_type="COW")
    first = source.pending(spark).join(first_files, VERSION_COLUMNS, "left_semi")
    if not first.isEmpty():
        sink.write(spark, sql_transform(spark, source.read(spark, first), CHANGE_DAY_SQL))
        source.commit(spark, first)
    run_load(spark, source, sink, transform=CHANGE_DAY_SQL)
    return spark.table(target).select(*BUSINESS_COLUMNS, "changeday")


def dry_run(spark: SparkSession, folder: str, ledger_path: str, transform: str | None = None) -> DataFrame:
    """The transformed pending batch; nothing is written and no progress is recorded."""
    run = run_load(spark, csv_source(folder, ledger_path), None, transform=transform)
    if run.batch is None:
        return spark.createDataFrame([], FileSource.schema)
    return run.batch.select(*FEED_COLUMNS)


def restart_after_failure(spark: SparkSession, folder: str, ledger_path: str, target: str) -> DataFrame:
    """A run that stops between write and commit, then a clean rerun from the same ledger."""
    incremental_upsert(spark, folder, ledger_path, target, commit=False)
    return incremental_upsert(spark, folder, ledger_path, target, commit=True)


def skip_empty(spark: SparkSession, folder: str, ledger_path: str, target: str) -> DataFrame:
    """Two incremental upsert runs with nothing new in between; returns what the second wrote."""
    incremental_upsert(spark, folder, ledger_path, target)
    sink = TableSink(name=target, mode="merge", table_type="COW")
    second = run_load(spark, csv_source(folder, ledger_path), sink)
    empty = spark.table(target).select(*BUSINESS_COLUMNS).limit(0)
    if second.wrote:
        return second.batch.select(*[F.col(c) for c in BUSINESS_COLUMNS])
    return empty


def _exists(spark: SparkSession, path: str) -> bool:
    from tributary.sinks.tables import path_exists

    return path_exists(spark, path)

