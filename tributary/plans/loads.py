"""One load: source, transform, sink and commit, in that order.

A run fixes the list of what it reads once (file versions, or a snapshot
range), reads exactly that, applies the optional SQL transform, writes, and
only then records progress. A run with nothing new writes nothing and commits
nothing. Progress is committed after the write, so a crash in between
replays the batch on the next run (at-least-once); the merge sinks are
idempotent for a replayed batch, appends are not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.ordering import CHANGE_ORDER
from tributary.operators import changelog
from tributary.operators.dedupe import latest_per_key
from tributary.operators.landing import VERSION_COLUMNS, pending_files, with_folder_day
from tributary.operators.merge import Clause
from tributary.operators.shape import enforce_required, sql_transform
from tributary.schema import FEED_SCHEMA, FILE_COLUMNS, KEY_COLUMNS, OP_COLUMN, SILVER_SCHEMA, SNAPSHOTS_SCHEMA
from tributary.session import new_work_dir
from tributary.sinks import changelog as log_sink
from tributary.sinks import progress, tables
from tributary.sources import files as file_source

COMMIT_ORDER = ("made_current_at", "snapshot_id")
LEDGER_FILE_SCHEMA = "path string, modification_time timestamp_ntz, length bigint"


def day_spans(per_day: Sequence[tuple], most: int) -> list[tuple]:
    """First and last day of consecutive spans that hold at most ``most`` files each, or a single day.

    ``per_day`` holds (day, number of files) in order. Files without a day are a span of their own.
    """
    spans, held = [], 0
    for day, files in per_day:
        if spans and spans[-1][1] is not None and held + files <= most:
            spans[-1], held = (spans[-1][0], day), held + files
        else:
            spans.append((day, day))
            held = files
    return spans


@dataclass
class FileSource:
    """New files below a folder, tracked in a ledger of file versions.

    ``mode`` is ``inc`` (only versions the job has not recorded) or ``full``
    (every present file, regardless of progress; progress is still recorded).
    ``schema`` None lets the CSV reader infer types from the batch's files.
    """

    folder: str
    job_name: str
    ledger_path: str
    fmt: str = "csv"
    schema: T.StructType | None = FEED_SCHEMA
    options: dict = field(default_factory=dict)
    suffix: str | None = ".csv"
    mode: str = "inc"
    files_at_once: int = 10_000

    def pending(self, spark: SparkSession) -> DataFrame:
        listing = file_source.list_data_files(spark, self.folder, self.suffix)
        if self.mode == "full":
            return listing
        if self.mode != "inc":
            raise ValueError(f"unknown source mode {self.mode!r}")
        return pending_files(listing, progress.read_ledger(spark, self.ledger_path), self.job_name)

    def fix(self, spark: SparkSession) -> DataFrame | None:
        """The run's file versions, listed once into a table of their own; None when there is nothing to read."""
        path = new_work_dir(spark, "pending")
        self.pending(spark).select(*VERSION_COLUMNS).write.parquet(path)
        fixed = spark.read.schema(LEDGER_FILE_SCHEMA).parquet(path)
        return None if fixed.isEmpty() else fixed

    def read(self, spark: SparkSession, fixed: DataFrame) -> DataFrame:
        """The rows of these file versions.

        Spark's readers take a list of paths from the driver. If there are more
        than ``files_at_once``, the files are read by the day that their folder
        names, as many days together as that number allows, and the rows are
        gathered in a working table first.
        """
        if fixed.count() <= self.files_at_once:
            return self._read_paths(spark, fixed, self.schema)
        dated = with_folder_day(fixed, file_source.qualified_folder(spark, self.folder))
        path, schema, layout = new_work_dir(spark, "batch"), self.schema, None
        per_day = dated.groupBy("folder_day").count().orderBy("folder_day").collect()
        for first, last in day_spans([tuple(r) for r in per_day], self.files_at_once):
            within = F.col("folder_day").isNull() if last is None else F.col("folder_day").between(first, last)
            rows = self._read_paths(spark, dated.where(within), schema)
            layout = layout or rows.schema
            if schema is None:  # all days take the types found in the first ones
                schema = T.StructType([f for f in layout.fields if f.name not in FILE_COLUMNS])
            rows.write.mode("append").parquet(path)
        return spark.read.schema(layout).parquet(path)

    def _read_paths(self, spark: SparkSession, files: DataFrame, schema: T.StructType | None) -> DataFrame:
        paths = [r[0] for r in files.select("path").collect()]
        if self.fmt == "csv":
            return file_source.read_csv(spark, paths, schema, self.options)
        if self.fmt == "parquet":
            return file_source.read_parquet(spark, paths, schema)
        raise ValueError(f"unsupported file format {self.fmt!r}")

    def commit(self, spark: SparkSession, fixed: DataFrame) -> None:
        progress.commit_files(spark, self.ledger_path, fixed, self.job_name)


@dataclass
class LogSource:
    """Committed rows of a change log, tracked by the last snapshot consumed.

    ``inc`` reads the appends after the recorded snapshot up to the latest
    one; ``full`` (and a first run) reads every committed row up to the latest.
    Rows carry their snapshot's commit time, which orders them in a merge.
    """

    log_path: str
    history_path: str
    job_name: str
    progress_path: str
    mode: str = "inc"

    def fix(self, spark: SparkSession) -> DataFrame | None:
        history = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(self.history_path)
        hi = changelog.latest_snapshot(history)
        top = hi.first()
        if top is None:
            return None
        done = progress.read_version_progress(spark, self.progress_path).where(
            F.col("job_name") == F.lit(self.job_name))
        last = done.first()
        if self.mode == "inc" and last is not None and last["snapshot_id"] == top["snapshot_id"]:
            return None
        if self.mode == "inc":
            changelog.require_history(history, last)
        return spark.createDataFrame(
            [(None if last is None or self.mode == "full" else last["snapshot_id"],
              None if last is None or self.mode == "full" else last["made_current_at"],
              top["snapshot_id"], top["made_current_at"])],
            "lo_id bigint, lo_time timestamp_ntz, hi_id bigint, hi_time timestamp_ntz")

    def read(self, spark: SparkSession, fixed: DataFrame) -> DataFrame:
        b = fixed.first()
        log = log_sink.read_log(spark, self.log_path)
        history = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(self.history_path)
        through = spark.createDataFrame([(b["hi_id"], b["hi_time"])], "snapshot_id bigint, made_current_at timestamp_ntz")
        times = history.select("snapshot_id", "made_current_at")
        if b["lo_id"] is None:
            return changelog.rows_between(log, history, through=through, operations=None).join(times, "snapshot_id")
        after = spark.createDataFrame([(b["lo_id"], b["lo_time"])], "snapshot_id bigint, made_current_at timestamp_ntz")
        rows = changelog.rows_between(log, history, after=after, through=through, operations=["append"])
        return rows.join(times, "snapshot_id")

    def commit(self, spark: SparkSession, fixed: DataFrame) -> None:
        hi = fixed.select(F.col("hi_id").alias("snapshot_id"), F.col("hi_time").alias("made_current_at"))
        progress.commit_version(spark, self.progress_path, self.job_name, hi)


@dataclass
class TableSink:
    """A catalog table written by ``append``, ``overwrite`` or ``merge``.

    A merge into a ``COW`` table rewrites the partitions the batch touches; a
    merge into a ``MOR`` target appends the batch's newest change per key to
    a change log (``log_path``, ``history_path``) whose current state is the
    table; ``schema`` holds that log's columns. ``order_by`` orders changes within the batch for deduplication.
    ``when_matched`` and ``when_not_matched`` replace the whole-row upsert of a
    ``COW`` merge by clauses of one's own (see ``tributary.operators.merge``).
    """

    name: str | None = None
    mode: str = "append"
    table_type: str = "COW"
    keys: Sequence[str] = tuple(KEY_COLUMNS)
    order_by: Sequence[str] = tuple(CHANGE_ORDER)
    log_path: str | None = None
    history_path: str | None = None
    delete_flag: str = "D"
    schema: T.StructType = SILVER_SCHEMA
    when_matched: Sequence[Clause] = ()
    when_not_matched: Sequence[Clause] = ()

    def _order(self, batch: DataFrame) -> list[str]:
        """Commit order for rows of a change log, then the configured columns that the batch has."""
        return [c for c in (*COMMIT_ORDER, *self.order_by) if c in batch.columns]

    def write(self, spark: SparkSession, batch: DataFrame) -> None:
        if self.mode == "append":
            tables.append(spark, batch, self.name, required=self.keys)
        elif self.mode == "overwrite":
            tables.overwrite(spark, batch, self.name, required=self.keys)
        elif self.mode == "merge" and self.table_type == "COW" and (self.when_matched or self.when_not_matched):
            winners = latest_per_key(batch, self.keys, self._order(batch), columns=batch.columns)
            tables.merge_rewrite(spark, winners, self.name, self.keys, self.when_matched, self.when_not_matched,
                                 required=self.keys)
        elif self.mode == "merge" and self.table_type == "COW":
            columns = spark.table(self.name).columns
            winners = latest_per_key(batch, self.keys, self._order(batch), columns=[c for c in columns if c in batch.columns])
            tables.upsert_rewrite(spark, winners, self.name, self.keys, required=self.keys)
        elif self.mode == "merge" and self.table_type == "MOR":
            cols = self.schema.fieldNames()
            flags = {"deleted": F.col("deleted")} if "deleted" in batch.columns else {}
            if OP_COLUMN in batch.columns:
                flags = {"deleted": F.col(OP_COLUMN) == F.lit(self.delete_flag)}
            absent = {c: F.lit(None) for c in [*cols, "deleted"] if c not in batch.columns}
            winners = latest_per_key(batch.withColumns({**absent, **flags}), self.keys, self._order(batch),
                                     columns=[*cols, "deleted"])
            checked = enforce_required(winners, self.keys)
            deleted = F.coalesce(F.col("deleted").cast("boolean"), F.lit(False))
            log_sink.append_changes(spark, self.log_path, self.history_path, checked, deleted, schema=self.schema)
        else:
            raise ValueError(f"unsupported sink mode {self.mode!r} / table type {self.table_type!r}")


@dataclass
class LoadRun:
    """What a run did: whether it found input, wrote, committed; the batch it read."""

    found_input: bool
    wrote: bool
    committed: bool
    batch: DataFrame | None = None
    files: DataFrame | None = None


def run_load(spark: SparkSession, source, sink: TableSink | None, transform: str | None = None,
             commit: bool = True) -> LoadRun:
    """Run one load. ``sink`` None is a dry run: the transformed batch is returned, nothing is
    written and no progress is recorded."""
    fixed = source.fix(spark)
    if fixed is None:
        return LoadRun(False, False, False)
    batch = sql_transform(spark, source.read(spark, fixed), transform)
    if sink is None:
        return LoadRun(True, False, False, batch, fixed)
    sink.write(spark, batch)
    if commit:
        source.commit(spark, fixed)
    return LoadRun(True, True, commit, batch, fixed)
