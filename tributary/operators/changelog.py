"""Merge-on-read change log: committed rows, current state, time travel, compaction.

A change log is an append-only table of ``(snapshot_id, row..., deleted)``;
its history table lists the committed snapshots with the time each became
current. Snapshot ids carry no order: snapshots are ordered by
``(made_current_at, snapshot_id)``. Rows stamped with an id missing from the
history were written by runs that never committed and are invisible.

The history grows by one row per commit, far slower than the log. It is
joined without a hint: adaptive execution broadcasts it once its measured
size is below the broadcast threshold and falls back to a shuffle join
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.dedupe import top_per_group
from tributary.schema import BUSINESS_COLUMNS, KEY_COLUMNS, NON_KEY_COLUMNS


def _lit_time(value) -> Column:
    return F.lit(value).cast("timestamp_ntz") if isinstance(value, str) else F.lit(value)


def committed_rows(log: DataFrame, snapshots: DataFrame, as_of=None) -> DataFrame:
    """Log rows of committed snapshots (made current at or before ``as_of``), with their commit time."""
    hist = snapshots.select("snapshot_id", "made_current_at")
    if as_of is not None:
        hist = hist.where(F.col("made_current_at") <= _lit_time(as_of))
    return log.join(hist, "snapshot_id", "inner")


def current_state(log: DataFrame, snapshots: DataFrame, as_of=None, keys: Sequence[str] = KEY_COLUMNS,
                  columns: Sequence[str] = BUSINESS_COLUMNS, with_snapshot: bool = False) -> DataFrame:
    """Each key's row in the latest committed snapshot holding it, without deleted keys.

    A top-1 per key by (commit time, snapshot id, row): each task keeps its
    own newest row per key before the shuffle, so a long key history never
    reaches one task whole. Repeated copies within a snapshot count once.
    """
    rows = committed_rows(log, snapshots, as_of)
    rest = [c for c in columns if c not in keys]
    order = ["made_current_at", "snapshot_id", "deleted", *rest]
    live = top_per_group(rows, keys, order).where(~F.col("deleted"))
    out = list(columns)
    if with_snapshot:
        out = ["snapshot_id", *out]
    return live.select(*out)


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                  columns: Sequence[str] = NON_KEY_COLUMNS) -> DataFrame:
    """Keys added, removed or changed between two states; unchanged keys are absent."""
    b = before.select(*keys, F.struct(*columns).alias("b"))
    a = after.select(*keys, F.struct(*columns).alias("a"))
    j = b.join(a, list(keys), "full")
    kind = (
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("changed"))
    )
    return j.select(*keys, kind.alias("change_type")).where(F.col("change_type").isNotNull())


def row_changes(log: DataFrame, snapshots: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                columns: Sequence[str] = NON_KEY_COLUMNS) -> DataFrame:
    """What every committed snapshot did to each key: insert, update or delete, with old and new values.

    A key has one image per snapshot, so the window that pairs an image with
    the one before it is never longer than the history.
    """
    images = top_per_group(committed_rows(log, snapshots), ["made_current_at", "snapshot_id", *keys],
                           [*columns, "deleted"])
    line = F.when(~F.col("deleted"), F.struct(*columns))
    earlier = Window.partitionBy(*keys).orderBy("made_current_at", "snapshot_id")
    both = images.select("snapshot_id", "made_current_at", *keys, line.alias("new"),
                         F.lag(line).over(earlier).alias("old"))
    kind = (
        F.when(F.col("old").eqNullSafe(F.col("new")), None)
        .when(F.col("old").isNull(), F.lit("insert"))
        .when(F.col("new").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return both.withColumn("change_type", kind).where(F.col("change_type").isNotNull()).select(
        "snapshot_id", "made_current_at", *keys, "change_type",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in columns])


def expire(log: DataFrame, snapshots: DataFrame, base: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
           columns: Sequence[str] = NON_KEY_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """The log and the history without what no state from snapshot ``base`` on needs.

    Rows of later snapshots stay as they are. Everything up to the base
    becomes one live row per key, stamped with the base. ``base`` holds one
    row (snapshot_id, made_current_at), or none: then only uncommitted rows go.
    """
    at = base.select(F.struct("made_current_at", "snapshot_id")).scalar()
    position = F.struct("made_current_at", "snapshot_id")
    later = rows_between(log, snapshots, after=base, operations=None)
    held = top_per_group(committed_rows(log, snapshots.where(position <= at)), keys,
                         ["made_current_at", "snapshot_id", *columns, "deleted"]).where(~F.col("deleted"))
    stamped = held.withColumn("snapshot_id", base.select("snapshot_id").scalar())
    return later.unionByName(stamped.select(*log.columns)), snapshots.where(at.isNull() | (position >= at))


def low_water_mark(snapshots: DataFrame, progress: DataFrame, consumers: Sequence[str], moment) -> DataFrame:
    """The last snapshot before which history may expire: at ``moment``, or where the slowest consumer stands.

    No row if some consumer has recorded nothing yet: it still needs everything.
    """
    position = F.struct("made_current_at", "snapshot_id")
    slowest = progress.where(F.col("job_name").isin(list(consumers))).agg(
        F.when(F.count_distinct("job_name") == len(set(consumers)), F.min(position))).first()[0] if consumers else None
    if consumers and slowest is None:
        return snapshots.select("snapshot_id", "made_current_at").limit(0)
    due = snapshots.where(F.col("made_current_at") <= _lit_time(moment))
    if slowest is not None:
        due = due.where(position <= F.struct(F.lit(slowest["made_current_at"]).alias("made_current_at"),
                                             F.lit(slowest["snapshot_id"]).alias("snapshot_id")))
    return latest_snapshot(due)


def require_history(snapshots: DataFrame, last) -> None:
    """Raise if a reader that stands at snapshot ``last`` (a row, or None) has missed expired history."""
    if last is None:
        return
    oldest = snapshots.agg(F.min(F.struct("made_current_at", "snapshot_id"))).first()[0]
    if oldest is not None and (last["made_current_at"], last["snapshot_id"]) < tuple(oldest):
        raise ValueError(f"history after snapshot {last['snapshot_id']} has expired; read the table in full")


def key_sketches(log: DataFrame, snapshots: DataFrame, keys: Sequence[str] = KEY_COLUMNS, precision: int = 14) -> DataFrame:
    """One small summary of the keys each snapshot wrote: snapshot_id, made_current_at, sketch (null without rows).

    Summaries merge, so distinct keys of any set of snapshots follow from them
    alone, with a standard error of about 1 % at the default precision.
    """
    sketches = log.groupBy("snapshot_id").agg(
        F.hll_sketch_agg(F.concat_ws(" ", *keys), F.lit(precision)).alias("sketch"))
    return snapshots.select("snapshot_id", "made_current_at").join(sketches, "snapshot_id", "left")


def distinct_by_month_range(sketches: DataFrame) -> DataFrame:
    """Loads and estimated distinct keys for each pair of months that have loads: from_month, to_month, loads, approx_lines."""
    months = sketches.groupBy(F.trunc("made_current_at", "month").alias("month")).agg(
        F.count("*").alias("loads"), F.hll_union_agg("sketch").alias("sketch"))
    first, last = (months.select(F.col("month").alias(c)) for c in ("from_month", "to_month"))
    pairs = first.join(last, F.col("from_month") <= F.col("to_month"))
    covered = pairs.join(months, F.col("month").between(F.col("from_month"), F.col("to_month")))
    return covered.groupBy("from_month", "to_month").agg(
        F.sum("loads").alias("loads"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("approx_lines"))


def images_with(log: DataFrame, snapshots: DataFrame, chosen: Column, keys: Sequence[str] = KEY_COLUMNS,
                columns: Sequence[str] = NON_KEY_COLUMNS) -> DataFrame:
    """Each key's values by the ``chosen`` snapshots alone (``old``) and by all (``new``), null without a line; one shuffle."""
    image = F.struct("made_current_at", "snapshot_id", *columns, "deleted")
    both = committed_rows(log, snapshots).groupBy(*keys).agg(
        F.max(F.when(chosen, image)).alias("old"), F.max(image).alias("new"))
    return both.select(*keys, *[
        F.when(~F.col(f"{side}.deleted"), F.struct(*[F.col(f"{side}.{c}").alias(c) for c in columns])).alias(side)
        for side in ("old", "new")])


def images_since(log: DataFrame, snapshots: DataFrame, moment, keys: Sequence[str] = KEY_COLUMNS,
                 columns: Sequence[str] = NON_KEY_COLUMNS) -> DataFrame:
    """Values at ``moment`` (``old``) and now (``new``) of each key that later snapshots hold.

    Earlier rows of other keys are read but not shuffled while the keys written
    since are few enough to be broadcast.
    """
    recent = F.col("made_current_at") > _lit_time(moment)
    touched = committed_rows(log, snapshots.where(recent)).select(*keys).distinct()
    return images_with(log.join(touched, list(keys), "left_semi"), snapshots, ~recent, keys, columns)


def corrections(log: DataFrame, snapshots: DataFrame, bad: Column, keys: Sequence[str] = KEY_COLUMNS,
                columns: Sequence[str] = NON_KEY_COLUMNS) -> DataFrame:
    """What to append so that the current state is as if the ``bad`` snapshots had never been written.

    ``bad`` is a condition on ``made_current_at`` and ``snapshot_id``. One row
    per key whose state differs: the line without those snapshots, or a delete
    (null values) if there was none. Lines that later snapshots wrote stay.
    """
    images = images_with(log, snapshots, ~bad, keys, columns).where(~F.col("old").eqNullSafe(F.col("new")))
    return images.select(*keys, "old.*", F.col("old").isNull().alias("deleted"))


def orphan_rows(log: DataFrame, snapshots: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Per uncommitted snapshot id: its rows and distinct keys."""
    orphans = log.join(snapshots.select("snapshot_id"), "snapshot_id", "left_anti")
    return orphans.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(*keys).alias("keys")
    )


def load_history(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """One row per committed snapshot with the number of log rows it added."""
    added = log.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows_added"))
    return snapshots.join(added, "snapshot_id", "left").select(
        "snapshot_id", "made_current_at", "operation",
        F.coalesce(F.col("rows_added"), F.lit(0)).cast("bigint").alias("rows_added"),
    )


def latest_snapshot(snapshots: DataFrame, as_of=None) -> DataFrame:
    """The newest snapshot by commit time, then greater id; empty history gives no row."""
    hist = snapshots
    if as_of is not None:
        hist = hist.where(F.col("made_current_at") <= _lit_time(as_of))
    return hist.orderBy(F.col("made_current_at").desc(), F.col("snapshot_id").desc()).limit(1).select(
        "snapshot_id", "made_current_at")


def rows_between(log: DataFrame, snapshots: DataFrame, after=None, through=None,
                 operations: Sequence[str] | None = ("append",)) -> DataFrame:
    """Log rows of committed snapshots ordered after ``after`` and at or before ``through``.

    ``after`` and ``through`` are one-row DataFrames of ``(snapshot_id,
    made_current_at)`` (or None for an open end). Only snapshots whose
    operation is in ``operations`` qualify (None: any operation). The bounds
    are compared as (time, id) pairs inside the join, so nothing is collected.
    """
    hist = snapshots
    if operations is not None:
        hist = hist.where(F.col("operation").isin(list(operations)))
    pos = F.struct("made_current_at", "snapshot_id")
    if after is not None:
        lo = after.select(F.struct("made_current_at", "snapshot_id")).scalar()
        hist = hist.where(lo.isNull() | (pos > lo))
    if through is not None:
        hi = through.select(F.struct("made_current_at", "snapshot_id")).scalar()
        hist = hist.where(pos <= hi)
    return log.join(hist.select("snapshot_id"), "snapshot_id", "left_semi")


def reconcile(table: DataFrame, state: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
              columns: Sequence[str] = NON_KEY_COLUMNS) -> DataFrame:
    """Compare a copy-on-write table with a log state key by key; counts keys in four classes."""
    t = table.select(*keys, *columns).distinct().select(*keys, F.struct(*columns).alias("t"))
    s = state.select(*keys, F.struct(*columns).alias("s"))
    j = t.join(s, list(keys), "full")
    per_key = j.groupBy(*keys).agg(
        F.max(F.col("t").isNotNull()).alias("in_t"),
        F.max(F.col("s").isNotNull()).alias("in_s"),
        F.min(F.col("t").eqNullSafe(F.col("s"))).alias("same"),
    )
    return per_key.agg(
        F.count_if(F.col("in_t") & ~F.col("in_s")).alias("only_in_silver"),
        F.count_if(~F.col("in_t") & F.col("in_s")).alias("only_in_log"),
        F.count_if(F.col("in_t") & F.col("in_s") & F.col("same")).alias("equal"),
        F.count_if(F.col("in_t") & F.col("in_s") & ~F.col("same")).alias("differing"),
    )
