"""Windows over keys that may hold a large share of all rows.

A window over a key sends every row of the key to one task. Here a key's rows
are cut into slices of an hour, each a window of its own. What the other
slices of the key contribute is one value per slice, so the rows themselves
are shuffled once and a hot key is spread over as many tasks as it has hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tributary.functions.ordering import newest_first

_BEFORE = (Window.unboundedPreceding, -1)


def _slices_by(order: str | Column) -> WindowSpec:
    return Window.partitionBy("_slice.key").orderBy(order)


def _sliced(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add ``_slice``: the key and the hour of ``column`` (of other types, the value), in the column's order."""
    at = F.col(column)
    if df.schema[column].dataType.typeName().startswith("timestamp"):
        at = F.unix_date(F.to_date(at)) * 24 + F.hour(at)
    # One struct, as equal structs join also where some of their fields are null.
    return df.withColumn("_slice", F.struct(F.struct(*keys).alias("key"), at.alias("at")))


def _with_carry(rows: DataFrame, slices: DataFrame, carry: Column) -> DataFrame:
    return rows.join(slices.select("_slice", carry.alias("_carry")), "_slice")


def rank_within_keys(df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_column: str) -> DataFrame:
    """Number each key's rows 1, 2, 3 ... from the greatest by ``order`` on, nulls last."""
    rows = _sliced(df, keys, order[0])
    newer = F.sum("count").over(_slices_by(F.desc("_slice.at")).rowsBetween(*_BEFORE))
    within = F.row_number().over(Window.partitionBy("_slice").orderBy(*newest_first(order)))
    placed = _with_carry(rows.withColumn("_within", within), rows.groupBy("_slice").count(), F.coalesce(newer, F.lit(0)))
    return placed.select(*df.columns, (F.col("_within") + F.col("_carry")).cast("int").alias(rank_column))


def next_in_keys(df: DataFrame, times: DataFrame, keys: Sequence[str], time_column: str, next_column: str,
                 order: Sequence[str] = ()) -> DataFrame:
    """One row per key and time, the greatest by ``order``, with the key's next later time (null for its last row).

    No time is null; without ``order``, ``df`` has one row per key and time. ``times`` holds
    the same keys and times, repeated or not, and is cheaper to read. Rows are shuffled and
    sorted once, by slice: what wins at a time and what follows it are both found there.
    """
    starts = _sliced(times.select(*keys, time_column), keys, time_column).groupBy("_slice").agg(F.min(time_column).alias("_start"))
    rows = _sliced(df, keys, time_column).repartition("_slice")
    if order:
        rows = rows.withColumn("_top", F.row_number().over(
            Window.partitionBy("_slice", time_column).orderBy(*newest_first(order)))).where("_top = 1")
    within = F.lead(time_column).over(Window.partitionBy("_slice").orderBy(time_column))
    linked = _with_carry(rows.withColumn("_within", within), starts, F.lead("_start").over(_slices_by("_slice.at")))
    return linked.select(*df.columns, F.coalesce("_within", "_carry").alias(next_column))


def greatest_before(df: DataFrame, keys: Sequence[str], time_column: str, value_column: str, out_column: str) -> DataFrame:
    """Add the greatest ``value_column`` of the same key's earlier rows; ``df`` has one row per key and time."""
    rows = _sliced(df, keys, time_column)
    within = F.max(value_column).over(Window.partitionBy("_slice").orderBy(time_column).rowsBetween(*_BEFORE))
    seen = _with_carry(rows.withColumn("_within", within), rows.groupBy("_slice").agg(F.max(value_column).alias("_top")),
                       F.max("_top").over(_slices_by("_slice.at").rowsBetween(*_BEFORE)))
    return seen.select(*df.columns, F.greatest("_within", "_carry").alias(out_column))
