"""Keep the newest change per key, and number each key's changes.

``latest_per_key`` is the deduplication before every upsert: ``row_number``
over the key, newest first, filtered to 1. Catalyst plans that filter as a
``WindowGroupLimit`` on both sides of the shuffle: each input task keeps only
its own top row per key before anything is exchanged, so a key holding a large
share of the feed sends one row per task across the network, and the final
window over a key sees at most one row per input task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.ordering import (
    CHANGE_ORDER,
    feed_order_columns,
    newest_first,
    tie_break_columns,
)
from tributary.operators.slices import rank_within_keys
from tributary.schema import BUSINESS_COLUMNS, KEY_COLUMNS


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    order_by: Sequence[str] = CHANGE_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct key: the row greatest by ``order_by``, then by the other columns.

    Every ordering column compares with nulls lowest, so a null change time
    loses to any time. The remaining non-key columns, in feed order, break the
    last ties, so only identical rows can tie and the result is deterministic.
    ``columns`` selects the output columns (default: the keys and the nine
    business columns that are present).
    """
    order = tie_break_columns(feed_order_columns(df.columns), keys, order_by)
    out = columns if columns is not None else [c for c in BUSINESS_COLUMNS if c in df.columns]
    return top_per_group(df, keys, order).select(*out)


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row of each group that is greatest by ``order`` (each column nulls lowest)."""
    window = Window.partitionBy(*keys).orderBy(*newest_first(order))
    return df.withColumn("_top", F.row_number().over(window)).where(F.col("_top") == 1).drop("_top")


def rank_changes(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    order_by: Sequence[str] = CHANGE_ORDER,
    rank_column: str = "rn",
) -> DataFrame:
    """Number each key's rows 1, 2, 3 ... newest first; identical rows take consecutive numbers.

    Ranks are counted within slices of a key's time and added up, so a key that
    holds a large share of the rows is spread over several tasks.
    """
    order = tie_break_columns(feed_order_columns(df.columns), keys, order_by)
    return rank_within_keys(df, keys, order, rank_column)


def top_ranked(ranked: DataFrame, rank_column: str = "rn") -> DataFrame:
    """The equality filter on the rank: keep rank 1 of every key."""
    return ranked.where(F.col(rank_column) == 1).drop(rank_column)
