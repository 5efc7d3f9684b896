"""Deterministic "newest change wins" ordering as Spark column expressions.

A change feed can hold several changes of one key, ties in the change time and
exact repeats. The winner of a key is the row that is greatest by a list of
ordering columns, each compared with nulls lowest, and then by every remaining
column in feed order, so that only identical rows can tie. Comparing a struct
of those columns gives exactly that order in Spark: struct fields compare left
to right and a null field is smaller than any value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.schema import CHANGE_TIME_COLUMN, FEED_COLUMNS, FILE_COLUMNS

# Default order of the change feed: change time, then the file version it came in.
CHANGE_ORDER = [CHANGE_TIME_COLUMN, "file_modified", "landing_file"]


def tie_break_columns(columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]) -> list[str]:
    """Order columns followed by every other non-key column, in the given column order."""
    used = set(keys) | set(order_by)
    return list(order_by) + [c for c in columns if c not in used]


def feed_order_columns(columns: Sequence[str]) -> list[str]:
    """Column order used for tie-breaks: feed columns first, then file columns, then the rest."""
    known = [c for c in FEED_COLUMNS + FILE_COLUMNS if c in columns]
    return known + [c for c in columns if c not in known]


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Sort expressions putting the winner first: each column descending, nulls last."""
    return [F.col(c).desc_nulls_last() for c in columns]
