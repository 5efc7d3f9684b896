"""Multiset comparison of query results, tolerant to float rounding."""

import math
import os

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.7g}")
    if isinstance(v, (pd.Timestamp,)):
        return None if pd.isna(v) else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bytes):
        return v
    return v


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_rel_or_rows, columns=None):
    """Multiset equality of a Spark result and SQL rows, floats to 7 significant digits."""
    got_cols = spark_df.columns
    if columns is not None:
        assert got_cols == list(columns)
    got = rows_of(tuple(r) for r in spark_df.collect())
    if hasattr(duck_rel_or_rows, "fetchall"):
        want_cols = [d[0] for d in duck_rel_or_rows.description]
        assert got_cols == want_cols, (got_cols, want_cols)
        want = rows_of(duck_rel_or_rows.fetchall())
    else:
        want = rows_of(duck_rel_or_rows)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
