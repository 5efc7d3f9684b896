"""tributary: incremental ingestion and change-data-capture on Spark.

A change feed lands as files (CSV or Parquet) or as batches of a change-log
table. tributary reads what is new, reshapes it with Spark SQL, conforms it to
a declared schema, keeps the newest change per key and appends, overwrites or
upserts it into a partitioned table, recording its progress so that each run
only handles what is new.

Every operator is a function from DataFrames to DataFrames built from Spark's
own relational primitives, so Catalyst plans and optimises the whole job.
The most used entry points are importable from here.
"""

from tributary.operators.changelog import current_state
from tributary.operators.dedupe import latest_per_key, rank_changes
from tributary.operators.merge import Clause, apply_deletes, merge, sequence_guarded_upsert, upsert
from tributary.operators.shape import conform, sql_transform
from tributary.plans.loads import FileSource, LogSource, TableSink, run_load
from tributary.schema import (
    BUSINESS_COLUMNS,
    FEED_COLUMNS,
    FILE_COLUMNS,
    KEY_COLUMNS,
    NON_KEY_COLUMNS,
)
from tributary.session import build_session

__all__ = [
    "BUSINESS_COLUMNS",
    "Clause",
    "FEED_COLUMNS",
    "FILE_COLUMNS",
    "FileSource",
    "KEY_COLUMNS",
    "LogSource",
    "NON_KEY_COLUMNS",
    "TableSink",
    "apply_deletes",
    "build_session",
    "conform",
    "current_state",
    "latest_per_key",
    "merge",
    "rank_changes",
    "sequence_guarded_upsert",
    "sql_transform",
    "upsert",
]
