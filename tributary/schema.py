"""Column layout of the order-line change feed and its current-state table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one change record as the feed delivers it, in feed order.
FEED_COLUMNS = [
    "op",
    "replicadmstimestamp",
    "invoiceid",
    "itemid",
    "category",
    "price",
    "quantity",
    "orderdate",
    "destinationstate",
    "shippingtype",
    "referral",
]

# Columns the loader adds to say which file version a record came from.
FILE_COLUMNS = ["landing_file", "file_modified"]

# The line key of an order line.
KEY_COLUMNS = ["invoiceid", "itemid"]

# The nine columns stored in the current-state table, in table order.
BUSINESS_COLUMNS = [
    "invoiceid",
    "itemid",
    "category",
    "price",
    "quantity",
    "orderdate",
    "destinationstate",
    "shippingtype",
    "referral",
]

NON_KEY_COLUMNS = [c for c in BUSINESS_COLUMNS if c not in KEY_COLUMNS]

# Partition column of the current-state table.
PARTITION_COLUMN = "destinationstate"

# Flag and change-time columns of the feed.
OP_COLUMN = "op"
CHANGE_TIME_COLUMN = "replicadmstimestamp"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("replicadmstimestamp", T.TimestampNTZType()),
        T.StructField("invoiceid", T.LongType()),
        T.StructField("itemid", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("orderdate", T.StringType()),
        T.StructField("destinationstate", T.StringType()),
        T.StructField("shippingtype", T.StringType()),
        T.StructField("referral", T.StringType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [
        T.StructField("landing_file", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
    ]
)

# The current-state table as declared: price narrowed to float, orderdate text.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("invoiceid", T.LongType()),
        T.StructField("itemid", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("orderdate", T.StringType()),
        T.StructField("destinationstate", T.StringType()),
        T.StructField("shippingtype", T.StringType()),
        T.StructField("referral", T.StringType()),
    ]
)

# A merge-on-read change log: the snapshot that wrote a row, the row, a delete marker.
LOG_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.LongType())]
    + SILVER_SCHEMA.fields
    + [T.StructField("deleted", T.BooleanType())]
)

# File progress: one row per file version a run read and committed.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)

# History of a change log: one row per committed snapshot.
SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("made_current_at", T.TimestampNTZType()),
        T.StructField("operation", T.StringType()),
    ]
)

# Version progress of table-source jobs.
VERSION_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("made_current_at", T.TimestampNTZType()),
    ]
)
