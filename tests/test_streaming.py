"""Streaming jobs over hand-written files: state survives restarts, nothing is read twice."""

import pytest
import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tributary.schema import CHANGES_SCHEMA

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def change(op, minutes, inv, item, cat, state="CA", landing="/l/a.csv", fmod=0):
    return {"op": op, "replicadmstimestamp": None if minutes is None else T0 + dt.timedelta(minutes=minutes),
            "invoiceid": inv, "itemid": item, "category": cat, "price": 1.0, "quantity": 1,
            "orderdate": "2024-03-01", "destinationstate": state, "shippingtype": "g", "referral": None,
            "landing_file": landing, "file_modified": T0 + dt.timedelta(minutes=fmod)}


ARROW = pa.schema([("op", pa.string()), ("replicadmstimestamp", pa.timestamp("us")), ("invoiceid", pa.int64()),
                   ("itemid", pa.int32()), ("category", pa.string()), ("price", pa.float64()),
                   ("quantity", pa.int32()), ("orderdate", pa.string()), ("destinationstate", pa.string()),
                   ("shippingtype", pa.string()), ("referral", pa.string()), ("landing_file", pa.string()),
                   ("file_modified", pa.timestamp("us"))])


def drop_file(folder, name, rows, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW), path)
    os.utime(path, (mtime, mtime))


def committed_batches(checkpoint):
    return len([n for n in os.listdir(os.path.join(checkpoint, "commits")) if not n.startswith(".")])


def stream(spark, folder):
    return (spark.readStream.schema(CHANGES_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("maxFileAge", "36500d").parquet(folder))


def test_following_a_log_opens_only_the_folders_of_new_snapshots(spark, tmp_path):
    from tributary.sinks.changelog import append_changes, read_log, read_snapshots

    log, history = str(tmp_path / "log"), str(tmp_path / "history")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    ids = [append_changes(spark, log, history, rows, schema=rows.schema) for _ in range(3)]
    schema = read_log(spark, log).schema
    found = read_snapshots(spark, log, [ids[1], 5], schema)  # nothing was written under 5
    assert {f.split("snapshot_id=")[1].split("/")[0] for f in found.inputFiles()} == {str(ids[1])}
    assert sorted(map(tuple, found.collect())) == [(ids[1], 1, "a", False), (ids[1], 2, "b", False)]
    assert read_snapshots(spark, log, [5], schema).collect() == []
