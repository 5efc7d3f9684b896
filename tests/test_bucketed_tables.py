"""Tables bucketed by key: an upsert shuffles the batch alone, and totals grow load by load."""

import glob
import re
import uuid

import pytest

from tributary import Clause
from tributary.operators.merge import upsert_written
from tributary.plans import order_totals
from tributary.sinks import tables

ROW = "k long, place string, v string"


def bucketed(spark, tmp_path, parts=()):
    name = f"t_{uuid.uuid4().hex[:10]}"
    schema = spark.createDataFrame([], ROW).schema
    tables.ensure_table(spark, name, schema, str(tmp_path / name), parts, bucket_by=["k"], buckets=4)
    tables.append(spark, spark.range(200).selectExpr("id AS k", "concat('p', id % 3) AS place", "'old' AS v"), name)
    return name


@pytest.mark.parametrize("parts", [(), ("place",)])
def test_upserts_and_merges_keep_rows_in_their_buckets(spark, tmp_path, parts):
    name = bucketed(spark, tmp_path, parts)
    new = spark.createDataFrame([(1, "p1", "new"), (2, "p1", "moved"), (500, "p1", "added")], ROW)
    touched = tables.upsert_rewrite(spark, new, name, ["k"])
    assert set(touched) == ({"p1", "p2"} if parts else set())
    tables.merge_rewrite(spark, spark.createDataFrame([(4,)], "k long"), name, ["k"], when_matched=[Clause("delete")])
    want = {k: (f"p{k % 3}", "old") for k in range(200)} | {1: ("p1", "new"), 2: ("p1", "moved"), 500: ("p1", "added")}
    del want[4]
    assert sorted((r["k"], r["place"], r["v"]) for r in spark.table(name).collect()) == sorted((k, *v) for k, v in want.items())
    # Each file holds the keys of its own bucket only; else joins by bucket would miss rows.
    for file in glob.glob(str(tmp_path / name / "**" / "*.parquet"), recursive=True):
        bucket = int(re.search(r"_(\d{5})\.c", file).group(1))
        assert {r[0] for r in spark.read.parquet(file).selectExpr("pmod(hash(k), 4)").collect()} == {bucket}


def test_only_the_batch_is_shuffled(spark, tmp_path):
    name = bucketed(spark, tmp_path)
    batch = str(tmp_path / "batch")
    spark.range(50).selectExpr("id AS k", "'p0' AS place", "'new' AS v").write.parquet(batch)
    with tables.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = upsert_written(spark.table(name), spark.read.parquet(batch), ["k"])._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "Bucketed: true" in line]
    assert len(scans) == 2
    for i in scans:  # walk up the tree from the scan to the join above it
        depth = lines[i].index("FileScan")
        for line in reversed(lines[:i]):
            at = len(line) - len(line.lstrip(" :+-"))
            if at < depth:
                depth = at
                assert "Exchange" not in line
                if "Join" in line:
                    break


def test_totals_add_up_and_repeated_loads_count_once(spark, tmp_path):
    name, progress = f"t_{uuid.uuid4().hex[:10]}", str(tmp_path / "progress")
    order_totals.create(spark, name, str(tmp_path / "totals"), buckets=2)
    columns = "l_orderkey long, l_extendedprice double, l_discount double, l_shipdate timestamp_ntz"
    first = spark.createDataFrame([(1, 10.0, 0.5, None), (1, 10.0, 0.5, None), (2, None, 0.1, None)], columns)
    second = spark.createDataFrame([(1, 4.0, 0.0, None), (3, 1.0, 0.0, None)], columns)
    assert order_totals.add_lines(spark, first, 1, name, progress)
    assert not order_totals.add_lines(spark, first, 1, name, progress)  # recorded
    assert order_totals.add_lines(spark, second, 2, name, progress, commit=False)  # written, not recorded
    assert order_totals.add_lines(spark, second, 2, name, progress)
    rows = {r["l_orderkey"]: (r["lines"], r["net"], r["loads"]) for r in spark.table(name).collect()}
    assert rows == {1: (3, 14.0, 2), 2: (1, None, 1), 3: (1, 1.0, 1)}
