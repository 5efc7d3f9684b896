"""Windows over keys cut into slices of time, compared with plain windows over the whole key."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators import slices
from tributary.functions.ordering import newest_first


@pytest.fixture(scope="module")
def rows(spark):
    """One hot key over many hours, one with null parts, one row alone, and rows without a time."""
    start = dt.datetime(2024, 1, 1)
    data = [(7, 1, start + dt.timedelta(minutes=i * 17), (i * 37) % 101) for i in range(400)]
    data += [(None, 2, start + dt.timedelta(hours=i * 9), i % 3) for i in range(9)] + [(5, None, start, 1)]
    return spark.createDataFrame(data, "a int, b int, at timestamp_ntz, v int")


def same(left, right):
    return sorted(map(tuple, left.collect()), key=str) == sorted(map(tuple, right.collect()), key=str)


def test_ranks(spark, rows):
    df = rows.union(rows.limit(50)).union(spark.sql("SELECT 7, 1, CAST(NULL AS TIMESTAMP_NTZ), id FROM range(3)"))
    for order in (["at", "v"], ["v", "at"]):
        plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("a", "b").orderBy(*newest_first(order))))
        assert same(slices.rank_within_keys(df, ["a", "b"], order, "rn"), plain)


def test_next_times(rows):
    plain = rows.withColumn("next", F.lead("at").over(Window.partitionBy("a", "b").orderBy("at")))
    assert same(slices.next_in_keys(rows, rows.union(rows), ["a", "b"], "at", "next"), plain)


def test_next_times_of_the_greatest_row_per_time(rows):
    copies = rows.union(rows.withColumn("v", F.col("v") - 1))
    found = slices.next_in_keys(copies, copies, ["a", "b"], "at", "next", ["v"])
    assert same(found, rows.withColumn("next", F.lead("at").over(Window.partitionBy("a", "b").orderBy("at"))))


def test_greatest_earlier_value(rows):
    before = Window.partitionBy("a", "b").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    assert same(slices.greatest_before(rows, ["a", "b"], "at", "v", "seen"), rows.withColumn("seen", F.max("v").over(before)))


def test_a_hot_key_is_no_single_window(rows):
    plan = slices.rank_within_keys(rows, ["a", "b"], ["at"], "rn")._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.split("\n") if "Window [row_number" in line]
    assert len(wide) == 1 and "_slice" in wide[0].split("], [")[1]
