"""Tiers of a change log: merged runs of snapshots, so that past states stay quick to read.

Snapshots are numbered in commit order. ``FAN`` snapshots in a row merge into
one segment of the first tier, ``FAN`` such segments into one of the second,
and so on; a segment keeps each key's latest row. The state after any snapshot
is then read from the largest segments before it and the few single snapshots
that follow them, never from the whole log.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.dedupe import top_per_group
from tributary.schema import KEY_COLUMNS
from tributary.sinks.tables import path_exists

FAN = 8
POSITION = ("made_current_at", "snapshot_id")


def numbered_snapshots(history: DataFrame) -> DataFrame:
    """The history with ``number``, from 0 in commit order; a history grows by one row per commit."""
    order = Window.orderBy(*POSITION)
    return history.withColumn("number", F.row_number().over(order) - 1)


def _latest(rows: DataFrame, keys: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    rest = [c for c in rows.columns if c not in (*POSITION, *keys, *group)]
    return top_per_group(rows, [*group, *keys], [*POSITION, *rest])


def merge_tiers(spark: SparkSession, log: DataFrame, history: DataFrame, path: str,
                keys: Sequence[str] = KEY_COLUMNS, fan: int = FAN) -> int:
    """Write all full segments that ``path`` lacks, smallest first; returns the number of tiers.

    Each tier is merged from the one below, so a row is written once per tier.
    """
    count, tier = history.count(), 1
    while fan ** tier <= count:
        target = os.path.join(path, f"tier={tier}")
        below = (log.join(numbered_snapshots(history).select("snapshot_id", "made_current_at", "number"), "snapshot_id")
                 .withColumnRenamed("number", "part") if tier == 1 else
                 spark.read.parquet(os.path.join(path, f"tier={tier - 1}")).withColumnRenamed("segment", "part"))
        done = _segments(spark, target)
        new = below.withColumn("segment", F.floor(F.col("part") / fan)).drop("part").where(
            (F.col("segment") >= done) & (F.col("segment") < count // fan ** tier))
        _latest(new, keys, ["segment"]).repartition("segment").write.mode("append").partitionBy("segment").parquet(target)
        tier += 1
    return tier - 1


def _segments(spark: SparkSession, target: str) -> int:
    """How many segments a tier holds; they are written in order."""
    if not path_exists(spark, target) or spark.read.parquet(target).isEmpty():
        return 0
    return int(spark.read.parquet(target).agg(F.max("segment")).first()[0]) + 1


def state_after(spark: SparkSession, log: DataFrame, history: DataFrame, path: str, moment,
                keys: Sequence[str] = KEY_COLUMNS, fan: int = FAN) -> DataFrame:
    """Each key's latest row at ``moment``, deleted keys left out.

    Opens the fewest segments that reach up to the last snapshot made current
    by then, and the log's folders of the snapshots after them.
    """
    numbers = numbered_snapshots(history)
    left = numbers.where(F.col("made_current_at") <= F.lit(moment).cast("timestamp_ntz")).count()
    tier, start, parts = 0, 0, []
    while fan ** (tier + 1) <= left:
        tier += 1
    for level in range(tier, 0, -1):
        size = fan ** level
        take = left // size
        target = os.path.join(path, f"tier={level}")
        if take and path_exists(spark, target):
            rows = spark.read.parquet(target)
            parts.append(rows.where(F.col("segment").between(start // size, start // size + take - 1)).drop("segment"))
            start, left = start + take * size, left - take * size
    ids = [r[0] for r in numbers.where(F.col("number").between(start, start + left - 1)).select("snapshot_id").collect()]
    single = log.where(F.col("snapshot_id").isin(ids)).join(history.select(*POSITION), "snapshot_id")
    for rows in parts:
        single = single.unionByName(rows)
    return _latest(single, keys).where(~F.col("deleted"))
