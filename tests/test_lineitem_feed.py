"""The dedupe and merge operators on a second feed: order lines derived from lineitem.

The lineitem rows are turned into three batches of changes keyed by
(l_orderkey, l_linenumber), a key that repeats in that table. Batch 2's
newest change per key is merged into batch 1's; the counts are known for
each scale.
"""

import pytest
from pyspark.sql import functions as F

from rowcompare import data_dir
from tributary.operators import dedupe, merge
from tributary.session import read_table

EXPECTED = {
    "sf0.001": (3368, 310, 1533, 1525, 199, 25),
    "sf0.01": (33411, 3185, 14951, 15275, 2090, 338),
    "sf0.1": (332532, 31521, 150672, 150339, 20969, 3140),
}


def changes(spark, root):
    li = read_table(spark, root, "lineitem")
    return li.select(
        F.when(F.col("l_partkey") % 3 == 0, "I").when(F.col("l_suppkey") % 10 == 0, "D").otherwise("U").alias("op"),
        F.col("l_shipdate").alias("seq_ts"), F.col("l_partkey").alias("seq_no"),
        (F.col("l_partkey") % 3 + 1).alias("batch_id"),
        F.col("l_orderkey").alias("invoiceid"), F.col("l_linenumber").alias("itemid"),
        F.col("l_linestatus").alias("category"), F.col("l_extendedprice").alias("price"),
        F.col("l_quantity").cast("int").alias("quantity"),
        F.col("l_shipdate").cast("date").cast("string").alias("orderdate"),
        F.col("l_returnflag").alias("destinationstate"),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_merge_summary_on_lineitem_feed(spark, scale):
    feed = changes(spark, data_dir(scale))
    cols = ["invoiceid", "itemid", "category", "price", "quantity", "orderdate", "destinationstate", "op", "seq_ts"]
    order = ["seq_ts", "seq_no"]
    first = dedupe.latest_per_key(feed.where("batch_id = 1"), order_by=order, columns=cols)
    second = dedupe.latest_per_key(feed.where("batch_id = 2"), order_by=order, columns=cols)
    summary = merge.merge_summary(first, second).first()
    assert (summary["result_rows"], summary["updated"], summary["inserted"], summary["untouched"],
            summary["partition_moves"], summary["matched_delete_flags"]) == EXPECTED[scale]
    upserted = merge.upsert(first.drop("op", "seq_ts"), second.drop("op", "seq_ts"))
    assert upserted.count() == EXPECTED[scale][0]
    stale = first.alias("t").join(second.alias("s"), ["invoiceid", "itemid"]).where(
        F.col("s.seq_ts") < F.col("t.seq_ts")).count()
    assert stale == {"sf0.001": 147, "sf0.01": 1580, "sf0.1": 15866}[scale]
