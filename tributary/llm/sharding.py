"""Placement of documents on shards by a weighted hash tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import numbered

# A cluster is a dict of regions, a region a dict of racks, a rack a dict of
# shard numbers and weights.
Tree = dict[str, dict[str, dict[int, float]]]
BASE_SHARDS = 8


def uniform_tree(shards: int, base: int = BASE_SHARDS) -> Tree:
    """Shards of equal weight: the first ``base`` in racks of two and regions of two racks.

    Every shard beyond them opens a region of its own. So no existing subtree
    changes its weight, and one more shard takes rows only into itself.
    """
    tree: Tree = {}
    for shard in range(shards):
        region, rack = (f"region-{shard // 4}", f"rack-{shard // 2}") if shard < base else (f"added-{shard}", "rack")
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential waiting time that shrinks with the weight; the least of several wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(path), key), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    return -F.ln(uniform) / F.lit(weight)


def _descend(key: Column, node, path: str) -> Column:
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    leaf = not isinstance(children[0][1], dict)
    below = [F.lit(name) if leaf else _descend(key, child, f"{path}/{name}") for name, child in children]
    if len(children) == 1:
        return below[0]
    draws = F.array(*(F.struct(_draw(key, f"{path}/{name}", _weight(child)).alias("wait"), F.lit(i).alias("child"))
                      for i, (name, child) in enumerate(children)))
    return F.element_at(F.array(*below), F.array_min(draws)["child"] + 1) if leaf else _pick(draws, below)


def _pick(draws: Column, below: list[Column]) -> Column:
    chosen = F.array_min(draws)["child"]
    out = F.when(chosen == 0, below[0])
    for i, branch in enumerate(below[1:], 1):
        out = out.when(chosen == i, branch)
    return out


def shard_of(key: str, tree: Tree) -> Column:
    """The shard of a row: a weighted hash draw picks its region, then its rack there, then its shard.

    A row moves only when a subtree with a changed weight wins or loses its
    draw. Shares follow the weights; a null key is a key like any other.
    """
    return _descend(F.coalesce(F.col(key).cast("string"), F.lit("")), tree, "").cast("int")


def place_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Documents' shards and their gapless slots there; ``grown_shard`` shows where ``grown`` puts them.

    Gives doc_id, size (bytes of the text and one more), text_crc32, shard,
    slot and grown_shard. The texts themselves are not shuffled. A null text
    counts as empty.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), shard_of("doc_id", tree).alias("shard"))
    placed = numbered(rows, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return placed.withColumn("grown_shard", shard_of("doc_id", grown) if grown else F.lit(None).cast("int"))


def write_shards(docs: DataFrame, tree: Tree, path: str) -> None:
    """Write the documents below ``path``, one folder for each shard (a new folder; an existing one raises)."""
    docs.withColumn("shard", shard_of("doc_id", tree)).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
