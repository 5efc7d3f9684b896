"""The tree of all conversation prefixes, built as burst tries.

Every turn becomes a 16-byte id, so a conversation is a string of ids and
sorting conversations puts those with equal beginnings side by side. All
conversations start in one container. A container with too many turns bursts:
its conversations run together for some turns, which become nodes of the trie
head, and are then dealt to new containers by their next turn. When all
containers are small, each is sorted and swept into nodes within one task, and
sums of the containers travel up through the heads. A prefix that a large part
of the conversations share is thus spread over many tasks, and so are copies of
one conversation, which count once in the tree, with their number.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tributary.llm.common import saved

ID_BYTES = 16
CONTAINER_TURNS = 500  # above this, a container with several different conversations bursts
LISTED_IDS = 4096  # conversation ids whose text may lie in one row
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: conv_id, key (the ids of its turns) and the length of each turn's text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), role.alias("role"), code.alias("code"), F.length(text).alias("chars"))
    rows = (turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = ids.distinct().join(rows, "conv_id", "left").withColumn(
            "turns", F.coalesce("turns", F.array().cast(rows.schema["turns"].dataType)))
    return rows.select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("key"), F.col("turns.chars").alias("chars"))


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of equal conversations, sorted by key and place, as one row each: their number, least id and hash."""
    import hashlib as h

    last, out = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if last and last["key"] == row["key"]:
                last["hash"].update(b"," + row["ids"].encode())
                last["n"] += row["n"]
            else:
                if last:
                    out.append(last | {"ends": last["hash"].hexdigest()})
                last = row | {"hash": h.sha256(row["ids"].encode())}
        if out:
            yield pa.record_batch([pa.array([r[c] for r in out], t) for c, t in _SEQUENCE], names=[c for c, _ in _SEQUENCE])
            out = []
    if last:
        last["ends"] = last["hash"].hexdigest()
        yield pa.record_batch([pa.array([last[c]], t) for c, t in _SEQUENCE], names=[c for c, _ in _SEQUENCE])


_SEQUENCE = [("key", pa.binary()), ("chars", pa.list_(pa.int32())), ("conv", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]


def _distinct(conversations: DataFrame) -> DataFrame:
    """Conversations that differ: key, chars, conv (least id), n (how many are equal), ends (hash of their ids)."""
    lists = conversations.groupBy("key", F.floor(F.col("conv_id") / LISTED_IDS).alias("place")).agg(
        F.first("chars").alias("chars"), F.min("conv_id").alias("conv"), F.count("*").alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (lists.repartition("key").sortWithinPartitions("key", "place")
            .mapInArrow(_hashed_lists, "key binary, chars array<int>, conv long, n long, ends string"))


@F.pandas_udf(IntegerType())
def _common_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(os.path.commonprefix([x, y])) // ID_BYTES for x, y in zip(a, b)], dtype="int32")


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted containers as nodes; ``top`` marks the one under which a container's others lie."""
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "top"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.bool_()]

    def containers():
        rows = (row for batch in batches for row in batch.to_pylist())
        for (above, top, _), members in groupby(rows, lambda r: (r["above"], r["depth"], r["turn"])):
            yield above, top, members

    def nodes(above, top, members):
        made: list[dict] = []
        path: list[int] = []  # nodes of the last conversation, from the top down
        last: list[bytes] = []
        for member in members:
            turns = [member["key"][i:i + ID_BYTES] for i in range(0, len(member["key"]), ID_BYTES)]
            common = next((i for i, (a, b) in enumerate(zip(last, turns)) if a != b), min(len(last), len(turns)))
            del path[max(0, common - top + 1):]
            for depth in range(top + len(path), len(turns) + 1):
                made.append({"depth": depth, "up": path[-1] if path else None, "conv_id": member["conv"], "n_convs": 0,
                             "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NOTHING,
                             "chars": member["chars"][depth - 1] if depth else 0, "top": not path})
                path.append(len(made) - 1)
            for k in path:
                made[k]["n_convs"] += member["n"]
                made[k]["conv_id"] = min(made[k]["conv_id"], member["conv"])
            made[path[-1]]["ends_sha256"] = member["ends"]
            last = turns
        for node in reversed(made):
            node["n_leaves"] += not node["n_children"]
            node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
            node["parent_conv_id"] = above if node["up"] is None else made[node["up"]]["conv_id"]
            if node["up"] is not None:
                up = made[node["up"]]
                up["n_children"] += 1
                up["n_leaves"] += node["n_leaves"]
                up["saved_tokens"] += node["saved_tokens"]
        return made

    out: list[dict] = []
    for container in containers():
        out += nodes(*container)
        if len(out) > 10_000:
            yield pa.record_batch([pa.array([r[c] for r in out], t) for c, t in zip(names, types)], names=names)
            out = []
    if out:
        yield pa.record_batch([pa.array([r[c] for r in out], t) for c, t in zip(names, types)], names=names)


def _burst(members: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Containers that are too large as parts of the head, and all members with the part that took them up, if any."""
    turns = F.size("chars")
    box = members.groupBy("above", "depth", "turn").agg(
        F.count("*").alias("members"), F.sum(turns - F.col("depth") + 1).alias("turns"), F.min("conv").alias("conv"),
        F.sum("n").alias("n"), F.min(F.struct("key", "chars", "ends")).alias("low"), F.max("key").alias("high"))
    heads = saved(box.where((F.col("members") > 1) & (F.col("turns") > most)).select(
        "above", "depth", "turn", "conv", "n", "low.chars", "low.ends",
        _common_turns("low.key", "high").alias("to")), "heads")
    taken = heads.select("above", "depth", "turn", F.col("conv").alias("head"), "to")
    return heads, saved(members.join(taken, ["above", "depth", "turn"], "left"), "members")


def _head_nodes(heads: DataFrame, below: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of one level of the head, and what they add to the level above.

    ``below`` holds, per lowest node of a part (above, at), one row for each
    child with the leaves and savings of its subtree.
    """
    sums = below.groupBy(F.col("above").alias("conv"), F.col("at").alias("to")).agg(
        F.count("*").alias("kids"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    one = heads.join(sums, ["conv", "to"]).withColumn("node", F.explode(F.sequence("depth", "to")))
    own = F.when(F.col("node") > 0, (F.col("n") - 1) * F.get("chars", F.col("node") - 1)).otherwise(0)
    up = Window.partitionBy("conv", "to").orderBy(F.desc("node"))
    last = F.col("node") == F.col("to")
    nodes = saved(one.select(
        F.col("conv").alias("conv_id"), F.col("node").alias("depth"),
        F.when(F.col("node") > F.col("depth"), F.col("conv")).otherwise(F.col("above")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(last, F.col("kids")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("saved") + F.sum(own).over(up)).alias("saved_tokens"),
        F.when(last & (F.size("chars") == F.col("to")), F.col("ends")).otherwise(NOTHING).alias("ends_sha256"),
        (F.col("node") == F.col("depth")).alias("top")), "head-nodes")
    return nodes, _tops(nodes)


def _tops(nodes: DataFrame) -> DataFrame:
    return nodes.where("top").select(F.col("parent_conv_id").alias("above"), (F.col("depth") - 1).alias("at"),
                                     F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` holds conv_id, turn, role and text; a conversation's turns follow
    each other by turn (null first), those with equal numbers by role, then by
    a hash of the text. ``conversations`` may name more (conv_id), which have no
    turns. Null roles and texts are empty, rows without a conv_id are left out,
    repeated rows are turns of their own, other columns are ignored. Without
    any conversation there are no nodes.

    A node is known by conv_id, the least conversation that begins so, and
    depth, its number of turns. parent_conv_id is null for the empty beginning.
    n_convs counts conversations, n_children next turns, n_leaves childless
    nodes below (or the node itself), saved_tokens the code points that need
    not be processed again if every node is processed once, and ends_sha256
    hashes the ids of the conversations that end here, ascending, with commas.

    One conversation lies in one row, as its turns' ids and lengths.
    """
    members = saved(_distinct(_conversations(turns, conversations)).select(
        "*", F.lit(0).cast("long").alias("above"), F.lit(0).alias("depth"), F.lit(b"").alias("turn")), "members")
    levels, small = [], []
    while True:
        heads, members = _burst(members, most)
        small.append(members.where(F.col("to").isNull()).drop("head", "to"))
        if heads.isEmpty():
            break
        levels.append(heads)
        next_turn = F.expr(f"substring(key, {ID_BYTES} * to + 1, {ID_BYTES})")
        members = members.where(F.size("chars") > F.col("to")).select(
            "key", "chars", "conv", "n", "ends", F.col("head").alias("above"), (F.col("to") + 1).alias("depth"),
            next_turn.alias("turn"))
    ready = small[0]
    for more in small[1:]:
        ready = ready.unionByName(more)
    nodes = saved(ready.repartition("above", "depth", "turn").sortWithinPartitions("above", "depth", "turn", "key")
                  .mapInArrow(_swept, NODE + ", top boolean"), "nodes")
    tops, result = _tops(nodes), nodes
    for heads in reversed(levels):
        level, more = _head_nodes(heads, tops)
        tops, result = tops.unionByName(more), result.unionByName(level)
    return result.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id"))).drop("top")
