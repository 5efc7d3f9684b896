"""Hard negatives for contrastive training: rows that score nearly as high as an anchor's true matches.

Anchors are compared with all vectors, one bounded block of anchors after the
other. The anchors of a block form a minimum spanning tree of their distances.
A vector's score with an anchor differs from its score with the tree's next
anchor by no more than their distance times the vector's length. So a task
walks the tree from the root, carries bounds for the scores of its vectors
along, and computes only those scores that may fall into the range it seeks.
Where anchors lie far apart, all scores may, and the bounds save nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import numbered, saved, work_path

BLOCK = 1024  # anchors that are sent to every task at once
CHUNK = 2048  # vectors that a task compares with them at once
EXACT = 2.0**52  # up to here sums of products of whole numbers are exact as doubles


def whole_vectors(rows: DataFrame, key: str, vector: str, label: str, steps: int = 256) -> DataFrame:
    """Rows fit for mining as (id, label, vector), each component a whole number of ``1 / steps``, rounded down.

    Rows without an id, a label or a vector, and those with a null or infinite
    component or none at all, take no part. Of rows that share an id, the one
    with the least label, then the least vector counts.
    """
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = (F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0)
              & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    one = rows.where(F.coalesce(usable, F.lit(False))).select(
        F.col(key).cast("long").alias("id"),
        F.struct(F.col(label).cast("string").alias("label"),
                 F.transform(x, lambda v: F.floor(v * steps).cast("double")).alias("vector")).alias("row"))
    return one.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


@dataclass
class Anchors:
    """A block of anchors in tree order, and for each the ranges of scores that it seeks rows for."""

    ids: np.ndarray
    labels: list[str]
    vectors: np.ndarray
    parents: list[int]  # position of the tree's next anchor, -1 for the root
    distances: np.ndarray
    ranges: list[list[tuple[int, float, float]]]  # (what the range belongs to, lowest, highest score)


def spanning_tree(vectors: np.ndarray) -> tuple[list[int], list[int], list[float]]:
    """Order, parents (as positions in that order) and edge lengths of a minimum spanning tree."""
    order, parents, lengths = [0], [-1], [0.0]
    near = np.linalg.norm(vectors - vectors[0], axis=1)
    via = np.zeros(len(vectors), int)
    near[0] = np.inf
    for place in range(1, len(vectors)):
        new = int(near.argmin())
        order.append(new)
        parents.append(int(via[new]))
        lengths.append(float(near[new]))
        far = np.linalg.norm(vectors - vectors[new], axis=1)
        closer = (far < near) & (near < np.inf)
        near[closer], via[closer], near[new] = far[closer], place, np.inf
    return order, parents, lengths


def _padded(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, values in zip(out, vectors):
        row[:len(values)] = values
    return out


def scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(vectors).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor) < EXACT:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


def _search(block: Anchors, same_label: bool, most: int):
    """A task's function: its best ``most`` rows for every range of every anchor, best first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, known = block.vectors.shape[1], {label: k for k, label in enumerate(dict.fromkeys(block.labels))}
        codes = [known[label] for label in block.labels]
        best = [[(np.empty(0, np.int64), np.empty(0, np.int64))] * len(r) for r in block.ranges]
        floors = [[low for _, low, _ in r] for r in block.ranges]
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                ids = part.column(0).to_numpy()
                labels = np.array([known.get(x, -1) for x in part.column(1).to_pylist()])
                flat, ends = part.column(2).flatten().to_numpy(), np.diff(part.column(2).offsets.to_numpy())
                rows = flat.reshape(-1, width) if (ends == width).all() else _padded(part.column(2).to_pylist(), width)
                reach = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
                bounds: list = []
                for k, parent in enumerate(block.parents):
                    if parent < 0:
                        low, high = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
                    else:
                        slack = block.distances[k] * reach + 1
                        low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
                    bounds.append((low, high))
                    if not block.ranges[k]:
                        continue
                    wanted = (labels == codes[k]) == same_label
                    wanted &= (high >= min(floors[k])) & (low <= max(r[2] for r in block.ranges[k]))
                    if same_label:
                        wanted &= ids != block.ids[k]
                    at = np.flatnonzero(wanted)
                    exact = scores(rows[at], block.vectors[k])
                    low[at] = high[at] = exact
                    for j, (_, _, top) in enumerate(block.ranges[k]):
                        fits = (exact >= floors[k][j]) & (exact <= top)
                        if not fits.any():
                            continue
                        found = np.concatenate([best[k][j][0], exact[fits]]), np.concatenate([best[k][j][1], ids[at[fits]]])
                        first = np.lexsort((found[1], -found[0]))[:most]
                        best[k][j] = found[0][first], found[1][first]
                        if len(first) == most:
                            floors[k][j] = max(floors[k][j], best[k][j][0][-1])
        rows = [(int(block.ids[k]), of, int(i), int(s)) for k, r in enumerate(block.ranges)
                for (of, _, _), b in zip(r, best[k]) for s, i in zip(*b)]
        if rows:
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.record_batch(columns, names=["anchor_id", "range_id", "id", "score"])

    return run


def _best(vectors: DataFrame, block: Anchors, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` rows of each range over all tasks, ranked from 1."""
    found = vectors.mapInArrow(_search(block, same_label, most), "anchor_id long, range_id long, id long, score long")
    order = Window.partitionBy("anchor_id", "range_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   lowest: int = 80, highest: int = 100) -> DataFrame:
    """Rows of other labels that score from ``lowest`` to ``highest`` per cent of an anchor's positives.

    ``vectors`` holds (id, label, vector) as ``whole_vectors`` gives them;
    ``is_anchor`` picks the anchors by these columns. An anchor's positives are
    the other rows of its label with the highest scores (inner products), ties
    by id. For each positive come the best negatives in its range: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score. Anchors
    without positives or negatives have no rows. Shorter vectors count as if
    zeros followed. Every block of anchors takes two passes over the vectors.
    """
    vectors = saved(vectors, "vectors")
    anchors = saved(numbered(vectors.where(is_anchor), [], ["id"], "number"), "anchors")
    width, count = vectors.agg(F.max(F.size("vector"))).first()[0] or 0, anchors.count()
    path = work_path(vectors.sparkSession, "hard-negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    vectors.sparkSession.createDataFrame([], schema).write.parquet(path)
    for start in range(0, count, BLOCK):
        rows = anchors.where(F.col("number").between(start, start + BLOCK - 1)).orderBy("id").collect()
        order, parents, distances = spanning_tree(_padded([r["vector"] for r in rows], width))
        rows = [rows[k] for k in order]
        ids, labels = np.array([r["id"] for r in rows]), [r["label"] for r in rows]
        values = _padded([r["vector"] for r in rows], width)
        block = Anchors(ids, labels, values, parents, np.array(distances), [[(0, -np.inf, np.inf)]] * len(rows))
        near: dict[int, dict[int, int]] = {}
        for r in _best(vectors, block, True, positives).collect():  # a few rows for each anchor of the block
            near.setdefault(r["anchor_id"], {})[r["id"]] = r["score"]
        block.ranges = [[(p, -(-lowest * s // 100), highest * s // 100) for p, s in near.get(int(a), {}).items()] for a in ids]
        matches = vectors.sparkSession.createDataFrame(
            [(a, p, s) for a, found in near.items() for p, s in found.items()],
            "anchor_id long, positive_id long, positive_score long")
        (_best(vectors, block, False, negatives).withColumnsRenamed({"range_id": "positive_id", "id": "negative_id",
                                                                     "score": "negative_score"})
         .join(F.broadcast(matches), ["anchor_id", "positive_id"])
         .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
         .write.mode("append").parquet(path))
    return vectors.sparkSession.read.schema(schema).parquet(path)
