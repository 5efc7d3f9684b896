"""Near-duplicate documents, found with an LSH forest of MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import WordHashes, saved, shingle_hashes
from tributary.llm.components import connected_components

SHINGLE = 5
PERCENT = 80  # shared shingles in a hundred that make two documents near duplicates
TREES = 16
DEPTH = 8  # hashes in a tree's sort key
SHALLOWEST = 4  # hashes that candidates share at least
NEIGHBOURS = 64  # how far a document looks ahead in one tree's order
FINE = 512  # hashes that judge the pairs of crowded regions
BLOCK = 2048  # shingles hashed at once
BUCKETS = 1 << 17  # counters that tell frequent shingles from rare ones
_RANDOM = np.random.RandomState(7)
MULTIPLIERS = (_RANDOM.randint(0, 2 ** 31, TREES * DEPTH).astype(np.uint32) * np.uint32(2) + np.uint32(1))


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of hashed words, sorted."""
    return np.unique(shingle_hashes(words, size))


def signature(shingles: np.ndarray, multipliers: np.ndarray = MULTIPLIERS) -> np.ndarray:
    """The least of each of several hashes over a set of shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), BLOCK):
        np.minimum(least, (multipliers[:, None] * low[None, k:k + BLOCK]).min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Each document's set size, a 128-bit key of the set (null if empty) and its MinHash signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, signs = [], [], []
            for text in batch.column(1):
                found = shingle_set(hashes.of(spaced_words(text.as_py())), shingle)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signs.append(signature(found).astype(">u4").tobytes() if len(found) else None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(signs, pa.binary())], names=["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature binary")


def fine_sketches(texts: DataFrame, shingle: int) -> DataFrame:
    """A byte each of ``FINE`` further hashes of a document's set, for estimates with half the deviation."""
    multipliers = np.random.RandomState(8).randint(0, 2 ** 31, FINE).astype(np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [(signature(shingle_set(hashes.of(spaced_words(t.as_py())), shingle), multipliers) & np.uint32(255))
                     .astype(np.uint8).tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "sketch"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, sketch binary")


def forest(sets: DataFrame) -> DataFrame:
    """One row per tree and set: the tree's share of the signature as sort key, and the set's sketch.

    Sets without a ``sketch`` get one byte of every hash of their signature.
    """
    given = "sketch" in sets.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            signs = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(n, TREES, DEPTH * 4)
            sketches = batch.column(3) if given else pa.array(
                [s.tobytes() for s in signs.reshape(n, -1)[:, 3::4]], pa.binary())
            for tree in range(TREES):
                yield pa.record_batch([pa.array(np.full(n, tree, np.int32)), batch.column(0), batch.column(1),
                                       pa.array([s.tobytes() for s in signs[:, tree]], pa.binary()), sketches],
                                      names=["tree", "doc_id", "component", "key", "sketch"])

    return sets.select("doc_id", "component", "signature", *["sketch"] * given).mapInArrow(
        run, "tree int, doc_id long, component long, key binary, sketch binary")


def _root(parent: list[int], node: int) -> int:
    while parent[node] != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node


def candidates(trees: DataFrame, least: float, spanning: bool) -> DataFrame:
    """Pairs of different components that stand close in a tree's order and agree in a share of ``least`` or more.

    Sorting a tree's keys puts those with the longest common prefix side by
    side. A row meets every row of its region (the keys that share the first
    hashes) while the region is small; in a crowded one it meets the
    neighbours that share the most, so the depth follows the crowd. With
    ``spanning``, the most alike pairs that hold a region together stand for
    the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            n = batch.num_rows
            tree = batch.column(0).to_numpy().astype(np.uint32)
            keys = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint32).reshape(n, DEPTH)[:, :SHALLOWEST]
            rows = (np.concatenate([tree[:, None], keys], axis=1), batch.column(1).to_numpy(), batch.column(2).to_numpy(),
                    np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(n, -1))
            if tail is not None:
                rows = tuple(np.concatenate([a, b]) for a, b in zip(tail, rows))
            region, ids, component, sketch = rows
            tail = tuple(x[-NEIGHBOURS:] for x in rows)
            edge = np.flatnonzero((region[1:] != region[:-1]).any(axis=1)) + 1
            ends = np.repeat(np.append(edge, len(ids)), np.diff(np.concatenate([[0], edge, [len(ids)]])))
            lefts, rights, agrees = [], [], []
            left = np.arange(len(ids))
            for step in range(1, NEIGHBOURS + 1):
                left = left[left + step < ends[left]]
                if not len(left):
                    break
                apart = left[component[left] != component[left + step]]
                agree = (sketch[apart] == sketch[apart + step]).mean(axis=1)
                good = agree >= least
                lefts.append(apart[good])
                rights.append(apart[good] + step)
                agrees.append(agree[good])
            if not lefts:
                continue
            left, right, agree = map(np.concatenate, (lefts, rights, agrees))
            if spanning:
                parent, keep = list(range(len(ids))), []
                for k in np.argsort(-agree, kind="stable").tolist():
                    a, b = _root(parent, int(left[k])), _root(parent, int(right[k]))
                    if a != b:
                        keep.append(k)
                        parent[a] = b
                left, right = left[keep], right[keep]
            yield pa.record_batch([pa.array(np.minimum(ids[left], ids[right])), pa.array(np.maximum(ids[left], ids[right]))],
                                  names=["a", "b"])

    ordered = trees.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` in a hundred."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keep, last, last_set = [], None, None
            for k, (a, text_a, text_b) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3))):
                if a != last:
                    last, last_set = a, shingle_set(hashes.of(spaced_words(text_a.as_py())), shingle)
                other = shingle_set(hashes.of(spaced_words(text_b.as_py())), shingle)
                shared = len(np.intersect1d(last_set, other, assume_unique=True))
                if 100 * shared >= percent * (len(last_set) + len(other) - shared):
                    keep.append(k)
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).take(pa.array(keep, pa.int32()))

    first = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = first.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def crowded(sets: DataFrame) -> DataFrame:
    """The doc_id of sets in regions with more rows than ``candidates`` compares and more than one component."""
    width = 4 * DEPTH
    keys = F.array(*[F.substring("signature", 1 + tree * width, 4 * SHALLOWEST) for tree in range(TREES)])
    rows = sets.select("doc_id", "component", F.posexplode(keys).alias("tree", "region"))
    regions = (rows.groupBy("tree", "region")
               .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where((F.col("n") > NEIGHBOURS + 1) & (F.col("low") < F.col("high"))).select("tree", "region"))
    return rows.join(saved(regions, "crowded-regions"), ["tree", "region"], "left_semi").select("doc_id").distinct()


def shingle_counts(texts: DataFrame, shingle: int) -> np.ndarray:
    """How many sets hold a shingle, added up over the shingles that share one of ``BUCKETS`` counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(1):
                found = shingle_set(hashes.of(spaced_words(text.as_py())), shingle)
                counts += np.bincount((found % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    total = (texts.select("doc_id", "text").mapInArrow(run, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[total["bucket"].to_numpy()] = total["n"].to_numpy()
    return counts


def rare_shingles(texts: DataFrame, counts: np.ndarray, shingle: int, percent: int) -> DataFrame:
    """The rarest shingles of each set, one of which any near duplicate of at most its size shares.

    ``rest`` counts the shingles from this one on, in the order from rare to
    frequent that all sets have in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc_id, component, text in zip(*batch.columns):
                found = shingle_set(hashes.of(spaced_words(text.as_py())), shingle)
                n = len(found)
                order = np.argsort(counts[(found % np.uint64(BUCKETS)).astype(np.int64)], kind="stable")
                first = found[order[:n - (percent * n + 99) // 100 + 1]]
                m = len(first)
                yield pa.record_batch([pa.array(first.view(np.int64)), pa.array(np.full(m, doc_id.as_py())),
                                       pa.array(np.full(m, component.as_py())), pa.array(np.full(m, n)),
                                       pa.array(n - np.arange(m))], names=["shingle", "doc_id", "component", "size", "rest"])

    return texts.select("doc_id", "component", "text").mapInArrow(
        run, "shingle long, doc_id long, component long, size long, rest long")


def sharing_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that can share ``percent`` in a hundred; a is the smaller set.

    Sets that share so much have their first common shingle early in both, as
    enough must follow it. In the smaller set it comes so early that only few
    of its shingles are looked up, and what a crowd has in common is
    mostly not among them.
    """
    small = rare.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
    small = small.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "size", "rest")])
    fits = F.expr(f"""component <> component_a and (size_a < size or size_a = size and doc_id_a < doc_id)
        and 100 * size_a >= {percent} * size and {100 + percent} * least(rest, rest_a) >= {percent} * (size + size_a)""")
    return (rare.join(small, "shingle").where(fits)
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id").alias("b")).distinct())


def merged_components(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` (doc_id, component and others) after ``links`` between documents have joined components."""
    side = parts.select(F.col("doc_id").alias("a"), F.col("component").alias("component_a"))
    found = (links.join(side, "a").join(side.toDF("b", "component_b"), "b")
             .select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
    merged = connected_components(found).toDF("component", "merged")
    return parts.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of near duplicates: doc_id, n_shingles, component_id and kept, one row per document.

    A document is the set of its runs of ``shingle`` words (all its words if it
    has fewer). Two documents are linked when their sets share at least
    ``percent`` in a hundred of the shingles that either has. ``component_id``
    is the least doc_id that links lead to, and that document is ``kept``.
    Documents without words are linked with nothing. Documents with equal sets
    count as one from the start, so copies are never compared with each other.
    doc_id is expected to be unique; rows that share one are a single document.
    """
    signed = saved(signatures(docs, shingle), "signatures")
    sets = saved(signed.where(F.col("set_key").isNotNull()).groupBy("set_key")
                 .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "shingle-sets")
    least = percent / 100 - 0.14  # 128 hashes estimate a share of 0.8 with a deviation of 0.035
    pairs = saved(candidates(forest(sets.withColumn("component", F.col("doc_id"))), least, spanning=True), "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(involved, "doc_id", "left_semi"),
                  "candidate-texts")
    links = saved(confirmed(pairs, texts, shingle, percent), "links")
    # What the spanning pairs left apart is compared pair by pair.
    joined = saved(connected_components(links.union(involved.select("doc_id", "doc_id"))).toDF("doc_id", "component"), "components")
    fine = sets.select("doc_id", "signature").join(joined, "doc_id").join(fine_sketches(texts, shingle), "doc_id")
    rest = candidates(forest(saved(fine, "fine-sketches")), percent / 100 - 0.07, spanning=False)  # also four deviations
    rest = saved(rest.join(pairs, ["a", "b"], "left_anti"), "more-candidates")
    parts = merged_components(joined, confirmed(rest, texts, shingle, percent))
    parts = saved(sets.select("set_key", "doc_id", "signature").join(parts, "doc_id", "left")
                  .withColumn("component", F.coalesce("component", "doc_id")), "parts")
    # Where a region holds more sets than were compared, the links still missing are found from the shingles themselves.
    crowd = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .join(parts.select("doc_id", "component").join(crowded(parts), "doc_id", "left_semi"), "doc_id"), "crowd-texts")
    if not crowd.isEmpty():
        rare = saved(rare_shingles(crowd, shingle_counts(crowd, shingle), shingle, percent), "rare-shingles")
        more = saved(sharing_pairs(rare, percent), "sharing-pairs")
        parts = merged_components(parts, confirmed(more, crowd, shingle, percent))
    classes = parts.select("set_key", "component")
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
