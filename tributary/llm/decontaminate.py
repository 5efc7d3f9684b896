"""Benchmark passages inside documents, found by a prefix-filtered join of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import WordHashes, saved, shingle_hashes, with_row_id

WINDOW = 13  # words that must agree in a row
SHINGLE = 5  # words of a join token
FILTER_BITS = 25  # the shingle filter holds 2 ** 25 bits (4 MB), whatever the benchmark's size
FILTER_BLOCK = 32768  # bits in one block of Spark's bitmap functions
# Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))


def alphanumeric_words(text: str | None) -> list[bytes]:
    """A text's words for comparison, case and punctuation aside."""
    return (text or "").encode().translate(LETTERS).split()


def _filter_slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(32) & mask).astype(np.int64)


def benchmark_shingles(items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Shingles of items (row, text): row, pos, hash, size (words of the shingle) and n_words.

    Items shorter than a shingle are one shingle; those without words have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = hashes.of(alphanumeric_words(text))
                size = min(shingle, len(words))
                for pos, h in enumerate(shingle_hashes(words, shingle).astype(np.int64).tolist()):
                    out.append((row, pos, h, size, len(words)))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()))],
                names=["item", "item_pos", "hash", "size", "item_words"])

    return items.select("row", "text").mapInArrow(run, "item long, item_pos int, hash long, size int, item_words int")


def shingle_filter(shingles: DataFrame) -> np.ndarray:
    """A Bloom filter of the shingles' hashes, of fixed size, as bytes of bits."""
    mask = (1 << FILTER_BITS) - 1
    slots = shingles.select(F.explode(F.array(F.col("hash").bitwiseAND(F.lit(mask)),
                                              F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(mask)))).alias("slot"))
    blocks = (slots.groupBy((F.col("slot") / FILTER_BLOCK).cast("int").alias("block"))
              .agg(F.bitmap_construct_agg((F.col("slot") % FILTER_BLOCK)).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for b in blocks:
        bits[b["block"] * FILTER_BLOCK // 8:(b["block"] + 1) * FILTER_BLOCK // 8] = np.frombuffer(b["bits"], np.uint8)
    return bits


def _document_shingles(docs: DataFrame, bits, sizes: list[int]) -> DataFrame:
    """Each document's word count and its shingles that pass the filter; the text too if there are any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), bits.value
        for batch in batches:
            counts, texts, found, places, lengths = [], [], [], [], []
            for text in batch.column(2):
                text = text.as_py()
                words = hashes.of(alphanumeric_words(text))
                hit, at, run_lengths = [], [], []
                for size in sizes:
                    if len(words) < size:
                        continue
                    h = shingle_hashes(words, size)
                    a, b = _filter_slots(h)
                    pos = np.flatnonzero(table[a >> 3] >> (a & 7).astype(np.uint8) & 1)
                    pos = pos[(table[b[pos] >> 3] >> (b[pos] & 7).astype(np.uint8) & 1).astype(bool)]
                    h = h[pos].astype(np.int64)
                    # A word that repeats gives equal shingles side by side: they are one run.
                    first = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (pos[1:] != pos[:-1] + 1))[:len(h)])
                    hit.append(h[first])
                    at.append(pos[first].astype(np.int32))
                    run_lengths.append(np.diff(np.append(first, len(h))).astype(np.int32))
                n = sum(map(len, hit))
                counts.append(len(words))
                texts.append(text if n else None)
                found.append(np.concatenate(hit) if n else None)
                places.append(np.concatenate(at) if n else None)
                lengths.append(np.concatenate(run_lengths) if n else None)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                                   pa.array(texts, pa.string()), pa.array(found, pa.list_(pa.int64())),
                                   pa.array(places, pa.list_(pa.int32())), pa.array(lengths, pa.list_(pa.int32()))],
                                  names=["row", "doc_id", "n_words", "text", "hashes", "places", "lengths"])

    return docs.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row long, doc_id long, n_words long, text string, hashes array<long>, places array<int>, "
             "lengths array<int>")


def _rarest(shingles: DataFrame, frequency: DataFrame, window: int, shingle: int) -> DataFrame:
    """The prefix of every item window: its rarest shingle, which a document that holds the window must hold.

    Equal shingles side by side are one run: item, item_pos (where it starts), item_length and hash.
    """
    side = Window.partitionBy("item").orderBy("item_pos")
    new = F.coalesce(F.lag("hash").over(side) != F.col("hash"), F.lit(True))
    runs = shingles.withColumn("run", F.sum(new.cast("int")).over(side))
    runs = runs.groupBy("item", "run").agg(F.min("item_pos").alias("start"), F.count("*").cast("int").alias("item_length"))
    shingles = shingles.withColumn("run", F.sum(new.cast("int")).over(side)).join(runs, ["item", "run"])
    ranked = shingles.join(frequency, "hash", "left").withColumn("frequency", F.coalesce("frequency", F.lit(0)))
    ahead = Window.partitionBy("item").orderBy("item_pos").rowsBetween(0, window - shingle)
    starts = F.col("item_pos") <= F.greatest(F.col("item_words") - window, F.lit(0))
    least = F.min(F.struct("frequency", "start", "hash", "item_length")).over(ahead)
    return (ranked.withColumn("least", least).where(starts & (F.col("least.frequency") > 0))
            .select("item", F.col("least.start").alias("item_pos"), "least.item_length", "least.hash").distinct())


def _shifts(place: Column, length: Column, item_pos: Column, item_length: Column) -> Column:
    """How far items are to be shifted so that a run of theirs meets a document's in every way that matters.

    Runs longer than one shingle hold a single word. A window that leaves the
    run on one side aligns the runs' ends there; windows within it all say
    the same, so the item's run is laid along the document's without gaps.
    """
    start, end = place - item_pos, place + length - item_pos - item_length
    return F.array_distinct(F.concat(F.sequence(start, F.greatest(start, end), item_length), F.array(end)))


def _verify(aligned: DataFrame, window: int) -> DataFrame:
    """Compare documents and items word by word where they are aligned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text, pairs in zip(*(batch.column(k).to_pylist() for k in range(3))):
                words, held, items = alphanumeric_words(text), set(), {}
                for pair, shift in ((p, s) for p in pairs for s in p["shifts"]):
                    item = items.get(pair["item"])
                    if item is None:
                        item = items[pair["item"]] = (alphanumeric_words(pair["item_text"]), pair["item_id"], [False])
                    needed = min(window, len(item[0]))
                    first, run_length = max(0, -shift), 0
                    for k in range(first, min(len(item[0]), len(words) - shift) + 1):
                        same = k < len(item[0]) and k + shift < len(words) and item[0][k] == words[k + shift]
                        if same:
                            run_length += 1
                            continue
                        if run_length >= needed:
                            held.update(range(k - run_length + shift, k + shift))
                            item[2][0] = True
                        run_length = 0
                out.append((row, len(held), sorted({str(i[1]) for i in items.values() if i[2][0] and i[1] is not None})))
            rows, hits, ids = zip(*out) if out else ([], [], [])
            yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(hits, pa.int64()),
                                   pa.array(ids, pa.list_(pa.string()))], names=["row", "n_hit", "items"])

    return aligned.mapInArrow(run, "row long, n_hit long, items array<string>")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE,
                      percent: int = 5) -> DataFrame:
    """How much of each document repeats benchmark items: doc_id, n_words, n_hit, items, contaminated.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. Document words inside any occurrence of a window count as hit, and
    a document is contaminated when at least ``percent`` in a hundred of its
    words are. ``items`` lists the ids of items with windows in the document.

    Shingles are ordered by how often the whole corpus holds them. Every window
    joins by its rarest shingle alone; the two positions then align item and
    document, and the words decide. Null texts have no words. Each row of
    ``docs`` gives one row, also where doc_ids repeat; items without an id mark
    words but are not listed.
    """
    spark = docs.sparkSession
    items = saved(with_row_id(benchmark.select(F.col("item_id"), "text")), "benchmark-items")
    shingles = saved(benchmark_shingles(items, window, shingle), "benchmark-shingles")
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())
    bits = spark.sparkContext.broadcast(shingle_filter(shingles))
    kept = saved(_document_shingles(with_row_id(docs.select("doc_id", "text")), bits, sizes), "document-shingles")
    known = shingles.select("hash").distinct()
    places = (kept.where(F.col("hashes").isNotNull())
              .select("row", F.explode(F.arrays_zip("hashes", "places", "lengths")).alias("s"))
              .select("row", F.col("s.hashes").alias("hash"), F.col("s.places").alias("place"), F.col("s.lengths").alias("length")))
    frequency = places.groupBy("hash").agg(F.sum("length").alias("frequency")).join(known, "hash", "left_semi")
    prefixes = _rarest(shingles, frequency, window, shingle)
    aligned = (places.join(prefixes, "hash")
               .select("row", "item", F.explode(_shifts(*map(F.col, ("place", "length", "item_pos", "item_length")))).alias("shift"))
               .groupBy("row", "item").agg(F.collect_set("shift").alias("shifts"))
               .join(items.select(F.col("row").alias("item"), F.col("item_id").cast("string"),
                                  F.col("text").alias("item_text")), "item")
               .groupBy("row").agg(F.collect_list(F.struct("item", "item_id", "item_text", "shifts")).alias("pairs")))
    found = _verify(kept.select("row", "text").join(aligned, "row").select("row", "text", "pairs"), window)
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (kept.select("row", "doc_id", "n_words").join(found, "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * percent)).alias("contaminated")))
