"""Packing of documents into training sequences of a fixed capacity."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import numbered, saved
from tributary.llm.tokens import END_ID, process_encoder

CAPACITY = 2048


class _Bins:
    """Bins of equal content, kept as (first bin, how many) under the room they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.rooms: list[int] = []
        self.by_room: dict[int, list[tuple[int, int]]] = {}
        self.used: dict[int, int] = {}
        self.steps: list[tuple[int, int, int, int, int]] = []

    def add(self, first: int, n: int, room: int) -> None:
        if n and room:
            if room not in self.by_room:
                insort(self.rooms, room)
                self.by_room[room] = []
            self.by_room[room].append((first, n))

    def take(self, room: int) -> tuple[int, int]:
        runs = self.by_room[room]
        run = runs.pop()
        if not runs:
            del self.by_room[room], self.rooms[bisect_left(self.rooms, room)]
        return run

    def open(self, n: int) -> int:
        self.opened += n
        return self.opened - n

    def put(self, length: int, n: int, each: int, first: int, offset: int) -> None:
        """Place the next ``n`` pieces of this length, ``each`` to a bin from bin ``first`` on."""
        rank = self.used.get(length, 0)
        self.steps.append((length, rank, each, first, offset))
        self.used[length] = rank + n


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Pack ``counts[length]`` pieces of each length; gives the steps and the number of bins.

    At most two pieces above a third of the capacity share a bin: the longest
    one left takes the longest partner that fits. Shorter pieces then go,
    longest first, to the bin with the least room that still holds them. Pieces
    of one length are alike, so the plan works on counts: its size depends on
    the capacity and not on the number of documents. A step (length, rank,
    each, bin, offset) places the pieces of that length from that rank on,
    ``each`` to a bin, starting at the offset.
    """
    bins = _Bins(capacity)
    left = {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at < 0:
            n, partner = left[longest], None
        else:
            partner = large[at]
            n = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        if partner == longest and n == 0:  # one piece of this length is left: look below it
            partner = large[at - 1] if at else None
            n = 1
        first = bins.open(n)
        if partner == longest:
            bins.put(longest, 2 * n, 2, first, 0)
            left[longest] -= 2 * n
        else:
            bins.put(longest, n, 1, first, 0)
            left[longest] -= n
            if partner:
                bins.put(partner, n, 1, first, longest)
                left[partner] -= n
        bins.add(first, n, capacity - longest - (partner or 0))
        large = [x for x in large if left[x]] if partner or not left[longest] else large
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(bins.rooms, length)
            if at < len(bins.rooms):
                room = bins.rooms[at]
                first, n = bins.take(room)
            else:
                room, n = capacity, -(-todo // (capacity // length))
                first = bins.open(n)
            each = room // length
            full = min(n, todo // each)
            if full:
                bins.put(length, full * each, each, first, capacity - room)
                bins.add(first, full, room - each * length)
                todo -= full * each
            if full < n and todo:  # the last few do not fill a bin
                bins.put(length, todo, todo, first + full, capacity - room)
                bins.add(first + full, 1, room - todo * length)
                full, todo = full + 1, 0
            bins.add(first + full, n - full, room)
    return np.array(sorted(bins.steps), np.int64).reshape(-1, 5), bins.opened


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    Only longer documents are cut, and all their pieces but the first are full.
    A null text counts as empty: its document is the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = process_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder(text.as_py()) + end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start) % capacity or capacity
                    out.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start, piece = start + length, piece + 1
            columns = list(zip(*out)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece (with a ``length`` from 1 to ``capacity``) its sequence_id and its offset there.

    Offsets of a sequence run from 0 without gaps. ``pieces`` is read several
    times and must give the same rows each time. No pieces give no sequences.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, _ = packing_plan(counts, capacity)
    keys = [c for c in pieces.columns if c != "length"]
    ranked = numbered(pieces, ["length"], keys, "_rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widest = max(counts.values(), default=0) + 1
        starts = plan[:, 0] * widest + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            step = plan[np.searchsorted(starts, length * widest + rank, side="right") - 1]
            nth = rank - step[:, 1]
            rest = [c for c in batch.schema.names if c != "_rank"]
            yield pa.record_batch([*(batch.column(c) for c in rest), pa.array(step[:, 3] + nth // step[:, 2]),
                                   pa.array(step[:, 4] + nth % step[:, 2] * length)],
                                  names=[*rest, "sequence_id", "offset"])

    kept = ranked.drop("_rank").schema
    return ranked.mapInArrow(place, kept.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences as the plan finds: pieces with their sequence and offset."""
    return pack(saved(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)
