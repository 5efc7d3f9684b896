"""Byte-pair encoding by halves, and decoding, with a ranked vocabulary.

A text is split by a pattern, and every match is encoded for itself. A match is
cut in halves, the halves are encoded, and their tokens are joined. Joining
encodes the bytes around the seam anew, in a window that grows until its first
and last token are the ones that stood there before. What lies outside is then
final: a sequence of tokens is the encoding of its bytes exactly if every two
neighbours are the encoding of theirs (the first merge across a seam would
also happen with the two alone), and each pair of the result stood side by
side in an encoding already. So the work on a match of any length is spread
over a balanced tree, and no part of it is encoded more often than the tree
is deep, except where a change at a seam runs on.

Decoding needs no seams: the bytes of a run of tokens are those of its parts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tributary.llm.common import CACHED_WORDS, kept_by_process

# How the vocabulary's texts were split: English contractions, then runs of
# letters, digits or other marks with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of Latin letters, with the letters and digits written out: it takes half the time.
LATIN_SPLIT = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-zªµºÀ-ÖØ-öø-ɏ]+| ?[0-9²³¹¼-¾]+|"""
                         r""" ?[^\s0-9A-Za-zªµºÀ-ÖØ-öø-ɏ²³¹¼-¾]+|\s+(?!\S)|\s+""")
NOT_LATIN = re.compile("[\x1c-\x1f]|[^\x00-ɏ]")  # Python's own patterns take the first four for white space
NEVER = 1 << 32  # rank of pairs that are no token
SHORT = 64  # bytes up to which searching for the lowest pair is the quickest way
LEAF = 32  # bytes up to which a part is encoded at once
ROWS = 500  # that a task holds encoded or decoded at once
LONG_MATCH = 100  # characters from which a match is not remembered


def default_ranks() -> str:
    """Path of the ranked vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class BytePairs:
    """Encodes and decodes with one vocabulary: lower ranks merge first, ranks are the ids."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split).findall
        self.latin = LATIN_SPLIT.findall if split == SPLIT else None
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    def matches(self, text: str) -> list[str]:
        return (self.latin if self.latin and not NOT_LATIN.search(text) else self.split)(text)

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens of ``data``: the pair of lowest rank merges first, the leftmost of equal ones."""
        size, rank = len(data), self.ranks.get
        if size > SHORT:
            return self._merged_long(data)
        cuts = list(range(size + 1))
        pairs = [rank(data[i:i + 2], NEVER) for i in range(size - 1)]
        while pairs and (low := min(pairs)) != NEVER:
            at = pairs.index(low)
            del cuts[at + 1], pairs[at]
            if at:
                pairs[at - 1] = rank(data[cuts[at - 1]:cuts[at + 1]], NEVER)
            if at < len(pairs):
                pairs[at] = rank(data[cuts[at]:cuts[at + 2]], NEVER)
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _merged_long(self, data: bytes) -> list[bytes]:
        """The same for windows that have grown: a queue of pairs instead of a search for the lowest."""
        ranks, size = self.ranks, len(data)
        ends = list(range(1, size + 1)) + [0]  # of the part that starts here
        starts = list(range(-1, size))  # of the part before the one that starts here
        queue = [(ranks[data[i:i + 2]], i, i + 2) for i in range(size - 1) if data[i:i + 2] in ranks]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has merged with another
            ends[start], ends[middle], starts[end] = end, 0, start
            for left, right in ((starts[start], end), (start, ends[end] if end < size else 0)):
                if left >= 0 and right and (rank := ranks.get(data[left:right])) is not None:
                    heappush(queue, (rank, left, right))
        parts, at = [], 0
        while at < size:
            parts.append(data[at:ends[at]])
            at = ends[at]
        return parts

    def joined(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two neighbours' bytes, from their encodings."""
        before, after = 1, 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            head, tail = left[len(left) - before:], right[:after]
            window = self.merged(b"".join(head + tail))
            open_left = before < len(left) and window[0] != head[0]
            open_right = after < len(right) and window[-1] != tail[-1]
            if not open_left and not open_right:
                return left[:len(left) - before] + window + right[after:]
            before, after = before * (1 + open_left), after * (1 + open_right)

    def halves(self, data: bytes) -> list[bytes]:
        """Tokens of ``data`` by way of its halves, cut at a power of two so that runs of one byte stay aligned."""
        if len(data) <= LEAF:
            return self.merged(data)
        cut = 1 << (len(data) - 1).bit_length() - 1
        return self.joined(self.halves(data[:cut]), self.halves(data[cut:]))

    def _match(self, match: str) -> bytes:
        data = match.encode("utf-8", "replace")
        ids = [self.ranks[data]] if data in self.ranks else [self.ranks[t] for t in self.halves(data)]
        packed = pack(f"<{len(ids)}I", *ids)
        if len(match) < LONG_MATCH:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[match] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        known, encode = self.known.get, self._match
        return b"".join([known(m) or encode(m) for m in self.matches(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _process_coder(path: str, split: str) -> BytePairs:
    return kept_by_process(("byte pairs", path, split), lambda: BytePairs(read_ranks(path), split))


def _mapped(rows: DataFrame, source: str, name: str, path: str, split: str, encode: bool) -> DataFrame:
    """``rows`` with a binary column ``name`` made from ``source``, which comes last."""
    others = [c for c in rows.columns if c not in (source, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _process_coder(path, split)
        work = coder.encode if encode else coder.decode
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                made = [work(v.as_py() or ("" if encode else b"")) for v in part.column(len(others))]
                yield pa.record_batch([*part.columns[:-1], pa.array(made, pa.binary())], names=[*others, name])

    kept = rows.select(*others)
    return rows.select(*others, source).mapInArrow(run, kept.schema.add(name, "binary"))


def encode_documents(docs: DataFrame, ranks: str, split: str = SPLIT) -> DataFrame:
    """Replace ``text`` by ``token_ids``: its ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a ranked vocabulary that every machine has. All
    other columns stay. A null or empty text has no ids. Special tokens are
    ordinary text. Rows are independent, so repeated ones give equal results.
    A column named ``token_ids`` is replaced.
    """
    return _mapped(docs, "text", "token_ids", ranks, split, True)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Replace ``token_ids`` by ``text_bytes``: the bytes that they stand for, UTF-8 for whole texts.

    All other columns stay. Null ids give no bytes; an id that the vocabulary
    lacks fails the job.
    """
    return _mapped(encoded, "token_ids", "text_bytes", ranks, SPLIT, False)
