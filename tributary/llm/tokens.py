"""Token ids of documents: encoding, and ORC files of ids with indexes on the document id."""

from __future__ import annotations

import json
import os
import re
import sys
import zlib
from collections.abc import Iterator
from struct import pack
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.common import saved

END_ID = 0  # closes every document
REMEMBERED = 400_000  # words of each of an encoder's two memories
# Pieces across which a byte-level tokenizer that splits words itself never
# joins characters: white space goes with what follows it, and a run of Latin
# letters ends at a space or an ASCII mark.
PIECES = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\s!-/:-@\[-`{-~]|\Z)|\s*\S+|\s+").findall
# Python counts these separators as white space, the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]").search


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class Words(dict):
    """Token ids of words, encoded on first sight.

    When the memory is full it becomes the older one, and words met again move
    back from there: frequent words stay, rare ones are forgotten.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.older, self.letters = tokenizer, {}, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():  # one word to the tokenizer
                spelled = piece.encode().decode("latin-1").translate(self.letters)
                found = [t.id for t in self.tokenizer.model.tokenize(spelled)]
            else:
                found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit token ids.

    Words are encoded once and remembered where the tokenizer treats words
    separately; other tokenizers encode whole texts. A text that holds one of
    the tokenizer's special tokens is always encoded whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        split, model = config.get("pre_tokenizer") or {}, config["model"]
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not config.get("normalizer")
                        and model.get("type") == "BPE" and not model.get("dropout"))
        self.special = [t["content"] for t in config.get("added_tokens", [])]
        self.words = Words(self.tokenizer)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(s in text for s in self.special) or SEPARATORS(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, PIECES(text)))


def process_encoder(path: str) -> Encoder:
    """The encoder of this worker process, with the words it knows.

    A task's functions arrive anew each time, so it is kept where modules are.
    """
    kept = vars(sys.modules.setdefault("tributary_encoders", ModuleType("tributary_encoders")))
    if path not in kept:
        kept[path] = Encoder(path)
    return kept[path]


def encode(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Documents (doc_id, text) as (doc_id, tokens), each closed by ``end_id``; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = process_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            coded = [encoder(t.as_py()) + end for t in batch.column(1)]
            ends = np.cumsum([0] + [len(c) // 4 for c in coded], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(coded), "<i4"))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), ids)],
                                  names=["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, tokens array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode documents and write ORC files of (doc_id, tokens) in ascending doc_id order.

    Each file holds one range of ids. ORC packs the ids as run-length coded
    integers and keeps row indexes and a Bloom filter of doc_id per stripe, so
    readers share a file by stripes and skip those without the ids they seek.
    Rows without a doc_id come first; rows that share one stay together.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (encode(ordered, tokenizer, end_id).write
     .option("compression", "zstd").option("orc.create.index", "true").option("orc.row.index.stride", "1000")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, tokens) of files that ``write_token_files`` wrote."""
    return spark.read.schema("doc_id long, tokens array<int>").orc(path)


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream of all ids, read back from the files.

    Gives doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(2)
            ends = tokens.offsets.to_numpy()
            ids = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<u4")).cast("B")
            crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)),
                                   pa.array(crcs, pa.int64()), batch.column(3), batch.column(4)],
                                  names=["file", "doc_id", "n_tokens", "ids_crc32", "part", "place"])

    # Tasks share a file by parts; within a part rows come as they are stored.
    rows = read_token_files(spark, path).select(
        F.col("_metadata.file_path").alias("file"), "doc_id", "tokens",
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"))
    spans = saved(rows.mapInArrow(run, "file string, doc_id long, n_tokens long, ids_crc32 long, part long, place long"),
                  "token-spans")
    # One row for each file: files hold ascending ranges of ids.
    files = (spans.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
             .withColumn("file_start", F.coalesce(
                 F.sum("n").over(Window.orderBy(F.asc_nulls_first("first_id"), "file")
                                 .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    in_file = (Window.partitionBy("file").orderBy("part", "place")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
            .join(files.select("file", "file_start"), "file")
            .select("doc_id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"))
