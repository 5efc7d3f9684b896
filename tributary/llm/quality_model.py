"""A quality classifier: a factorisation machine over words, text structure and metadata."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import WordHashes, labelled_sample, shared_with_tasks

BUCKETS = 1 << 16  # hashed words and pairs of neighbours share these; the statistics follow after them
STEPS = 24  # levels of each statistic
STATISTICS = 9
FEATURES = BUCKETS + STATISTICS * STEPS
FACTORS = 8
SYMBOLS = b"#*$%&|<>!"


def _level(share: float) -> int:
    """A share on a scale that is fine near 0: 0, then up to 1 in steps of about a factor of 1.5."""
    return 0 if share <= 0 else max(1, min(STEPS - 1, STEPS - 1 + round(2.5 * math.log(min(share, 1.0)))))


def features(text: str | None, hashes: WordHashes, metadata: float | None = None) -> np.ndarray:
    """Numbers of a text's features: its distinct words and one level of each statistic.

    ``metadata`` is one number known about the document, such as its length;
    None is a level of its own.
    """
    raw = (text or "").encode()
    words = raw.split()
    lines = raw.split(b"\n")
    n, chars = max(1, len(words)), max(1, len(raw))
    hashed = hashes.of(words)
    distinct = np.unique(hashed)
    levels = [
        min(STEPS - 1, round(2 * math.log(len(words) + 1))),
        min(STEPS - 1, round(2 * len(raw) / n)),
        _level((len(raw) - len(raw.translate(None, SYMBOLS))) / chars),
        _level(sum(map(bytes.isupper, words)) / n),
        _level(1 - len(distinct) / n),
        _level(1 - len(set(lines)) / len(lines)),
        _level(int((hashed[1:] == hashed[:-1]).sum()) / n),
        _level((len(raw) - len(raw.translate(None, b"0123456789"))) / chars),
        0 if metadata is None or metadata != metadata else 1 + min(STEPS - 2, round(math.log(abs(metadata) + 1))),
    ]
    words_at = np.unique(distinct & np.uint64(BUCKETS - 1)).astype(np.int64)
    return np.concatenate([words_at, BUCKETS + np.arange(STATISTICS) * STEPS + levels])


def _values(lengths: np.ndarray) -> np.ndarray:
    """Feature values: a document's words weigh together what one statistic weighs."""
    out = np.repeat(1 / np.sqrt(np.maximum(1, lengths - STATISTICS)), lengths)
    ends = np.cumsum(lengths)
    for k in range(1, STATISTICS + 1):
        out[ends - k] = 1.0
    return out.astype(np.float32)


@dataclass
class FactorisationMachine:
    """bias + sum of w x + sum over pairs of <v_i, v_j> x_i x_j, squashed to 0..1."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scores of documents whose features follow one another in ``at``; linear in their number.

        The sum over pairs is half of (sum of v x) squared less the sum of (v x) squared.
        """
        x, starts = _values(lengths), np.cumsum(lengths) - lengths
        vx = self.factors[at] * x[:, None]
        total = np.add.reduceat(vx, starts)
        pairs = (total ** 2).sum(axis=1) - np.add.reduceat((vx ** 2).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[at] * x, starts)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30).astype(float)))


def train(documents: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 256,
          rate: float = 0.1, decay: float = 1e-5, seed: int = 11) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss; both classes weigh the same.

    Without documents, or with one class alone, every score is the share of
    label 1 (one half if there is none).
    """
    random = np.random.RandomState(seed)
    share = float(labels.mean()) if len(labels) else 0.5
    model = FactorisationMachine(float(np.log((share + 1e-3) / (1 - share + 1e-3))), np.zeros(FEATURES, np.float32),
                                 np.zeros((FEATURES, FACTORS), np.float32))
    if share in (0.0, 1.0) or not len(labels):
        return model
    model.bias = 0.0
    model.factors = random.normal(0, 0.02, (FEATURES, FACTORS)).astype(np.float32)
    class_weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    seen_w, seen_v, seen_b = np.full(FEATURES, 1e-6, np.float32), np.full((FEATURES, FACTORS), 1e-6, np.float32), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(documents))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            lengths = np.array([len(documents[r]) for r in rows])
            at = np.concatenate([documents[r] for r in rows])
            x, starts = _values(lengths), np.cumsum(lengths) - lengths
            error = ((model.score(at, lengths) - labels[rows]) * class_weight[rows] / len(rows)).astype(np.float32)
            vx = model.factors[at] * x[:, None]
            slope = np.repeat(error, lengths) * x
            slope_v = slope[:, None] * (np.repeat(np.add.reduceat(vx, starts), lengths, axis=0) - vx)
            used, inverse = np.unique(at, return_inverse=True)
            g = np.bincount(inverse, slope, len(used)) + decay * model.weights[used]
            gv = np.stack([np.bincount(inverse, slope_v[:, f], len(used)) for f in range(FACTORS)], axis=1)
            gv += decay * model.factors[used]
            seen_w[used] += g ** 2
            seen_v[used] += gv ** 2
            seen_b += float(error.sum()) ** 2
            model.weights[used] -= rate * g / np.sqrt(seen_w[used])
            model.factors[used] -= rate / 4 * gv / np.sqrt(seen_v[used])
            model.bias -= rate * float(error.sum()) / math.sqrt(seen_b)
    return model


def fit(docs: DataFrame, labels: DataFrame, metadata: str | None = None, most_labelled: int = 15_000) -> FactorisationMachine:
    """Learn quality from at most about ``most_labelled`` labelled documents outside the held-out fifth."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [features(t.as_py(), hashes, m) for t, m in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1),
                                   pa.array([f.astype("<i4").tobytes() for f in found], pa.binary())],
                                  names=["doc_id", "label", "features"])

    known = F.broadcast(labelled_sample(labels, "quality", most_labelled))  # bounded by most_labelled
    rows = (docs.select(F.col("doc_id").cast("long"), "text", _metadata(metadata)).join(known, "doc_id")
            .select("doc_id", "label", "text", "metadata")
            .mapInArrow(run, "doc_id long, label int, features binary").toPandas()
            .sort_values(["doc_id", "features"]))
    return train([np.frombuffer(f, "<i4").astype(np.int64) for f in rows["features"]], rows["label"].to_numpy())


def _metadata(name: str | None):
    return (F.col(name) if name else F.lit(None)).cast("double").alias("metadata")


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: str | None = None) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from 0 to 1: higher where label 1 is likelier.

    Whole texts are scored; null and empty texts get the score of no words.
    """
    shared = shared_with_tasks(docs.sparkSession, model)  # a fixed number of features
    name = "quality_score"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, machine = WordHashes(), shared()
        for batch in batches:
            scores: list[float] = []
            found, size = [], 0
            for text, m in zip(batch.column("text"), batch.column("_metadata_value").to_pylist()):
                found.append(features(text.as_py(), hashes, m))
                size += len(found[-1])
                if size > 200_000:
                    scores.extend(machine.score(np.concatenate(found), np.array(list(map(len, found)))))
                    found, size = [], 0
            if found:
                scores.extend(machine.score(np.concatenate(found), np.array(list(map(len, found)))))
            kept = [c for c in batch.schema.names if c != "_metadata_value"]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], names=[*kept, name])

    rows = docs.drop(name).withColumn("_metadata_value", _metadata(metadata))
    return rows.mapInArrow(run, docs.drop(name).schema.add(name, "double"))
