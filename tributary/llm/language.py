"""Language of documents, by comparing ranks of frequent character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import held_out, shared_with_tasks

LONGEST = 3  # characters of an n-gram
PROFILE = 400  # n-grams of a profile, the most frequent first
UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+").findall


def grams(text: str | None) -> np.ndarray:
    """All n-grams of 1 to 3 characters of a text's words, as numbers; words keep their borders."""
    words = WORDS((text or "").lower())
    if not "".join(words).isalpha():  # numbers such as ½ and ² are no letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if not words:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:]])


def ranked(text: str | None, most: int = PROFILE) -> np.ndarray:
    """A text's most frequent n-grams, the most frequent first and equals in the order of their numbers."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:most]]


class Profiles:
    """Ranks of n-grams in each language."""

    def __init__(self, ranks: dict[str, list[int]]):
        self.languages = sorted(ranks)
        self.known = np.unique(np.concatenate([np.array(r, np.int64) for r in ranks.values()] or [np.zeros(0, np.int64)]))
        self.ranks = np.full((len(self.known) + 1, len(self.languages)), PROFILE, np.int32)
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.known, np.array(ranks[language], np.int64)), k] = np.arange(len(ranks[language]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language whose ranks are least out of place, and how far the next one is behind it.

        The score runs from 0.5 (a tie, which the first name wins) to 1; a text
        without letters is ``und`` with score 0.
        """
        found = ranked(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        ranks = np.where((self.known[at] == found)[:, None], self.ranks[at], PROFILE)
        place = np.arange(len(found))[:, None]
        away = np.where(ranks == PROFILE, PROFILE, np.abs(ranks - place)).sum(axis=0).astype(float)
        best = int(np.argmin(away))
        if len(away) == 1:
            return self.languages[best], 1.0
        second = np.partition(away, 1)[1]
        return self.languages[best], float((second + 1) / (away[best] + second + 2))


def learn_profiles(docs: DataFrame, most_documents: int = 3000) -> Profiles:
    """Each language's most frequent n-grams, from about ``most_documents`` of its documents.

    Only documents outside the held-out fifth with a language teach. They are
    chosen by a hash of their id; their counts are added up by Spark.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                by_language.setdefault(language, []).append(grams(text.as_py()))
            for language, parts in by_language.items():
                found, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                                      names=["lang", "gram", "n"])

    usable = docs.where(F.col("lang").isNotNull() & ~held_out("doc_id"))
    shares = usable.groupBy("lang").count().select("lang", (F.lit(float(most_documents)) / F.col("count")).alias("share"))
    chosen = (usable.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang")  # a row for each language
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000))
    counts = chosen.select("lang", "text").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect()
    ranks: dict[str, list[int]] = {}
    for r in top:
        ranks.setdefault(r["lang"], []).append(r["gram"])
    return Profiles(ranks)


def detect_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score; ``und`` where a text has no letter."""
    shared = shared_with_tasks(docs.sparkSession, profiles)  # a fixed number of n-grams for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared()
        for batch in batches:
            found = [known.closest(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
