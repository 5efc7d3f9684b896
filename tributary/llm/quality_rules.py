"""Quality rules: text statistics and a decision list learned over them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import WordHashes, labelled_sample, saved, shingle_hashes, with_row_id

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a character
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_distinct_words"]
LEAST_WORDS = 20
MOST_REPEATED = 30  # repeated words in a hundred
# What the rules may test, as Spark expressions over the statistics.
MEASURES = {
    "words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "double(n_dup_lines)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "upper_words": "n_upper_words / greatest(n_words, 1)",
    "word_variety": "n_distinct_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Rule:
    """Rows are rejected when every (measure, "<=" or ">", threshold) holds."""

    tests: tuple[tuple[str, str, float], ...]
    precision: float

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(m) <= t if op == "<=" else F.col(m) > t for m, op, t in self.tests))


def repeated_words(words: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside any run of ``window`` words that the text holds twice or more, first ones included."""
    if len(words) <= window:
        return 0
    _, inverse, counts = np.unique(shingle_hashes(words, window), return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[inverse] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over whole texts, one row for each row (row, doc_id, text); a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for text in batch.column(2):
                raw = (text.as_py() or "").encode()
                words = raw.split()
                lines = [line for line in raw.split(b"\n") if line.strip()]
                joined = b"".join(words)
                hashed = hashes.of(words)
                out.append((len(words), len(joined.translate(None, CONTINUATION)),
                            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                            repeated_words(hashed), sum(map(bytes.isupper, words)), len(np.unique(hashed))))
            columns = list(zip(*out)) or [[]] * 7
            yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns)],
                                  names=["row", "doc_id", *STATISTICS])

    return docs.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row long, doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS))


def _best_test(x: np.ndarray, bad: np.ndarray, rows: np.ndarray) -> tuple[float, int, str, float] | None:
    """The threshold test that gains the most for finding bad rows among ``rows``."""
    best, p0, n0 = None, bad[rows].sum(), len(rows)
    base = np.log2(p0 / n0)
    for j in range(x.shape[1]):
        order = rows[np.argsort(x[rows, j], kind="stable")]
        v = x[order, j]
        cut = np.flatnonzero(v[1:] > v[:-1])
        if not len(cut):
            continue
        below = np.cumsum(bad[order])[cut]
        for op, p, n in (("<=", below, cut + 1), (">", p0 - below, n0 - cut - 1)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - base)
            k = int(np.argmax(gain))
            if best is None or gain[k] > best[0]:
                best = (float(gain[k]), j, op, float((v[cut[k]] + v[cut[k] + 1]) / 2))
    return best


def _holds(x: np.ndarray, tests: list[tuple[int, str, float]]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for j, op, t in tests:
        out &= x[:, j] <= t if op == "<=" else x[:, j] > t
    return out


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str], least_precision: float = 0.9,
                least_rows: int = 5, most_rules: int = 20, most_tests: int = 4) -> list[Rule]:
    """Learn an ordered list of rules that reject bad rows, by sequential covering.

    Each rule grows test by test on two thirds of the rows that no earlier rule
    covers, then loses its last tests while that does not harm it on the other
    third. A rule below ``least_precision`` there ends the list. Without bad
    rows, or without good ones, there are no rules.
    """
    rules: list[Rule] = []
    left = np.arange(len(x))
    while len(rules) < most_rules and bad[left].any() and not bad[left].all():
        grow, prune = left[np.arange(len(left)) % 3 > 0], left[::3]
        tests: list[tuple[int, str, float]] = []
        rows = grow
        while len(tests) < most_tests and bad[rows].any() and not bad[rows].all():
            found = _best_test(x, bad, rows)
            if found is None or found[0] <= 0:
                break
            tests.append(found[1:])
            rows = grow[_holds(x[grow], tests)]

        def worth(kept: list[tuple[int, str, float]]) -> float:
            hit = prune[_holds(x[prune], kept)]
            p = bad[hit].sum()
            return (2 * p - len(hit)) / max(1, len(hit))

        while len(tests) > 1 and worth(tests[:-1]) >= worth(tests):
            tests.pop()
        if not tests:
            break
        hit = left[_holds(x[left], tests)]
        check = prune[_holds(x[prune], tests)]
        precision = float(bad[check].mean()) if len(check) else 0.0
        if len(hit) < least_rows or precision < least_precision:
            break
        rules.append(Rule(tuple((names[j], op, t) for j, op, t in tests), precision))
        left = left[~_holds(x[left], tests)]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression: the first rule that holds rejects."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(rule.column(), F.lit(False))
    return out.otherwise(F.lit(True))


def with_measures(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: F.expr(e) for name, e in MEASURES.items()})


def judge_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 50_000) -> DataFrame:
    """Statistics of every document and whether it is kept.

    A document fails the base checks when it has fewer than 20 words or when
    over 30 in a hundred of its words stand in repeated runs of eight. The
    others are kept unless a rule learned from labelled documents (quality 0
    is bad; at most about ``most_labelled`` of them) rejects them. Without
    usable labels the base checks alone decide. Null texts have no words.
    """
    rows = with_measures(saved(text_statistics(with_row_id(docs.select("doc_id", "text"))), "text-statistics"))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    known = (rows.where(~base_failed).join(F.broadcast(labelled_sample(labels, "quality", most_labelled)), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "row").select(*MEASURES, "label").toPandas())
    rules = learn_rules(known[list(MEASURES)].to_numpy(float), known["label"].to_numpy() == 0, list(MEASURES))
    return rows.select("doc_id", *STATISTICS, base_failed.alias("base_failed"), (~base_failed & verdict(rules)).alias("kept"))
