"""Byte-pair encoding against the library that the vocabulary is made for; all texts are made up for the tests."""

import random

import numpy as np
import pytest
import tiktoken

from tributary.llm import byte_pairs


@pytest.fixture(scope="module")
def coders():
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    library = tiktoken.Encoding("library", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    return byte_pairs.BytePairs(ranks), lambda text: np.array(library.encode_ordinary(text), "<u4").tobytes()


ODD = ["", " ", "\n\n  x", "it's we'll ''s", "<|endoftext|>", "日本語のテキスト", "é" * 99, "\x1c\x1d a\x85b", "½ ²3 Ⅷ ١٢", "\x00",
       "a" * 4097, "abc" * 1000, "-=" * 777, " " * 999, "1234567890" * 50]


@pytest.mark.parametrize("leaf", [1, 4, 32])
def test_halves_give_the_library_s_tokens(coders, monkeypatch, leaf):
    monkeypatch.setattr(byte_pairs, "LEAF", leaf)
    coder, library = coders
    coder.known.clear()
    pick = random.Random(leaf)
    texts = ODD + ["".join(pick.choice(letters) for _ in range(pick.choice([5, 40, 600])))
                   for letters in ("ab", "the in", "-=.", "éa日", "0123456789", "\n \t'st") for _ in range(60)]
    for text in texts:
        ids = coder.encode(text)
        assert ids == library(text), text[:80]
        assert coder.decode(ids) == text.encode()


def test_characters_split_alike_with_both_patterns(coders):
    coder, library = coders
    for c in map(chr, range(0x250)):
        for text in (f"a{c}b", f" {c}1{c} ", f"{c}{c}'s", f"  {c}\n"):
            assert coder.matches(text) == coder.split(text)
            assert coder.encode(text) == library(text)


def test_documents_come_back(spark, coders):
    rows = [(k, t, "kept") for k, t in enumerate([*ODD, None, ODD[5], ODD[5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    path = byte_pairs.default_ranks()
    encoded = byte_pairs.encode_documents(docs, path)
    assert encoded.columns == ["doc_id", "token_ids"]
    assert {r["doc_id"]: bytes(r["token_ids"]) for r in encoded.collect()} == {k: coders[1](t or "") for k, t, _ in rows}
    decoded = byte_pairs.decode_documents(encoded, path)
    assert {r["doc_id"]: bytes(r["text_bytes"]).decode() for r in decoded.collect()} == {k: t or "" for k, t, _ in rows}
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(docs.limit(0), path), path).count() == 0
