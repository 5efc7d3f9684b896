"""Corpus operators against brute force on small rows; all texts here are made up for the tests."""

import collections
import os
import random
import struct
import subprocess
import sys
import time
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tributary.llm import (
    common,
    components,
    decontaminate,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    sharding,
    tokens,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{a}{b}" for a in "bcdfgklmnprst" for b in "aeiou"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def documents(spark, texts, first=1):
    return spark.createDataFrame([(first + k, t, "en", "s", None if t is None else len(t)) for k, t in enumerate(texts)], DOCS)


ODD = [None, "", " ", "\n\n", "one", "one", "a  b\n \nc\t", prose(1, 4000), "é" * 50, "<|endoftext|> it's"]


def test_components_of_a_chain_and_of_a_hub(spark):
    chain = [(k, k + 1) for k in range(40)]
    hub = [(100, k) for k in range(101, 160)] + [(500, 500)]
    links = spark.createDataFrame(chain + hub, "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {500: 500}
    assert components.connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates_match_brute_force(spark, shingle):
    texts = list(ODD)
    for k in range(25):
        base = prose(k, 120).split()
        texts.append(" ".join(base))
        for copy in range(k % 5):
            edited = list(base)
            for _ in range(copy * 2):
                edited[random.Random(k * 7 + copy).randrange(120)] = f"edit{copy}"
            texts.append(" ".join(edited).upper() if copy == 1 else " ".join(edited))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    part = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = part[i], part[j]
                part = [min(a, b) if p in (a, b) else p for p in part]
    rows = near_duplicates.near_duplicates(documents(spark, texts, 0), shingle).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        k: (len(s), part[k], part[k] == k) for k, s in enumerate(sets)}


def test_a_template_links_all_its_versions(spark):
    template = prose(1, 160)
    # Each version is near the template alone: 156 of 192 shingles, but 156 of 228 with another version.
    versions = [f"{template} " + " ".join(f"own{k}x{i}" for i in range(36)) for k in range(3000)]
    rows = near_duplicates.near_duplicates(documents(spark, [*versions, template], 0)).collect()
    assert {r["component_id"] for r in rows} == {0} and [r["doc_id"] for r in rows if r["kept"]] == [0]


def test_encoding_equals_the_library():
    encoder = tokens.Encoder(tokens.default_tokenizer())
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    pick = random.Random(3)
    parts = [*"ab'st \n\t\r.,!12²½éΩ中　\x1c_-", "'ll", " the", "don't", "<|endoftext|>"]
    for text in [t for t in ODD if t] + ["".join(pick.choice(parts) for _ in range(9)) for _ in range(3000)]:
        assert np.frombuffer(encoder(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def ids_of(texts):
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    return [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_files_give_back_every_document(spark, tmp_path):
    docs = documents(spark, ODD).orderBy("text")
    tokens.write_token_files(docs, str(tmp_path / "ids"), tokens.default_tokenizer())
    ids = ids_of(ODD)
    rows = {r["doc_id"]: r["tokens"] for r in tokens.read_token_files(spark, str(tmp_path / "ids")).collect()}
    assert rows == {k + 1: i for k, i in enumerate(ids)}
    spans = {r["doc_id"]: tuple(r)[1:] for r in tokens.token_spans(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for k, i in enumerate(ids):
        assert spans[k + 1] == (start, len(i), crc(i))
        start += len(i)


def test_packing_fills_sequences_without_gaps(spark):
    texts = ODD + [prose(k, 3 + 7 * k) for k in range(60)] + ["same"] * 30
    ids = ids_of(texts)
    rows = packing.pack_documents(documents(spark, texts, 0), tokens.default_tokenizer(), capacity=300).collect()
    bins = collections.defaultdict(list)
    for r in rows:
        assert crc(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]) == r["ids_crc32"]
        assert r["length"] == 300 or r["piece"] == 0
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 300


def test_packing_plan_is_tight():
    pick = random.Random(1)
    for _ in range(200):
        capacity = pick.choice([7, 30, 100])
        counts = {pick.randrange(1, capacity + 1): pick.randrange(1, 40) for _ in range(12)}
        steps, bins = packing.packing_plan(counts, capacity)
        need = -(-sum(n * c for n, c in counts.items()) // capacity)
        assert need <= bins <= 1.5 * need + sum(c for n, c in counts.items() if 2 * n > capacity)
        assert {s[0] for s in steps.tolist()} == set(counts)
    assert packing.packing_plan({}, 8)[1] == 0


def test_quality_statistics_and_rules(spark):
    texts = ODD + ["a b c d e f g h " * 3, "x\nx\n y\nx", "#$ <b> " + prose(2, 30)]
    labelled = [(prose(k, 60) if k % 2 else " ".join(w + "###" for w in prose(k, 60).split())) for k in range(200)]
    docs = documents(spark, texts + labelled)
    first = len(texts) + 1
    labels = spark.createDataFrame([(first + k, k % 2) for k in range(200)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert len(rows) == len(texts) + 200
    for k, t in enumerate(texts, 1):
        w = (t or "").encode().split()
        runs = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        inside = {j for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (rows[k]["n_words"], rows[k]["word_chars"], rows[k]["n_repeat_words"]) == (
            len(w), sum(len(x.decode()) for x in w), len(inside))
    assert rows[len(ODD) + 2]["n_dup_lines"] == 2
    assert all(rows[first + k]["kept"] == bool(k % 2) for k in range(200))
    without = quality_rules.judge_quality(docs, labels.limit(0))
    assert without.where("kept = base_failed").count() == 0


def test_quality_model_learns_and_scores_odd_rows(spark):
    good, bad = [prose(k, 80) for k in range(150)], [prose(k, 80).upper() + "!!" for k in range(150)]
    docs = documents(spark, ODD + good + bad)
    first = len(ODD) + 1
    labels = spark.createDataFrame([(first + k, int(k < 150)) for k in range(300)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels, "n_chars")
    scores = {r["doc_id"]: r["quality_score"] for r in quality_model.score_quality(docs, model, "n_chars").collect()}
    assert len(scores) == len(ODD) + 300 and all(0 <= s <= 1 for s in scores.values())
    held = [k for k in range(300) if zlib.crc32(str(first + k).encode()) % 5 == 0]
    assert all((scores[first + k] >= 0.3) == (k < 150) for k in held)
    untaught = quality_model.fit(docs, labels.limit(0))
    assert quality_model.score_quality(docs, untaught).where("quality_score = 0.5").count() == docs.count()


def test_pairwise_terms_equal_the_plain_sum():
    random_state = np.random.RandomState(0)
    at = quality_model.features("a b c d", quality_model.WordHashes(), 3.0)
    model = quality_model.FactorisationMachine(0.1, random_state.normal(size=quality_model.FEATURES).astype("f4"),
                                               random_state.normal(0, .2, (quality_model.FEATURES, 8)).astype("f4"))
    x = quality_model._values(np.array([len(at)]))
    total = model.bias + sum(model.weights[i] * v for i, v in zip(at, x))
    total += sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(len(at)) for j in range(i))
    assert model.score(at, np.array([len(at)]))[0] == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-4)


def test_languages(spark):
    english = ["the cat and the dog went to the old house in the town " * 2] * 20
    german = ["der hund und die katze gingen in das alte haus der stadt " * 2] * 20
    rows = [(k, t, lang) for k, (t, lang) in enumerate([(t, "en") for t in english] + [(t, "de") for t in german])]
    docs = spark.createDataFrame(rows + [(98, None, None), (99, "12 !", "en"), (97, "Die Katze", None)],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.detect_language(docs, language.learn_profiles(docs)).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows)
    assert (found[98]["lang_pred"], found[99]["lang_pred"], found[97]["lang_pred"]) == ("und", "und", "de")
    empty = language.learn_profiles(docs.limit(0))
    assert {r["lang_pred"] for r in language.detect_language(docs, empty).collect()} == {"und"}


def test_benchmark_overlap_matches_brute_force(spark):
    items = [prose(50, 40), prose(51, 14), "two words", None, "", prose(50, 40), "One"]
    texts = ODD + [prose(60, 30) + " " + items[0].upper() + ", " + prose(61, 900), items[1], "x two, words one",
                   " ".join(items[0].split()[5:17]), " ".join(items[0].split()[5:18])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.benchmark_overlap(documents(spark, texts), benchmark).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in rows}
    for k, t in enumerate(texts, 1):
        words, hit, held = decontaminate.alphanumeric_words(t), set(), set()
        for i, item in enumerate(items):
            w = decontaminate.alphanumeric_words(item)
            n = min(13, len(w))
            for a in range(len(w) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == w[a:a + n]:
                        hit |= set(range(b, b + n))
                        held.add(str(i))
        assert found[k] == (len(words), len(hit), sorted(held), len(hit) > 0 and 20 * len(hit) >= len(words))
    assert decontaminate.benchmark_overlap(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_words_need_few_alignments(spark):
    """One word a hundred thousand times against items that repeat it, alone and between others."""
    items = [(1, "w " * 400), (2, "x y " + "w " * 12 + "z"), (3, "w " * 12), (4, "q " + "w " * 30), (5, "v " * 20)]
    texts = ["w " * 100_000, "a x y " + "w " * 12 + "z b", "a q " + "w " * 40 + "b", "w " * 12 + "c", "x y " + "w " * 13 + "z", "w " * 11]
    want = []
    for text in texts:
        words, hit, ids = text.split(), set(), set()
        for item, line in items:
            line = line.split()
            windows = {tuple(line[i:i + 13]) for i in range(max(1, len(line) - 12))}
            size = min(13, len(line))
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    ids.add(str(item))
        want.append((len(words), len(hit), sorted(ids)))
    found = decontaminate.benchmark_overlap(documents(spark, texts, 0), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in found.orderBy("doc_id").collect()] == want


def test_models_need_no_library_on_executors(spark, tmp_path):
    """What tasks get can be opened and used where the package cannot be imported."""
    profiles = language.Profiles({"xx": language.ranked("abc abd").tolist(), "yy": language.ranked("uvw").tolist()})
    known = [quality_model.features(t, common.WordHashes(), None) for t in ("good words", "bad")]
    machine = quality_model.train(known * 4, np.array([1, 0] * 4))
    for thing, call in ((profiles, "thing.closest('abc')[0]"), (machine, f"round(float(thing.score(np.array({known[0].tolist()}), np.array([{len(known[0])}]))[0]))")):
        (tmp_path / "thing").write_bytes(cloudpickle.dumps(thing))
        code = f"import pickle, numpy as np; thing = pickle.load(open('thing', 'rb')); print({call})"
        env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
        done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
        assert done.stdout.strip() in ("xx", "1"), done.stderr


def test_only_letters_have_a_language(spark):
    profiles = language.Profiles({"xx": language.ranked("abc").tolist()})
    assert [profiles.closest(t)[0] for t in ("½ ²", "12_3", None, "x²", "Ⅷ", "日")] == ["und", "und", "und", "xx", "und", "xx"]


def test_repeated_ids_keep_their_place_in_token_files(spark, tmp_path):
    texts = {(5, "a much longer text than the other one"), (5, "short"), (5, ""), (1, "first")}
    tokens.write_token_files(spark.createDataFrame(sorted(texts), "doc_id long, text string").coalesce(1), f"{tmp_path}/t", tokens.default_tokenizer())
    stream = [t for r in sorted(tokens.read_token_files(spark, f"{tmp_path}/t").collect(), key=lambda r: r["doc_id"]) for t in r["tokens"]]
    for r in tokens.token_spans(spark, f"{tmp_path}/t").collect():
        ids = stream[r["start"]:r["start"] + r["n_tokens"]]
        assert zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) == r["ids_crc32"]


def test_passages_with_clashing_columns(spark):
    passage = "\n".join(prose(k, 20) for k in range(4))
    docs = documents(spark, [passage, passage + "\nend"]).selectExpr("*", "'f' AS fates", "9 AS removed_lines")
    found = line_dedup.remove_repeated_passages(docs)
    assert found.columns == docs.columns
    assert [(r["text"], r["fates"], r["removed_lines"]) for r in found.orderBy("doc_id").collect()] == [(passage, "f", 0), ("end", "f", 4)]


def test_repeated_passages_go_and_short_lines_stay(spark):
    passage = "\n".join(prose(70 + k, 18) for k in range(4))
    long_line = prose(80, 60)
    texts = ODD + [f"first\n{passage}\nend", f"{passage}\n{prose(1, 9)}\nfirst", f"own\n{long_line}", f"{long_line}\nother",
                   f"{passage}\n{passage}", passage]
    cleaned = line_dedup.remove_repeated_passages(documents(spark, texts))
    found = {r["doc_id"]: r for r in cleaned.collect()}
    n = len(ODD)
    assert [found[k + 1]["text"] for k in range(n)] == ODD
    assert [found[n + k]["text"] for k in range(1, 7)] == [texts[n], f"{prose(1, 9)}\nfirst", texts[n + 2], "other", "", ""]
    assert found[n + 2]["n_chars"] == len(found[n + 2]["text"]) and found[n + 2]["removed_lines"] == 4
    assert cleaned.columns == ["doc_id", "text", "lang", "source", "n_chars", "removed_lines"]
    assert "ArrowEvalPython" not in cleaned._jdf.queryExecution().toString()


def test_shards_only_give_rows_to_a_new_one(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 7 = 0, null, repeat('x', int(id % 50))) text")
    placed = sharding.place_documents(docs, sharding.uniform_tree(8), sharding.uniform_tree(9)).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) and 400 < len(s) < 600 for s in slots.values()) and len(slots) == 8
    assert 300 < sum(r["grown_shard"] == 8 for r in placed) < 600
    weighted = {"a": {"r": {0: 3.0, 1: 1.0}}, "b": {"r": {2: 4.0}}}
    counts = collections.Counter(r[0] for r in docs.select(sharding.shard_of("doc_id", weighted)).collect())
    assert counts[2] == pytest.approx(2000, rel=0.1) and counts[0] == pytest.approx(1500, rel=0.1)


PAGE = """<!doctype html><html><head><title>T</title><script>if (a<b) {"</p>"}</script></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice"><div>We use</div> cookies</div>
<article><h1>A title</h1><p>Caf&eacute; &amp; <b>bold</b>er   words<br>go on.<p>Unclosed
<div class="comments"><p>a reader wrote</p></div></article><aside>more</aside><footer>&copy; us</footer>"""


def test_page_text(spark):
    assert html_text.main_text(PAGE) == "A title\nCafé & bolder words go on.\nUnclosed"
    body = "This is what the author of the page had to say in the end, and it was not as short as it may be. " * 3
    loose = f"<div><a href=x>one</a> <a href=y>two</a></div><div>{body}</div><div>Short one.</div><div>{body}</div>"
    assert html_text.main_text(loose) == "\n".join([body.strip(), "Short one.", body.strip()])
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", PAGE)],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(pages).collect()}
    assert found[1] == found[2] == ("", 0) and found[4][1] == len(found[4][0]) > 0


def test_a_boilerplate_name_drops_only_its_own_part():
    body = "This is what the author of the page had to say in the end, and it was not as short as it may be. " * 3
    text = body.strip()
    for start in ('<p class="notice">Old', '<hr class="social">', '<link id="cookie-notice-css">', '<ul><li class="share">Old</ul>'):
        assert html_text.main_text(f"<article>{start}<p>{body}</p><p>Short.</p></article>") == f"{text}\nShort."
        assert html_text.main_text(f"<div>{start}<p>{body}</p><p>{body}</p></div>") == f"{text}\n{text}"
    assert html_text.main_text("<article><ul><li class=share>Old<li>New</ul></article>") == "New"
    for wrapper in ('<div class="layout with-sidebar">', "<form>"):
        page = f'{wrapper}<nav>Home</nav><div class="sidebar">{body}</div><p>{body}</p><p>{body}</p><footer>us</footer>'
        assert html_text.main_text(page) == f"{text}\n{text}"


def test_parts_around_and_beside_the_article():
    body = "This is what the author of the page had to say in the end, and it was not as short as it may be. " * 3
    text = body.strip()
    pages = {
        '<article><header class="entry-header"><h1>Title</h1></header><p>Text</p></article>': "Title\nText",
        f'<main><div class="layout with-sidebar"><article>{body}</article><div class="sidebar">{body}</div></div></main>': text,
        f'<main><div class="layout with-sidebar"><p>{body}</p></div></main>': text,
        f'<article>{body}</article><article class="comment-body"><p>{body * 2}</p></article>': text,
        f'<article>{body}<section class="comments"><article>{body * 3}</article></section></article>': text,
        f'<article>{body}</article><aside class="related"><article>{body * 2}</article></aside>': text,
        '<article><svg class="i"/><p>Icon</p><svg><text>no</text></svg>end</article>': "Icon\nend",
        '<div class="ad" title="a > b">no</div><article>1 < 2</article>': "1 < 2",
    }
    for page, want in pages.items():
        assert html_text.main_text(page) == want, page


@pytest.mark.parametrize("piece", ["<script", "<script>", "<!--", '<a "', "<a \'>", "</p", "<div ", "<p>", '<article class="ad">a'])
def test_time_grows_with_the_length_of_broken_pages(piece):
    def seconds(size):
        start = time.process_time()
        html_text.main_text(piece * (size // len(piece)))
        return time.process_time() - start

    assert seconds(800_000) < 0.5 + 20 * seconds(100_000)


def test_an_article_keeps_its_linked_blocks():
    page = ("<nav><a href=/>Home</a></nav><article><h1><a href=x>Title</a></h1><div class=ad>Buy</div><p>Text.</p>"
            "<ul><li><a href=y>A source</a></li></ul></article><div><a href=z>More</a></div>")
    assert html_text.main_text(page) == "Title\nText.\nA source"


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ODD).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(docs), packing.pack_documents(docs, tokens.default_tokenizer()),
                   quality_rules.judge_quality(docs, labels), decontaminate.benchmark_overlap(docs, benchmark),
                   line_dedup.remove_repeated_passages(docs), sharding.place_documents(docs, sharding.uniform_tree(8))):
        assert result.count() == 0

