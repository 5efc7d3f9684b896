"""Every stage of the corpus pipeline on rows made up for the tests, repeated rows and repeated ids included."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randrange(2, 9))) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], DOCS)


def kept(docs):
    return sorted((r["doc_id"], r["text"]) for r in docs.collect())


def edited(text, changes):
    words = text.split()
    for k in range(changes):
        words[(k + 1) * len(words) // (changes + 1)] = f"edit{k}"
    return " ".join(words)


def test_edited_copies_and_repeated_rows_go(spark):
    texts = [prose(k, 200) for k in range(3)]
    rows = [(3, texts[0]), (1, edited(texts[0], 6)), (2, edited(texts[0], 10)), (4, texts[1]), (4, texts[1]), (5, texts[2]),
            (5, texts[1]), (6, None), (7, "")]
    found = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "")
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert [(r["doc_id"], r["text"]) for r in found.orderBy("doc_id").collect()] == [
        (1, rows[1][1]), (4, texts[1]), (5, texts[2]), (6, None), (7, "")]


def test_contaminated_rows_go_alone(spark, tmp_path):
    item = prose(50, 40)
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, dirty = prose(51, 90), f"{prose(52, 50)} {item}"
    found = corpus_pipeline.drop_contaminated(spark, frame(spark, [(1, clean), (1, dirty), (2, dirty), (3, None)]), str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == {(1, clean), (3, None)}


def test_all_stages_in_a_row(spark, tmp_path):
    good = [(k, prose(k, 120)) for k in range(60)]
    bad = [(100 + k, "$$ " * 60 + f"#{k}") for k in range(60)]
    item = prose(900, 30)
    more = [(200, good[0][1]), (201, edited(good[1][1], 3)), (202, f"{good[2][1]} {item}")]
    docs = frame(spark, good + bad + more)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.when(F.col("doc_id") < 100, 1).otherwise(0).alias("quality")).where("doc_id < 200").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == {k for k, _ in good}
