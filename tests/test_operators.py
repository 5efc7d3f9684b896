"""Operators on small hand-built rows, including the awkward cases."""

import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException

from tributary.functions.avro import declared_types
from tributary.operators import changelog, dedupe, merge, shape

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
FEED = "k1 int, k2 int, seq timestamp_ntz, op string, part string, v string, landing_file string, file_modified timestamp_ntz"


def ts(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def changes(spark, rows):
    return spark.createDataFrame(
        [(k1, k2, ts(s), op, p, v, f, ts(fm)) for (k1, k2, s, op, p, v, f, fm) in rows], FEED)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_newest_change_wins_ties_and_nulls(spark):
    df = changes(spark, [
        (1, 1, 5, "U", "A", "old", "f1", 0),
        (1, 1, 9, "U", "A", "new", "f1", 0),
        (1, 1, None, "U", "A", "null-time", "f2", 50),  # a null change time loses to any time
        (1, 2, 3, "U", "B", "tie-early-file", "f1", 0),
        (1, 2, 3, "U", "B", "tie-later-file", "f2", 10),  # same instant: the later file wins
        (2, 1, None, "I", "C", "only-null", "f1", 0),
    ])
    got = dedupe.latest_per_key(df, ["k1", "k2"], ["seq", "file_modified", "landing_file"], columns=["k1", "k2", "v"])
    assert collect(got, "k1", "k2", "v") == [(1, 1, "new"), (1, 2, "tie-later-file"), (2, 1, "only-null")]


def test_identical_rows_tie_deterministically(spark):
    df = changes(spark, [(1, 1, 1, "U", "A", "x", "f", 0)] * 3 + [(1, 1, 1, "U", "A", "y", "f", 0)])
    got = dedupe.latest_per_key(df, ["k1", "k2"], ["seq"], columns=["k1", "k2", "v"])
    assert collect(got, "v") == [("y",)]
    ranked = dedupe.rank_changes(df, ["k1", "k2"], ["seq"])
    assert collect(ranked, "rn", "v") == [(1, "y"), (2, "x"), (3, "x"), (4, "x")]


def test_rank_changes_numbers_each_key(spark):
    df = changes(spark, [(1, 1, m, "U", "A", str(m), "f", 0) for m in (3, 1, 2)] + [(2, 2, 1, "U", "A", "z", "f", 0)])
    ranked = dedupe.rank_changes(df, ["k1", "k2"], ["seq"])
    assert collect(ranked, "k1", "v", "rn") == [(1, "1", 3), (1, "2", 2), (1, "3", 1), (2, "z", 1)]


TARGET = "k1 int, k2 int, part string, v string"


def test_upsert_replaces_inserts_and_keeps_nulls(spark):
    target = spark.createDataFrame([(1, 1, "A", "a"), (1, 1, "A", "a"), (1, 2, "B", "b"), (3, 3, "C", "c")], TARGET)
    source = spark.createDataFrame([(1, 1, "B", None), (1, 2, "B", "b2"), (4, 4, "D", "d")], TARGET)
    got = merge.upsert(target, source, ["k1", "k2"])
    # both copies of (1, 1) are replaced, the update to null sticks, (4, 4) is inserted once
    assert collect(got, "k1", "k2", "part", "v") == [
        (1, 1, "B", None), (1, 1, "B", None), (1, 2, "B", "b2"), (3, 3, "C", "c"), (4, 4, "D", "d")]
    again = merge.upsert(got, source, ["k1", "k2"])
    assert collect(again, "k1", "k2", "part", "v") == collect(got, "k1", "k2", "part", "v")


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, 1, "A", "t")], TARGET)
    source = spark.createDataFrame([(None, 1, "A", "s")], TARGET)
    got = merge.upsert(target, source, ["k1", "k2"])
    assert collect(got, "v") == [("s",), ("t",)]


def test_merge_clauses_delete_update_insert(spark):
    target = spark.createDataFrame([(1, 1, "A", "a"), (2, 2, "B", "b"), (5, 5, "E", "e")], TARGET)
    source = spark.createDataFrame([(1, 1, "A", "D"), (2, 2, "C", "U"), (3, 3, "C", "D"), (4, 4, "D", "I")],
                                   "k1 int, k2 int, part string, op string")
    got = merge.merge(
        target, source, ["k1", "k2"],
        when_matched=[merge.Clause("delete", "s.op = 'D'"), merge.Clause("update", values={"part": "s.part"})],
        when_not_matched=[merge.Clause("insert", "s.op <> 'D'", values={"k1": "s.k1", "k2": "s.k2",
                                                                          "part": "s.part", "v": "'new'"})],
        when_not_matched_by_source=[merge.Clause("update", values={"v": "'stale'"})],
    )
    assert collect(got, "k1", "part", "v") == [(2, "C", "b"), (4, "D", "new"), (5, "E", "stale")]


def test_merge_raises_when_two_source_rows_match_one_target_row(spark):
    target = spark.createDataFrame([(1, 1, "A", "a")], TARGET)
    source = spark.createDataFrame([(1, 1, "A", "x"), (1, 1, "A", "y")], TARGET)
    with pytest.raises(Exception, match="several source rows"):
        merge.merge(target, source, ["k1", "k2"], when_matched=[merge.Clause("update")]).collect()
    # duplicate source keys that match nothing are simply inserted
    lone = spark.createDataFrame([(9, 9, "Z", "x"), (9, 9, "Z", "y")], TARGET)
    got = merge.merge(target, lone, ["k1", "k2"], when_not_matched=[merge.Clause("insert")])
    assert collect(got, "k1", "v") == [(1, "a"), (9, "x"), (9, "y")]


def test_sequence_guard_rejects_older_changes(spark):
    schema = "k1 int, k2 int, seq timestamp_ntz, v string"
    stored = spark.createDataFrame([(1, 1, ts(10), "kept"), (2, 2, None, "null-stored"), (3, 3, ts(5), "old")], schema)
    later = spark.createDataFrame([(1, 1, ts(5), "older"), (2, 2, ts(1), "wins"), (3, 3, None, "null-new"),
                                   (4, 4, ts(1), "inserted")], schema)
    got = merge.sequence_guarded_upsert(stored, later, "seq", ["k1", "k2"])
    assert collect(got, "k1", "v") == [(1, "kept"), (2, "wins"), (3, "old"), (4, "inserted")]


def test_partition_moves_and_rewrite_set(spark):
    target = spark.createDataFrame([(1, 1, "A", "a"), (2, 2, None, "b"), (3, 3, "C", "c")], TARGET)
    winners = spark.createDataFrame([(1, 1, "B", "a"), (2, 2, None, "b"), (4, 4, "D", "d")], TARGET)
    moves = merge.partition_moves(target, winners, ["k1", "k2"], "part")
    assert collect(moves, "k1", "old_state", "new_state") == [(1, "A", "B")]
    parts = merge.partitions_to_rewrite(target, winners, ["k1", "k2"], "part")
    assert sorted(parts.collect(), key=lambda r: str(r["part"])) == sorted(
        [(p, b, w) for p, b, w in [("A", 1, 0), ("B", 0, 1), ("D", 0, 1), (None, 1, 1)]], key=lambda r: str(r[0]))


def test_expired_log_keeps_every_later_state(spark):
    log = spark.createDataFrame([
        (9, 1, 1, "old", False), (5, 1, 1, "base", False), (5, 2, 1, "gone", True), (9, 2, 1, "x", False),
        (2, 1, 1, "new", False), (2, 1, 1, "new", False), (77, 3, 1, "uncommitted", False),
    ], "snapshot_id bigint, invoiceid bigint, itemid int, category string, deleted boolean")
    snaps = spark.createDataFrame([(9, dt.datetime(2024, 1, 1), "append"), (5, dt.datetime(2024, 1, 2), "replace"),
                                   (2, dt.datetime(2024, 1, 3), "append")],
                                  "snapshot_id bigint, made_current_at timestamp_ntz, operation string")
    base = changelog.latest_snapshot(snaps, as_of="2024-01-02 12:00:00")
    kept, history = changelog.expire(log, snaps, base, columns=["category"])
    assert sorted(tuple(r) for r in kept.collect()) == [
        (2, 1, 1, "new", False), (2, 1, 1, "new", False), (5, 1, 1, "base", False)]
    assert sorted(r["snapshot_id"] for r in history.collect()) == [2, 5]
    kept, history = changelog.expire(log, snaps, base.limit(0), columns=["category"])
    assert kept.count() == 6 and history.count() == 3


def test_quarantine_reasons_on_odd_rows(spark):
    schema = "invoiceid bigint, itemid int, category string, price double, quantity int, orderdate string, " \
             "destinationstate string, shippingtype string, referral string, replicadmstimestamp timestamp_ntz"
    rows = [
        (1, 1, "c", 1.0, 1, "2024-02-30", "", "s", "r", T0),
        (2, 2, "c", 1.0, 1, "2024-02-29", "CA", "s", "r", T0),
        (3, None, None, 1.0, 1, "05/01/2024", "CA", "s", "r", None),
        (4, 4, "c", 1.0, 1, "", "  ", "s", "r", T0),
    ]
    good, bad = shape.split_quarantine(spark.createDataFrame(rows, schema))
    assert collect(good, "invoiceid") == [(2,)]
    assert collect(bad, "invoiceid", "reasons") == [
        (1, ["bad_orderdate", "empty_destinationstate"]),
        (3, ["bad_orderdate", "null_category", "null_itemid", "null_replicadmstimestamp"]),
        (4, ["bad_orderdate"]),
    ]


def test_conform_raises_instead_of_losing_values(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, 1e300), (2, 2.5)], "id bigint, price double")
    target = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("price", T.FloatType())])
    with pytest.raises(Exception, match="cannot store value of column price"):
        shape.conform(df, target).collect()
    ok = shape.conform(df.where("id = 2"), target)
    assert ok.dtypes == [("id", "int"), ("price", "float")] and ok.first()["price"] == 2.5


def test_declared_types_mapping(spark):
    fields = spark.createDataFrame([
        ("s", 1, "a", '"long"'), ("s", 2, "b", '["null", "string"]'), ("s", 3, "c", '["string"]'),
        ("s", 4, "d", '{"type": "int", "logicalType": "date"}'), ("s", 5, "e", '"strng"'),
        ("s", 6, "f", '["null", "string", "long"]'), ("s", 7, "g", '{"type": "array", "items": "string"}'),
        ("s", 8, "h", '{"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2}'),
        ("s", 9, "i", '"bytes"'), ("s", 10, "j", '"timestamp-micros"'),
        ("s", 11, "k", '["null", {"type": "long", "logicalType": "timestamp-micros"}]'),
    ], "schema_name string, position int, field_name string, avro_type string")
    got = {r["field_name"]: (r["spark_type"], r["nullable"], r["rejected"]) for r in declared_types(fields).collect()}
    assert got == {
        "a": ("bigint", False, False), "b": ("string", True, False), "c": ("string", False, False),
        "d": ("date", True, False), "e": (None, None, True), "f": (None, None, True), "g": (None, None, True),
        "h": (None, None, True), "i": ("binary", False, False), "j": ("timestamp", False, False),
        "k": ("timestamp", True, False),
    }


def test_sql_transform_identity_and_view_drop(spark):
    df = spark.createDataFrame([(1, "D"), (2, "U")], "id int, op string")
    assert shape.sql_transform(spark, df, "") is df
    out = shape.sql_transform(spark, df, "SELECT * FROM temp_view WHERE op <> 'D'")
    assert collect(out, "id") == [(2,)]
    with pytest.raises(AnalysisException):
        spark.table("temp_view")


def test_current_state_ignores_uncommitted_and_deleted(spark):
    log = spark.createDataFrame([
        (10, 1, 1, "a", False), (20, 1, 1, "b", False), (30, 1, 1, "orphan", False),
        (10, 2, 2, "x", False), (20, 2, 2, "x", True), (20, 3, 3, "y", False), (20, 3, 3, "y", False),
    ], "snapshot_id bigint, invoiceid bigint, itemid int, category string, deleted boolean")
    snaps = spark.createDataFrame([(10, ts(0), "append"), (20, ts(0), "append")],
                                  "snapshot_id bigint, made_current_at timestamp_ntz, operation string")
    state = changelog.current_state(log, snaps, columns=["invoiceid", "itemid", "category"])
    # equal commit times order by snapshot id; snapshot 30 never committed; key 2 is deleted
    assert collect(state, "invoiceid", "category") == [(1, "b"), (3, "y")]
    early = changelog.current_state(log, snaps.where("snapshot_id = 10"), columns=["invoiceid", "itemid", "category"])
    assert collect(early, "invoiceid", "category") == [(1, "a"), (2, "x")]


def test_check_required_counts_nulls_not_blanks(spark):
    df = spark.createDataFrame([(1, None), (None, ""), (3, "x")], "a int, b string")
    got = {r["column_name"]: r["null_rows"] for r in shape.check_required(df, ["a", "b"]).collect()}
    assert got == {"a": 1, "b": 1}
    with pytest.raises(Exception, match="required column a is null"):
        shape.enforce_required(df, ["a"]).collect()
