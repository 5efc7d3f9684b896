"""Sinks, progress and whole loads over small hand-written landing folders."""

import dataclasses
import glob
import os
import tempfile
import uuid

import duckdb
import pyarrow.parquet as pq
import pytest
from rowcompare import assert_same_rows

from tributary.operators.merge import Clause
from tributary.plans import file_jobs
from tributary.plans.loads import FileSource, LogSource, TableSink, run_load
from tributary.schema import FEED_COLUMNS, SILVER_SCHEMA
from tributary.sinks import changelog as log_sink
from tributary.sinks import progress, tables
from tributary.sources import files
from tributary.operators.changelog import current_state
from tributary.schema import LOG_SCHEMA, SNAPSHOTS_SCHEMA

HEADER = "\t".join(FEED_COLUMNS)


def line(op, ts, inv, item, cat="c", price="1.5", qty="1", od="2024-01-01", state="CA", ship="ground", ref=""):
    return "\t".join([op, ts, str(inv), str(item), cat, price, qty, od, state, ship, ref])


def write_file(root, rel, lines, mtime, header=HEADER):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *lines]) + "\n")
    os.utime(path, (mtime, mtime))
    return path


def new_table(spark, work, rows=()):
    name = f"t_{uuid.uuid4().hex[:10]}"
    tables.ensure_table(spark, name, SILVER_SCHEMA, os.path.join(work, name), ["destinationstate"])
    if rows:
        tables.append(spark, spark.createDataFrame(list(rows), SILVER_SCHEMA), name)
    return name


def silver(spark, name):
    return sorted(tuple(r) for r in file_jobs.read_target(spark, name).collect())


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tributary-load-")


def zone(work):
    raw = os.path.join(work, "landing", "raw")
    write_file(raw, "2024/01/01/a.csv", [
        line("I", "2024-01-01 10:00:00", 1, 1, cat="first"),
        line("U", "2024-01-01 11:00:00", 1, 1, cat="second", state="TX"),
        line("I", "2024-01-01 10:00:00", 2, 1, cat="x"),
    ], 1_704_100_000)
    write_file(raw, "2024/01/02/retry/1/b.csv", [line("U", "2024-01-01 12:00:00", 2, 1, cat="y", state=" ny ")],
               1_704_200_000)
    write_file(raw, "2024/01/02/.tmp-c.csv", [line("I", "2024-01-01 00:00:00", 9, 9)], 1_704_200_000)
    write_file(raw, "2024/01/02/header-only.csv", [], 1_704_200_000)
    open(os.path.join(raw, "2024/01/02/_SUCCESS"), "w").close()
    write_file(os.path.join(work, "landing", "raw2"), "x.csv", [line("I", "2024-01-01 00:00:00", 8, 8)], 1_704_200_000)
    return raw + "/"


def test_incremental_upsert_moves_partitions_and_commits(spark, work):
    raw = zone(work)
    name = new_table(spark, work, [(1, 1, "old", 1.0, 1, "2024-01-01", "CA", "g", None),
                                   (5, 5, "other", 1.0, 1, "2024-01-01", "WA", "g", None)])
    wa_files = sorted(glob.glob(os.path.join(work, name, "destinationstate=WA", "*")))
    wa_times = [os.path.getmtime(f) for f in wa_files]
    ledger = os.path.join(work, "ledger")
    got = file_jobs.incremental_upsert(spark, raw, ledger, name)
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [
        (1, 1, "second", 1.5, 1, "2024-01-01", "TX", "ground", None),
        (2, 1, "y", 1.5, 1, "2024-01-01", " ny ", "ground", None),
        (5, 5, "other", 1.0, 1, "2024-01-01", "WA", "g", None),
    ]
    # the key that moved from CA to TX left no stale copy; WA was never rewritten
    assert not glob.glob(os.path.join(work, name, "destinationstate=CA", "*.parquet"))
    assert sorted(glob.glob(os.path.join(work, name, "destinationstate=WA", "*"))) == wa_files
    assert [os.path.getmtime(f) for f in wa_files] == wa_times
    recorded = progress.read_ledger(spark, ledger)
    assert recorded.count() == 3 and {r["batch_id"] for r in recorded.collect()} == {1}
    assert all("/raw2/" not in r["path"] and ".tmp" not in r["path"] for r in recorded.collect())
    for f in glob.glob(os.path.join(work, name, "*", "*.parquet")):
        assert pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD"
    # a second run with nothing new writes nothing and commits nothing
    sink = TableSink(name=name, mode="merge")
    again = run_load(spark, file_jobs.csv_source(raw, ledger), sink)
    assert (again.found_input, again.wrote, again.committed) == (False, False, False)
    assert progress.read_ledger(spark, ledger).count() == 3


def test_restart_after_crash_equals_one_clean_run(spark, work):
    raw = zone(work)
    clean = new_table(spark, work)
    file_jobs.incremental_upsert(spark, raw, os.path.join(work, "l1"), clean)
    crashed = new_table(spark, work)
    got = file_jobs.restart_after_failure(spark, raw, os.path.join(work, "l2"), crashed)
    assert sorted(tuple(r) for r in got.collect()) == silver(spark, clean)
    assert progress.read_ledger(spark, os.path.join(work, "l2")).count() == 3


def test_dry_run_then_real_run_sees_every_file(spark, work):
    raw = zone(work)
    ledger = os.path.join(work, "ledger")
    preview = file_jobs.dry_run(spark, raw, ledger)
    assert preview.count() == 4 and preview.columns == FEED_COLUMNS
    assert progress.read_ledger(spark, ledger).count() == 0
    name = new_table(spark, work)
    assert len(file_jobs.incremental_append(spark, raw, ledger, name).collect()) == 4


def test_append_without_commit_replays(spark, work):
    raw = zone(work)
    name = new_table(spark, work)
    got = file_jobs.incremental_append(spark, raw, os.path.join(work, "ledger"), name, commit=False, runs=2)
    assert got.count() == 8
    assert progress.read_ledger(spark, os.path.join(work, "ledger")).count() == 0


def test_null_key_fails_without_write_or_commit(spark, work):
    raw = os.path.join(work, "landing", "raw")
    write_file(raw, "a.csv", [line("I", "2024-01-01 10:00:00", 1, 1), line("I", "2024-01-01 10:00:00", "", 2)],
               1_704_100_000)
    name = new_table(spark, work, [(7, 7, "keep", 1.0, 1, "2024-01-01", "CA", "g", None)])
    before = silver(spark, name)
    with pytest.raises(Exception, match="required column invoiceid is null"):
        file_jobs.incremental_upsert(spark, raw + "/", os.path.join(work, "ledger"), name)
    assert silver(spark, name) == before
    assert progress.read_ledger(spark, os.path.join(work, "ledger")).count() == 0


def test_reordered_header_raises(spark, work):
    raw = os.path.join(work, "landing", "raw")
    swapped = HEADER.replace("invoiceid\titemid", "itemid\tinvoiceid")
    write_file(raw, "a.csv", [line("I", "2024-01-01 10:00:00", 1, 2)], 1_704_100_000, header=swapped)
    with pytest.raises(Exception, match="CSV header does not conform"):
        file_jobs.scan_csv(spark, raw).collect()


def test_rewritten_file_is_read_again_once(spark, work):
    raw = zone(work)
    ledger = os.path.join(work, "ledger")
    name = new_table(spark, work)
    file_jobs.incremental_append(spark, raw, ledger, name)
    write_file(raw, "2024/01/01/a.csv", [line("U", "2024-01-03 10:00:00", 3, 3)], 1_704_300_000)
    got = file_jobs.incremental_append(spark, raw, ledger, name)
    assert got.count() == 5
    assert file_jobs.incremental_append(spark, raw, ledger, name).count() == 5


def test_overwrite_keeps_declared_schema_and_partitioning(spark, work):
    name = new_table(spark, work, [(1, 1, "a", 1.0, 1, "2024-01-01", "CA", "g", None)])
    batch = spark.createDataFrame([(2, 2, "b", 2.0, 2, "2024-01-02", "TX", "g", "r", "extra")],
                                  "invoiceid long, itemid int, category string, price double, quantity int, "
                                  "orderdate string, destinationstate string, shippingtype string, referral string, "
                                  "junk string")
    tables.overwrite(spark, batch, name)
    assert silver(spark, name) == [(2, 2, "b", 2.0, 2, "2024-01-02", "TX", "g", "r")]
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == ["destinationstate"]
    assert dict(spark.table(name).dtypes)["price"] == "float"


def test_existing_files_survive_a_new_table_definition(spark, work):
    name = new_table(spark, work, [(1, 1, "a", 1.0, 1, "2024-01-01", "007", "g", None)])
    location = os.path.join(work, name)
    other = f"t_{uuid.uuid4().hex[:10]}"
    tables.ensure_table(spark, other, SILVER_SCHEMA, location, ["destinationstate"])
    assert [tuple(r) for r in file_jobs.read_target(spark, other).collect()] == [
        (1, 1, "a", 1.0, 1, "2024-01-01", "007", "g", None)]


def test_strict_partition_values_reject_empty_strings(spark, work):
    name = new_table(spark, work)
    batch = spark.createDataFrame([(1, 1, "a", 1.0, 1, "2024-01-01", "", "g", None)], SILVER_SCHEMA)
    with pytest.raises(Exception, match="empty string in partition column"):
        tables.append(spark, batch, name, reject_empty_partitions=True)
    tables.append(spark, batch, name)
    assert silver(spark, name)[0][6] is None


KEYS = ["invoiceid", "itemid"]


def crashed_upsert(spark, work, monkeypatch):
    """A table that lost a partition in mid-swap, as a crash between deleting and moving files leaves it."""
    name = new_table(spark, work, [(1, 1, "a", 1.0, 1, "2024-01-01", "CA", "g", None),
                                   (2, 2, "untouched", 1.0, 1, "2024-01-01", "CA", "g", None)])
    winners = spark.createDataFrame([(1, 1, "b", 2.0, 1, "2024-01-01", "CA", "g", None)], SILVER_SCHEMA)

    def crash(*_):
        for f in glob.glob(os.path.join(work, name, "destinationstate=CA", "*.parquet")):
            os.remove(f)
        raise RuntimeError("crash")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "finish_rewrite", crash)
        with pytest.raises(RuntimeError, match="crash"):
            tables.upsert_rewrite(spark, winners, name, KEYS)
    spark.catalog.refreshTable(name)
    return name


AFTER_CRASH = [(1, 1, "b", 2.0, 1, "2024-01-01", "CA", "g", None), (2, 2, "untouched", 1.0, 1, "2024-01-01", "CA", "g", None)]


def test_writes_after_a_crash_in_the_partition_swap_lose_nothing(spark, work, monkeypatch):
    name = crashed_upsert(spark, work, monkeypatch)
    assert silver(spark, name) == AFTER_CRASH  # readers finish the swap, too
    name = crashed_upsert(spark, work, monkeypatch)
    appended = (3, 3, "c", 1.0, 1, "2024-01-01", "CA", "g", None)
    tables.append(spark, spark.createDataFrame([appended], SILVER_SCHEMA), name)
    assert silver(spark, name) == [*AFTER_CRASH, appended]
    upserted = (4, 4, "d", 1.0, 1, "2024-01-01", "CA", "g", None)
    tables.upsert_rewrite(spark, spark.createDataFrame([upserted], SILVER_SCHEMA), name, KEYS)
    assert silver(spark, name) == [*AFTER_CRASH, appended, upserted]
    name = crashed_upsert(spark, work, monkeypatch)
    tables.overwrite(spark, spark.createDataFrame([appended], SILVER_SCHEMA), name)
    assert silver(spark, name) == [appended]
    tables.recover_rewrites(spark, name)
    assert silver(spark, name) == [appended]


CLAUSES = {"when_matched": [Clause("delete", "s.op = 'D'"), Clause("update", "t.price <> s.price", {"price": "s.price", "destinationstate": "s.destinationstate"})],
           "when_not_matched": [Clause("insert", "s.op <> 'D'")]}


@pytest.mark.parametrize("partition", [[], ["destinationstate"]])
def test_merge_clauses_on_a_stored_table_equal_merge_into(spark, work, partition):
    name = f"t_{uuid.uuid4().hex[:10]}"
    tables.ensure_table(spark, name, SILVER_SCHEMA, os.path.join(work, name), partition)
    states = ["CA", "TX", "WA", "OR", None]
    held = [(i, 1, f"c{i}", float(i % 3), 1, "2024-01-01", states[i % 4 if i % 9 else 4], "g", None) for i in range(40)] + [
        (5, 1, "copy", 9.0, 1, "2024-01-01", "TX", "g", None)]
    changes = [(*r[:3], r[3] + i % 2, *r[4:6], "TX" if r[6] != "WA" else "WA", *r[7:], "D" if i % 7 == 5 else "U")
               for i, r in enumerate(held[:40]) if r[6] not in ("OR", None)]
    changes += [(90, 1, "new", 1.0, 1, "2024-01-01", "NV", "g", None, "I"), (91, 1, "gone", 1.0, 1, "2024-01-01", "NM", "g", None, "D")]
    tables.append(spark, spark.createDataFrame(held, SILVER_SCHEMA), name)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields)
    source = spark.createDataFrame(changes, columns + ", op string")
    con = duckdb.connect()
    con.execute(f"CREATE TABLE target ({columns.replace('string', 'text')})")
    con.execute(f"CREATE TABLE source ({columns.replace('string', 'text')}, op text)")
    con.executemany(f"INSERT INTO target VALUES ({', '.join('?' * 9)})", held)
    con.executemany(f"INSERT INTO source VALUES ({', '.join('?' * 10)})", changes)
    con.execute("""MERGE INTO target t USING source s ON t.invoiceid = s.invoiceid AND t.itemid = s.itemid
        WHEN MATCHED AND s.op = 'D' THEN DELETE
        WHEN MATCHED AND t.price <> s.price THEN UPDATE SET price = s.price, destinationstate = s.destinationstate
        WHEN NOT MATCHED AND s.op <> 'D' THEN INSERT VALUES (s.invoiceid, s.itemid, s.category, s.price, s.quantity,
            s.orderdate, s.destinationstate, s.shippingtype, s.referral)""")
    others = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(work, name, "destinationstate=OR", "*"))}
    rewritten = tables.merge_rewrite(spark, source, name, KEYS, **CLAUSES)
    assert_same_rows(file_jobs.read_target(spark, name), con.execute("SELECT * FROM target"))
    if partition:  # no row of OR changed, and nothing came to NM
        assert set(rewritten) == {"CA", "TX", "WA", "NV"}
        assert others and others == {f: os.path.getmtime(f) for f in glob.glob(os.path.join(work, name, "destinationstate=OR", "*"))}
        assert tables.merge_rewrite(spark, source, name, KEYS, **CLAUSES) == []


def test_a_merge_of_two_rows_into_one_raises_before_it_writes(spark, work):
    name = new_table(spark, work, [(1, 1, "a", 1.0, 1, "2024-01-01", "CA", "g", None)])
    rows = [(i, 1, "b", p, 1, "2024-01-01", "CA", "g", None, "U") for i in (1, 2) for p in (2.0, 3.0)]
    source = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields) + ", op string")
    with pytest.raises(ValueError, match="several source rows"):
        tables.merge_rewrite(spark, source, name, KEYS, **CLAUSES)
    assert len(silver(spark, name)) == 1
    tables.merge_rewrite(spark, source.where("invoiceid = 2"), name, KEYS, **CLAUSES)  # they match no row: both come in
    assert len(silver(spark, name)) == 3


@pytest.mark.parametrize("partition", [[], ["day"], ["part"]])
def test_upserts_into_any_partitioning(spark, work, partition):
    name = f"sink_{os.path.basename(work).replace('-', '_')}_{len(partition)}_{''.join(partition)}"
    rows = spark.sql("SELECT id, int(id % 3) part, date_add(date'2024-01-01', int(id % 2)) day, 'old' v FROM range(6)")
    tables.ensure_table(spark, name, rows.schema, os.path.join(work, name), partition)
    tables.append(spark, rows, name)
    batch = spark.sql("SELECT 1L id, 7 part, date'2025-01-01' day, 'new' v UNION ALL SELECT 4L, null, null, 'new'")
    tables.upsert_rewrite(spark, batch, name, ["id"])
    found = {r["id"]: (r["part"], r["v"]) for r in spark.table(name).collect()}
    assert found == {0: (0, "old"), 1: (7, "new"), 2: (2, "old"), 3: (0, "old"), 4: (None, "new"), 5: (2, "old")}
    assert spark.table(name).count() == 6


def test_merge_after_a_transform_that_names_its_columns(spark, work):
    raw = zone(work)
    write_file(raw, "2024/01/03/odd[1]{a}.csv", [line("U", "2024-01-05 00:00:00", 1, 1)], 1_704_300_000)
    name = new_table(spark, work)
    sink = TableSink(name=name, mode="merge")
    query = f"SELECT {', '.join(f.name for f in SILVER_SCHEMA.fields)}, replicadmstimestamp FROM temp_view"
    source = file_jobs.csv_source(raw, os.path.join(work, "ledger"))
    assert run_load(spark, source, sink, transform=query).committed
    assert {(r[0], r[1]) for r in silver(spark, name)} == {(1, 1), (2, 1)}


def test_first_merge_on_read_load_then_table_source_merge(spark, work):
    log, history = os.path.join(work, "log"), os.path.join(work, "history")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields) + ", op string"
    sink = TableSink(mode="merge", table_type="MOR", order_by=["price"], log_path=log, history_path=history)
    for price, op in ((9.0, "I"), (1.0, "U")):
        sink.write(spark, spark.createDataFrame([(1, 1, "a", price, 1, "2024-01-01", "CA", "g", None, op)], columns))
    name = new_table(spark, work)
    source = LogSource(log, history, "job", os.path.join(work, "progress"))
    run_load(spark, source, TableSink(name=name, mode="merge"))
    assert silver(spark, name) == [(1, 1, "a", 1.0, 1, "2024-01-01", "CA", "g", None)]


def test_log_rows_are_invisible_until_committed(spark, work):
    log_path, history_path = os.path.join(work, "log"), os.path.join(work, "history")
    spark.createDataFrame([], SNAPSHOTS_SCHEMA).write.parquet(history_path)
    rows = spark.createDataFrame([(1, 1, "a", 1.0, 1, "2024-01-01", "CA", "g", None, "I")],
                                 "invoiceid long, itemid int, category string, price double, quantity int, "
                                 "orderdate string, destinationstate string, shippingtype string, referral string, op string")
    from pyspark.sql import functions as F

    first = log_sink.append_changes(spark, log_path, history_path, rows, F.col("op") == "D")
    # a write whose snapshot is never committed
    spark.createDataFrame([(42, 1, 1, "ghost", 9.0, 1, "2024-01-01", "CA", "g", None, False)], LOG_SCHEMA) \
        .write.mode("append").partitionBy("snapshot_id").parquet(log_path)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    history = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(history_path)
    state = current_state(log, history, with_snapshot=True)
    assert [(r["snapshot_id"], r["category"]) for r in state.collect()] == [(first, "a")]
    deletes = rows.withColumn("op", F.lit("D"))
    log_sink.append_changes(spark, log_path, history_path, deletes, F.col("op") == "D")
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    history = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(history_path)
    assert current_state(log, history).count() == 0


def test_commit_files_numbers_batches(spark, work):
    ledger = os.path.join(work, "ledger")
    files = spark.createDataFrame([("/a", None, 1), ("/a", None, 1), ("/b", None, 2)],
                                  "path string, modification_time timestamp_ntz, length bigint")
    assert progress.commit_files(spark, ledger, files, "job") == 1
    assert progress.commit_files(spark, ledger, files.limit(1), "job") == 2
    assert progress.commit_files(spark, ledger, files.limit(1), "other") == 1
    got = progress.read_ledger(spark, ledger)
    assert got.count() == 4
    first = {r["committed_at"] for r in got.where("batch_id = 1 AND job_name = 'job'").collect()}
    second = {r["committed_at"] for r in got.where("batch_id = 2").collect()}
    assert len(first) == 1 and max(first) < min(second)


def test_file_source_full_mode_ignores_progress(spark, work):
    raw = zone(work)
    ledger = os.path.join(work, "ledger")
    src = FileSource(folder=raw, job_name="j", ledger_path=ledger)
    fixed = src.fix(spark)
    src.commit(spark, fixed)
    assert src.fix(spark) is None
    full = FileSource(folder=raw, job_name="j", ledger_path=ledger, mode="full")
    assert full.fix(spark).count() == 3


def test_incremental_appends_add_up_to_one_full_load(spark, work):
    raw = zone(work)
    ledger = os.path.join(work, "ledger")
    stepwise = new_table(spark, work)
    file_jobs.incremental_append(spark, raw, ledger, stepwise)
    write_file(raw, "2024/01/05/d.csv", [line("I", "2024-01-05 10:00:00", 4, 4), line("U", "2024-01-05 11:00:00", 1, 1)],
               1_704_400_000)
    file_jobs.incremental_append(spark, raw, ledger, stepwise)
    whole = new_table(spark, work)
    file_jobs.full_reload(spark, raw, os.path.join(work, "other-ledger"), whole, "append")
    assert silver(spark, stepwise) == silver(spark, whole)
    assert len(silver(spark, whole)) == 6


def test_rewrite_reads_only_affected_partitions(spark, work):
    from pyspark.sql import functions as F

    from tributary.operators.merge import partitions_to_rewrite

    name = new_table(spark, work, [(1, 1, "a", 1.0, 1, "2024-01-01", "CA", "g", None),
                                   (2, 2, "b", 1.0, 1, "2024-01-01", "WA", "g", None)])
    winners = spark.createDataFrame([(1, 1, "c", 2.0, 1, "2024-01-01", "TX", "g", None)], SILVER_SCHEMA)
    affected = sorted(r[0] for r in partitions_to_rewrite(spark.table(name), winners, ["invoiceid", "itemid"],
                                                          "destinationstate").collect())
    assert affected == ["CA", "TX"]
    cond = F.col("destinationstate").eqNullSafe("CA") | F.col("destinationstate").eqNullSafe("TX")
    plan = spark.table(name).where(cond)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "WA" not in plan.split("PartitionFilters")[1].split("]")[0]


def test_listing_level_by_level(spark, work):
    for path, size in {"a/x.csv": 3, "a/b/c/y.csv": 4, "a/b/_SUCCESS": 0, "a/.tmp/z.csv": 5, "a/_k=1/w.csv": 6, "top.csv": 7}.items():
        os.makedirs(os.path.dirname(os.path.join(work, path)), exist_ok=True)
        with open(os.path.join(work, path), "w") as file:
            file.write("x" * size)
    os.makedirs(os.path.join(work, "empty", "deeper"))
    root = files.qualified_folder(spark, work)
    listed = files.file_inventory(spark, work)
    assert {r["path"].removeprefix(root): r["length"] for r in listed.collect()} == {
        "a/x.csv": 3, "a/b/c/y.csv": 4, "a/b/_SUCCESS": 0, "a/.tmp/z.csv": 5, "a/_k=1/w.csv": 6, "top.csv": 7}
    read = {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(work).select("path", "modificationTime").collect()}
    assert {r["path"] for r in files.list_data_files(spark, work, ".csv").collect()} == read
    sizes = {r["folder"].removeprefix(root[:-1]): (r["files"], r["bytes"]) for r in files.folder_totals(listed, root).collect()}
    assert sizes == {"": (6, 25), "/a": (5, 18), "/a/b": (2, 4), "/a/b/c": (1, 4), "/a/.tmp": (1, 5), "/a/_k=1": (1, 6)}
    assert files.file_inventory(spark, work + "/none").count() == 0


@pytest.mark.parametrize("infer", [False, True])
def test_files_read_day_by_day_give_the_same_batch(spark, work, infer):
    raw = zone(work)
    whole = file_jobs.csv_source(raw, os.path.join(work, "ledger"), infer=infer)
    daily = dataclasses.replace(whole, files_at_once=1)
    fixed = whole.fix(spark)
    assert_same_rows(daily.read(spark, fixed), [tuple(r) for r in whole.read(spark, fixed).collect()])


def test_an_upsert_can_empty_many_partitions(spark, tmp_path):
    rows = spark.range(40).selectExpr("id k", "concat('p', id) p")
    tables.ensure_table(spark, "t_emptied", rows.schema, str(tmp_path / "t_emptied"), ["p"])
    tables.append(spark, rows, "t_emptied")
    tables.upsert_rewrite(spark, rows.selectExpr("k", "'one' p"), "t_emptied", ["k"])
    assert sorted(map(tuple, spark.table("t_emptied").collect())) == [(k, "one") for k in range(40)]


def test_an_upsert_keeps_the_other_rows_without_a_partition_value(spark, tmp_path):
    rows = spark.createDataFrame([(1, "old", None), (2, "kept", None), (3, "kept", "a")], "k long, v string, p string")
    tables.ensure_table(spark, "t_null_part", rows.schema, str(tmp_path / "t_null_part"), ["p"])
    tables.append(spark, rows, "t_null_part")
    tables.upsert_rewrite(spark, spark.createDataFrame([(1, "new", None)], rows.schema), "t_null_part", ["k"])
    assert sorted(r[:2] for r in spark.table("t_null_part").collect()) == [(1, "new"), (2, "kept"), (3, "kept")]


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path):
    from tributary.sources.files import read_csv

    for n in range(150):
        (tmp_path / f"{n}.csv").write_text(f"k\n{n}\n")
    sc = spark.sparkContext
    sc.setJobGroup("look up", "many files")
    assert read_csv(spark, [str(tmp_path / f"{n}.csv") for n in range(150)], with_files=False).count() == 150
    sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("look up") for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= 64


def test_days_are_read_together_up_to_a_number_of_files():
    from tributary.plans.loads import day_spans

    assert day_spans([(None, 1), (1, 2), (2, 3), (3, 1), (4, 9), (5, 1)], 5) == [(None, None), (1, 2), (3, 3), (4, 4), (5, 5)]
