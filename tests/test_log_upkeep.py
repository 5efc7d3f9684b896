"""Upkeep of stored change logs: tiers, expiry, compaction, key summaries."""

import glob
import uuid
from datetime import datetime, timedelta

import duckdb
import pytest

from rowcompare import data_dir
from tributary.operators import changelog
from tributary.plans import write_jobs
from tributary.schema import SNAPSHOTS_SCHEMA
from tributary.sinks import changelog as log_sink
from tributary.sinks import progress, tables, tiers

START = datetime(2024, 1, 1)
LOG = "snapshot_id long, k long, v string, deleted boolean"


def snapshots(count):
    return [((i * 37) % 1009 + 1, START + timedelta(hours=i), "append") for i in range(count)]


def rows_of_log(count):
    """Snapshot i writes keys i % 5 and i % 7; every eleventh deletes the first of them."""
    return [(s, k, f"v{i}", i % 11 == 10 and k == i % 5) for i, (s, _, _) in enumerate(snapshots(count)) for k in {i % 5, i % 7}]


def expected(count):
    state = {}
    for i in range(count):
        for k in {i % 5, i % 7}:
            state[k] = None if i % 11 == 10 and k == i % 5 else f"v{i}"
    return {k: v for k, v in state.items() if v}


def test_every_state_is_read_from_few_segments(spark, tmp_path):
    path = str(tmp_path / "tiers")
    for count in (20, 30):  # later snapshots add segments, earlier ones stay
        log_path = str(tmp_path / f"log{count}")
        spark.createDataFrame(rows_of_log(count), LOG).write.partitionBy("snapshot_id").parquet(log_path)
        log = spark.read.schema(LOG).parquet(log_path).select("snapshot_id", "k", "v", "deleted")
        history = spark.createDataFrame(snapshots(count), SNAPSHOTS_SCHEMA)
        assert tiers.merge_tiers(spark, log, history, path, ["k"], fan=3) == (2 if count == 20 else 3)
    for n in (0, 1, 3, 8, 9, 17, 26, 27, 30):
        state = tiers.state_after(spark, log, history, path, START + timedelta(hours=n - 1), ["k"], fan=3)
        assert {r["k"]: r["v"] for r in state.collect()} == expected(n)
    late = {s for s, _, _ in snapshots(30)[27:]}
    for file in glob.glob(f"{log_path}/*/*.parquet"):  # whoever opens an older snapshot now fails
        if int(file.split("snapshot_id=")[1].split("/")[0]) not in late:
            with open(file, "wb") as broken:
                broken.write(b"no table")
    for n in (27, 29, 30):
        state = tiers.state_after(spark, log, history, path, START + timedelta(hours=n - 1), ["k"], fan=3)
        assert {r["k"]: r["v"] for r in state.collect()} == expected(n)


def stored(spark, tmp_path, count):
    log, history = (f"t_{uuid.uuid4().hex[:10]}" for _ in range(2))
    rows = spark.createDataFrame([*rows_of_log(count), (9999, 1, "never committed", False)], LOG)
    for name, frame in ((log, rows), (history, spark.createDataFrame(snapshots(count), SNAPSHOTS_SCHEMA))):
        tables.ensure_table(spark, name, frame.schema, str(tmp_path / name))
        tables.append(spark, frame, name)
    return log, history


def test_expiry_leaves_what_the_slowest_consumer_needs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_sink, "KEY_COLUMNS", ["k"])
    monkeypatch.setattr(changelog.expire, "__defaults__", (["k"], ["v"]))
    log, history = stored(spark, tmp_path, 20)
    path = str(tmp_path / "progress")
    at = {name: spark.createDataFrame([snapshots(20)[n][:2]], "snapshot_id long, made_current_at timestamp_ntz")
          for name, n in (("slow", 6), ("fast", 15))}
    progress.commit_version(spark, path, "fast", at["fast"])
    read = progress.read_version_progress(spark, path)
    log_sink.expire_log(spark, log, history, START + timedelta(hours=12), read, ["slow", "fast"])
    assert spark.table(history).count() == 20  # slow has recorded nothing, so it needs everything
    progress.commit_version(spark, path, "slow", at["slow"])
    read = progress.read_version_progress(spark, path)
    before = {c: sorted(map(tuple, log_sink.missed_rows(spark, log, history, read, c, ["k"]).collect())) for c in at}
    log_sink.expire_log(spark, log, history, START + timedelta(hours=12), read, ["slow", "fast"])
    assert spark.table(history).count() == 14 and spark.table(log).where("v = 'never committed'").isEmpty()
    assert {c: sorted(map(tuple, log_sink.missed_rows(spark, log, history, read, c, ["k"]).collect())) for c in at} == before
    log_sink.expire_log(spark, log, history, START + timedelta(hours=12))  # without regard to consumers
    with pytest.raises(ValueError, match="has expired"):
        log_sink.missed_rows(spark, log, history, read, "slow", ["k"])
    assert sorted(map(tuple, log_sink.missed_rows(spark, log, history, read, "fast", ["k"]).collect())) == before["fast"]


def test_a_crash_while_a_table_is_replaced_loses_nothing(spark, tmp_path, monkeypatch):
    log, _ = stored(spark, tmp_path, 5)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "finish_rewrite", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.replace(spark, spark.table(log).where("k = 1"), log)
    assert {r["k"] for r in tables.read_table(spark, log).collect()} == {1}


def test_distinct_lines_are_within_five_per_cent(spark):
    root = data_dir("sf0.1")
    exact = {(a, b): (loads, n) for a, b, loads, n in duckdb.sql(f"""
        WITH loads AS (SELECT snapshot_id, CAST(date_trunc('month', made_current_at) AS DATE) AS month FROM '{root}/log_snapshots.parquet'),
        months AS (SELECT DISTINCT month FROM loads)
        SELECT a.month, b.month, count(DISTINCT s.snapshot_id), count(DISTINCT (invoiceid, itemid)) FILTER (invoiceid IS NOT NULL)
        FROM months a JOIN months b ON a.month <= b.month JOIN loads s ON s.month BETWEEN a.month AND b.month
        LEFT JOIN '{root}/order_log.parquet' l ON l.snapshot_id = s.snapshot_id GROUP BY 1, 2""").fetchall()}
    found = {(r["from_month"], r["to_month"]): r for r in write_jobs.distinct_lines_by_load_range(spark, root).collect()}
    assert found.keys() == exact.keys()
    for months, (loads, lines) in exact.items():
        assert found[months]["loads"] == loads and abs(found[months]["approx_lines"] - lines) <= 0.05 * lines


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clustered_files_are_even_and_narrow(spark, scale):
    root = data_dir(scale)
    found = write_jobs.cluster_current_table(spark, root).toPandas()
    rows = duckdb.sql(f"SELECT * FROM '{root}/silver_orders.parquet'").df()
    columns = [c for c in found.columns if c != "file_no"]
    order = {"by": columns, "ignore_index": True}
    assert found[columns].astype(str).sort_values(**order).equals(rows[columns].astype(str).sort_values(**order))
    files = found.groupby("file_no")
    assert len(files) <= 64 and files.size().max() <= max(100, 0.05 * len(rows))
    for column in ("invoiceid", "orderdate"):
        values = found.dropna(subset=[column])
        spans = values.groupby("file_no")[column].agg(["min", "max"])
        reads = sum(((values[column] >= low) & (values[column] <= high)).sum() for low, high in spans.itertuples(index=False))
        assert reads / len(values) <= len(files) / 3
