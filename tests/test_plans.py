"""Physical plans: the shapes the jobs rely on at scale, and order-independence properties."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcompare import data_dir
from tributary.operators import dedupe, merge
from tributary.plans import table_jobs
from tributary.plans.loads import LogSource
from tributary.schema import LOG_SCHEMA
from tributary.sinks.changelog import append_changes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_newest_change_limits_groups_before_the_shuffle(spark):
    p = plan(table_jobs.latest_per_key(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


def test_table_jobs_stay_in_the_jvm(spark):
    root = data_dir("sf0.001")
    for name in ["cdc_upsert", "merge_coverage", "current_state", "late_changes", "scd2_history",
                 "log_change_feed", "repair_stale_lines", "validate_job_configs", "declared_schema", "sequential_batch_upsert"]:
        p = plan(getattr(table_jobs, name)(spark, root))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_scans_read_only_needed_columns_and_push_filters(spark):
    root = data_dir("sf0.001")
    p = plan(table_jobs.partition_moves(spark, root))
    silver_scan = [line for line in p.split("\n") if "silver_orders" in line and "ReadSchema" in line][0]
    assert "category" not in silver_scan.split("ReadSchema")[1]
    guarded = plan(table_jobs.sequence_guarded_merge(spark, root))
    assert "PushedFilters: [IsNotNull(file_modified), LessThan(file_modified" in guarded


def test_upsert_reads_the_target_once_and_shuffles_the_deduplicated_side_once(spark):
    p = plan(table_jobs.cdc_upsert(spark, data_dir("sf0.001")))
    assert p.count("Exchange hashpartitioning") == 2


def test_partitions_to_rewrite_deduplicate_the_feed_once(spark):
    found = table_jobs.partition_rewrite_set(spark, data_dir("sf0.001"))
    found.collect()
    final = plan(found).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final and final.count("order_changes.parquet") == 1


def test_whole_changes_are_shuffled_once_for_their_versions(spark):
    for job in (table_jobs.scd2_history, table_jobs.lines_as_of_change):
        execution = job(spark, data_dir("sf0.001"))._jdf.queryExecution()
        formatted = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", formatted)
        assert len([columns for columns in shuffled if "category" in columns]) == 1


def test_a_small_written_batch_leaves_the_target_where_it_is(spark, tmp_path):
    rows = "SELECT id % 5 AS k, CAST(id AS STRING) AS v, id AS w FROM range({})"
    spark.sql(rows.format(5000)).write.parquet(str(tmp_path / "target"))  # every key a thousand times
    spark.sql("SELECT id AS k, 'new' AS v, id AS w FROM range(3, 8) UNION ALL SELECT NULL, 'none', 0").write.parquet(
        str(tmp_path / "batch"))
    target, batch = (spark.read.parquet(str(tmp_path / name)) for name in ("target", "batch"))
    merged = merge.upsert_written(target, batch, ["k"])
    shuffles = [line for line in plan(merged).split("\n") if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "hashpartitioning(k#" in shuffles[0]  # of matched keys alone
    assert merged.count() == 5004 and merged.where("v = 'new'").count() == 2003
    assert merged.exceptAll(merge.upsert(target, batch, ["k"])).isEmpty()


def test_a_range_of_snapshots_opens_only_their_folders(spark, tmp_path):
    log, history = str(tmp_path / "log"), str(tmp_path / "history")
    rows = spark.createDataFrame([(1, 1)], "invoiceid long, itemid int").select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields[3:-1]])
    ids = [append_changes(spark, log, history, rows) for _ in range(3)]
    source = LogSource(log, history, "job", str(tmp_path / "progress"))
    snapshots = spark.read.parquet(history).where(F.col("snapshot_id") == ids[1])
    source.commit(spark, snapshots.selectExpr("snapshot_id AS hi_id", "made_current_at AS hi_time"))
    new = source.read(spark, source.fix(spark))
    assert [r["snapshot_id"] for r in new.collect()] == ids[2:]
    assert "dynamicpruning" in plan(new)


def test_time_travel_reads_only_committed_snapshots_before_the_moment(spark):
    p = optimized(table_jobs.state_as_of(spark, data_dir("sf0.001")))
    assert "made_current_at" in p and "<=" in p


CHANGE = st.tuples(st.integers(0, 3), st.integers(0, 2), st.one_of(st.none(), st.integers(0, 5)),
                   st.sampled_from(["I", "U", "D"]), st.sampled_from(["a", "b", None]))


def _df(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [(k1, k2, None if s is None else t0 + dt.timedelta(hours=s), op, v) for k1, k2, s, op, v in rows]
    return spark.createDataFrame(data, "k1 int, k2 int, seq timestamp_ntz, op string, v string")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(CHANGE, min_size=1, max_size=25), seed=st.randoms())
def test_newest_change_ignores_arrival_order(spark, rows, seed):
    shuffled = list(rows)
    seed.shuffle(shuffled)
    a = dedupe.latest_per_key(_df(spark, rows), ["k1", "k2"], ["seq"], columns=["k1", "k2", "seq", "op", "v"])
    b = dedupe.latest_per_key(_df(spark, shuffled).repartition(3), ["k1", "k2"], ["seq"],
                              columns=["k1", "k2", "seq", "op", "v"])
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    keys = [(r[0], r[1]) for r in ra]
    assert len(keys) == len(set(keys)) == len({(r[0], r[1]) for r in rows})


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=st.lists(CHANGE, max_size=12), batch=st.lists(CHANGE, min_size=1, max_size=12))
def test_upsert_is_idempotent_and_keeps_untouched_rows(spark, target, batch):
    t = _df(spark, target).select("k1", "k2", "op", "v")
    w = dedupe.latest_per_key(_df(spark, batch), ["k1", "k2"], ["seq"], columns=["k1", "k2", "op", "v"])
    once = merge.upsert(t, w, ["k1", "k2"])
    twice = merge.upsert(once, w, ["k1", "k2"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    batch_keys = {(r[0], r[1]) for r in batch}
    untouched = sorted(((r[0], r[1], r[3], r[4]) for r in target if (r[0], r[1]) not in batch_keys), key=str)
    kept = sorted((tuple(r) for r in once.collect() if (r[0], r[1]) not in batch_keys), key=str)
    assert kept == untouched
