import time

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import daily
from tidewatch.plans import publish as PB
from tidewatch.plans import queries as P
from tidewatch.plans.auditlog import appended_rows


def test_mart_publish_counts_and_atomic_switch(spark, sf0001, tmp_path):
    root = str(tmp_path / "marts")
    counts = {r.table_name: r.row_count for r in P.mart_publish(spark, sf0001, root).collect()}
    assert counts == {"model_features": P.feature_mart(spark, sf0001).count(),
                      "kpi_daily": P.kpi_daily(spark, sf0001).count(),
                      "delay_root_cause": P.delay_root_cause(spark, sf0001).count()}
    first = PB.current_version(spark, root)
    # a failing publish leaves the previous version current and removes its partial folder
    bad = spark.range(3).select(F.col("id"), F.lit(None).cast("string").alias("id"))
    with pytest.raises(Exception):
        PB.publish_tables(spark, root, {"ok": spark.range(2), "broken": bad}, version="broken-run")
    assert PB.current_version(spark, root) == first
    assert not (tmp_path / "marts" / "versions" / "broken-run").exists()
    # a rerun publishes the same content under a new version
    P.mart_publish(spark, sf0001, root)
    assert PB.current_version(spark, root) != first
    a = PB.read_published(spark, root, "kpi_daily")
    assert a.exceptAll(P.kpi_daily(spark, sf0001)).count() == 0


def test_table_with_few_partition_values_is_written_where_it_is_made(spark, tmp_path):
    rows = spark.range(1000, numPartitions=4).select("id", F.concat(F.lit("p"), F.col("id") % 7).alias("p"))
    before, context = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"), spark.sparkContext
    context.setJobGroup("in place", "")
    table = PB.derived_table(spark, "few_values", [str(tmp_path)], lambda: rows, [PB], ["p"], in_place=True)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    written = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("in place")]
    assert max(len(job.stageIds) for job in written) == 1  # no shuffle
    assert sorted(table.select("id", "p").collect()) == sorted(rows.collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_incremental_merge_equals_rebuild(spark, sf001, tmp_path):
    root = str(tmp_path / "inc")
    got = P.incremental_mart_merge(spark, sf001, root=root)
    want = P.feature_mart(spark, sf001).select(*PB.INCREMENTAL_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # resumed after the recorded point: nothing new, same result
    again = P.incremental_mart_merge(spark, sf001, root=root)
    assert again.exceptAll(want).count() == 0 and again.count() == want.count()


def test_daily_run_stops_on_failed_gate_and_resumes(spark, sf0001, tmp_path):
    root = str(tmp_path / "daily")
    rows = daily.daily_run(spark, sf0001, root).collect()
    assert [r.step for r in rows] == daily.STEPS
    assert [r.ordinal for r in rows] == list(range(1, 9))
    # the tables have orphans, so the gate fails
    assert [r.status for r in rows] == ["success", "success", "failed", *["skipped"] * 4, "success"]
    again = daily.daily_run(spark, sf0001, root).collect()
    assert [(r.step, r.status) for r in again] == [(r.step, r.status) for r in rows]
    history = spark.read.parquet(f"{root}/run_history").collect()
    logged = appended_rows(spark, f"{root}/audit").collect()
    assert [r.status for r in history] == ["failed"] * 2
    assert {r.run_id for r in history} == {r.entity_id for r in logged} and len({r.id for r in logged}) == 2


def test_daily_run_records_an_error(spark, sf0001, tmp_path, monkeypatch):
    def broken(*args):
        raise OSError("disk gone")

    monkeypatch.setattr(daily.q, "build_mart_tables", broken)
    rows = daily.daily_run(spark, sf0001, str(tmp_path)).collect()
    assert [r.status for r in rows] == ["success", "failed", *["skipped"] * 5, "success"]
    assert "disk gone" in spark.read.parquet(f"{tmp_path}/run_history").first().detail


def test_lock_of_a_live_run_holds_and_that_of_a_dead_one_is_taken_over(spark, tmp_path):
    root = str(tmp_path)
    with PB.RunLock(spark, root, "first", stale=2):
        time.sleep(3)  # renewed all the while
        with pytest.raises(RuntimeError, match="first"):
            PB.RunLock(spark, root, "second", stale=2).__enter__()
    with PB.RunLock(spark, root, "third"):  # released, so free at once
        pass
    dead = PB.RunLock(spark, root, "dead", stale=1)
    dead.__enter__()
    dead.ended.set()  # as if its process had died
    time.sleep(1.5)
    with PB.RunLock(spark, root, "heir", stale=1):
        with pytest.raises(RuntimeError, match="heir"):
            PB.RunLock(spark, root, "late", stale=60).__enter__()


def test_daily_run_all_steps(spark, sf001, tmp_path):
    rows = daily.daily_run(spark, sf001, str(tmp_path / "daily"), rounds=10, stop_on_failed_gate=False).collect()
    status = {r.step: r.status for r in rows}
    assert all(status[s] == "success" for s in ["load", "marts", "train", "score", "graph", "report", "status"])
    got = {r.step: r.rows for r in rows}
    assert got["graph"] == 4 and got["score"] > 0
