import pytest
from pyspark.sql import functions as F

from tidewatch.operators import queuesync as QS
from tidewatch.operators import workqueue_sql as S
from tidewatch.plans import queries as P
from tidewatch.sources.tables import Tables

from .oracle import assert_same, duck

CASES = [
    ("queue_summary", S.QUEUE_SUMMARY_SQL, False),
    ("ops_health", S.OPS_HEALTH_SQL, False),
    ("owner_backlog", S.OWNER_BACKLOG_SQL, False),
    ("stage_backlog", S.STAGE_BACKLOG_SQL, False),
    ("driver_hotspots", S.DRIVER_HOTSPOTS_SQL, False),
    ("queue_band_status_matrix", S.QUEUE_BAND_STATUS_MATRIX_SQL, False),
    ("sla_age_buckets", S.SLA_AGE_BUCKETS_SQL, False),
    ("sla_stage", S.SLA_STAGE_SQL, False),
    ("sla_breached", S.SLA_BREACHED_SQL, False),
    ("escalation_candidates", S.ESCALATION_CANDIDATES_SQL, False),
    ("worklist_top", S.WORKLIST_TOP_SQL, True),
    ("worklist_stage_totals", S.WORKLIST_STAGE_TOTALS_SQL, False),
    ("status_normalize", S.STATUS_NORMALIZE_SQL, False),
    ("quick_move", S.QUICK_MOVE_SQL, False),
    ("queue_filter", S.QUEUE_FILTER_SQL, False),
    ("queue_search", S.QUEUE_SEARCH_SQL, False),
    ("queue_normalize", S.QUEUE_NORMALIZE_SQL, False),
    ("queue_sync", S.QUEUE_SYNC_SQL, False),
    ("queue_sync_counts", S.QUEUE_SYNC_COUNTS_SQL, False),
    ("queue_parity", S.QUEUE_PARITY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_equals_sync_one_by_one(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    norm = QS.queue_normalize(t.raw("queue_batches")).cache()
    order = [r.batch_id for r in QS.export_order(norm).orderBy("ordinal").collect()]
    q = t.service_queue
    for b in order:
        q = QS.queue_sync(q, norm, b).cache()
        q.count()
    cols = ["shipment_id", "risk_score", "risk_band", "status", "owner", "note", "eta_action_at", "created_at",
            "updated_at"]
    want = sorted(tuple(r) for r in q.select(*cols).collect())
    got = sorted(tuple(r) for r in QS.queue_sync_replay(t.service_queue, norm).select(*cols).collect())
    assert got == want


def test_sync_prunes_and_keeps_workflow(spark):
    # made-up two-row queue and exports for the test
    q = spark.createDataFrame(
        [("S-001", "2026-01-01", "O1", 0.5, "Medium", 1, "d1", "d2", "d3", "a", "Investigating", "ann", "n",
          "", "2026-01-01T00:00:00+00:00", "2026-01-01T00:00:00+00:00")],
        "shipment_id string, ship_date string, order_id string, risk_score double, risk_band string, prediction int, "
        "key_driver string, driver_2 string, driver_3 string, recommended_action string, status string, owner string, "
        "note string, eta_action_at string, created_at string, updated_at string")
    b = spark.createDataFrame(
        [(1, 1, "S-001", "0.91", "critical "), (1, 2, "S-002", "0.76", "High"), (1, 3, " ", "0.1", "Low"),
         (2, 1, "S-001", "n/a", "")],
        "batch_id long, row_no int, shipment_id string, risk_score string, risk_band string") \
        .withColumn("scored_at", F.when(F.col("batch_id") == 1, F.lit("2026-02-01 00:00:00"))
                    .otherwise(F.lit("2026-02-02 00:00:00")).cast("timestamp")) \
        .select("batch_id", "row_no", "scored_at", "shipment_id", F.lit("2026-01-31").alias("ship_date"),
                F.lit("O").alias("order_id"), "risk_score", "risk_band", F.lit("1.0").alias("prediction"),
                F.lit("k").alias("key_driver"), F.lit("k2").alias("driver_2"), F.lit("").alias("driver_3"),
                F.lit("act").alias("recommended_action"))
    norm = QS.queue_normalize(b)
    first = {r.shipment_id: r for r in QS.queue_sync(q, norm, 1).collect()}
    assert set(first) == {"S-001", "S-002"}
    assert first["S-001"].status == "Investigating" and first["S-001"].owner == "ann"
    assert first["S-001"].risk_band == "Critical" and first["S-002"].status == "New"
    second = QS.queue_sync(QS.queue_sync(q, norm, 1), norm, 2).collect()
    assert [r.shipment_id for r in second] == ["S-001"] and second[0].risk_score == 0.0
    assert second[0].updated_at == "2026-02-02T00:00:00+00:00"


def test_missing_export_column_fails(spark):
    b = spark.createDataFrame([("S-001", "2026-01-01")], "shipment_id string, ship_date string")
    with pytest.raises(QS.ExportError):
        QS.queue_normalize(b)
