import datetime as dt

import pytest

from tidewatch.operators import health as H
from tidewatch.plans import queries as P

from .oracle import duck


def test_freshness_matches_newest(spark, sf001):
    con = duck(sf001)
    newest = con.sql("SELECT max(ingested_at) FROM shipments").fetchall()[0][0]
    rows = {r.source: r for r in P.freshness(spark, sf001).collect()}
    assert set(rows) == {"shipments", "queue_batches", "queue_actions", "activity_log", "incidents"}
    s = rows["shipments"]
    assert s.newest == newest.astimezone(dt.timezone.utc).replace(tzinfo=None)
    as_of = dt.datetime(2026, 7, 1)
    assert s.age_hours == pytest.approx(round((as_of - s.newest).total_seconds() / 3600, 2))
    assert s.stale == (s.age_hours > 24)


def test_steady_state_board(spark):
    # made-up check table for the test: everything passes
    checks = spark.createDataFrame([(c, "pass", "") for c in H.CHECK_ORDER], "check_id string, status string, detail string")
    assert [(r.check_id, r.priority) for r in H.decision_board(checks).collect()] == [("steady_state", "P3")]
    assert H.runtime_score(checks).first().score == 100
