"""Summaries and reports that the service writes."""

from collections import Counter, defaultdict

import pytest

from tidewatch.operators import scoring as R
from tidewatch.plans import jobs as J
from tidewatch.plans import queries as P


def test_briefings_of_exports(spark):
    """Export rows made up for the test."""
    rows = [(1, 1, "a", "Critical", 0.9, "weather"), (1, 2, "a", "Low", 0.1, "load"), (1, 3, "b", "Low", 0.2, "load"),
            (1, 4, "c", "odd", 0.3, " "), (2, 1, "a", "High", 0.7, "b"), (2, 2, "b", "High", 0.7, "a")]
    export = spark.createDataFrame(rows, "batch_id long, row_no int, shipment_id string, risk_band string, risk_score double, key_driver string")
    one, two = R.batch_briefings(export).orderBy("batch_id").collect()
    assert (one.total, one.critical, one.high, one.medium, one.low, one.avg_score, one.top_drivers, one.urgency) == (
        3, 0, 0, 0, 2, 0.2, ["load"], "routine")
    assert (two.top_drivers, two.urgency) == (["a", "b"], "high") and two.summary.endswith(R.CALLS["high"])
    assert "mean score 0.700" in two.summary and "Export 2 " in two.summary


def test_briefings_of_a_folder(spark, sf0001):
    last = {}
    for r in P.queue_normalize(spark, sf0001).collect():
        key = r.batch_id, r.shipment_id
        last[key] = max(last.get(key, (0,)), (r.row_no, r.risk_band, r.risk_score, r.key_driver))
    exports = defaultdict(list)
    for (batch, _), row in last.items():
        exports[batch].append(row)
    got = {r.batch_id: r for r in P.batch_briefings(spark, sf0001).collect()}
    assert set(got) == set(exports)
    for batch, rows in exports.items():
        drivers = Counter(r[3] for r in rows if r[3])
        assert got[batch].total == len(rows) and got[batch].critical == sum(r[1] == "Critical" for r in rows)
        assert got[batch].top_drivers == sorted(drivers, key=lambda d: (-drivers[d], d))[:3]


def test_contribution_reports_are_read_back_in_order(spark, sf0001, tmp_path):
    found = {r.report: r for r in P.contribution_reports(spark, sf0001, str(tmp_path)).collect()}
    total = J.read_report(spark, str(tmp_path), "global").collect()
    want = [(r.feature, r.mean_abs_contribution) for r in P.contrib_global(spark, sf0001).orderBy("rank").collect()]
    assert [tuple(r) for r in total] == want and found["global"].first_entry == want[0][0]
    local = J.read_report(spark, str(tmp_path), "local").collect()
    explained = {r.shipment_id: r for r in P.contrib_local(spark, sf0001).collect()}
    assert found["local"].row_count == len(local) == len(explained) == 120
    assert [(-r.risk_score, r.shipment_id) for r in local] == sorted((-r.risk_score, r.shipment_id) for r in local)
    for r in local:
        own = explained[r.shipment_id]
        strongest = sorted(own.contributions, key=abs, reverse=True)[:3]
        assert [r.contribution_1, r.contribution_2, r.contribution_3] == pytest.approx(strongest, abs=1e-6)
        assert r.feature_1 == own.key_driver
