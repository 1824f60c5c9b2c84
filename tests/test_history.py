"""The backtest and the on-time comparison against pandas, and the laws that they keep."""

import pandas as pd
import pytest

from tidewatch.plans import queries as P


@pytest.fixture(scope="module")
def mart(spark, sf001):
    scores = P.risk_scorecard(spark, sf001).select("shipment_id", "risk_score")
    return P.feature_mart(spark, sf001).join(scores, "shipment_id").toPandas()


def test_backtest(spark, sf001, mart):
    got = {r.ship_date: r for r in P.queue_backtest(spark, sf001, 5).collect()}
    scored = mart.dropna(subset=["risk_score"]).assign(score=lambda d: d.risk_score.round(4))
    assert set(got) == set(scored.ship_date)
    for day, rows in scored.groupby("ship_date"):
        queue, r = rows.sort_values(["score", "shipment_id"], ascending=[False, True]).head(5), got[day]
        assert (r.scored, r.known, r.late) == (len(rows), rows.delivered_late.count(), (rows.delivered_late == 1).sum())
        assert (r.queued, r.queued_known, r.hits) == (len(queue), queue.delivered_late.count(), (queue.delivered_late == 1).sum())
        assert r.precision == (r.hits / r.queued_known if r.queued_known else None)
        if r.queued == r.scored:
            assert r.capture in (None, 1) and (r.lift is None or r.lift == pytest.approx(1))


def test_effects_sum_to_the_change(spark, sf001, mart):
    known = mart.dropna(subset=["delivered_late"]).assign(month=lambda d: pd.to_datetime(d.ship_date).dt.to_period("M"))
    share = 1 - known.groupby("month").delivered_late.mean()
    rows = P.on_time_change(spark, sf001).toPandas()
    rows["month"] = pd.to_datetime(rows.month).dt.to_period("M")
    effects = (rows.mix_effect + rows.rate_effect).groupby(rows.month).sum()
    assert list(effects.index) == list(share.index[1:])
    for month, effect in effects.items():
        assert effect == pytest.approx(share[month] - share[share.index < month].iloc[-1], abs=1e-6)
    counts = known.groupby(["month", "carrier_id"]).size()
    assert all(r.shipments == counts.get((r.month, r.carrier_id), 0) for r in rows.itertuples())
    assert not rows.duplicated(["month", "carrier_id"]).any() and (rows.shipments + rows.prev_shipments > 0).all()
