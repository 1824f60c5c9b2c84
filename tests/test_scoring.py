import pytest
from pyspark.sql import functions as F

from tidewatch.operators import scoring_sql as S
from tidewatch.plans import queries as P

from .oracle import assert_same, duck

CASES = [
    ("risk_scorecard", S.RISK_SCORECARD_SQL, False),
    ("feature_contributions", S.FEATURE_CONTRIBUTIONS_SQL, False),
    ("contrib_global", S.CONTRIB_GLOBAL_SQL, False),
    ("contrib_local", S.CONTRIB_LOCAL_SQL, False),
    ("risk_queue", S.RISK_QUEUE_SQL, True),
    ("risk_queue_metrics", S.RISK_QUEUE_METRICS_SQL, False),
    ("screening_summary", S.SCREENING_SUMMARY_SQL, False),
    ("action_items", S.ACTION_ITEMS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql, ordered=ordered)


def test_contributions_sum_to_logit_difference(spark, sf001):
    from tidewatch.functions.scorecard import FEATURES, scorecard_logit
    from tidewatch.operators import scoring as R
    fm = P.feature_mart(spark, sf001)
    means = R.feature_means(fm).first()
    mean_row = spark.createDataFrame([tuple(means)], [f for f in FEATURES]).select(scorecard_logit().alias("l0"))
    l0 = mean_row.first().l0
    fc = R.feature_contributions(fm, keep=FEATURES)
    bad = (fc.select((F.aggregate("contributions", F.lit(0.0), lambda a, x: a + x)
                      - (scorecard_logit() - F.lit(l0))).alias("d"))
           .where(F.abs("d") > 1e-9).count())
    assert bad == 0


def test_context_blocks(spark, sf001):
    rows = P.context_blocks(spark, sf001)
    assert rows.count() == P.feature_mart(spark, sf001).count()
    r = rows.where("size(factors) = 5").first()
    assert r.status_label in ("DELAYED", "ON TIME", None) and r.shipment_id in r.context
