import pytest

from tidewatch.operators import mart as M
from tidewatch.operators import mart_sql as Q
from tidewatch.plans import queries as P
from tidewatch.sources.tables import Tables

from .oracle import assert_same, duck

CASES = [
    ("feature_mart", Q.FEATURE_MART_SQL, False),
    ("kpi_daily", Q.KPI_DAILY_SQL, False),
    ("delay_root_cause", Q.DELAY_ROOT_CAUSE_SQL, True),
    ("kpi_snapshot", Q.KPI_SNAPSHOT_SQL, False),
    ("kpi_rolling7", Q.KPI_ROLLING7_SQL, False),
    ("kpi_recent", Q.KPI_RECENT_SQL, True),
    ("latest_batch", Q.LATEST_BATCH_SQL, True),
    ("shipment_lookup", Q.SHIPMENT_LOOKUP_SQL, False),
    ("time_split", Q.TIME_SPLIT_SQL, False),
    ("raw_table_load", Q.RAW_TABLE_LOAD_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql, ordered=ordered)


def test_time_split_cut(spark, sf001):
    df = P.time_split(spark, sf001, 0.25)
    n = df.count()
    assert df.where("split = 'train'").count() == max(1, min(n - 1, int(n * 0.75)))
    # out-of-range fraction falls back to 0.2
    assert P.time_split(spark, sf001, 1.5).where("split = 'train'").count() == int(n * 0.8)


def test_missing_raw_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        P.raw_table_load(spark, str(tmp_path)).collect()


def test_only_the_narrow_inputs_of_the_mart_are_moved(spark, sf0001, capsys):
    """Rows that already hold a shipment and its order aren't shuffled again."""
    M.feature_mart_of(Tables(spark, sf0001)).explain("formatted")
    steps = [step for step in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in step]
    assert any("weather_severity#" in step for step in steps) and any("order_value_usd#" in step for step in steps)
    assert not any("weather_severity#" in step and "order_value_usd#" in step for step in steps)
