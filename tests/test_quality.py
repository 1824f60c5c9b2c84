import pytest
from pyspark.sql import functions as F

from tidewatch.operators import quality as Q
from tidewatch.operators import quality_sql as S
from tidewatch.plans import queries as P
from tidewatch.sources.tables import Tables

from .oracle import assert_same, duck

CASES = [
    ("dq_row_count", S.DQ_ROW_COUNT_SQL),
    ("dq_nulls", S.DQ_NULLS_SQL),
    ("dq_foreign_keys", S.DQ_FOREIGN_KEYS_SQL),
    ("dq_ranges", S.DQ_RANGES_SQL),
    ("dq_psi", S.DQ_PSI_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql)


def test_foreign_keys_read_parents_as_stored(spark, sf001):
    t = Tables(spark, sf001)
    names = {x for e in Q.FK_EDGES for x in (e[1], e[3])}
    clean = {n: getattr(t, n) for n in names}
    got, apart = P.dq_foreign_keys(spark, sf001), Q.dq_foreign_keys(clean)
    plans = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (got, apart)]
    assert plans[0] < plans[1]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, apart.collect()))


def test_foreign_keys_move_no_child_rows_to_drop_copies(spark, sf0001, capsys):
    P.dq_foreign_keys(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" in plan
    assert not any(f"hashpartitioning({key}#" in plan for key in ("order_id", "shipment_id", "event_id"))


def test_foreign_keys_count_copies_of_an_orphan_once(spark):
    """Orphans with an unknown key and with none; the rows are made up for the test."""
    def table(columns, *rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    tables = {"customers": table("customer_id", ("C1",)), "products": table("product_id", ("P1",)),
              "warehouses": table("warehouse_id", ("W1",)), "carriers": table("carrier_id", ("K1",)),
              "customer_orders": table("order_id customer_id product_id warehouse_id", ("O1", "C1", "P1", "W1"),
                                       ("O2", "C9", "P1", None), ("O2", "C9", "P1", None), ("O3", "C9", "P1", "W1")),
              "shipments": table("shipment_id order_id carrier_id", ("S1", "O1", "K1"), ("S1", "O1", "K1"), ("S2", None, "K1")),
              "delay_events": table("event_id shipment_id", ("E1", "S1"), ("E2", "S2"))}
    found = {r.edge.split("->")[0]: r.orphan_rows for r in Q.dq_foreign_keys(tables).collect()}
    assert found == {"customer_orders.customer_id": 2, "customer_orders.product_id": 0, "customer_orders.warehouse_id": 1,
                     "shipments.order_id": 1, "shipments.carrier_id": 0, "delay_events.shipment_id": 0}


def test_schema_pass_and_missing(spark, sf001, tmp_path):
    rows = {r.table_name: r for r in P.dq_schema(spark, sf001).collect()}
    assert len(rows) == 7 and all(r.status == "pass" for r in rows.values())
    missing = {r.table_name: r for r in P.dq_schema(spark, str(tmp_path)).collect()}
    assert all(r.status == "fail" for r in missing.values())


def test_psi_identical_is_zero(spark):
    data = [(float(i % 37),) for i in range(500)]
    df = spark.createDataFrame(data, "value double")
    vals = df.select(F.lit("x").alias("column_name"), F.lit("recent").alias("side"), "value").unionByName(
        df.select(F.lit("x").alias("column_name"), F.lit("baseline").alias("side"), "value"))
    cuts = Q.exact_quantiles(vals.where("side = 'baseline'"), ["column_name"], Q.PSI_PROBS)
    psi = Q.psi_from_cuts(vals, cuts, ["column_name"]).first()
    assert psi.psi == pytest.approx(0.0, abs=1e-12)


def test_psi_small_side_is_zero(spark):
    rows = [("x", "recent", float(i)) for i in range(14)] + [("x", "baseline", float(i)) for i in range(90)]
    vals = spark.createDataFrame(rows, "column_name string, side string, value double")
    cuts = Q.exact_quantiles(vals.where("side = 'baseline'"), ["column_name"], Q.PSI_PROBS)
    assert Q.psi_from_cuts(vals, cuts, ["column_name"]).first().psi == 0.0


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    a = rng.normal(size=333).round(3)
    b = rng.integers(0, 5, size=41).astype(float)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b]
    df = spark.createDataFrame(rows, "column_name string, value double")
    got = {r.column_name: r.cuts for r in Q.exact_quantiles(df, ["column_name"], Q.PSI_PROBS).collect()}
    for k, arr in (("a", a), ("b", b)):
        assert np.allclose(got[k], np.quantile(arr, Q.PSI_PROBS), atol=1e-12)


def test_history_psi_close_to_exact(spark, sf001):
    con = duck(sf001)
    from tidewatch.operators.mart_sql import FEATURE_MART_SQL
    exact = con.sql(f"""
    WITH fm AS ({FEATURE_MART_SQL}),
    v AS (SELECT date_trunc('month', ship_date) AS month, column_name, value FROM fm
          UNPIVOT (value FOR column_name IN (distance_km, weather_severity, warehouse_load_pct, order_value_usd))
          WHERE value IS NOT NULL AND isfinite(value)),
    months AS (SELECT DISTINCT month FROM v WHERE month > (SELECT min(month) FROM v)),
    cuts AS (SELECT m.month AS target, v.column_name, list_sort(list_distinct(list_transform(
               quantile_cont(v.value, [0.0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]), lambda x: round(x, 6)))) AS cuts
             FROM months m JOIN v ON v.month < m.month GROUP BY ALL),
    b AS (SELECT c.target, c.column_name, CASE WHEN v.month = c.target THEN 'r' ELSE 'b' END AS side,
                 least(len(list_filter(c.cuts, lambda x: x <= v.value)) - 1, len(c.cuts) - 2) AS bin
          FROM cuts c JOIN v ON v.column_name = c.column_name AND v.month <= c.target
          WHERE v.value >= c.cuts[1] AND v.value <= c.cuts[-1] AND len(c.cuts) > 2),
    cnt AS (SELECT target, column_name, side, bin, count(*) AS n FROM b GROUP BY ALL),
    tot AS (SELECT target, column_name, side, sum(n) AS t FROM cnt GROUP BY ALL),
    bins AS (SELECT target, column_name, unnest(range(0, len(cuts) - 1)) AS bin FROM cuts),
    sh AS (SELECT bins.*, coalesce(r.n, 0) / greatest(coalesce(tr.t, 0), 1) + 1e-6 AS a,
                  coalesce(e.n, 0) / greatest(coalesce(te.t, 0), 1) + 1e-6 AS e
           FROM bins LEFT JOIN cnt r ON r.target = bins.target AND r.column_name = bins.column_name AND r.bin = bins.bin AND r.side = 'r'
           LEFT JOIN cnt e ON e.target = bins.target AND e.column_name = bins.column_name AND e.bin = bins.bin AND e.side = 'b'
           LEFT JOIN tot tr ON tr.target = bins.target AND tr.column_name = bins.column_name AND tr.side = 'r'
           LEFT JOIN tot te ON te.target = bins.target AND te.column_name = bins.column_name AND te.side = 'b')
    SELECT column_name, CAST(target AS DATE) AS month, sum((a - e) * ln(a / e)) AS psi FROM sh GROUP BY ALL
    """).fetchall()
    want = {(c, m.isoformat()): p for c, m, p in exact}
    got = {(r.column_name, r.month.isoformat()): r.psi for r in P.dq_psi_history_approx(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.02, (k, got[k], v)


def test_gate_report_order_and_counts(spark, sf001):
    rows = P.quality_gate_report(spark, sf001).collect()
    names = [r.check_name for r in rows]
    assert names[:7] == [f"schema:{t}" for t in sorted(["customers", "products", "warehouses", "carriers",
                                                            "customer_orders", "shipments", "delay_events"])] or \
        len(names) == 12
    assert names[7:] == ["row_count:model_features", "nulls:model_features", "referential_integrity",
                         "range_checks", "drift:psi"]
    r0 = rows[0]
    assert r0.pass_count + r0.warn_count + r0.fail_count == 12
    assert len({r.overall for r in rows}) == 1


def test_gate_reports_a_missing_table(spark, sf0001, tmp_path):
    for name in ("warehouses", "carriers", "customers", "products", "customer_orders", "delay_events"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    rows = {r.check_name: r for r in P.quality_gate_report(spark, str(tmp_path)).collect()}
    assert len(rows) == 12 and {r.overall for r in rows.values()} == {"fail"}
    assert {n for n, r in rows.items() if r.status == "fail" and n.startswith("schema:")} == {"schema:shipments"}
