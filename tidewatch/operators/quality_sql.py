"""Reference SQL (DuckDB) for the data-quality checks."""

from .mart_sql import FEATURE_MART_SQL

DQ_ROW_COUNT_SQL = f"""
SELECT 'row_count:model_features' AS check_name, count(*) AS rows,
       CASE WHEN count(*) >= 10000 THEN 'pass' ELSE 'fail' END AS status
FROM ({FEATURE_MART_SQL})
"""

DQ_NULLS_SQL = f"""
WITH fm AS ({FEATURE_MART_SQL}),
c AS (SELECT
  count(*) FILTER (WHERE distance_km IS NULL OR isnan(distance_km)) AS distance_km,
  count(*) FILTER (WHERE weather_severity IS NULL OR isnan(weather_severity)) AS weather_severity,
  count(*) FILTER (WHERE warehouse_load_pct IS NULL OR isnan(warehouse_load_pct)) AS warehouse_load_pct,
  count(*) FILTER (WHERE carrier_reliability_score IS NULL OR isnan(carrier_reliability_score)) AS carrier_reliability_score,
  count(*) FILTER (WHERE promised_days IS NULL OR isnan(promised_days)) AS promised_days,
  count(*) FILTER (WHERE order_value_usd IS NULL OR isnan(order_value_usd)) AS order_value_usd,
  count(*) FILTER (WHERE peak_flag IS NULL) AS peak_flag,
  count(*) FILTER (WHERE avg_pick_minutes IS NULL OR isnan(avg_pick_minutes)) AS avg_pick_minutes,
  count(*) FILTER (WHERE product_weight_kg IS NULL OR isnan(product_weight_kg)) AS product_weight_kg,
  count(*) FILTER (WHERE delivered_late IS NULL) AS delivered_late
  FROM fm)
SELECT column_name, null_count, CASE WHEN null_count = 0 THEN 'pass' ELSE 'warn' END AS status
FROM c UNPIVOT (null_count FOR column_name IN (distance_km, weather_severity, warehouse_load_pct,
  carrier_reliability_score, promised_days, order_value_usd, peak_flag, avg_pick_minutes, product_weight_kg,
  delivered_late))
"""

_FK = [
    ("customer_orders.customer_id->customers", "customer_orders", "customer_id", "customers", "customer_id"),
    ("customer_orders.product_id->products", "customer_orders", "product_id", "products", "product_id"),
    ("customer_orders.warehouse_id->warehouses", "customer_orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments.order_id->customer_orders", "shipments", "order_id", "customer_orders", "order_id"),
    ("shipments.carrier_id->carriers", "shipments", "carrier_id", "carriers", "carrier_id"),
    ("delay_events.shipment_id->shipments", "delay_events", "shipment_id", "shipments", "shipment_id"),
]

DQ_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS edge, count(*) AS orphan_rows,
       CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT DISTINCT * FROM {child}) c
WHERE c.{ccol} IS NULL OR c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"""
    for label, child, ccol, parent, pcol in _FK)

DQ_RANGES_SQL = f"""
WITH fm AS ({FEATURE_MART_SQL}),
r(column_name, lo, hi) AS (VALUES ('weather_severity', 0.0, 1.0), ('warehouse_load_pct', 0.0, 1.0),
  ('carrier_reliability_score', 0.0, 1.0), ('distance_km', 1.0, 10000.0), ('promised_days', 1.0, 30.0),
  ('order_value_usd', 0.01, 1000000.0), ('avg_pick_minutes', 1.0, 300.0), ('product_weight_kg', 0.01, 2000.0),
  ('delivered_late', 0.0, 1.0)),
v AS (SELECT column_name, value FROM (SELECT weather_severity, warehouse_load_pct, carrier_reliability_score,
  distance_km, promised_days, order_value_usd, avg_pick_minutes, product_weight_kg,
  CAST(delivered_late AS DOUBLE) AS delivered_late FROM fm)
  UNPIVOT (value FOR column_name IN (weather_severity, warehouse_load_pct, carrier_reliability_score,
  distance_km, promised_days, order_value_usd, avg_pick_minutes, product_weight_kg, delivered_late)))
SELECT r.column_name, CAST(r.lo AS DOUBLE) AS lo, CAST(r.hi AS DOUBLE) AS hi,
  count(v.value) FILTER (WHERE CASE WHEN r.column_name = 'delivered_late' THEN v.value NOT IN (0, 1)
                                    ELSE v.value < r.lo OR v.value > r.hi END) AS bad_rows,
  CASE WHEN count(v.value) FILTER (WHERE CASE WHEN r.column_name = 'delivered_late' THEN v.value NOT IN (0, 1)
                                    ELSE v.value < r.lo OR v.value > r.hi END) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM r LEFT JOIN v ON v.column_name = r.column_name GROUP BY r.column_name, r.lo, r.hi
"""

DQ_PSI_SQL = f"""
WITH fm AS ({FEATURE_MART_SQL}),
d AS (SELECT max(ship_date) AS d FROM fm),
w AS (SELECT CASE WHEN ship_date > d.d - 14 THEN 'recent' ELSE 'baseline' END AS side,
             distance_km, weather_severity, warehouse_load_pct, order_value_usd
      FROM fm, d WHERE ship_date > d.d - 104 AND ship_date <= d.d),
v AS (SELECT column_name, side, value FROM w
      UNPIVOT (value FOR column_name IN (distance_km, weather_severity, warehouse_load_pct, order_value_usd))
      WHERE value IS NOT NULL AND isfinite(value)),
names(column_name) AS (VALUES ('distance_km'), ('weather_severity'), ('warehouse_load_pct'), ('order_value_usd')),
sizes AS (SELECT names.column_name, count(v.value) FILTER (WHERE side = 'recent') AS recent_n,
                 count(v.value) FILTER (WHERE side = 'baseline') AS baseline_n
          FROM names LEFT JOIN v ON v.column_name = names.column_name GROUP BY names.column_name),
cuts AS (SELECT column_name,
                list_sort(list_distinct(list_transform(
                  quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
                  lambda x: round(x, 6)))) AS cuts
         FROM v WHERE side = 'baseline' GROUP BY column_name),
binned AS (SELECT v.column_name, v.side,
                  least(len(list_filter(cuts.cuts, lambda x: x <= v.value)) - 1, len(cuts.cuts) - 2) AS bin
           FROM v JOIN cuts ON v.column_name = cuts.column_name
           WHERE len(cuts.cuts) > 2 AND v.value >= cuts.cuts[1] AND v.value <= cuts.cuts[-1]),
counts AS (SELECT column_name, side, bin, count(*) AS cnt FROM binned GROUP BY ALL),
totals AS (SELECT column_name, side, sum(cnt) AS tot FROM counts GROUP BY ALL),
bins AS (SELECT column_name, unnest(range(0, len(cuts) - 1)) AS bin FROM cuts WHERE len(cuts) > 2),
shares AS (SELECT b.column_name, b.bin,
   coalesce((SELECT cnt FROM counts c WHERE c.column_name = b.column_name AND c.bin = b.bin AND c.side = 'recent'), 0)
     / greatest(coalesce((SELECT tot FROM totals t WHERE t.column_name = b.column_name AND t.side = 'recent'), 0), 1)
     + 1e-6 AS a,
   coalesce((SELECT cnt FROM counts c WHERE c.column_name = b.column_name AND c.bin = b.bin AND c.side = 'baseline'), 0)
     / greatest(coalesce((SELECT tot FROM totals t WHERE t.column_name = b.column_name AND t.side = 'baseline'), 0), 1)
     + 1e-6 AS e
   FROM bins b),
psi AS (SELECT column_name, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY column_name)
SELECT s.column_name, s.recent_n, s.baseline_n,
       CASE WHEN s.recent_n < 20 OR s.baseline_n < 20 THEN 0.0 ELSE coalesce(psi.psi, 0.0) END AS psi,
       CASE WHEN (CASE WHEN s.recent_n < 20 OR s.baseline_n < 20 THEN 0.0 ELSE coalesce(psi.psi, 0.0) END) >= 0.35
            THEN 'fail'
            WHEN (CASE WHEN s.recent_n < 20 OR s.baseline_n < 20 THEN 0.0 ELSE coalesce(psi.psi, 0.0) END) >= 0.2
            THEN 'warn' ELSE 'pass' END AS status
FROM sizes s LEFT JOIN psi ON psi.column_name = s.column_name
"""
