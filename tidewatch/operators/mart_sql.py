"""Reference SQL (DuckDB dialect, tables as views under their names) stating
what the mart and KPI queries return; the tests compare the Spark results
with it."""

FEATURE_MART_SQL = """
WITH s AS (SELECT DISTINCT * FROM shipments),
o AS (SELECT DISTINCT * FROM customer_orders),
c AS (SELECT DISTINCT * FROM carriers),
w AS (SELECT DISTINCT * FROM warehouses),
p AS (SELECT DISTINCT * FROM products),
e AS (SELECT shipment_id, count(DISTINCT event_id) AS n FROM delay_events GROUP BY shipment_id)
SELECT s.shipment_id, s.order_id, s.ship_date, o.order_date, o.customer_id, o.product_id, o.warehouse_id,
       s.carrier_id, s.distance_km, s.weather_severity, s.warehouse_load_pct,
       c.reliability_score AS carrier_reliability_score, o.promised_days, o.order_value_usd, o.peak_flag,
       w.avg_pick_minutes, p.weight_kg AS product_weight_kg, coalesce(e.n, 0) AS delay_event_count,
       CAST(1 - s.delivered_on_time AS INTEGER) AS delivered_late, s.delay_hours
FROM s JOIN o ON s.order_id = o.order_id
JOIN c ON s.carrier_id = c.carrier_id
JOIN w ON o.warehouse_id = w.warehouse_id
JOIN p ON o.product_id = p.product_id
LEFT JOIN e ON e.shipment_id = s.shipment_id
"""

KPI_DAILY_SQL = f"""
WITH feature_mart AS ({FEATURE_MART_SQL})
SELECT ship_date, count(*) AS total_shipments,
       CASE WHEN count(delivered_late) > 0 THEN
         floor((20000 * count(*) FILTER (WHERE delivered_late = 0) + count(delivered_late)) / (2 * count(delivered_late))) / 10000.0
       END AS on_time_rate,
       round(avg(delay_hours), 2) AS avg_delay_hours,
       count(*) FILTER (WHERE delivered_late = 1) AS sla_breach_count
FROM feature_mart GROUP BY ship_date
"""

DELAY_ROOT_CAUSE_SQL = """
SELECT event_type, count(*) AS cnt FROM (SELECT DISTINCT * FROM delay_events) GROUP BY event_type
ORDER BY cnt DESC, event_type ASC NULLS LAST
"""

KPI_SNAPSHOT_SQL = f"""
WITH kpi AS ({KPI_DAILY_SQL}),
n7 AS (SELECT * FROM kpi ORDER BY ship_date DESC LIMIT 7),
latest AS (SELECT * FROM kpi ORDER BY ship_date DESC LIMIT 1),
roll AS (SELECT sum(round(on_time_rate * 10000)) AS u, count(on_time_rate) AS n,
                sum(total_shipments) AS s FROM n7),
causes AS (SELECT list(event_type ORDER BY cnt DESC, event_type) AS top_causes FROM
           (SELECT * FROM ({DELAY_ROOT_CAUSE_SQL}) WHERE event_type IS NOT NULL
            ORDER BY cnt DESC, event_type LIMIT 5))
SELECT latest.ship_date AS latest_ship_date, latest.total_shipments, latest.on_time_rate,
       latest.avg_delay_hours, latest.sla_breach_count,
       CASE WHEN roll.n > 0 THEN floor((2 * 10000 * roll.u + roll.n * 10000) / (2 * roll.n * 10000)) / 10000.0 END
         AS rolling_7d_on_time_rate,
       roll.s AS rolling_7d_shipments, coalesce(causes.top_causes, []) AS top_causes
FROM latest, roll, causes
"""

KPI_ROLLING7_SQL = f"""
WITH kpi AS ({KPI_DAILY_SQL})
SELECT ship_date,
  CASE WHEN count(on_time_rate) OVER w > 0 THEN
    floor((2 * 10000 * sum(round(on_time_rate * 10000)) OVER w + count(on_time_rate) OVER w * 10000)
          / (2 * count(on_time_rate) OVER w * 10000)) / 10000.0 END AS rolling_on_time_rate,
  sum(total_shipments) OVER w AS rolling_shipments,
  CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM kpi WINDOW w AS (ORDER BY ship_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

KPI_RECENT_SQL = f"""
SELECT * FROM (SELECT * FROM ({KPI_DAILY_SQL}) ORDER BY ship_date DESC LIMIT 30) ORDER BY ship_date
"""

LATEST_BATCH_SQL = f"""
WITH feature_mart AS ({FEATURE_MART_SQL})
SELECT shipment_id, ship_date, order_id, distance_km, weather_severity, warehouse_load_pct,
       carrier_reliability_score, promised_days, order_value_usd, peak_flag, avg_pick_minutes,
       product_weight_kg
FROM feature_mart WHERE ship_date = (SELECT max(ship_date) FROM feature_mart)
ORDER BY ship_date DESC, shipment_id
"""

SHIPMENT_LOOKUP_SQL = f"""
WITH feature_mart AS ({FEATURE_MART_SQL}),
ids AS (SELECT DISTINCT trim(shipment_id) AS shipment_id FROM queue_actions)
SELECT ids.shipment_id, m.shipment_id IS NOT NULL AS found, m.ship_date, m.order_id, m.carrier_id,
       m.delivered_late, m.delay_hours, m.delay_event_count
FROM ids LEFT JOIN feature_mart m ON m.shipment_id = ids.shipment_id
"""

TIME_SPLIT_SQL = f"""
WITH feature_mart AS ({FEATURE_MART_SQL}),
r AS (SELECT shipment_id, ship_date, row_number() OVER (ORDER BY ship_date, shipment_id) AS pos,
             count(*) OVER () AS n FROM feature_mart WHERE delivered_late IS NOT NULL)
SELECT shipment_id, ship_date,
       CASE WHEN pos <= least(greatest(CAST(floor(n * 0.8) AS BIGINT), 1), n - 1) THEN 'train' ELSE 'test' END
         AS split
FROM r
"""

RAW_TABLE_LOAD_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers UNION ALL
SELECT 'products', count(*) FROM products UNION ALL
SELECT 'warehouses', count(*) FROM warehouses UNION ALL
SELECT 'carriers', count(*) FROM carriers UNION ALL
SELECT 'customer_orders', count(*) FROM customer_orders UNION ALL
SELECT 'shipments', count(*) FROM shipments UNION ALL
SELECT 'delay_events', count(*) FROM delay_events
"""
