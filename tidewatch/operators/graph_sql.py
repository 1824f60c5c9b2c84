"""Reference SQL (DuckDB) for the graph questions, stated relationally over the mart."""

from .mart_sql import FEATURE_MART_SQL

CQ1_HIGH_DELAY_SQL = f"""
SELECT shipment_id, delay_hours FROM ({FEATURE_MART_SQL}) WHERE delay_hours >= 24
ORDER BY delay_hours DESC, shipment_id LIMIT 15
"""

CQ2_CARRIER_VIOLATIONS_SQL = f"""
SELECT carrier_id, count(*) AS violations FROM ({FEATURE_MART_SQL}) WHERE delivered_late = 1
GROUP BY carrier_id ORDER BY violations DESC, carrier_id LIMIT 10
"""

CQ3_WAREHOUSE_HOTSPOTS_SQL = f"""
SELECT warehouse_id, count(*) AS delayed FROM ({FEATURE_MART_SQL}) WHERE delivered_late = 1
GROUP BY warehouse_id ORDER BY delayed DESC, warehouse_id LIMIT 10
"""

CQ4_TOP_RISK_SQL = """
SELECT shipment_id, risk_score, risk_band FROM service_queue ORDER BY risk_score DESC, shipment_id LIMIT 15
"""

COMPETENCY_SUITE_SQL = f"""
SELECT 'CQ1_high_delay_shipments' AS question_id, count(*) AS row_count, count(*) > 0 AS passed
FROM ({CQ1_HIGH_DELAY_SQL}) UNION ALL
SELECT 'CQ2_carrier_sla_violations', count(*), count(*) > 0 FROM ({CQ2_CARRIER_VIOLATIONS_SQL}) UNION ALL
SELECT 'CQ3_warehouse_delay_hotspots', count(*), count(*) > 0 FROM ({CQ3_WAREHOUSE_HOTSPOTS_SQL}) UNION ALL
SELECT 'CQ4_top_predicted_risk_shipments', count(*), count(*) > 0 FROM ({CQ4_TOP_RISK_SQL})
"""

SHIPMENT_EVIDENCE_SQL = """
WITH s AS (SELECT DISTINCT * FROM shipments),
e AS (SELECT shipment_id, list({'event_id': event_id, 'event_type': event_type, 'severity': severity}
        ORDER BY event_id, event_type, severity) AS ev FROM (SELECT DISTINCT * FROM delay_events) GROUP BY shipment_id)
SELECT s.shipment_id, o.order_id, c.name AS carrier_name, c.mode AS carrier_mode, w.warehouse_id,
  w.region AS warehouse_region, p.category AS product_category, CAST(1 - s.delivered_on_time AS INTEGER) AS delivered_late,
  s.delay_hours, coalesce(e.ev, []) AS delay_events
FROM s LEFT JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = s.order_id
LEFT JOIN carriers c ON c.carrier_id = s.carrier_id
LEFT JOIN warehouses w ON w.warehouse_id = o.warehouse_id
LEFT JOIN products p ON p.product_id = o.product_id
LEFT JOIN e ON e.shipment_id = s.shipment_id
"""
