"""Reference SQL (DuckDB) for the incident queries (as_of 2026-07-01T00:00:00Z)."""

from .workqueue_sql import OPS_HEALTH_SQL, QUEUE_SUMMARY_SQL

INCIDENT_RECOMMENDATIONS_SQL = f"""
WITH s AS ({QUEUE_SUMMARY_SQL}), h AS ({OPS_HEALTH_SQL}),
r(o, rule_id, severity, metric_value, fires, suggested_owner, title) AS (
  SELECT 0, 'critical_unassigned', 'SEV-1', h.critical_unassigned,
         s.critical_open >= 1 AND h.critical_unassigned >= 1, 'response-lead', 'Critical shipments without an owner'
  FROM s, h UNION ALL
  SELECT 1, 'overdue_eta_spike', 'SEV-2', h.overdue_eta, h.overdue_eta >= 5, 'ops-manager',
         'Spike of overdue action ETAs' FROM h UNION ALL
  SELECT 2, 'stale_queue_24h', 'SEV-2', h.stale_24h, h.stale_24h >= 8, 'sre-ops',
         'Queue items stale for more than 24 hours' FROM h UNION ALL
  SELECT 3, 'queue_pressure_high', 'SEV-3', h.unresolved, h.unresolved >= 40, 'operations-planner',
         'High unresolved queue pressure' FROM h)
SELECT rule_id, severity, CAST(metric_value AS BIGINT) AS metric_value, suggested_owner, title
FROM r WHERE fires ORDER BY o LIMIT 5
"""

INCIDENT_VALIDATE_SQL = """
SELECT incident_id, coalesce(severity IN ('SEV-1', 'SEV-2', 'SEV-3'), false) AS severity_ok,
  coalesce(status IN ('Open', 'Monitoring', 'Closed'), false) AS status_ok,
  coalesce((status = 'Closed' AND closed_at IS NOT NULL) OR (status <> 'Closed' AND closed_at IS NULL), false) AS closed_ok,
  coalesce(severity IN ('SEV-1', 'SEV-2', 'SEV-3'), false) AND coalesce(status IN ('Open', 'Monitoring', 'Closed'), false)
  AND coalesce((status = 'Closed' AND closed_at IS NOT NULL) OR (status <> 'Closed' AND closed_at IS NULL), false)
    AS valid
FROM incidents
"""

INCIDENT_LIST_SQL = """
SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, incident_id) AS rank, incident_id, severity, status,
  owner, source_rule, timezone('UTC', updated_at) AS updated_at FROM incidents
"""

INCIDENT_TIMELINE_SQL = """
WITH w AS (SELECT incident_id, coalesce(closed_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS e, opened_at FROM incidents),
w2 AS (SELECT incident_id, e, coalesce(opened_at, e - INTERVAL 24 HOURS) AS s FROM w),
a AS (SELECT DISTINCT id, action, actor, TRY_CAST(created_at AS TIMESTAMPTZ) AS t FROM activity_log)
SELECT w2.incident_id, a.id, a.action, a.actor, timezone('UTC', a.t) AS created_at,
  CAST(floor((epoch_us(w2.e) - epoch_us(w2.s)) / 60000000.0) AS BIGINT) AS duration_minutes
FROM w2 JOIN a ON a.t BETWEEN w2.s AND w2.e
"""
