"""Reference SQL (DuckDB) for the audit-log listings."""

ACTIVITY_WINDOW_SQL = """
SELECT id, store_id, actor, action, entity_id, timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS created_at
FROM (SELECT DISTINCT * FROM activity_log)
WHERE TRY_CAST(created_at AS TIMESTAMPTZ) BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00'
  AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

ACTIVITY_RECENT_SQL = """
SELECT id, store_id, actor, action, entity_type, entity_id, created_at FROM (SELECT DISTINCT * FROM activity_log)
ORDER BY id DESC LIMIT 200
"""

RUN_HISTORY_SQL = """
WITH r AS (SELECT id, json_extract_string(payload_json, '$.run_id') AS run_id,
                  json_extract_string(payload_json, '$.status') AS status,
                  TRY_CAST(json_extract_string(payload_json, '$.step_count') AS INTEGER) AS step_count,
                  timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS finished_at
           FROM (SELECT DISTINCT * FROM activity_log) WHERE action = 'pipeline_run')
SELECT run_id, status, step_count, finished_at FROM r WHERE run_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id DESC) = 1
ORDER BY finished_at DESC NULLS LAST, run_id
"""

ACTIVITY_FOR_ENTITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM activity_log),
e AS (SELECT entity_id FROM l WHERE entity_id <> 'bulk' GROUP BY entity_id ORDER BY count(*) DESC, entity_id LIMIT 1)
SELECT id, created_at, actor, action, entity_id,
  coalesce(json_valid(payload_json) AND json_type(payload_json) = 'OBJECT', false) AS payload_ok,
  CASE WHEN coalesce(json_valid(payload_json) AND json_type(payload_json) = 'OBJECT', false)
       THEN list_sort(json_keys(payload_json)) ELSE ['raw'] END AS payload_keys
FROM l WHERE entity_id IN (SELECT entity_id FROM e) OR entity_id = 'bulk'
ORDER BY id DESC
"""

ACTION_PERMISSIONS_SQL = """
SELECT actor, actor_role, count(*) AS requests, count(*) FILTER (WHERE actor_role IN ('admin', 'operator')) AS permitted,
  count(*) - count(*) FILTER (WHERE actor_role IN ('admin', 'operator')) AS denied
FROM (SELECT DISTINCT * FROM queue_actions) GROUP BY actor, actor_role
"""

_NORM = ("CASE WHEN trim({c}) IN ('New', 'Investigating', 'Mitigating', 'Resolved', 'Dismissed') THEN trim({c}) "
         "ELSE CASE lower(trim({c})) WHEN 'new' THEN 'New' WHEN 'investigating' THEN 'Investigating' "
         "WHEN 'mitigating' THEN 'Mitigating' WHEN 'resolved' THEN 'Resolved' WHEN 'dismissed' THEN 'Dismissed' "
         "WHEN 'start' THEN 'New' WHEN 'investigate' THEN 'Investigating' WHEN 'check' THEN 'Investigating' "
         "WHEN 'mitigate' THEN 'Mitigating' WHEN 'fix' THEN 'Mitigating' WHEN 'resolve' THEN 'Resolved' "
         "WHEN 'done' THEN 'Resolved' WHEN 'closed' THEN 'Resolved' WHEN 'close' THEN 'Resolved' "
         "WHEN 'dismiss' THEN 'Dismissed' WHEN 'skip' THEN 'Dismissed' END END")

BULK_UPDATE_OUTCOME_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM queue_actions),
f AS (SELECT request_id, min(action_id) AS first_id FROM a GROUP BY request_id),
r AS (SELECT a.*, {_NORM.format(c='a.requested_status')} AS new_status, a.action_id <> f.first_id AS retry
      FROM a JOIN f ON a.request_id = f.request_id),
q AS (SELECT shipment_id, {_NORM.format(c='status')} AS cur FROM service_queue)
SELECT r.action_id, r.request_id, r.shipment_id, r.new_status,
  CASE WHEN r.retry THEN 'retry'
       WHEN r.actor_role IS NULL OR r.actor_role NOT IN ('operator', 'admin') THEN 'denied'
       WHEN r.new_status IS NULL THEN 'invalid_status'
       WHEN NOT (r.eta_action_at IS NULL OR trim(r.eta_action_at) = '')
            AND TRY_CAST(r.eta_action_at AS TIMESTAMPTZ) IS NULL THEN 'invalid_eta'
       WHEN q.shipment_id IS NULL THEN 'missing'
       WHEN NOT coalesce(r.new_status = q.cur OR r.actor_role = 'admin' OR list_contains(
            CASE q.cur WHEN 'New' THEN ['Investigating', 'Dismissed']
                       WHEN 'Investigating' THEN ['Mitigating', 'Resolved', 'Dismissed']
                       WHEN 'Mitigating' THEN ['Investigating', 'Resolved', 'Dismissed']
                       ELSE CAST([] AS VARCHAR[]) END, r.new_status), false) THEN 'invalid_transition'
       ELSE 'updated' END AS outcome
FROM r LEFT JOIN q ON q.shipment_id = trim(r.shipment_id)
"""
