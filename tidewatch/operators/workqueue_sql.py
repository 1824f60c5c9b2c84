"""Reference SQL (DuckDB) for the operator-queue analytics (as_of 2026-07-01T00:00:00Z)."""

_AS_OF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
_UNRES = "status IN ('New', 'Investigating', 'Mitigating')"
_AGE_RAW = f"((epoch_us({_AS_OF}) - epoch_us(TRY_CAST(updated_at AS TIMESTAMPTZ))) / 3600000000.0)"
_AGE = f"coalesce(round({_AGE_RAW}, 2), 0.0)"
_BLANK_OWNER = "(owner IS NULL OR trim(owner) = '')"
_OVERDUE = f"coalesce(TRY_CAST(eta_action_at AS TIMESTAMPTZ) < {_AS_OF}, false)"
_BAND_RANK = ("CASE risk_band WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 "
              "WHEN 'Low' THEN 1 ELSE 0 END")
_NORM = ("CASE WHEN trim({c}) IN ('New', 'Investigating', 'Mitigating', 'Resolved', 'Dismissed') THEN trim({c}) "
         "ELSE CASE lower(trim({c})) WHEN 'new' THEN 'New' WHEN 'investigating' THEN 'Investigating' "
         "WHEN 'mitigating' THEN 'Mitigating' WHEN 'resolved' THEN 'Resolved' WHEN 'dismissed' THEN 'Dismissed' "
         "WHEN 'start' THEN 'New' WHEN 'investigate' THEN 'Investigating' WHEN 'check' THEN 'Investigating' "
         "WHEN 'mitigate' THEN 'Mitigating' WHEN 'fix' THEN 'Mitigating' WHEN 'resolve' THEN 'Resolved' "
         "WHEN 'done' THEN 'Resolved' WHEN 'closed' THEN 'Resolved' WHEN 'close' THEN 'Resolved' "
         "WHEN 'dismiss' THEN 'Dismissed' WHEN 'skip' THEN 'Dismissed' END END")

QUEUE_SUMMARY_SQL = f"""
SELECT count(*) AS total_queue, count(*) FILTER (WHERE {_UNRES}) AS unresolved,
  count(*) FILTER (WHERE risk_band = 'Critical' AND status IN ('New', 'Investigating')) AS critical_open,
  (SELECT map_from_entries(list((k, v))) FROM (SELECT coalesce(status, 'null') AS k, count(*) AS v
     FROM service_queue GROUP BY 1)) AS by_status,
  (SELECT map_from_entries(list((k, v))) FROM (SELECT coalesce(risk_band, 'null') AS k, count(*) AS v
     FROM service_queue GROUP BY 1)) AS by_band
FROM service_queue
"""

OPS_HEALTH_SQL = f"""
SELECT count(*) AS total_queue, count(*) FILTER (WHERE {_UNRES}) AS unresolved,
  count(*) FILTER (WHERE {_UNRES} AND TRY_CAST(eta_action_at AS TIMESTAMPTZ) < {_AS_OF}) AS overdue_eta,
  count(*) FILTER (WHERE {_UNRES} AND {_AGE_RAW} >= 24) AS stale_24h,
  count(*) FILTER (WHERE {_UNRES} AND risk_band = 'Critical' AND {_BLANK_OWNER}) AS critical_unassigned,
  coalesce(round(avg({_AGE_RAW}) FILTER (WHERE {_UNRES}), 2), 0.0) AS avg_unresolved_age_hours
FROM service_queue
"""

OWNER_BACKLOG_SQL = f"""
SELECT owner, count, CAST(row_number() OVER (ORDER BY count DESC, owner) AS INTEGER) AS rank FROM
(SELECT CASE WHEN {_BLANK_OWNER} THEN 'Unassigned' ELSE trim(owner) END AS owner, count(*) AS count
 FROM service_queue WHERE {_UNRES} GROUP BY 1)
"""

STAGE_BACKLOG_SQL = """
WITH s AS (SELECT CASE status WHEN 'New' THEN 'Start' WHEN 'Investigating' THEN 'Check' WHEN 'Mitigating' THEN 'Fix'
                  WHEN 'Resolved' THEN 'Done' WHEN 'Dismissed' THEN 'Done' ELSE 'Unknown' END AS stage,
                  CASE status WHEN 'New' THEN 1 WHEN 'Investigating' THEN 2 WHEN 'Mitigating' THEN 3
                  WHEN 'Resolved' THEN 4 WHEN 'Dismissed' THEN 4 ELSE 999 END AS stage_order FROM service_queue)
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, count(*) AS count,
  floor((2 * 10 * 100 * count(*) + (SELECT count(*) FROM service_queue)) / (2 * (SELECT count(*) FROM service_queue)))
    / 10.0 AS share_pct
FROM s GROUP BY stage, stage_order
"""

DRIVER_HOTSPOTS_SQL = f"""
SELECT key_driver, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, key_driver) AS INTEGER) AS rank
FROM service_queue WHERE {_UNRES} GROUP BY key_driver ORDER BY count DESC, key_driver LIMIT 8
"""

QUEUE_BAND_STATUS_MATRIX_SQL = """
SELECT risk_band, status,
  CASE grouping(risk_band, status) WHEN 0 THEN 'cell' WHEN 1 THEN 'band' WHEN 2 THEN 'status' ELSE 'all' END AS level,
  count(*) AS count
FROM service_queue GROUP BY CUBE (risk_band, status)
"""

SLA_AGE_BUCKETS_SQL = f"""
WITH b(bucket, bucket_order) AS (VALUES ('0-4h', 1), ('4-12h', 2), ('12-24h', 3), ('24h+', 4)),
a AS (SELECT CASE WHEN {_AGE} < 4 THEN '0-4h' WHEN {_AGE} < 12 THEN '4-12h' WHEN {_AGE} < 24 THEN '12-24h'
              ELSE '24h+' END AS bucket FROM service_queue WHERE {_UNRES})
SELECT b.bucket, CAST(b.bucket_order AS INTEGER) AS bucket_order, count(a.bucket) AS count
FROM b LEFT JOIN a ON a.bucket = b.bucket GROUP BY b.bucket, b.bucket_order
"""

_SLA_ROWS = f"""
SELECT *, {_AGE} AS age_hours,
  CASE status WHEN 'New' THEN 4.0 WHEN 'Investigating' THEN 12.0 WHEN 'Mitigating' THEN 24.0 END AS threshold_hours
FROM service_queue WHERE {_UNRES}
"""

SLA_STAGE_SQL = f"""
WITH r AS ({_SLA_ROWS}),
d(status, core_stage, threshold_hours) AS (VALUES ('New', 'Start', 4.0), ('Investigating', 'Check', 12.0),
  ('Mitigating', 'Fix', 24.0)),
per AS (SELECT d.status, d.core_stage, CAST(d.threshold_hours AS DOUBLE) AS threshold_hours,
          count(r.status) AS in_stage, count(r.status) FILTER (WHERE r.age_hours >= r.threshold_hours) AS breached
        FROM d LEFT JOIN r ON r.status = d.status GROUP BY ALL),
al AS (SELECT * FROM per UNION ALL
       SELECT 'ALL', 'ALL', NULL, sum(in_stage), sum(breached) FROM per)
SELECT status, core_stage, threshold_hours, CAST(in_stage AS BIGINT) AS in_stage, CAST(breached AS BIGINT) AS breached,
  CASE WHEN in_stage = 0 THEN 0.0 ELSE floor((2 * 10 * 100 * breached + in_stage) / (2 * in_stage)) / 10.0 END
    AS breach_rate_pct
FROM al
"""

SLA_BREACHED_SQL = f"""
WITH r AS ({_SLA_ROWS}),
b AS (SELECT shipment_id, status, risk_band, round(risk_score, 4) AS risk_score, owner, age_hours, threshold_hours,
             round(age_hours - threshold_hours, 2) AS over_by_hours FROM r WHERE age_hours >= threshold_hours)
SELECT row_number() OVER (ORDER BY over_by_hours DESC, risk_score DESC NULLS LAST, shipment_id) AS rank, *
FROM b
"""

ESCALATION_CANDIDATES_SQL = f"""
WITH r AS (SELECT *, {_AGE} AS stale_hours FROM service_queue WHERE {_UNRES}),
c AS (SELECT *, concat_ws(',',
        CASE WHEN risk_band = 'Critical' AND {_BLANK_OWNER} THEN 'critical_unassigned' END,
        CASE WHEN TRY_CAST(eta_action_at AS TIMESTAMPTZ) < {_AS_OF} THEN 'eta_breached' END,
        CASE WHEN stale_hours >= 24 THEN 'stale_24h' END,
        CASE WHEN status = 'New' AND risk_band IN ('Critical', 'High') THEN 'priority_backlog' END) AS reasons FROM r)
SELECT row_number() OVER (ORDER BY {_BAND_RANK} DESC, risk_score DESC NULLS LAST, stale_hours DESC, shipment_id) AS rank,
  shipment_id, risk_band, risk_score, status, owner, stale_hours, reasons
FROM c WHERE reasons <> ''
"""

_WORK_ROWS = f"""
SELECT shipment_id, risk_band, risk_score, st,
  CASE st WHEN 'New' THEN 'Start' WHEN 'Investigating' THEN 'Check' ELSE 'Fix' END AS stage,
  {_AGE} AS age, {_OVERDUE} AS overdue, {_BLANK_OWNER} AS no_owner, coalesce(risk_band = 'Critical', false) AS critical
FROM (SELECT *, {_NORM.format(c='status')} AS st FROM service_queue)
WHERE st IN ('New', 'Investigating', 'Mitigating')
"""

_WORK_SCORED = f"""
SELECT *, round(100.0 * risk_score + 0.8 * least(age, 72.0) + 30 * CAST(overdue AS INTEGER)
       + 16 * CAST(no_owner AS INTEGER) + 12 * CAST(critical AS INTEGER)
       + CASE stage WHEN 'Start' THEN 10.0 WHEN 'Check' THEN 6.0 ELSE 4.0 END, 2) AS urgency,
  coalesce(nullif(concat_ws(', ', CASE WHEN overdue THEN 'Past ETA' END, CASE WHEN no_owner THEN 'No owner' END,
    CASE WHEN critical THEN 'Critical risk' END, CASE WHEN age >= 12 THEN 'Old item' END), ''), 'High risk') AS why,
  CASE WHEN no_owner THEN 'Set owner' WHEN overdue THEN 'Move now' WHEN st = 'New' THEN 'Start check'
       WHEN st = 'Investigating' THEN 'Start fix' ELSE 'Close or set new ETA' END AS next_step
FROM ({_WORK_ROWS})
"""

WORKLIST_TOP_SQL = f"""
WITH s AS ({_WORK_SCORED}),
p AS (SELECT *, row_number() OVER (PARTITION BY stage ORDER BY urgency DESC NULLS LAST, {_BAND_RANK} DESC,
        risk_score DESC NULLS LAST, age DESC, shipment_id) AS rs FROM s)
SELECT CAST(row_number() OVER (ORDER BY urgency DESC NULLS LAST, {_BAND_RANK} DESC, risk_score DESC NULLS LAST,
       age DESC, shipment_id) AS INTEGER) AS rank, shipment_id, stage, urgency, why, next_step
FROM p WHERE rs <= 5
ORDER BY rank LIMIT 12
"""

WORKLIST_STAGE_TOTALS_SQL = f"""
WITH s AS ({_WORK_ROWS}),
d(stage, o) AS (VALUES ('Start', 0), ('Check', 1), ('Fix', 2)),
per AS (SELECT d.stage, count(s.stage) AS open_items, count(s.stage) FILTER (WHERE s.overdue) AS overdue
        FROM d LEFT JOIN s ON s.stage = d.stage GROUP BY d.stage),
t AS (SELECT sum(open_items) AS n FROM per)
SELECT stage, open_items,
  CASE WHEN t.n = 0 THEN 0.0 ELSE floor((2 * 10 * 100 * open_items + t.n) / (2 * t.n)) / 10.0 END AS share_pct,
  overdue
FROM per, t
"""

STATUS_NORMALIZE_SQL = f"""
WITH r AS (SELECT DISTINCT raw_status FROM (SELECT status AS raw_status FROM service_queue
           UNION ALL SELECT requested_status FROM queue_actions))
SELECT raw_status, {_NORM.format(c='raw_status')} AS status, {_NORM.format(c='raw_status')} IS NOT NULL AS valid FROM r
"""

QUICK_MOVE_SQL = f"""
WITH s AS (SELECT shipment_id, {_NORM.format(c='status')} AS status FROM service_queue)
SELECT shipment_id, status,
  CASE status WHEN 'New' THEN 'Investigating' WHEN 'Investigating' THEN 'Mitigating' WHEN 'Mitigating' THEN 'Resolved'
  END AS next_status,
  CASE status WHEN 'New' THEN ['Investigating', 'Dismissed'] WHEN 'Investigating' THEN ['Mitigating', 'Resolved',
    'Dismissed'] WHEN 'Mitigating' THEN ['Investigating', 'Resolved', 'Dismissed'] ELSE CAST([] AS VARCHAR[]) END
    AS allowed
FROM s
"""

QUEUE_FILTER_SQL = """
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, shipment_id) AS rank, shipment_id, risk_score, risk_band,
  status, owner
FROM service_queue WHERE risk_band = 'Critical'
"""

QUEUE_SEARCH_SQL = """
SELECT shipment_id, order_id, owner, risk_score FROM service_queue
WHERE coalesce(contains(lower(shipment_id), 'ops'), false) OR coalesce(contains(lower(order_id), 'ops'), false)
   OR coalesce(contains(lower(owner), 'ops'), false)
"""

_NUM = ("CASE WHEN TRY_CAST(trim({c}) AS DOUBLE) IS NULL OR isnan(TRY_CAST(trim({c}) AS DOUBLE)) "
        "OR isinf(TRY_CAST(trim({c}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END")

QUEUE_NORMALIZE_SQL = f"""
SELECT batch_id, row_no, timezone('UTC', scored_at) AS scored_at, trim(shipment_id) AS shipment_id, TRY_CAST(trim(ship_date) AS DATE) AS ship_date,
  coalesce(trim(order_id), '') AS order_id, coalesce({_NUM.format(c='risk_score')}, 0.0) AS risk_score,
  CASE WHEN risk_band IS NULL OR trim(risk_band) = '' THEN 'Low'
       ELSE upper(substr(trim(risk_band), 1, 1)) || lower(substr(trim(risk_band), 2)) END AS risk_band,
  coalesce(CAST(trunc({_NUM.format(c='prediction')}) AS INTEGER), 0) AS prediction,
  coalesce(trim(key_driver), '') AS key_driver, coalesce(trim(driver_2), '') AS driver_2,
  coalesce(trim(driver_3), '') AS driver_3, coalesce(trim(recommended_action), '') AS recommended_action
FROM queue_batches WHERE trim(shipment_id) <> ''
"""

_EXPORT = f"""
n AS ({QUEUE_NORMALIZE_SQL}),
pick AS (SELECT batch_id, max(scored_at) AS scored_at FROM n GROUP BY batch_id
         ORDER BY scored_at DESC, batch_id DESC LIMIT 1),
e AS (SELECT * REPLACE ((SELECT scored_at FROM pick) AS scored_at) FROM n WHERE batch_id = (SELECT batch_id FROM pick)
      QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY row_no DESC) = 1)
"""

_ISO = ("strftime({t}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond({t}) % 1000000 = 0 "
        "THEN '' ELSE '.' || lpad(CAST(microsecond({t}) % 1000000 AS VARCHAR), 6, '0') END || '+00:00'")

QUEUE_SYNC_SQL = f"""
WITH {_EXPORT}
SELECT e.shipment_id, strftime(e.ship_date, '%Y-%m-%d') AS ship_date, e.order_id, e.risk_score, e.risk_band,
  e.prediction, e.key_driver, e.driver_2, e.driver_3, e.recommended_action,
  CASE WHEN q.shipment_id IS NOT NULL THEN q.status ELSE 'New' END AS status,
  CASE WHEN q.shipment_id IS NOT NULL THEN q.owner ELSE '' END AS owner,
  CASE WHEN q.shipment_id IS NOT NULL THEN q.note ELSE '' END AS note,
  CASE WHEN q.shipment_id IS NOT NULL THEN q.eta_action_at ELSE '' END AS eta_action_at,
  CASE WHEN q.shipment_id IS NOT NULL THEN q.created_at ELSE {_ISO.format(t='e.scored_at')} END AS created_at,
  {_ISO.format(t='e.scored_at')} AS updated_at
FROM e LEFT JOIN service_queue q ON q.shipment_id = e.shipment_id
"""

QUEUE_SYNC_COUNTS_SQL = f"""
WITH {_EXPORT},
raw AS (SELECT * FROM queue_batches WHERE batch_id = (SELECT batch_id FROM pick))
SELECT (SELECT batch_id FROM pick) AS batch_id, (SELECT count(*) FROM e) AS rows,
  (SELECT count(*) FROM raw WHERE trim(shipment_id) <> '') - (SELECT count(*) FROM e) AS duplicate_rows_dropped,
  (SELECT count(*) FROM raw WHERE shipment_id IS NULL OR trim(shipment_id) = '') AS blank_rows,
  (SELECT count(*) FROM e WHERE shipment_id NOT IN (SELECT shipment_id FROM service_queue)) AS added,
  (SELECT count(*) FROM e WHERE shipment_id IN (SELECT shipment_id FROM service_queue)) AS retained,
  (SELECT count(*) FROM (SELECT DISTINCT shipment_id FROM service_queue)
   WHERE shipment_id NOT IN (SELECT shipment_id FROM e)) AS pruned
"""

QUEUE_PARITY_SQL = f"""
WITH n AS ({QUEUE_NORMALIZE_SQL}),
pick AS (SELECT batch_id, max(scored_at) AS scored_at FROM n GROUP BY batch_id
         ORDER BY scored_at DESC, batch_id DESC LIMIT 1),
x AS (SELECT shipment_id FROM n WHERE batch_id = (SELECT batch_id FROM pick)),
v AS (SELECT (SELECT count(*) FROM x) AS export_rows, (SELECT count(DISTINCT shipment_id) FROM x) AS export_distinct_ids,
        (SELECT count(*) FROM service_queue) AS queue_rows,
        (SELECT count(DISTINCT shipment_id) FROM service_queue) AS queue_distinct_ids,
        (SELECT count(DISTINCT shipment_id) FROM x WHERE shipment_id NOT IN (SELECT shipment_id FROM service_queue))
          AS missing_in_queue,
        (SELECT count(DISTINCT shipment_id) FROM service_queue WHERE shipment_id NOT IN (SELECT shipment_id FROM x))
          AS extra_in_queue)
SELECT export_rows, export_distinct_ids, export_rows - export_distinct_ids AS export_duplicates, queue_rows,
  queue_distinct_ids, missing_in_queue, extra_in_queue, abs(export_distinct_ids - queue_rows) AS gap,
  CASE WHEN abs(export_distinct_ids - queue_rows) = 0 AND missing_in_queue = 0 THEN 'pass' ELSE 'warn' END AS status
FROM v
"""
