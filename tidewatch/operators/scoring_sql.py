"""Reference SQL (DuckDB) for scorecard scoring, explanations and the risk queue."""

from ..functions.scorecard import ACTION_PREFIX, DEFAULT_BAND_ACTION, DRIVER_ACTIONS, FALLBACK_ACTION, GENERIC_ACTION
from .mart_sql import FEATURE_MART_SQL

_LOGIT = ("-4.7 + 3.5*weather_severity + 3.3*warehouse_load_pct + 3.2*(1 - carrier_reliability_score)"
          " + 0.9*peak_flag + 0.0008*distance_km - 0.3*promised_days + 0.00035*order_value_usd"
          " + 0.04*avg_pick_minutes + 0.05*product_weight_kg")
_SCORE = f"1.0 / (1.0 + exp(-({_LOGIT})))"
_BAND = ("CASE WHEN {s} IS NULL THEN NULL WHEN {s} >= 0.82 THEN 'Critical' WHEN {s} >= 0.68 THEN 'High' "
         "WHEN {s} >= 0.45 THEN 'Medium' ELSE 'Low' END")
_COMPLETE = ("distance_km IS NOT NULL AND weather_severity IS NOT NULL AND warehouse_load_pct IS NOT NULL AND "
             "carrier_reliability_score IS NOT NULL AND promised_days IS NOT NULL AND order_value_usd IS NOT NULL "
             "AND peak_flag IS NOT NULL AND avg_pick_minutes IS NOT NULL AND product_weight_kg IS NOT NULL")
_MEANS = ("avg(distance_km) AS m1, avg(weather_severity) AS m2, avg(warehouse_load_pct) AS m3, "
          "avg(carrier_reliability_score) AS m4, avg(promised_days) AS m5, avg(order_value_usd) AS m6, "
          "avg(peak_flag) AS m7, avg(avg_pick_minutes) AS m8, avg(product_weight_kg) AS m9")
_CONTRIB = ("[0.0008*(distance_km - m1), 3.5*(weather_severity - m2), 3.3*(warehouse_load_pct - m3), "
            "-3.2*(carrier_reliability_score - m4), -0.3*(promised_days - m5), 0.00035*(order_value_usd - m6), "
            "0.9*(peak_flag - m7), 0.04*(avg_pick_minutes - m8), 0.05*(product_weight_kg - m9)]")
_NAMES = ("['distance_km', 'weather_severity', 'warehouse_load_pct', 'carrier_reliability_score', 'promised_days', "
          "'order_value_usd', 'peak_flag', 'avg_pick_minutes', 'product_weight_kg']")


def _drivers(arr: str) -> str:
    return (f"list_transform(list_sort(list_transform(range(1, 10), lambda i: "
            f"{{'k': -abs(({arr})[i]), 'i': i, 'n': {_NAMES}[i]}})), lambda z: z.n)")


def _case(col: str, mapping: dict, default: str) -> str:
    arms = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {arms} ELSE '{default}' END"


RISK_SCORECARD_SQL = f"""
WITH fm AS ({FEATURE_MART_SQL}),
s AS (SELECT shipment_id, ship_date, {_SCORE} AS risk_score FROM fm)
SELECT shipment_id, ship_date, risk_score, {_BAND.format(s='risk_score')} AS risk_band,
       CASE WHEN risk_score IS NULL THEN NULL WHEN risk_score >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM s
"""

FEATURE_CONTRIBUTIONS_SQL = f"""
WITH fm AS ({FEATURE_MART_SQL}),
m AS (SELECT {_MEANS} FROM fm WHERE {_COMPLETE}),
x AS (SELECT shipment_id, {_CONTRIB} AS contributions FROM fm, m WHERE {_COMPLETE}),
y AS (SELECT shipment_id, contributions, {_drivers('contributions')} AS d FROM x)
SELECT shipment_id, contributions, d[1] AS key_driver, d[2] AS driver_2, d[3] AS driver_3 FROM y
"""

CONTRIB_GLOBAL_SQL = f"""
WITH fc AS ({FEATURE_CONTRIBUTIONS_SQL}),
l AS (SELECT unnest({_NAMES}) AS feature, unnest(range(1, 10)) AS i),
a AS (SELECT l.feature, round(avg(abs(fc.contributions[l.i])), 6) AS mean_abs_contribution FROM l, fc GROUP BY l.feature)
SELECT feature, mean_abs_contribution,
       CAST(row_number() OVER (ORDER BY mean_abs_contribution DESC, feature) AS INTEGER) AS rank FROM a
"""

CONTRIB_LOCAL_SQL = f"""
WITH fc AS ({FEATURE_CONTRIBUTIONS_SQL}), sc AS ({RISK_SCORECARD_SQL})
SELECT fc.shipment_id, sc.risk_score, fc.contributions, fc.key_driver
FROM fc JOIN sc ON sc.shipment_id = fc.shipment_id WHERE sc.risk_score IS NOT NULL
ORDER BY sc.risk_score DESC, fc.shipment_id LIMIT 120
"""

RISK_QUEUE_SQL = f"""
WITH fm AS ({FEATURE_MART_SQL}),
m AS (SELECT {_MEANS} FROM fm WHERE {_COMPLETE}),
b AS (SELECT *, {_SCORE} AS p, {_drivers(_CONTRIB)} AS d FROM fm, m
      WHERE {_COMPLETE} AND ship_date = (SELECT max(ship_date) FROM fm)),
r AS (SELECT ship_date, shipment_id, order_id, round(p, 4) AS risk_score, {_BAND.format(s='p')} AS risk_band,
             CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS prediction, d[1] AS key_driver, d[2] AS driver_2,
             d[3] AS driver_3 FROM b)
SELECT *, {_case('risk_band', ACTION_PREFIX, 'Review:')} || ' ' || {_case('key_driver', DRIVER_ACTIONS, GENERIC_ACTION)}
  AS recommended_action
FROM r ORDER BY risk_score DESC, shipment_id LIMIT 50
"""

RISK_QUEUE_METRICS_SQL = f"""
WITH q AS ({RISK_QUEUE_SQL})
SELECT count(*) AS top_n, count(*) FILTER (WHERE risk_band = 'Critical') AS critical,
       count(*) FILTER (WHERE risk_band = 'High') AS high,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE
         floor((20000 * count(*) FILTER (WHERE risk_band = 'Critical') + count(*)) / (2 * count(*))) / 10000.0 END
         AS critical_ratio
FROM q
"""

_BAND_RANK = ("CASE lower(trim(risk_band)) WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2 "
              "WHEN 'low' THEN 1 ELSE 0 END")

SCREENING_SUMMARY_SQL = f"""
WITH q AS (SELECT * FROM service_queue),
c AS (SELECT count(*) AS total,
        count(*) FILTER (WHERE lower(trim(risk_band)) = 'critical') AS critical,
        count(*) FILTER (WHERE lower(trim(risk_band)) = 'high') AS high,
        count(*) FILTER (WHERE lower(trim(risk_band)) = 'medium') AS medium,
        count(*) FILTER (WHERE lower(trim(risk_band)) = 'low') AS low,
        round(avg(risk_score), 4) AS avg_score FROM q),
d AS (SELECT list(key_driver ORDER BY n DESC, key_driver) AS top_drivers FROM
      (SELECT key_driver, count(*) AS n FROM q GROUP BY key_driver ORDER BY n DESC, key_driver LIMIT 3)),
f AS (SELECT list(shipment_id ORDER BY r DESC, risk_score DESC NULLS LAST, shipment_id) AS first_ids FROM
      (SELECT shipment_id, risk_score, {_BAND_RANK} AS r FROM q
       ORDER BY r DESC, risk_score DESC NULLS LAST, shipment_id LIMIT 5))
SELECT c.*, coalesce(d.top_drivers, []) AS top_drivers, coalesce(f.first_ids, []) AS first_ids FROM c, d, f
"""

ACTION_ITEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_BAND_RANK} DESC, risk_score DESC NULLS LAST, shipment_id) AS priority,
       shipment_id, risk_band, risk_score,
       CASE WHEN trim(recommended_action) IS NULL OR trim(recommended_action) = ''
            THEN {_case('lower(trim(risk_band))', {k.lower(): v for k, v in DEFAULT_BAND_ACTION.items()}, FALLBACK_ACTION)}
            ELSE trim(recommended_action) END AS action
FROM service_queue
"""
