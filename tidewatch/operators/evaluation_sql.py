"""Reference SQL (DuckDB) for evaluating the scorecard on the test split."""

from .mart_sql import TIME_SPLIT_SQL
from .scoring_sql import RISK_SCORECARD_SQL
from .mart_sql import FEATURE_MART_SQL

_ROWS = f"""
SELECT fm.shipment_id, fm.delivered_late AS y, sc.risk_score AS p
FROM ({FEATURE_MART_SQL}) fm JOIN ({TIME_SPLIT_SQL}) ts ON ts.shipment_id = fm.shipment_id AND ts.split = 'test'
JOIN ({RISK_SCORECARD_SQL}) sc ON sc.shipment_id = fm.shipment_id WHERE sc.risk_score IS NOT NULL
"""

CLF_METRICS_SQL = f"""
WITH r AS ({_ROWS}),
c AS (SELECT count(*) AS support, count(*) FILTER (WHERE y = 1) AS positives,
        count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
        count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn, avg((p - y) * (p - y)) AS brier,
        avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))))
          AS log_loss FROM r),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN positives > 0 THEN tp / positives ELSE 0.0 END AS recall FROM c)
SELECT support, positives, CASE WHEN support > 0 THEN (tp + tn) / support ELSE 0.0 END AS accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, brier, log_loss
FROM m
"""

CLF_AUC_SQL = f"""
WITH r AS ({_ROWS}),
pos AS (SELECT p FROM r WHERE y = 1), neg AS (SELECT p FROM r WHERE y = 0),
s AS (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS num FROM pos, neg)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN num / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
  (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives FROM s
"""

THRESHOLD_SWEEP_SQL = f"""
WITH r AS ({_ROWS}),
t AS (SELECT round(0.30 + 0.01 * k, 2) AS threshold FROM range(51) g(k)),
c AS (SELECT t.threshold, count(*) FILTER (WHERE r.p >= t.threshold AND r.y = 1) AS tp,
        count(*) FILTER (WHERE r.p >= t.threshold AND r.y = 0) AS fp,
        count(*) FILTER (WHERE r.p < t.threshold AND r.y = 1) AS fn FROM t, r GROUP BY t.threshold),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM m)
SELECT CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn, precision, recall, f1,
  row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS best FROM f
"""
