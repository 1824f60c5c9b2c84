"""Service health: freshness, the check table, runtime score, decision board,
monitoring document and metric series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import as_of_ts, hours_between

CHECK_ORDER = ["freshness", "quality_gate", "model_auc", "queue_duplicates", "queue_parity", "audit_chain"]
AUC_FLOOR = 0.71

# Work lane and action text for a check that does not pass.
CHECK_ACTIONS = {
    "freshness": ("data", "Re-run ingestion and confirm the shipment feed is arriving."),
    "quality_gate": ("data", "Inspect the failing quality checks and fix the source tables before rescoring."),
    "model_auc": ("model", "Retrain or roll back the delay model; review recent drift."),
    "queue_duplicates": ("queue", "Deduplicate the operator queue by shipment id."),
    "queue_parity": ("queue", "Re-sync the operator queue from the newest risk-queue export."),
    "audit_chain": ("security", "Freeze writes and investigate the first broken audit row."),
}

# Alerts of the monitoring document: name, field, comparison, threshold.
ALERTS = [("on_time_low", "on_time_rate", "<", 0.88), ("critical_high", "risk_queue_critical", ">", 12),
          ("auc_low", "auc", "<", 0.72), ("quality_failed", "quality_failures", ">", 0),
          ("unresolved_high", "unresolved", ">", 35)]
PAYLOAD_METRICS = ["on_time_rate", "rolling_7d_on_time_rate", "auc", "unresolved", "critical_open",
                   "risk_queue_critical", "quality_failures", "runtime_score"]


def freshness(sources: dict[str, DataFrame], as_of: str | None = None) -> DataFrame:
    """Newest timestamp per source (each frame has one TIMESTAMP column ``ts``), its age and staleness."""
    t = as_of_ts(as_of)
    parts = [df.agg(F.max("ts").alias("newest")).select(F.lit(name).alias("source"), "newest")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.round(hours_between(t, F.col("newest")), 2)
    return out.select("source", "newest", age.alias("age_hours"), F.coalesce(age > 24, F.lit(True)).alias("stale"))


def health_checks(newest_ingest: DataFrame, gate: DataFrame, auc: DataFrame, queue_raw: DataFrame,
                  parity: DataFrame, verify: DataFrame, as_of: str | None = None) -> DataFrame:
    """The check table in fixed order: (check_id, status, detail)."""
    t = as_of_ts(as_of)
    fresh = newest_ingest.agg(F.max("ts").alias("_n")).select(
        F.lit("freshness").alias("check_id"),
        F.when(F.col("_n").isNull(), "fail").when(F.col("_n") >= t - F.expr("INTERVAL 24 HOURS"), "pass").otherwise("warn").alias("status"),
        F.concat(F.lit("newest ingest "), F.coalesce(F.col("_n").cast("string"), F.lit("none"))).alias("detail"))
    quality = gate.agg(F.first("overall").alias("status"), F.max("fail_count").alias("_f")).select(
        F.lit("quality_gate").alias("check_id"), F.coalesce("status", F.lit("fail")).alias("status"),
        F.concat(F.lit("failed checks "), F.coalesce(F.col("_f"), F.lit(0)).cast("string")).alias("detail"))
    model = auc.select(F.lit("model_auc").alias("check_id"),
                       F.when(F.col("auc") >= AUC_FLOOR, "pass").otherwise("fail").alias("status"),
                       F.concat(F.lit("test auc "), F.coalesce(F.format_number("auc", 4), F.lit("none"))).alias("detail"))
    dup = queue_raw.agg((F.count(F.lit(1)) - F.count_distinct("shipment_id")).alias("_d")).select(
        F.lit("queue_duplicates").alias("check_id"), F.when(F.col("_d") == 0, "pass").otherwise("fail").alias("status"),
        F.concat(F.lit("repeated ids "), F.col("_d").cast("string")).alias("detail"))
    par = parity.select(F.lit("queue_parity").alias("check_id"), "status",
                        F.concat(F.lit("gap "), F.col("gap").cast("string"), F.lit(", missing "),
                                 F.col("missing_in_queue").cast("string")).alias("detail"))
    chain = verify.agg(F.count_if(~F.col("valid")).alias("_bad"), F.count(F.lit(1)).alias("_n")).select(
        F.lit("audit_chain").alias("check_id"), F.when(F.col("_bad") == 0, "pass").otherwise("fail").alias("status"),
        F.concat(F.col("_bad").cast("string"), F.lit(" of "), F.col("_n").cast("string"),
                 F.lit(" stores broken")).alias("detail"))
    out = None
    for i, p in enumerate([fresh, quality, model, dup, par, chain]):
        p = p.withColumn("_o", F.lit(i))
        out = p if out is None else out.unionByName(p)
    return out.orderBy("_o").drop("_o")


def _ordered(checks: DataFrame) -> DataFrame:
    order = F.create_map(*[x for i, c in enumerate(CHECK_ORDER) for x in (F.lit(c), F.lit(i))])
    return checks.withColumn("_o", F.coalesce(F.try_element_at(order, F.col("check_id")), F.lit(99)))


def runtime_score(checks: DataFrame) -> DataFrame:
    c = _ordered(checks)
    agg = c.agg(F.count_if(F.col("status") == "fail").cast("int").alias("fail"),
                F.count_if(F.col("status") == "warn").cast("int").alias("warn"),
                F.array_sort(F.collect_list(F.when(F.col("status") == "fail", F.struct("_o", "check_id")))).alias("_f"),
                F.array_sort(F.collect_list(F.when(F.col("status") == "warn", F.struct("_o", "check_id")))).alias("_w"))
    score = F.greatest(F.lit(40), F.lit(100) - F.least(F.col("fail") * 18 + F.col("warn") * 6, F.lit(60)))
    return agg.select(score.cast("int").alias("score"), "fail", "warn",
                      F.when(F.col("fail") > 0, "fail").when(F.col("warn") > 0, "warn").otherwise("pass").alias("worst"),
                      F.transform(F.slice("_f", 1, 3), lambda x: x["check_id"]).alias("top_failing"),
                      F.transform(F.slice("_w", 1, 3), lambda x: x["check_id"]).alias("top_warning"))


def decision_board(checks: DataFrame) -> DataFrame:
    c = _ordered(checks).where(F.col("status") != "pass")
    lanes = F.create_map(*[x for k, (lane, _) in CHECK_ACTIONS.items() for x in (F.lit(k), F.lit(lane))])
    acts = F.create_map(*[x for k, (_, a) in CHECK_ACTIONS.items() for x in (F.lit(k), F.lit(a))])
    rows = c.select("check_id", F.when(F.col("status") == "fail", "P1").otherwise("P2").alias("priority"),
                    F.coalesce(F.try_element_at(lanes, F.col("check_id")), F.lit("operations")).alias("lane"),
                    F.coalesce(F.try_element_at(acts, F.col("check_id")), F.lit("Investigate the check.")).alias("action"),
                    "_o")
    steady = checks.sparkSession.createDataFrame(
        [("steady_state", "P3", "operations", "All checks pass; keep the daily routine.", 100)],
        "check_id string, priority string, lane string, action string, _o int")
    # at most six check rows: the steady-state row is added only when none is left
    out = rows.unionByName(steady.join(rows.limit(1), how="left_anti"))
    return out.orderBy("priority", "_o").drop("_o")


def monitoring_payload(snapshot: DataFrame, auc: DataFrame, summary: DataFrame, queue_metrics: DataFrame,
                       gate: DataFrame, score: DataFrame) -> DataFrame:
    row = (snapshot.select("on_time_rate", "rolling_7d_on_time_rate")
           .crossJoin(auc.select("auc"))
           .crossJoin(summary.select("unresolved", "critical_open"))
           .crossJoin(queue_metrics.select(F.col("critical").alias("risk_queue_critical")))
           .crossJoin(gate.agg(F.max("fail_count").cast("int").alias("quality_failures")))
           .crossJoin(score.select(F.col("score").alias("runtime_score"))))
    fired = [F.when(F.col(f) < v if op == "<" else F.col(f) > v, F.lit(n)) for n, f, op, v in ALERTS]
    return row.withColumn("alerts", F.array_sort(F.filter(F.array(*fired), lambda x: x.isNotNull())))


def metric_series(payload: DataFrame, as_of: str | None = None, prefix: str = "ops.", env: str = "dev") -> DataFrame:
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in PAYLOAD_METRICS)
    long = payload.selectExpr(f"stack({len(PAYLOAD_METRICS)}, {pairs}) AS (_m, value)").where(F.col("value").isNotNull())
    return long.select(F.concat(F.lit(prefix), F.col("_m")).alias("metric"), "value",
                       F.unix_seconds(as_of_ts(as_of)).alias("ts"), F.lit("gauge").alias("type"),
                       F.array(F.lit(f"env:{env}")).alias("tags"))


def payload_json(payload: DataFrame) -> DataFrame:
    """The monitoring document as one JSON text (column ``value``)."""
    return payload.select(F.to_json(F.struct(*payload.columns)).alias("value"))
