"""Operator queue analytics: summaries, ageing and SLA, worklist, filters.

All operators take the queue snapshot (one row per shipment_id, columns as
the service stores them: text timestamps, raw status text) and an ``as_of``
time; ages are measured from ``updated_at``.  Every count is one conditional
aggregate pass; ranked listings use the distributed ``with_position`` or a
per-task top-k, never a single-partition window over the queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import as_of_ts, band_rank_exact, blank, hours_between, parse_ts, ratio_half_up
from ..functions.status import (SLA_HOURS, STAGES, UNRESOLVED, forward_move, normalize_status,
                                operator_moves, stage_of, stage_order_of)
from .ranking import top_n, with_position


def _unresolved(q: DataFrame) -> DataFrame:
    return q.where(F.col("status").isin(UNRESOLVED))


def _age(as_of: Column, updated: str = "updated_at") -> Column:
    """Hours since the last update rounded to 2 dp; 0.0 when the time does not parse."""
    return F.coalesce(F.round(hours_between(as_of, parse_ts(F.col(updated))), 2), F.lit(0.0))


# ---------------------------------------------------------------- headline numbers

def queue_summary(q: DataFrame) -> DataFrame:
    head = q.agg(F.count(F.lit(1)).alias("total_queue"),
                 F.count_if(F.col("status").isin(UNRESOLVED)).alias("unresolved"),
                 F.count_if((F.col("risk_band") == "Critical") & F.col("status").isin("New", "Investigating"))
                 .alias("critical_open"))
    by_status = (q.groupBy(F.coalesce(F.col("status"), F.lit("null")).alias("k")).agg(F.count(F.lit(1)).alias("v"))
                 .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("by_status")))
    by_band = (q.groupBy(F.coalesce(F.col("risk_band"), F.lit("null")).alias("k")).agg(F.count(F.lit(1)).alias("v"))
               .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("by_band")))
    return head.crossJoin(by_status).crossJoin(by_band)


def ops_health(q: DataFrame, as_of: str | None = None) -> DataFrame:
    t = as_of_ts(as_of)
    unresolved = F.col("status").isin(UNRESOLVED)
    updated = parse_ts(F.col("updated_at"))
    age = hours_between(t, updated)
    agg = q.agg(
        F.count(F.lit(1)).alias("total_queue"),
        F.count_if(unresolved).alias("unresolved"),
        F.count_if(unresolved & (parse_ts(F.col("eta_action_at")) < t)).alias("overdue_eta"),
        F.count_if(unresolved & updated.isNotNull() & (age >= 24)).alias("stale_24h"),
        F.count_if(unresolved & (F.col("risk_band") == "Critical") & blank(F.col("owner"))).alias("critical_unassigned"),
        F.avg(F.when(unresolved, age)).alias("_age"))
    return agg.select("total_queue", "unresolved", "overdue_eta", "stale_24h", "critical_unassigned",
                      F.coalesce(F.round("_age", 2), F.lit(0.0)).alias("avg_unresolved_age_hours"))


def owner_backlog(q: DataFrame, k: int | None = None) -> DataFrame:
    owner = F.when(blank(F.col("owner")), F.lit("Unassigned")).otherwise(F.trim(F.col("owner")))
    counts = _unresolved(q).groupBy(owner.alias("owner")).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("owner").asc()]
    if k is not None:
        return top_n(counts, order, k, "rank").withColumn("rank", F.col("rank").cast("int"))
    return with_position(counts, order, "rank").withColumn("rank", F.col("rank").cast("int")) \
        .select("owner", "count", "rank")


def stage_backlog(q: DataFrame) -> DataFrame:
    counts = q.groupBy(stage_of(F.col("status")).alias("stage"), stage_order_of(F.col("status")).alias("stage_order")) \
        .agg(F.count(F.lit(1)).alias("count"))
    total = q.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("stage", F.col("stage_order").cast("int").alias("stage_order"), "count",
                    ratio_half_up(F.col("count") * F.lit(100), F.col("_total"), 1).alias("share_pct")))


def driver_hotspots(q: DataFrame, k: int = 8) -> DataFrame:
    counts = _unresolved(q).groupBy("key_driver").agg(F.count(F.lit(1)).alias("count"))
    return top_n(counts, [F.col("count").desc(), F.col("key_driver").asc()], k, "rank") \
        .select("key_driver", "count", F.col("rank").cast("int").alias("rank"))


def queue_band_status_matrix(q: DataFrame) -> DataFrame:
    """Counts per (band, status) with band, status and grand totals (grouping sets)."""
    g = q.cube("risk_band", "status").agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "band")
             .when(F.col("_gid") == 2, "status").otherwise("all"))
    return g.select("risk_band", "status", level.alias("level"), "count")


# ---------------------------------------------------------------- ageing, SLA, escalation

AGE_BUCKETS = [("0-4h", 1), ("4-12h", 2), ("12-24h", 3), ("24h+", 4)]


def sla_age_buckets(q: DataFrame, as_of: str | None = None) -> DataFrame:
    age = _age(as_of_ts(as_of))
    bucket = F.when(age < 4, "0-4h").when(age < 12, "4-12h").when(age < 24, "12-24h").otherwise("24h+")
    counts = _unresolved(q).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    dim = q.sparkSession.createDataFrame(AGE_BUCKETS, "bucket string, bucket_order int")
    return (F.broadcast(dim).join(counts, "bucket", "left")
            .select("bucket", "bucket_order", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _sla_rows(q: DataFrame, as_of: str | None) -> DataFrame:
    thr = F.create_map(*[x for k, v in SLA_HOURS.items() for x in (F.lit(k), F.lit(v))])
    return (_unresolved(q)
            .withColumn("age_hours", _age(as_of_ts(as_of)))
            .withColumn("threshold_hours", F.element_at(thr, F.col("status"))))


def sla_stage(q: DataFrame, as_of: str | None = None) -> DataFrame:
    rows = _sla_rows(q, as_of)
    breached = F.col("age_hours") >= F.col("threshold_hours")
    per = rows.groupBy("status").agg(F.count(F.lit(1)).alias("in_stage"), F.count_if(breached).alias("breached"))
    dim = q.sparkSession.createDataFrame(
        [(s, STAGES[s][0], SLA_HOURS[s], i) for i, s in enumerate(UNRESOLVED)],
        "status string, core_stage string, threshold_hours double, _o int")
    detail = (F.broadcast(dim).join(per, "status", "left")
              .select("status", "core_stage", "threshold_hours",
                      F.coalesce("in_stage", F.lit(0)).cast("bigint").alias("in_stage"),
                      F.coalesce("breached", F.lit(0)).cast("bigint").alias("breached"), "_o"))
    total = detail.agg(F.sum("in_stage").alias("in_stage"), F.sum("breached").alias("breached")).select(
        F.lit("ALL").alias("status"), F.lit("ALL").alias("core_stage"), F.lit(None).cast("double").alias("threshold_hours"),
        F.col("in_stage").cast("bigint").alias("in_stage"), F.col("breached").cast("bigint").alias("breached"),
        F.lit(99).alias("_o"))
    out = detail.unionByName(total)
    return (out.select("status", "core_stage", "threshold_hours", "in_stage", "breached",
                       F.coalesce(ratio_half_up(F.col("breached") * F.lit(100), F.col("in_stage"), 1), F.lit(0.0))
                       .alias("breach_rate_pct"), "_o")
            .orderBy("_o").drop("_o"))


def sla_breached(q: DataFrame, as_of: str | None = None, limit: int | None = None) -> DataFrame:
    rows = _sla_rows(q, as_of).where(F.col("age_hours") >= F.col("threshold_hours"))
    rows = rows.select("shipment_id", "status", "risk_band", F.round("risk_score", 4).alias("risk_score"), "owner",
                       "age_hours", "threshold_hours",
                       F.round(F.col("age_hours") - F.col("threshold_hours"), 2).alias("over_by_hours"))
    order = [F.col("over_by_hours").desc(), F.col("risk_score").desc_nulls_last(), F.col("shipment_id").asc()]
    ranked = top_n(rows, order, limit, "rank") if limit is not None else with_position(rows, order, "rank")
    return ranked.select("rank", "shipment_id", "status", "risk_band", "risk_score", "owner", "age_hours",
                         "threshold_hours", "over_by_hours")


def escalation_candidates(q: DataFrame, as_of: str | None = None) -> DataFrame:
    t = as_of_ts(as_of)
    rows = _unresolved(q).withColumn("stale_hours", _age(t))
    reasons = F.concat_ws(",",
                          F.when((F.col("risk_band") == "Critical") & blank(F.col("owner")), F.lit("critical_unassigned")),
                          F.when(parse_ts(F.col("eta_action_at")) < t, F.lit("eta_breached")),
                          F.when(F.col("stale_hours") >= 24, F.lit("stale_24h")),
                          F.when((F.col("status") == "New") & F.col("risk_band").isin("Critical", "High"),
                                 F.lit("priority_backlog")))
    rows = rows.withColumn("reasons", reasons).where(F.col("reasons") != "")
    order = [band_rank_exact(F.col("risk_band")).desc(), F.col("risk_score").desc_nulls_last(),
             F.col("stale_hours").desc(), F.col("shipment_id").asc()]
    return with_position(rows, order, "rank").select("rank", "shipment_id", "risk_band", "risk_score", "status",
                                                     "owner", "stale_hours", "reasons")


# ---------------------------------------------------------------- worklist

STAGE_BONUS = {"Start": 10.0, "Check": 6.0, "Fix": 4.0}
NEXT_STEP = {"New": "Start check", "Investigating": "Start fix", "Mitigating": "Close or set new ETA"}


def _worklist_rows(q: DataFrame, as_of: str | None) -> DataFrame:
    t = as_of_ts(as_of)
    st = normalize_status(F.col("status"))
    rows = q.withColumn("_status", st).where(F.col("_status").isin(UNRESOLVED))
    age = _age(t)
    overdue = F.coalesce(parse_ts(F.col("eta_action_at")) < t, F.lit(False))
    no_owner = blank(F.col("owner"))
    critical = F.col("risk_band") == "Critical"
    stage = stage_of(F.col("_status"))
    bonus = F.create_map(*[x for k, v in STAGE_BONUS.items() for x in (F.lit(k), F.lit(v))])
    rows = rows.select("shipment_id", "risk_band", "risk_score", "_status", stage.alias("stage"),
                       age.alias("age"), overdue.alias("overdue"), no_owner.alias("no_owner"),
                       F.coalesce(critical, F.lit(False)).alias("critical"))
    urgency = F.round(F.lit(100.0) * F.col("risk_score") + F.lit(0.8) * F.least(F.col("age"), F.lit(72.0))
                      + F.col("overdue").cast("int") * 30 + F.col("no_owner").cast("int") * 16
                      + F.col("critical").cast("int") * 12 + F.element_at(bonus, F.col("stage")), 2)
    why = F.concat_ws(", ", F.when(F.col("overdue"), F.lit("Past ETA")), F.when(F.col("no_owner"), F.lit("No owner")),
                      F.when(F.col("critical"), F.lit("Critical risk")), F.when(F.col("age") >= 12, F.lit("Old item")))
    steps = F.create_map(*[x for k, v in NEXT_STEP.items() for x in (F.lit(k), F.lit(v))])
    next_step = (F.when(F.col("no_owner"), "Set owner").when(F.col("overdue"), "Move now")
                 .otherwise(F.element_at(steps, F.col("_status"))))
    return rows.select("*", urgency.alias("urgency"),
                       F.when(why == "", F.lit("High risk")).otherwise(why).alias("why"),
                       next_step.alias("next_step"))


def _worklist_order() -> list[Column]:
    return [F.col("urgency").desc_nulls_last(), band_rank_exact(F.col("risk_band")).desc(),
            F.col("risk_score").desc_nulls_last(), F.col("age").desc(), F.col("shipment_id").asc()]


def worklist_top(q: DataFrame, as_of: str | None = None, per_stage: int = 5, overall: int = 12) -> DataFrame:
    """Top ``per_stage`` per worklist stage, then the first ``overall`` of those.

    The three stages would be three hot keys for a partitioned window, so
    each stage takes its own distributed top-k (TakeOrderedAndProject) and
    only those few rows are merged.
    """
    rows = _worklist_rows(q, as_of)
    picks = None
    for stage in STAGE_BONUS:
        part = rows.where(F.col("stage") == stage).orderBy(*_worklist_order()).limit(per_stage)
        picks = part if picks is None else picks.unionByName(part)
    return top_n(picks, _worklist_order(), overall, "rank").select(
        F.col("rank").cast("int").alias("rank"), "shipment_id", "stage", "urgency", "why", "next_step")


def worklist_stage_totals(q: DataFrame, as_of: str | None = None) -> DataFrame:
    rows = _worklist_rows(q, as_of)
    per = rows.groupBy("stage").agg(F.count(F.lit(1)).alias("open_items"), F.count_if("overdue").alias("overdue"))
    dim = q.sparkSession.createDataFrame([(s, i) for i, s in enumerate(STAGE_BONUS)], "stage string, _o int")
    out = F.broadcast(dim).join(per, "stage", "left").select(
        "stage", F.coalesce("open_items", F.lit(0)).cast("bigint").alias("open_items"),
        F.coalesce("overdue", F.lit(0)).cast("bigint").alias("overdue"), "_o")
    total = F.sum("open_items").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # three rows: the unpartitioned window is bounded
    return (out.select("stage", "open_items",
                       F.coalesce(ratio_half_up(F.col("open_items") * F.lit(100), total, 1), F.lit(0.0)).alias("share_pct"),
                       "overdue", "_o")
            .orderBy("_o").drop("_o"))


# ---------------------------------------------------------------- status vocabulary, one-click moves

def status_normalize(raw_values: DataFrame) -> DataFrame:
    """One row per distinct raw status text (column ``raw_status``)."""
    d = raw_values.select("raw_status").distinct()
    st = normalize_status(F.col("raw_status"))
    return d.select("raw_status", st.alias("status"), st.isNotNull().alias("valid"))


def quick_move(q: DataFrame) -> DataFrame:
    st = normalize_status(F.col("status"))
    return q.select("shipment_id", st.alias("status")).select(
        "shipment_id", "status", forward_move(F.col("status")).alias("next_status"),
        operator_moves(F.col("status")).alias("allowed"))


# ---------------------------------------------------------------- filters and search

def queue_filter(q: DataFrame, band: str = "Critical", status: str = "All", owner: str = "All",
                 limit: int | None = None) -> DataFrame:
    rows = q
    for col, value in (("risk_band", band), ("status", status), ("owner", owner)):
        if value != "All":
            rows = rows.where(F.col(col) == F.lit(value))
    rows = rows.select("shipment_id", "risk_score", "risk_band", "status", "owner")
    order = [F.col("risk_score").desc_nulls_last(), F.col("shipment_id").asc()]
    ranked = top_n(rows, order, limit, "rank") if limit is not None else with_position(rows, order, "rank")
    return ranked.select("rank", "shipment_id", "risk_score", "risk_band", "status", "owner")


def queue_search(q: DataFrame, term: str = "ops", regex: bool = False) -> DataFrame:
    """Case-insensitive literal substring search (``regex=True`` treats the term as a pattern)."""
    t = (term or "").strip().lower()
    rows = q
    if t:
        def hit(c: str) -> Column:
            v = F.lower(F.col(c))
            return F.coalesce(v.rlike(t) if regex else v.contains(F.lit(t)), F.lit(False))
        rows = rows.where(hit("shipment_id") | hit("order_id") | hit("owner"))
    return rows.select("shipment_id", "order_id", "owner", "risk_score")
