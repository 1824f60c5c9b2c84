"""Scorecard scoring, linear explanations and the daily risk queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import band_rank, ratio_half_up
from ..functions.scorecard import (FEATURES, SCORECARD_COEF, band_of, default_band_action,
                                   recommended_action, scorecard_logit, sigmoid)
from .mart import latest_batch
from .ranking import top_n, with_position


def risk_scorecard(mart: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every mart shipment; NULL score, band and prediction when a feature is NULL."""
    score = sigmoid(scorecard_logit())
    return (mart.select("shipment_id", "ship_date", score.alias("risk_score"))
            .select("shipment_id", "ship_date", "risk_score", band_of(F.col("risk_score")).alias("risk_band"),
                    F.when(F.col("risk_score").isNotNull(),
                           (F.col("risk_score") >= threshold).cast("int")).alias("prediction")))


def _complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return cond


def feature_means(mart: DataFrame) -> DataFrame:
    """One row: the mean of each feature over rows with all features present."""
    return mart.where(_complete(mart)).agg(*[F.avg(F.col(f).cast("double")).alias(f"_mean_{f}") for f in FEATURES])


def top_features(contributions: Column, k: int) -> Column:
    """Names of the k features with the largest |contribution|, ties by feature order."""
    ranked = F.array_sort(F.transform(
        F.arrays_zip(contributions.alias("c"), F.array(*[F.lit(i) for i in range(len(FEATURES))]).alias("i"),
                     F.array(*[F.lit(f) for f in FEATURES]).alias("n")),
        lambda z: F.struct((-F.abs(z["c"])).alias("k"), z["i"].alias("i"), z["n"].alias("n"))))
    return F.transform(F.slice(ranked, 1, k), lambda z: z["n"])


def feature_contributions(mart: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """coef_f * (x_f - mean_f) per feature and the three main drivers.

    The means are a one-row aggregate joined to every row (broadcast), so the
    explanation is a projection with no shuffle of the mart.
    """
    means = feature_means(mart)
    rows = mart.where(_complete(mart)).crossJoin(F.broadcast(means))
    contrib = F.array(*[F.lit(SCORECARD_COEF[f]) * (F.col(f).cast("double") - F.col(f"_mean_{f}"))
                        for f in FEATURES])
    out = rows.select("shipment_id", *(keep or []), contrib.alias("contributions"))
    top = top_features(F.col("contributions"), 3)
    return out.select("shipment_id", *(keep or []), "contributions",
                      top[0].alias("key_driver"), top[1].alias("driver_2"), top[2].alias("driver_3"))


def contrib_global(contributions: DataFrame) -> DataFrame:
    """Mean |contribution| per feature (6 dp) and its importance rank."""
    agg = contributions.agg(*[F.avg(F.abs(F.col("contributions")[i])).alias(f) for i, f in enumerate(FEATURES)])
    pairs = ", ".join(f"'{f}', `{f}`" for f in FEATURES)
    long = agg.selectExpr(f"stack({len(FEATURES)}, {pairs}) AS (feature, _m)")
    # nine rows: an unpartitioned window is bounded
    return long.select("feature", F.round("_m", 6).alias("mean_abs_contribution")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature"))))


def contrib_local(mart: DataFrame, n: int = 120) -> DataFrame:
    """Contributions of the n highest-risk shipments."""
    explained = feature_contributions(mart.withColumn("risk_score", sigmoid(scorecard_logit())), ["risk_score"])
    return top_n(explained.where(F.col("risk_score").isNotNull()),
                 [F.col("risk_score").desc(), F.col("shipment_id").asc()], n, None).select(
        "shipment_id", "risk_score", "contributions", "key_driver")


def global_report(importance: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``contrib_global`` as a report: its rows and their order."""
    return importance.select("feature", "mean_abs_contribution"), [F.col("mean_abs_contribution").desc(), F.col("feature")]


def local_report(explained: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``contrib_local`` as a report: each shipment's three strongest features with their contributions."""
    values = F.map_from_arrays(F.array(*[F.lit(f) for f in FEATURES]), F.col("contributions"))
    rows = explained.select("shipment_id", F.round("risk_score", 6).alias("risk_score"), values.alias("_v"),
                            top_features(F.col("contributions"), 3).alias("_top"))
    columns = [c for i in range(3) for c in (F.col("_top")[i].alias(f"feature_{i + 1}"),
                                             F.round(F.element_at("_v", F.col("_top")[i]), 6).alias(f"contribution_{i + 1}"))]
    return rows.select("shipment_id", "risk_score", *columns), [F.col("risk_score").desc(), F.col("shipment_id")]


RISK_QUEUE_COLUMNS = ["ship_date", "shipment_id", "order_id", "risk_score", "risk_band", "prediction",
                      "key_driver", "driver_2", "driver_3", "recommended_action"]


def risk_queue(mart: DataFrame, top: int = 50, threshold: float = 0.5) -> DataFrame:
    """Top risky shipments of the newest ship date with band, drivers and action.

    Drivers use feature means over the whole mart (one-row aggregate);
    the batch itself is only the newest day, pruned by ship_date.
    """
    batch = latest_batch(mart, 1, ["shipment_id", "ship_date", "order_id"] + FEATURES)
    means = feature_means(mart)
    scored = (batch.where(_complete(batch)).crossJoin(F.broadcast(means))
              .withColumn("_p", sigmoid(scorecard_logit())))
    contrib = F.array(*[F.lit(SCORECARD_COEF[f]) * (F.col(f).cast("double") - F.col(f"_mean_{f}"))
                        for f in FEATURES])
    drivers = top_features(contrib, 3)
    rows = scored.select(
        "ship_date", "shipment_id", "order_id", F.round("_p", 4).alias("risk_score"),
        band_of(F.col("_p")).alias("risk_band"), (F.col("_p") >= threshold).cast("int").alias("prediction"),
        drivers[0].alias("key_driver"), drivers[1].alias("driver_2"), drivers[2].alias("driver_3"))
    rows = rows.withColumn("recommended_action", recommended_action(F.col("risk_band"), F.col("key_driver")))
    return top_n(rows, [F.col("risk_score").desc(), F.col("shipment_id").asc()], top, None).select(*RISK_QUEUE_COLUMNS)


def risk_queue_metrics(queue: DataFrame) -> DataFrame:
    agg = queue.agg(F.count(F.lit(1)).alias("top_n"),
                    F.count_if(F.col("risk_band") == "Critical").alias("critical"),
                    F.count_if(F.col("risk_band") == "High").alias("high"))
    return agg.select("top_n", "critical", "high",
                      F.coalesce(ratio_half_up(F.col("critical"), F.col("top_n"), 4), F.lit(0.0)).alias("critical_ratio"))


# ---------------------------------------------------------------- screening of a scored batch

def _priority_order() -> list[Column]:
    return [band_rank(F.col("risk_band")).desc(), F.col("risk_score").desc_nulls_last(), F.col("shipment_id").asc()]


def screening_summary(batch: DataFrame) -> DataFrame:
    """Band counts (zeros kept), mean score, top three drivers and the first five ids by priority."""
    b = F.lower(F.trim(F.col("risk_band")))
    counts = batch.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count_if(b == name).alias(name) for name in ("critical", "high", "medium", "low")],
                       F.round(F.avg("risk_score"), 4).alias("avg_score"))
    drivers = (batch.groupBy("key_driver").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.col("_n").desc(), F.col("key_driver").asc_nulls_last()).limit(3)
               .agg(F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("k"), F.col("key_driver").alias("d"))))
                    .alias("_d"))
               .select(F.transform("_d", lambda x: x["d"]).alias("top_drivers")))
    first = (batch.withColumn("_r", band_rank(F.col("risk_band")))
             .orderBy(*_priority_order()).limit(5)
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("_r")).alias("a"),
                                                       F.coalesce(-F.col("risk_score"), F.lit(float("inf"))).alias("b"),
                                                       F.col("shipment_id").alias("c")))).alias("_f"))
             .select(F.transform("_f", lambda x: x["c"]).alias("first_ids")))
    return counts.crossJoin(drivers).crossJoin(first).select(
        "total", "critical", "high", "medium", "low", "avg_score",
        F.coalesce("top_drivers", F.array().cast("array<string>")).alias("top_drivers"),
        F.coalesce("first_ids", F.array().cast("array<string>")).alias("first_ids"))


# What to do about an export, by its most severe risk band.
CALLS = {"critical": "Assign an owner to every critical shipment now.", "high": "Review the high-risk shipments this shift.",
         "routine": "Keep to the routine checks."}


def batch_briefings(normalized: DataFrame) -> DataFrame:
    """One operations summary for each export of the risk queue.

    Of a shipment's rows in an export the last one counts.  Drivers are counted
    by export and name before any are compared, so a large export costs no
    more than its distinct drivers.
    """
    rows = normalized.groupBy("batch_id", "shipment_id").agg(
        F.max_by(F.struct("risk_band", "risk_score", "key_driver"), "row_no").alias("_r")).select("batch_id", "_r.*")
    bands = ["critical", "high", "medium", "low"]
    sums = rows.groupBy("batch_id", "key_driver").agg(
        F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("score"),
        *[F.count_if(F.lower("risk_band") == b).alias(b) for b in bands])
    named = F.when(F.trim("key_driver") != "", F.struct((-F.col("n")).alias("n"), F.col("key_driver").alias("name")))
    out = sums.groupBy("batch_id").agg(
        F.sum("n").alias("total"), *[F.sum(b).alias(b) for b in bands], F.round(F.sum("score") / F.sum("n"), 3).alias("avg_score"),
        F.transform(F.slice(F.array_sort(F.collect_list(named)), 1, 3), lambda d: d["name"]).alias("top_drivers"))
    urgency = F.when(F.col("critical") > 0, "critical").when(F.col("high") > 0, "high").otherwise("routine")
    call = F.element_at(F.create_map(*[F.lit(x) for pair in CALLS.items() for x in pair]), F.col("urgency"))
    return out.withColumn("urgency", urgency).withColumn("summary", F.concat(
        F.format_string("Export %d has %d shipments: %d critical, %d high, %d medium and %d low risk, mean score %.3f. Main drivers: ",
                        "batch_id", "total", *bands, "avg_score"),
        F.when(F.size("top_drivers") > 0, F.array_join("top_drivers", ", ")).otherwise("none"), F.lit(". "), call))


def action_items(queue: DataFrame) -> DataFrame:
    """Every queue row with its priority position and an action (band default when blank)."""
    action = F.trim(F.col("recommended_action"))
    rows = queue.select("shipment_id", "risk_band", "risk_score",
                        F.when(action.isNull() | (action == ""), default_band_action(F.trim(F.col("risk_band"))))
                        .otherwise(action).alias("action"))
    ranked = with_position(rows, _priority_order(), "priority")
    return ranked.select("priority", "shipment_id", "risk_band", "risk_score", "action")


def context_blocks(mart: DataFrame) -> DataFrame:
    """Per shipment: DELAYED / ON TIME and the five strongest factors with their stored values."""
    terms = F.array(*[F.lit(SCORECARD_COEF[f]) * (F.col(f).cast("double") - F.col(f"_mean_{f}")) for f in FEATURES])
    label = F.when(F.col("delivered_late") == 1, "DELAYED").when(F.col("delivered_late") == 0, "ON TIME")
    rows = mart.crossJoin(F.broadcast(feature_means(mart))).withColumn("contributions", F.when(_complete(mart), terms))  # one row of means
    values = F.create_map(*[x for f in FEATURES for x in (F.lit(f), F.col(f).cast("string"))])
    names = F.when(F.col("contributions").isNotNull(), top_features(F.col("contributions"), 5))
    factors = F.coalesce(F.transform(names, lambda n: F.concat(n, F.lit("="),
                                                              F.coalesce(F.element_at(values, n), F.lit("null")))),
                         F.array().cast("array<string>"))
    out = rows.select("shipment_id", label.alias("status_label"), factors.alias("factors"))
    return out.withColumn("context", F.concat_ws(
        "\n", F.concat(F.lit("Shipment "), F.col("shipment_id")),
        F.concat(F.lit("Status: "), F.coalesce(F.col("status_label"), F.lit("UNKNOWN"))),
        F.concat(F.lit("Top factors: "), F.array_join("factors", ", "))))
