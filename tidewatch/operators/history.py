"""Looking back over the mart: what the daily queue would have caught, and why punctuality changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scorecard import scorecard_logit, sigmoid


def queue_backtest(mart: DataFrame, top: int = 50) -> DataFrame:
    """How many of each ship date's late shipments its queue of the ``top`` riskiest would have held.

    hits are late ones in the queue; precision is their share of the queued
    shipments with a known outcome, capture their share of all late ones, and
    lift compares precision with the day's late rate.
    """
    rows = mart.select("ship_date", "shipment_id", F.round(sigmoid(scorecard_logit()), 4).alias("score"),
                       F.col("delivered_late").isNotNull().alias("is_known"),
                       F.coalesce(F.col("delivered_late") == 1, F.lit(False)).alias("is_late")).where("score is not null")
    days = rows.groupBy("ship_date").agg(F.count(F.lit(1)).alias("scored"), F.count_if("is_known").alias("known"),
                                         F.count_if("is_late").alias("late"))
    # each task keeps at most ``top`` rows a day before they are moved
    place = F.row_number().over(Window.partitionBy("ship_date").orderBy(F.col("score").desc(), "shipment_id"))
    queues = rows.withColumn("place", place).where(F.col("place") <= top).groupBy("ship_date").agg(
        F.count(F.lit(1)).alias("queued"), F.count_if("is_known").alias("queued_known"), F.count_if("is_late").alias("hits"))
    precision, capture = F.try_divide("hits", "queued_known"), F.try_divide("hits", "late")
    return days.join(queues, "ship_date").select(
        "ship_date", "scored", "known", "late", "queued", "queued_known", "hits", precision.alias("precision"),
        capture.alias("capture"), F.try_divide(precision, F.try_divide("late", "known")).alias("lift"))


def on_time_change(mart: DataFrame) -> DataFrame:
    """Each month's change in the on-time share, by carrier, against the latest earlier month with deliveries.

    mix_effect is what a carrier's changed share of the shipments does,
    rate_effect what its own changed punctuality does; together they sum to the
    change of the whole.  A carrier that is new counts as having been average.
    """
    counts = mart.where("delivered_late is not null").groupBy(F.trunc("ship_date", "month").alias("month"), "carrier_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("delivered_late") == 0).alias("good"))
    months = counts.groupBy("month").agg(F.sum("n").alias("all"), F.sum("good").alias("all_good"))
    # one row a month
    linked = months.select("month", "all", *[F.lag(c).over(Window.orderBy("month")).alias(f"prev_{c}") for c in months.columns])
    linked = linked.where("prev_month is not null")
    now = linked.join(counts, "month").select("month", "carrier_id", "n", "good")
    before = linked.join(counts.withColumnRenamed("month", "prev_month"), "prev_month").select(
        "month", "carrier_id", F.col("n").alias("prev_n"), F.col("good").alias("prev_good"))
    both = now.join(before, ["month", "carrier_id"], "full").join(linked, "month")
    rate, prev_rate = F.col("good") / F.col("n"), F.col("prev_good") / F.col("prev_n")
    average = F.col("prev_all_good") / F.col("prev_all")
    share, prev_share = (F.coalesce(c, F.lit(0.0)) for c in (F.col("n") / F.col("all"), F.col("prev_n") / F.col("prev_all")))
    was = F.coalesce(prev_rate, average)
    return both.select(
        "month", "carrier_id", F.coalesce("n", F.lit(0)).alias("shipments"), F.coalesce("prev_n", F.lit(0)).alias("prev_shipments"),
        rate.alias("on_time_rate"), prev_rate.alias("prev_on_time_rate"),
        F.round((share - prev_share) * (was - average), 9).alias("mix_effect"),
        F.round(F.coalesce(share * (rate - was), F.lit(0.0)), 9).alias("rate_effect"))
