"""Feature mart and delivery KPIs.

The mart is the star join of shipments with their order, carrier, warehouse
and product plus the per-shipment delay-event count.  Every other analytic
reads it, so it is built once per run and published partitioned by
``ship_date`` (see ``plans.publish``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import ratio_half_up
from ..functions.scorecard import FEATURES
from .ranking import with_position

MART_COLUMNS = ["shipment_id", "order_id", "ship_date", "order_date", "customer_id", "product_id",
                "warehouse_id", "carrier_id", "distance_km", "weather_severity", "warehouse_load_pct",
                "carrier_reliability_score", "promised_days", "order_value_usd", "peak_flag",
                "avg_pick_minutes", "product_weight_kg", "delay_event_count", "delivered_late",
                "delay_hours"]


def delay_event_counts(delay_events_raw: DataFrame) -> DataFrame:
    """Distinct event ids per shipment.

    One shuffle: rows are clustered by shipment_id once; copies of an event
    share its shipment, so the (shipment_id, event_id) dedup and the count
    per shipment both reuse that clustering.
    """
    return (delay_events_raw.select("shipment_id", "event_id")
            .repartition("shipment_id")
            .dropDuplicates(["shipment_id", "event_id"])
            .groupBy("shipment_id")
            .agg(F.count("event_id").alias("delay_event_count")))


def feature_mart(shipments_raw: DataFrame, orders_raw: DataFrame, carriers: DataFrame,
                 warehouses: DataFrame, products: DataFrame, delay_events_raw: DataFrame) -> DataFrame:
    """One row per shipment with a known order, carrier, warehouse and product.

    Shipments meet their delay events by shipment_id first and then their order
    by order_id, so only the narrow inputs are moved, never the wide joined rows.
    Copies of a row share both ids: their removal needs no further shuffle.
    Carriers and warehouses are fixed-size dimensions and are broadcast;
    products grow with the data, so their join strategy is left to Spark's
    size-checked broadcast threshold (AQE re-plans at runtime).
    """
    # copies are whole-row copies: a keys-only hash aggregate over the projected
    # columns removes them (no sort-based first() over string payloads)
    s = (shipments_raw.select("shipment_id", "order_id", "carrier_id", "ship_date", "distance_km",
                              "weather_severity", "warehouse_load_pct", "delivered_on_time", "delay_hours")
         .repartition("shipment_id").distinct()
         .join(delay_event_counts(delay_events_raw), "shipment_id", "left"))
    o = (orders_raw.select("order_id", "order_date", "customer_id", "product_id", "warehouse_id", "promised_days",
                           "order_value_usd", "peak_flag")
         .repartition("order_id").distinct())
    c = carriers.dropDuplicates(["carrier_id"]).select(
        "carrier_id", F.col("reliability_score").alias("carrier_reliability_score"))
    w = warehouses.dropDuplicates(["warehouse_id"]).select("warehouse_id", "avg_pick_minutes")
    p = products.dropDuplicates(["product_id"]).select(
        "product_id", F.col("weight_kg").alias("product_weight_kg"))
    return (s.join(o, "order_id")
            .join(F.broadcast(c), "carrier_id")
            .join(F.broadcast(w), "warehouse_id")
            .join(p, "product_id")
            .select(
                *[F.col(x) for x in MART_COLUMNS[:17]],
                F.coalesce(F.col("delay_event_count"), F.lit(0)).cast("bigint").alias("delay_event_count"),
                (F.lit(1) - F.col("delivered_on_time")).cast("int").alias("delivered_late"),
                F.col("delay_hours")))


def feature_mart_of(t) -> DataFrame:
    """feature_mart over a ``sources.tables.Tables`` folder."""
    return feature_mart(t.raw("shipments"), t.raw("customer_orders"), t.carriers, t.warehouses,
                        t.products, t.raw("delay_events"))


def kpi_daily(mart: DataFrame) -> DataFrame:
    """Per ship date: shipments, on-time rate (4 dp), mean delay hours (2 dp), SLA breaches."""
    agg = mart.groupBy("ship_date").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count("delivered_late").alias("_delivered"),
        F.count_if(F.col("delivered_late") == 0).alias("_on_time"),
        F.avg("delay_hours").alias("_avg_delay"),
        F.count_if(F.col("delivered_late") == 1).alias("sla_breach_count"))
    return agg.select(
        "ship_date", "total_shipments",
        ratio_half_up(F.col("_on_time"), F.col("_delivered"), 4).alias("on_time_rate"),
        F.round("_avg_delay", 2).alias("avg_delay_hours"),
        "sla_breach_count")


def delay_root_cause(delay_events: DataFrame) -> DataFrame:
    """Events per event type (deduplicated events), most frequent first."""
    return (delay_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("event_type").asc_nulls_last()))


def _rate_units(rate: Column) -> Column:
    # 4-dp rates are whole multiples of 1e-4: sum them as integers so means are exact
    return F.round(rate * F.lit(10000.0)).cast("long")


def kpi_snapshot(kpi: DataFrame, root_cause: DataFrame) -> DataFrame:
    """Latest KPI day with the 7-row rolling on-time rate and the top five causes (one row)."""
    newest7 = kpi.orderBy(F.col("ship_date").desc()).limit(7)
    roll = newest7.agg(
        F.max_by(F.struct("ship_date", "total_shipments", "on_time_rate", "avg_delay_hours",
                          "sla_breach_count"), F.col("ship_date")).alias("latest"),
        F.sum(_rate_units(F.col("on_time_rate"))).alias("_units"),
        F.count("on_time_rate").alias("_n"),
        F.sum("total_shipments").alias("rolling_7d_shipments"))
    causes = (root_cause.where(F.col("event_type").isNotNull())
              .orderBy(F.col("cnt").desc(), F.col("event_type").asc()).limit(5)
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("cnt")).alias("k"), F.col("event_type"))))
                   .alias("_c"))
              .select(F.transform("_c", lambda x: x["event_type"]).alias("top_causes")))
    return roll.crossJoin(causes).select(
        F.col("latest.ship_date").alias("latest_ship_date"),
        F.col("latest.total_shipments").alias("total_shipments"),
        F.col("latest.on_time_rate").alias("on_time_rate"),
        F.col("latest.avg_delay_hours").alias("avg_delay_hours"),
        F.col("latest.sla_breach_count").alias("sla_breach_count"),
        ratio_half_up(F.col("_units"), F.col("_n") * F.lit(10000), 4).alias("rolling_7d_on_time_rate"),
        F.col("rolling_7d_shipments").cast("bigint").alias("rolling_7d_shipments"),
        F.coalesce(F.col("top_causes"), F.array().cast("array<string>")).alias("top_causes"))


def kpi_recent(kpi: DataFrame, n: int = 30) -> DataFrame:
    """The newest ``n`` KPI days, returned oldest first (for trend charts)."""
    return kpi.orderBy(F.col("ship_date").desc()).limit(n).orderBy("ship_date")


def kpi_rolling7(kpi: DataFrame) -> DataFrame:
    """7-row rolling on-time rate for every KPI day.

    The window has no partition key: its input is one row per calendar day,
    so one task handles at most a few thousand rows whatever the data size.
    """
    w = Window.orderBy("ship_date").rowsBetween(-6, 0)
    units = _rate_units(F.col("on_time_rate"))
    return kpi.select(
        "ship_date",
        ratio_half_up(F.sum(units).over(w), F.count("on_time_rate").over(w) * F.lit(10000), 4)
        .alias("rolling_on_time_rate"),
        F.sum("total_shipments").over(w).cast("bigint").alias("rolling_shipments"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


LATEST_BATCH_COLUMNS = ["shipment_id", "ship_date", "order_id"] + FEATURES


def latest_batch(mart: DataFrame, k: int = 1, columns: list[str] | None = None) -> DataFrame:
    """Mart rows of the K newest ship dates, newest first then by shipment id."""
    days = mart.select("ship_date").distinct().orderBy(F.col("ship_date").desc()).limit(k)
    cols = columns or LATEST_BATCH_COLUMNS
    # at most k rows: broadcast; with a ship_date-partitioned mart this prunes partitions
    return (mart.join(F.broadcast(days), "ship_date", "left_semi")
            .select(*cols)
            .orderBy(F.col("ship_date").desc(), F.col("shipment_id").asc()))


def shipment_lookup(ids: DataFrame, mart: DataFrame) -> DataFrame:
    """Mart rows of a list of shipment ids (column ``shipment_id``).

    Ids are trimmed and deduplicated; a blank id is reported once with
    found = false; unknown ids give found = false and null columns.
    """
    wanted = ids.select(F.trim("shipment_id").alias("shipment_id")).distinct()
    m = mart.select("shipment_id", "ship_date", "order_id", "carrier_id", "delivered_late", "delay_hours",
                    "delay_event_count", F.lit(True).alias("_hit"))
    return (wanted.join(m, "shipment_id", "left")
            .select("shipment_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), "ship_date",
                    "order_id", "carrier_id", "delivered_late", "delay_hours", "delay_event_count"))


def time_split(mart: DataFrame, test_fraction: float = 0.2, keep: list[str] | None = None) -> DataFrame:
    """Time-ordered train/test split by position in (ship_date, shipment_id).

    Whole days before the cut day are train and after it test, decided from
    per-day counts (one row per day); only the rows of the single day that
    holds the cut are numbered, with the distributed ``with_position``.
    ``keep`` names further columns of the mart to carry along.
    """
    f = test_fraction if 0 < test_fraction < 1 else 0.2
    rows = mart.where(F.col("delivered_late").isNotNull()).select("shipment_id", "ship_date", *(keep or []))
    per_day = rows.groupBy("ship_date").agg(F.count(F.lit(1)).alias("_cnt"))
    w_all = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_before = Window.orderBy("ship_date").rowsBetween(Window.unboundedPreceding, -1)
    # one row per calendar day: bounded input for these unpartitioned windows
    days = per_day.select(
        "ship_date", "_cnt",
        F.coalesce(F.sum("_cnt").over(w_before), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(w_all).alias("_n"))
    n = F.col("_n")
    cut = F.least(F.greatest(F.floor(n * F.lit(1.0 - f)).cast("long"), F.lit(1)), n - 1)
    days = days.withColumn("_cut", cut)
    tagged = rows.join(F.broadcast(days), "ship_date")
    whole = tagged.where((F.col("_before") + F.col("_cnt") <= F.col("_cut"))
                         | (F.col("_before") >= F.col("_cut")))
    whole = whole.select("shipment_id", "ship_date", *(keep or []),
                         F.when(F.col("_before") + F.col("_cnt") <= F.col("_cut"), "train")
                         .otherwise("test").alias("split"))
    edge = tagged.where((F.col("_before") < F.col("_cut")) & (F.col("_before") + F.col("_cnt") > F.col("_cut")))
    edge = with_position(edge, [F.col("shipment_id").asc()], "_pos")
    edge = edge.select("shipment_id", "ship_date", *(keep or []),
                       F.when(F.col("_before") + F.col("_pos") <= F.col("_cut"), "train")
                       .otherwise("test").alias("split"))
    return whole.unionByName(edge)
