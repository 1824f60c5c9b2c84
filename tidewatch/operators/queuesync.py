"""Risk-queue exports and their merge into the operator queue.

An export is one ``batch_id`` of ``queue_batches`` (text cells as the scorer
wrote them).  ``queue_sync`` merges one export into the queue snapshot:
retained shipments keep their workflow fields, new ones start as New, and
shipments absent from the export leave the queue.  All merges are keyed joins
on shipment_id; the replay of many exports is computed from export
membership (gaps and islands) instead of applying exports one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import iso_utc_text

SCORING_FIELDS = ["ship_date", "order_id", "risk_score", "risk_band", "prediction", "key_driver", "driver_2",
                  "driver_3", "recommended_action"]
WORKFLOW_FIELDS = ["status", "owner", "note", "eta_action_at", "created_at"]
QUEUE_COLUMNS = ["shipment_id"] + SCORING_FIELDS + WORKFLOW_FIELDS + ["updated_at"]
REQUIRED_EXPORT_COLUMNS = ["batch_id", "row_no", "scored_at", "shipment_id", "ship_date", "order_id", "risk_score",
                           "risk_band", "prediction", "key_driver", "driver_2", "driver_3", "recommended_action"]


class ExportError(ValueError):
    """An export lacks a required column or has no valid shipment id."""


def check_export_columns(batches: DataFrame) -> None:
    missing = [c for c in REQUIRED_EXPORT_COLUMNS if c not in batches.columns]
    if missing:
        raise ExportError(f"queue export lacks required columns: {', '.join(missing)}")


def _number(text: Column) -> Column:
    v = F.trim(text).try_cast("double")
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(None)).otherwise(v)


def queue_normalize(batches: DataFrame) -> DataFrame:
    """Typed, trimmed export rows; rows without a shipment id are dropped."""
    check_export_columns(batches)
    sid = F.trim(F.col("shipment_id"))
    band = F.trim(F.col("risk_band"))

    def text(c: str) -> Column:
        return F.coalesce(F.trim(F.col(c)), F.lit(""))

    return (batches.where(sid.isNotNull() & (sid != ""))
            .select("batch_id", "row_no", "scored_at", sid.alias("shipment_id"),
                    # a year or a month alone is no date
                    F.when(F.trim("ship_date").rlike(r"^\d{4}-\d{2}-\d{2}"), F.trim("ship_date").try_cast("date")).alias("ship_date"),
                    text("order_id").alias("order_id"),
                    F.coalesce(_number(F.col("risk_score")), F.lit(0.0)).alias("risk_score"),
                    F.when(band.isNull() | (band == ""), F.lit("Low"))
                    .otherwise(F.concat(F.upper(F.substring(band, 1, 1)), F.lower(F.substring(band, 2, 1 << 20))))
                    .alias("risk_band"),
                    F.coalesce(_number(F.col("prediction")).cast("int"), F.lit(0)).alias("prediction"),
                    text("key_driver").alias("key_driver"), text("driver_2").alias("driver_2"),
                    text("driver_3").alias("driver_3"), text("recommended_action").alias("recommended_action")))


def as_export(scored: DataFrame, scored_at: Column, batch_id: int = 1) -> DataFrame:
    """Scored shipments as one export in the form of ``queue_batches``, all cells as text."""
    texts = [F.col(c).cast("string").alias(c) for c in ["shipment_id", *SCORING_FIELDS]]
    return scored.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(1).alias("row_no"),
                         scored_at.alias("scored_at"), *texts)


def export_errors(batches: DataFrame) -> DataFrame:
    """Exports in which no row has a shipment id (the side output of normalisation)."""
    sid = F.trim(F.col("shipment_id"))
    return (batches.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(sid.isNotNull() & (sid != "")).alias("_valid"))
            .where(F.col("_valid") == 0)
            .select("batch_id", "rows", F.lit("no valid shipment_id").alias("error")))


def pick_export(normalized: DataFrame, batch_id: int | None = None) -> DataFrame:
    """One-row frame (batch_id, scored_at) of the export to apply: the given one,
    or the newest by scored_at then batch_id.  An export's scored_at is the
    greatest scored_at of its rows (rows are stamped as they are written)."""
    if batch_id is not None:
        return normalized.where(F.col("batch_id") == batch_id).agg(
            F.max("batch_id").alias("batch_id"), F.max("scored_at").alias("scored_at"))
    newest = normalized.agg(F.max_by(F.struct("batch_id", "scored_at"), F.struct("scored_at", "batch_id")).alias("_b"))
    return newest.select("_b.batch_id", "_b.scored_at")


def export_rows(normalized: DataFrame, export: DataFrame) -> DataFrame:
    """Rows of one export, last row_no per shipment_id."""
    rows = normalized.join(F.broadcast(export.select("batch_id")), "batch_id", "left_semi")
    latest = rows.groupBy("shipment_id").agg(F.max_by(F.struct(*rows.columns), F.col("row_no")).alias("_r"))
    return latest.select("_r.*")


def queue_sync(queue: DataFrame, normalized: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The queue after merging one export (see module doc)."""
    export = pick_export(normalized, batch_id)
    listed = export_rows(normalized, export)
    if listed.isEmpty():
        raise ValueError("the export has no row with a shipment id")
    rows = listed.drop("scored_at").crossJoin(F.broadcast(export.select(F.col("scored_at").alias("_sync_at"))))
    # an export's time is the time its last row was scored
    sync_time = iso_utc_text(F.col("_sync_at"))
    stored = queue.select("shipment_id", *[F.col(c).alias(f"_q_{c}") for c in WORKFLOW_FIELDS],
                          F.lit(True).alias("_known"))
    merged = rows.join(stored, "shipment_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return merged.select(
        "shipment_id", F.date_format("ship_date", "yyyy-MM-dd").alias("ship_date"), "order_id",
        "risk_score", "risk_band", "prediction", "key_driver",
        "driver_2", "driver_3", "recommended_action",
        F.when(known, F.col("_q_status")).otherwise(F.lit("New")).alias("status"),
        F.when(known, F.col("_q_owner")).otherwise(F.lit("")).alias("owner"),
        F.when(known, F.col("_q_note")).otherwise(F.lit("")).alias("note"),
        F.when(known, F.col("_q_eta_action_at")).otherwise(F.lit("")).alias("eta_action_at"),
        F.when(known, F.col("_q_created_at")).otherwise(sync_time).alias("created_at"),
        sync_time.alias("updated_at"))


def queue_sync_counts(queue: DataFrame, batches: DataFrame, batch_id: int | None = None) -> DataFrame:
    normalized = queue_normalize(batches)
    export = pick_export(normalized, batch_id)
    chosen = F.broadcast(export.select("batch_id"))
    sid = F.trim(F.col("shipment_id"))
    raw = batches.join(chosen, "batch_id", "left_semi")
    raw_counts = raw.agg(F.count_if(sid.isNull() | (sid == "")).alias("blank_rows"),
                         F.count_if(sid.isNotNull() & (sid != "")).alias("_valid"))
    ids = normalized.join(chosen, "batch_id", "left_semi").select("shipment_id").distinct()
    qids = queue.select("shipment_id", F.lit(True).alias("_in_q")).distinct()
    both = ids.select("shipment_id", F.lit(True).alias("_in_e")).join(qids, "shipment_id", "full")
    c = both.agg(F.count_if(F.col("_in_e")).alias("rows"),
                 F.count_if(F.col("_in_e") & F.col("_in_q").isNull()).alias("added"),
                 F.count_if(F.col("_in_e") & F.col("_in_q")).alias("retained"),
                 F.count_if(F.col("_in_e").isNull() & F.col("_in_q")).alias("pruned"))
    return (export.select("batch_id").crossJoin(raw_counts).crossJoin(c)
            .select("batch_id", "rows", (F.col("_valid") - F.col("rows")).alias("duplicate_rows_dropped"),
                    "blank_rows", "added", "retained", "pruned"))


def queue_parity(queue: DataFrame, batches: DataFrame) -> DataFrame:
    normalized = queue_normalize(batches)
    export = pick_export(normalized)
    rows = normalized.join(F.broadcast(export.select("batch_id")), "batch_id", "left_semi").select("shipment_id")
    e = rows.agg(F.count(F.lit(1)).alias("export_rows"), F.count_distinct("shipment_id").alias("export_distinct_ids"))
    qa = queue.agg(F.count(F.lit(1)).alias("queue_rows"), F.count_distinct("shipment_id").alias("queue_distinct_ids"))
    both = (rows.distinct().select("shipment_id", F.lit(True).alias("_e"))
            .join(queue.select("shipment_id", F.lit(True).alias("_q")).distinct(), "shipment_id", "full"))
    gaps = both.agg(F.count_if(F.col("_e") & F.col("_q").isNull()).alias("missing_in_queue"),
                    F.count_if(F.col("_q") & F.col("_e").isNull()).alias("extra_in_queue"))
    out = e.crossJoin(qa).crossJoin(gaps)
    gap = F.abs(F.col("export_distinct_ids") - F.col("queue_rows"))
    return out.select("export_rows", "export_distinct_ids",
                      (F.col("export_rows") - F.col("export_distinct_ids")).alias("export_duplicates"),
                      "queue_rows", "queue_distinct_ids", "missing_in_queue", "extra_in_queue", gap.alias("gap"),
                      F.when((gap == 0) & (F.col("missing_in_queue") == 0), "pass").otherwise("warn").alias("status"))


def export_order(normalized: DataFrame) -> DataFrame:
    """(batch_id, scored_at, ordinal) of every export with a valid id, in apply order.

    One row per export: the unpartitioned window runs over the export list,
    not over the rows.
    """
    exports = normalized.groupBy("batch_id").agg(F.max("scored_at").alias("scored_at"))
    return exports.withColumn("ordinal", F.row_number().over(Window.orderBy("scored_at", "batch_id")))


def queue_sync_replay(queue: DataFrame, normalized: DataFrame, upto: int | None = None) -> DataFrame:
    """The queue after applying every export in order (optionally only the first ``upto``).

    Equivalent to calling ``queue_sync`` once per export: an id keeps its
    stored workflow fields only if it was in the queue and in every export;
    otherwise it restarts as New when its final unbroken run of exports began.
    """
    order = export_order(normalized)
    if upto is not None:
        order = order.where(F.col("ordinal") <= upto)
    last = order.agg(F.max("ordinal").alias("_last"))
    # membership of each id in each export (one row per id and export), clustered by id
    member = (normalized.join(F.broadcast(order.select("batch_id", "ordinal")), "batch_id")
              .groupBy("shipment_id", "ordinal")
              .agg(F.max_by(F.struct(*[c for c in normalized.columns if c not in ("shipment_id",)]), F.col("row_no"))
                   .alias("_r")))
    w = Window.partitionBy("shipment_id").orderBy("ordinal")
    islands = member.withColumn("_island", F.col("ordinal") - F.row_number().over(w))
    final = (islands.crossJoin(F.broadcast(last))
             .withColumn("_in_last", F.max(F.col("ordinal") == F.col("_last")).over(Window.partitionBy("shipment_id")))
             .where(F.col("_in_last")))
    run = (final.withColumn("_last_island", F.max_by("_island", "ordinal").over(Window.partitionBy("shipment_id")))
           .where(F.col("_island") == F.col("_last_island"))
           .groupBy("shipment_id")
           .agg(F.min("ordinal").alias("_start"), F.max_by("_r", "ordinal").alias("_r")))
    starts = order.select(F.col("ordinal").alias("_start"), F.col("scored_at").alias("_start_at"))
    last_at = order.crossJoin(last).where(F.col("ordinal") == F.col("_last")).select(
        F.col("scored_at").alias("_last_at"))
    stored = queue.select("shipment_id", *[F.col(c).alias(f"_q_{c}") for c in WORKFLOW_FIELDS],
                          F.lit(True).alias("_known"))
    out = (run.join(F.broadcast(starts), "_start").crossJoin(F.broadcast(last_at))
           .join(stored, "shipment_id", "left"))
    keep = F.coalesce(F.col("_known"), F.lit(False)) & (F.col("_start") == 1)
    return out.select(
        "shipment_id", F.date_format("_r.ship_date", "yyyy-MM-dd").alias("ship_date"),
        F.col("_r.order_id").alias("order_id"), F.col("_r.risk_score").alias("risk_score"),
        F.col("_r.risk_band").alias("risk_band"), F.col("_r.prediction").alias("prediction"),
        F.col("_r.key_driver").alias("key_driver"), F.col("_r.driver_2").alias("driver_2"),
        F.col("_r.driver_3").alias("driver_3"), F.col("_r.recommended_action").alias("recommended_action"),
        F.when(keep, F.col("_q_status")).otherwise(F.lit("New")).alias("status"),
        F.when(keep, F.col("_q_owner")).otherwise(F.lit("")).alias("owner"),
        F.when(keep, F.col("_q_note")).otherwise(F.lit("")).alias("note"),
        F.when(keep, F.col("_q_eta_action_at")).otherwise(F.lit("")).alias("eta_action_at"),
        F.when(keep, F.col("_q_created_at")).otherwise(iso_utc_text(F.col("_start_at"))).alias("created_at"),
        iso_utc_text(F.col("_last_at")).alias("updated_at"))


def sync_counts_by_export(queue: DataFrame, normalized: DataFrame) -> DataFrame:
    """(batch_id, rows, added, retained, pruned) of every export when all are applied in order."""
    order = export_order(normalized)
    member = normalized.join(F.broadcast(order.select("batch_id", "ordinal")), "batch_id").select("shipment_id", "ordinal").distinct()
    member = member.unionByName(queue.select("shipment_id", F.lit(0).alias("ordinal")))
    before = member.select("shipment_id", (F.col("ordinal") + 1).alias("ordinal"), F.lit(1).alias("_stays"))
    sizes = member.join(before, ["shipment_id", "ordinal"], "left").groupBy("ordinal").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_stays").alias("retained"))
    earlier = sizes.select((F.col("ordinal") + 1).alias("ordinal"), F.col("rows").alias("_rows"))
    return (order.join(sizes, "ordinal").join(earlier, "ordinal", "left")
            .select("batch_id", "rows", (F.col("rows") - F.col("retained")).alias("added"), "retained",
                    (F.coalesce("_rows", F.lit(0)) - F.col("retained")).alias("pruned")))
