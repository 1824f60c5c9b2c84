"""Write jobs of the operational service: queue sync, request replay and incident changes.

Each publishes a new version of the table it changes, which readers see in one
step, and appends hash-chained rows to the audit log (``auditlog``).  ``root`` is
the folder of the service's own tables; requests that were turned down are kept
there with their reason.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import DEFAULT_AS_OF, as_of_ts, iso_utc_text
from ..operators import actions as AC
from ..operators import incidents as I
from ..operators import queuesync as QS
from ..operators import scoring as R
from ..operators.quarantine import RULES, judged_rows, quarantined
from ..sources.tables import Tables, table_path
from . import publish as PB
from .auditlog import append_rows, dealt

#: Audit stores over which requests are dealt; more of them let a larger log be hashed by more tasks.
STORES = 64


def _event(store: Column | str, action: Column | str, entity: tuple[str, Column | str], actor: Column | str, role: Column | str,
           payload: Column, previous: Column, new: Column, reason: str, request: Column | str, at: Column) -> list[Column]:
    """The columns of an audit row but for id and hashes.  Plain strings are values."""
    values = {"store_id": store, "action": action, "entity_type": entity[0], "entity_id": entity[1], "actor": actor,
              "actor_role": role, "payload_json": payload, "previous_state_json": previous, "new_state_json": new,
              "reason": reason, "request_id": request, "created_at": at}
    return [(F.lit(v) if isinstance(v, str) else v).alias(k) for k, v in values.items()]


def apply_export(spark: SparkSession, t: Tables, root: str, batches: DataFrame, batch_id: int | None, store: str) -> DataFrame:
    """Merge one export into the operator queue, publish it and log the counts."""
    synced = QS.queue_sync(t.service_queue, QS.queue_normalize(batches), batch_id)
    PB.publish_tables(spark, f"{root}/service_queue", {"service_queue": synced})
    counts = QS.queue_sync_counts(t.service_queue, batches, batch_id)
    done = counts.select(
        F.lit(1).alias("_order"),
        *_event(store, "queue_sync", ("queue", "bulk"), "pipeline", "system",
                F.to_json(F.struct(*[c for c in counts.columns if c != "batch_id"])), F.lit("{}"), F.to_json(F.struct("rows")),
                "daily scoring sync", F.concat(F.lit("sync-"), F.col("batch_id").cast("string")), iso_utc_text(F.now())))
    append_rows(spark, f"{root}/audit", t.activity_log, done, ["_order"])
    return PB.read_published(spark, f"{root}/service_queue", "service_queue")


def sync_export(spark: SparkSession, base: str, root: str, batch_id: int | None = None,
                store: str = "store-pipeline") -> DataFrame:
    """Merge an export of ``queue_batches``, the newest one by default, into the operator queue and return it."""
    t = Tables(spark, base)
    return apply_export(spark, t, root, t.raw("queue_batches"), batch_id, store)


def sync_risk_queue(spark: SparkSession, base: str, root: str, mart: DataFrame, top: int = 50, as_of: str | None = None,
                    store: str = "store-pipeline") -> DataFrame:
    """Score the newest ship date, write its risk queue as a CSV export and bring the operator queue in line with it.

    An empty export raises an error before anything is published."""
    out = f"{root}/exports/{uuid.uuid4().hex}"
    # at most ``top`` rows
    R.risk_queue(mart, top).coalesce(1).write.option("header", True).csv(out)
    export = spark.read.schema(", ".join(f"{c} string" for c in R.RISK_QUEUE_COLUMNS)).option("header", True).csv(out)
    return apply_export(spark, Tables(spark, base), root, QS.as_export(export, as_of_ts(as_of or DEFAULT_AS_OF)), None, store)


def replay_actions(spark: SparkSession, base: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Apply the operators' requests in time order: (the new queue, the audit rows of the applied ones)."""
    t = Tables(spark, base)
    outcomes = AC.action_replay_outcomes(t.queue_actions, t.service_queue).checkpoint()
    state = AC.action_replay(t.queue_actions, t.service_queue).drop("applied", "rejected")
    queue = t.service_queue.drop(*[c for c in state.columns if c != "shipment_id"]).join(state, "shipment_id")
    PB.publish_tables(spark, f"{root}/service_queue", {"service_queue": queue})
    outcomes.where("outcome <> 'updated'").select("action_id", "request_id", "shipment_id", F.col("outcome").alias("reason")) \
        .write.mode("append").parquet(f"{root}/rejected_actions")
    applied = outcomes.where("outcome = 'updated'").select(
        "requested_at", "action_id",
        *_event(dealt(F.col("shipment_id"), "actions", STORES), "queue_update", ("shipment", F.col("shipment_id")), F.col("actor"),
                F.col("actor_role"), F.col("payload_json"), F.col("previous_state_json"), F.col("new_state_json"),
                "operator action", F.col("request_id"), F.col("requested_at")))
    rows = append_rows(spark, f"{root}/audit", t.activity_log, applied.withColumn(
        "_at", F.col("requested_at").cast("timestamp")), ["_at", "action_id"])
    return PB.read_published(spark, f"{root}/service_queue", "service_queue"), rows


def upsert_incidents(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Create and change incidents as operators request it, and return the published incident table."""
    t = Tables(spark, base)
    judged = I.judged_incident_requests(t.raw("incident_requests")).checkpoint()
    PB.publish_tables(spark, f"{root}/incidents", {"incidents": I.incident_upsert(t.incidents, judged)})
    judged.where("rejected is not null").write.mode("append").parquet(f"{root}/rejected_incident_requests")
    # a request opens an incident if it is the first one to an id that the table lacks
    opened = (judged.where("rejected is null").groupBy("incident_id")
              .agg(F.min_by("request_no", F.struct("requested_at", "request_no")).alias("request_no"))
              .join(t.incidents, "incident_id", "left_anti").withColumn("_opens", F.lit(True)))
    applied = judged.where("rejected is null").join(opened, ["incident_id", "request_no"], "left")
    fields = F.to_json(F.struct(*I.REQUEST_FIELDS))
    append_rows(spark, f"{root}/audit", t.activity_log, applied.select(
        "requested_at", "request_no",
        *_event(dealt(F.col("request_id"), "incidents", STORES),
                F.when(F.col("_opens"), "incident_create").otherwise("incident_update"), ("incident", F.col("incident_id")),
                F.col("actor"), F.col("actor_role"), fields, F.lit("{}"), fields, "operator request", F.col("request_id"),
                iso_utc_text(F.col("requested_at")))), ["requested_at", "request_no"])
    return PB.read_published(spark, f"{root}/incidents", "incidents")


def open_incidents(spark: SparkSession, base: str, root: str, as_of: str | None = None,
                   store: str = "store-incidents") -> DataFrame:
    """Open or reuse incidents for firing rules, validate them, publish the table and log each change."""
    t = Tables(spark, base)
    merged = I.incident_auto_open(t.incidents, t.service_queue, as_of)
    touched = merged.where(F.col("deduplicated").isNotNull())
    bad = I.incident_validate(touched.withColumn("closed_at", F.lit(None).cast("timestamp"))).where(~F.col("valid"))
    if not bad.isEmpty():
        raise ValueError("incident rows outside the severity/status domains")
    full = merged.join(t.incidents.select("incident_id", "title", "description", "owner", "closed_at"), "incident_id", "left")
    PB.publish_tables(spark, f"{root}/incidents", {"incidents": full})
    append_rows(spark, f"{root}/audit", t.activity_log, touched.select(
        F.col("incident_id").alias("_order"),
        *_event(store, F.when(F.col("deduplicated"), "incident_update").otherwise("incident_create"),
                ("incident", F.col("incident_id")), "pipeline", "system", F.to_json(F.struct("severity", "source_rule")),
                F.lit("{}"), F.to_json(F.struct("status")), "incident rule", F.concat(F.lit("inc-"), "incident_id"),
                iso_utc_text(F.col("updated_at")))), ["_order"])
    return PB.read_published(spark, f"{root}/incidents", "incidents")


def log_run(spark: SparkSession, root: str, log: DataFrame, run_id: str, status: str, steps: int) -> DataFrame:
    """Append the outcome of a pipeline run to the audit log."""
    payload = json.dumps({"run_id": run_id, "status": status, "step_count": steps})
    row = spark.range(1).select("id", *_event(
        "store-pipeline", "pipeline_run", ("pipeline", run_id), "pipeline", "system", F.lit(payload), F.lit("{}"), F.lit(payload),
        "pipeline run", run_id, iso_utc_text(F.now()))).withColumnRenamed("id", "_order")
    return append_rows(spark, f"{root}/audit", log, row, ["_order"])


def quarantine_tables(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Write the clean rows of the raw tables and the quarantined ones, and return what is wrong with the latter.

    ``<root>/clean`` is a table folder like ``base``, so marts and the quality
    gate can run on it; delay events are taken over as they are.  The quarantined
    rows stand in full, with their reasons, under ``<root>/quarantine``.
    """
    t = Tables(spark, base)
    judged = judged_rows({name: t.raw(name) for name in RULES})
    for name, rows in judged.items():
        rows.where(F.size("reasons") == 0).drop("reasons").write.parquet(table_path(f"{root}/clean", name))
        rows.where(F.size("reasons") > 0).write.parquet(table_path(f"{root}/quarantine", name))
    t.raw("delay_events").write.parquet(table_path(f"{root}/clean", "delay_events"))
    return quarantined(judged)


def write_reports(spark: SparkSession, root: str, reports: dict[str, tuple[DataFrame, list[Column]]]) -> DataFrame:
    """Write each report (rows and their order) as CSV with a header, all under one new version.

    Returns report, row_count and first_entry, the first column of its first
    row, as read back.  ``read_report`` gives a report's rows in order.
    """
    out = uuid.uuid4().hex
    for name, (rows, order) in reports.items():
        # reports have a fixed number of rows at most, so one file keeps them in order
        rows.orderBy(*order).coalesce(1).write.option("header", True).csv(f"{root}/reports/{out}/{name}")
    PB.create_once(spark, f"{root}/reports/commits/{time.time_ns():020d}", out)
    found = [(name, len(rows), rows[0][0] if rows else None) for name in reports
             for rows in [read_report(spark, root, name).collect()]]
    return spark.createDataFrame(found, "report string, row_count bigint, first_entry string")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest version of a report."""
    version = PB.last_mark(spark, f"{root}/reports/commits")
    return spark.read.option("header", True).option("inferSchema", True).csv(f"{root}/reports/{version}/{name}")
