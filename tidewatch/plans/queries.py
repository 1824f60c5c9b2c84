"""Named queries over a table folder: each takes (spark, base) plus optional
parameters and returns a DataFrame.  They compose the operators; nothing
here runs an action except where a job must branch on a one-row verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import actions as AC
from ..operators import audit as A
from ..operators import health as H
from ..operators import history as HI
from ..operators import mart as M
from ..operators import quality as Q
from ..operators import scoring as R
from ..operators import queuesync as QS
from ..operators import workqueue as W
from . import jobs as J
from . import publish as PB
from ..sources import tables as src
from ..functions.scorecard import FEATURES, scorecard_logit, sigmoid
from ..session import new_subdir
from ..sources.tables import Tables


# ---------------------------------------------------------------- sources, mart, KPI

def raw_table_load(spark: SparkSession, base: str) -> DataFrame:
    return src.raw_table_counts(spark, base)


MART_INPUTS = ["shipments", "customer_orders", "carriers", "warehouses", "products", "delay_events"]


def feature_mart(spark: SparkSession, base: str) -> DataFrame:
    """The published feature mart of a folder's current files."""
    return PB.derived_table(spark, "feature_mart", [src.table_path(base, n) for n in MART_INPUTS],
                            lambda: M.feature_mart_of(Tables(spark, base)), [M, src])


def kpi_daily(spark: SparkSession, base: str) -> DataFrame:
    return M.kpi_daily(feature_mart(spark, base))


def delay_root_cause(spark: SparkSession, base: str) -> DataFrame:
    return M.delay_root_cause(Tables(spark, base).delay_events)


def kpi_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return M.kpi_snapshot(kpi_daily(spark, base), delay_root_cause(spark, base))


def kpi_recent(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    return M.kpi_recent(kpi_daily(spark, base), n)


def evidence_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Size and SHA-256 of every input table file of the folder."""
    from ..sources.files import evidence_manifest as manifest
    return manifest(spark, [src.table_path(base, n) for n in src.SCHEMAS])


def kpi_rolling7(spark: SparkSession, base: str) -> DataFrame:
    return M.kpi_rolling7(kpi_daily(spark, base))


def latest_batch(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    return M.latest_batch(feature_mart(spark, base), k)


def shipment_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.shipment_lookup(t.raw("queue_actions").select("shipment_id"), feature_mart(spark, base))


def time_split(spark: SparkSession, base: str, test_fraction: float = 0.2) -> DataFrame:
    return M.time_split(feature_mart(spark, base), test_fraction)


# ---------------------------------------------------------------- quality gate

def dq_schema(spark: SparkSession, base: str) -> DataFrame:
    return Q.dq_schema(spark, base)


def dq_row_count(spark: SparkSession, base: str, min_rows: int = 10000) -> DataFrame:
    return Q.dq_row_count(feature_mart(spark, base), min_rows)


def dq_nulls(spark: SparkSession, base: str) -> DataFrame:
    return Q.dq_nulls(feature_mart(spark, base))


def dq_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    names = {"customer_orders", "customers", "products", "warehouses", "shipments", "carriers", "delay_events"}
    return Q.dq_foreign_keys({n: t.raw(n) for n in names})


def dq_ranges(spark: SparkSession, base: str) -> DataFrame:
    return Q.dq_ranges(feature_mart(spark, base))


def dq_psi(spark: SparkSession, base: str) -> DataFrame:
    return Q.dq_psi(feature_mart(spark, base))


def dq_psi_history_approx(spark: SparkSession, base: str) -> DataFrame:
    return Q.dq_psi_history_approx(feature_mart(spark, base))


def quality_gate_report(spark: SparkSession, base: str) -> DataFrame:
    schema = Q.dq_schema(spark, base)
    if any(src.stored_columns(spark, base, n) is None for n in src.RAW_SCHEMAS):
        return Q.gate_without_tables(schema)
    fm = feature_mart(spark, base)
    return Q.quality_gate_report(schema, Q.dq_row_count(fm), Q.dq_nulls(fm), dq_foreign_keys(spark, base), Q.dq_ranges(fm),
                                 Q.dq_psi(fm))


# ---------------------------------------------------------------- scoring and explanations

def risk_scorecard(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    return R.risk_scorecard(feature_mart(spark, base), threshold)


def feature_contributions(spark: SparkSession, base: str) -> DataFrame:
    return R.feature_contributions(feature_mart(spark, base))


def contrib_global(spark: SparkSession, base: str) -> DataFrame:
    return R.contrib_global(feature_contributions(spark, base))


def contrib_local(spark: SparkSession, base: str, n: int = 120) -> DataFrame:
    return R.contrib_local(feature_mart(spark, base), n)


def risk_queue(spark: SparkSession, base: str, top_n: int = 50) -> DataFrame:
    return R.risk_queue(feature_mart(spark, base), top_n)


def risk_queue_metrics(spark: SparkSession, base: str) -> DataFrame:
    return R.risk_queue_metrics(risk_queue(spark, base))


def screening_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.screening_summary(Tables(spark, base).service_queue)


def action_items(spark: SparkSession, base: str) -> DataFrame:
    return R.action_items(Tables(spark, base).service_queue)


def context_blocks(spark: SparkSession, base: str) -> DataFrame:
    return R.context_blocks(feature_mart(spark, base))


# ---------------------------------------------------------------- operator queue

def _queue(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).service_queue


def queue_summary(spark: SparkSession, base: str) -> DataFrame:
    return W.queue_summary(_queue(spark, base))


def ops_health(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    return W.ops_health(_queue(spark, base), as_of)


def owner_backlog(spark: SparkSession, base: str, k: int | None = None) -> DataFrame:
    return W.owner_backlog(_queue(spark, base), k)


def stage_backlog(spark: SparkSession, base: str) -> DataFrame:
    return W.stage_backlog(_queue(spark, base))


def driver_hotspots(spark: SparkSession, base: str) -> DataFrame:
    return W.driver_hotspots(_queue(spark, base))


def queue_band_status_matrix(spark: SparkSession, base: str) -> DataFrame:
    return W.queue_band_status_matrix(_queue(spark, base))


def sla_age_buckets(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    return W.sla_age_buckets(_queue(spark, base), as_of)


def sla_stage(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    return W.sla_stage(_queue(spark, base), as_of)


def sla_breached(spark: SparkSession, base: str, as_of: str | None = None, limit: int | None = None) -> DataFrame:
    return W.sla_breached(_queue(spark, base), as_of, limit)


def escalation_candidates(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    return W.escalation_candidates(_queue(spark, base), as_of)


def worklist_top(spark: SparkSession, base: str, as_of: str | None = None, per_stage: int = 5) -> DataFrame:
    return W.worklist_top(_queue(spark, base), as_of, per_stage)


def worklist_stage_totals(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    return W.worklist_stage_totals(_queue(spark, base), as_of)


def status_normalize(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    raw = t.raw("service_queue").select(F.col("status").alias("raw_status")).unionByName(
        t.raw("queue_actions").select(F.col("requested_status").alias("raw_status")))
    return W.status_normalize(raw)


def quick_move(spark: SparkSession, base: str) -> DataFrame:
    return W.quick_move(_queue(spark, base))


def queue_filter(spark: SparkSession, base: str, band: str = "Critical", status: str = "All", owner: str = "All",
                 limit: int | None = None) -> DataFrame:
    return W.queue_filter(_queue(spark, base), band, status, owner, limit)


def queue_search(spark: SparkSession, base: str, term: str = "ops") -> DataFrame:
    return W.queue_search(_queue(spark, base), term)


# ---------------------------------------------------------------- exports and queue sync

def queue_normalize(spark: SparkSession, base: str) -> DataFrame:
    return QS.queue_normalize(Tables(spark, base).raw("queue_batches"))


def queue_sync(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    return QS.queue_sync(t.service_queue, QS.queue_normalize(t.raw("queue_batches")), batch_id)


def queue_sync_counts(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    return QS.queue_sync_counts(t.service_queue, t.raw("queue_batches"), batch_id)


def queue_parity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return QS.queue_parity(t.raw("service_queue"), t.raw("queue_batches"))


def queue_sync_replay(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    out = QS.queue_sync_replay(t.service_queue, QS.queue_normalize(t.raw("queue_batches")))
    return out.select("shipment_id", "risk_score", "risk_band", "status", "owner", "created_at", "updated_at")


# ---------------------------------------------------------------- audit log

def _log(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).activity_log


def audit_hash(spark: SparkSession, base: str) -> DataFrame:
    return A.audit_hash(_log(spark, base))


def audit_verify(spark: SparkSession, base: str) -> DataFrame:
    return A.audit_verify(Tables(spark, base).raw("activity_log"))


def activity_for_entity(spark: SparkSession, base: str, entity_id: str | None = None) -> DataFrame:
    return A.activity_for_entity(Tables(spark, base).raw("activity_log"), entity_id)


def activity_window(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return A.activity_window(Tables(spark, base).raw("activity_log"), start, end)


def activity_recent(spark: SparkSession, base: str, n: int = 200) -> DataFrame:
    return A.activity_recent(Tables(spark, base).raw("activity_log"), n)


def run_history(spark: SparkSession, base: str) -> DataFrame:
    return A.run_history(_log(spark, base))


def status_history(spark: SparkSession, base: str) -> DataFrame:
    """The statuses of every queue item over time, from the audit log."""
    return A.status_history(Tables(spark, base).raw("activity_log"))


def login_lockout(spark: SparkSession, base: str, max_failures: int = 5, lock_minutes: float = 1.0) -> DataFrame:
    return A.login_lockout(_log(spark, base), max_failures, lock_minutes)


# ---------------------------------------------------------------- operator requests

def bulk_update_outcome(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return AC.bulk_update_outcome(t.queue_actions, t.service_queue)


def action_replay(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return AC.action_replay(t.queue_actions, t.service_queue)


def action_permissions(spark: SparkSession, base: str) -> DataFrame:
    return AC.action_permissions(Tables(spark, base).queue_actions)


# ---------------------------------------------------------------- incidents


# ---------------------------------------------------------------- knowledge graph


# ---------------------------------------------------------------- evaluation of the scorecard

def _scored(spark: SparkSession, base: str) -> DataFrame:
    """The mart with its label y and scorecard probability p."""
    return feature_mart(spark, base).withColumns({"y": F.col("delivered_late"), "p": sigmoid(scorecard_logit())})


def scored_test_rows(spark: SparkSession, base: str) -> DataFrame:
    """Test-split rows with label y and scorecard probability p."""
    return M.time_split(_scored(spark, base), keep=["y", "p"]).where("split = 'test' and p is not null").select("shipment_id", "y", "p")


def queue_backtest(spark: SparkSession, base: str, top: int = 50) -> DataFrame:
    """What the daily risk queue would have caught on every past ship date."""
    return HI.queue_backtest(feature_mart(spark, base), top)


def on_time_change(spark: SparkSession, base: str) -> DataFrame:
    """Why the on-time rate changed from month to month, by carrier."""
    return HI.on_time_change(feature_mart(spark, base))


# ---------------------------------------------------------------- delay models


# ---------------------------------------------------------------- write jobs of the service

def risk_queue_sync(spark: SparkSession, base: str, top: int = 50, as_of: str | None = None, root: str | None = None) -> DataFrame:
    """Export the daily risk queue, bring the operator queue in line with it and return that."""
    return J.sync_risk_queue(spark, base, root or new_subdir(spark, "service"), feature_mart(spark, base), top, as_of)


def incident_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Apply the operators' incident requests and return the published incident table."""
    return J.upsert_incidents(spark, base, root or new_subdir(spark, "service"))


def action_replay_audit(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The audit rows that the replay of the operators' queue requests appends to the log."""
    return J.replay_actions(spark, base, root or new_subdir(spark, "service"))[1]


def raw_quarantine(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Split the raw tables into clean and quarantined rows and list the latter with their reasons."""
    return J.quarantine_tables(spark, base, root or new_subdir(spark, "quarantine"))


def batch_briefings(spark: SparkSession, base: str) -> DataFrame:
    """An operations summary of every risk-queue export."""
    return R.batch_briefings(queue_normalize(spark, base))


def contribution_reports(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the global and the local feature contribution report and say what each holds."""
    contributions = feature_contributions(spark, base)
    reports = {"global": R.global_report(R.contrib_global(contributions)), "local": R.local_report(contrib_local(spark, base))}
    return J.write_reports(spark, root or new_subdir(spark, "reports"), reports)


# ---------------------------------------------------------------- health and monitoring

def freshness(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    from ..functions.common import parse_ts
    return H.freshness({
        "shipments": t.raw("shipments").select(F.col("ingested_at").alias("ts")),
        "queue_batches": t.raw("queue_batches").select(F.col("scored_at").alias("ts")),
        "queue_actions": t.raw("queue_actions").select(F.col("requested_at").alias("ts")),
        "activity_log": t.raw("activity_log").select(parse_ts(F.col("created_at")).alias("ts")),
        "incidents": t.raw("incidents").select(F.col("updated_at").alias("ts")),
    }, as_of)


# ---------------------------------------------------------------- streaming jobs (run to completion)

def _stream_dir(spark: SparkSession, name: str) -> str:
    return new_subdir(spark, f"streams/{name}")


# ---------------------------------------------------------------- publication and incremental mart

MART_TABLES = ["model_features", "kpi_daily", "delay_root_cause"]


def build_mart_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    fm = feature_mart(spark, base)
    return {"model_features": fm, "kpi_daily": M.kpi_daily(fm), "delay_root_cause": delay_root_cause(spark, base)}


def mart_publish(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish the three mart tables as one version and report their published row counts."""
    root = root or new_subdir(spark, "marts")
    PB.publish_tables(spark, root, build_mart_tables(spark, base), {"model_features": ["ship_date"]})
    return PB.publish_counts(spark, root, MART_TABLES)


def incremental_mart_merge(spark: SparkSession, base: str, cutoff: str = "2026-06-01T00:00:00Z",
                           root: str | None = None) -> DataFrame:
    """Mart built from shipments ingested up to ``cutoff``, then the later arrivals
    merged in by shipment_id; the merge point is recorded so a restart resumes after it."""
    root = root or new_subdir(spark, "incremental")
    t = Tables(spark, base)
    ships = t.raw("shipments")
    ts = F.lit(cutoff).cast("timestamp")

    def build(s: DataFrame) -> DataFrame:
        return M.feature_mart(s, t.raw("customer_orders"), t.carriers, t.warehouses, t.products,
                              t.raw("delay_events"))

    state = f"{root}/state"
    mark = PB.last_mark(spark, f"{state}/merged_until")
    if mark is None:
        PB.publish_tables(spark, state, {"mart": build(ships.where(F.col("ingested_at") <= ts))})
        PB.record_mark(spark, f"{state}/merged_until", cutoff)
        mark = cutoff
    arrived = ships.where(F.col("ingested_at") > F.lit(mark).cast("timestamp"))
    newest = arrived.agg(F.max("ingested_at")).first()[0]
    if newest is not None:
        fresh = build(arrived)
        merged = PB.merge_mart(PB.read_published(spark, state, "mart"), fresh)
        PB.publish_tables(spark, state, {"mart": merged})
        PB.record_mark(spark, f"{state}/merged_until", newest.isoformat())
    return PB.read_published(spark, state, "mart").select(*PB.INCREMENTAL_COLUMNS)


def daily_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """End-to-end daily run over the folder (see ``plans.daily``)."""
    from . import daily
    return daily.daily_run(spark, base, root or new_subdir(spark, "daily"))
