"""The end-to-end daily run: load, marts, quality, train, score, graph, report, status.

Each step's output is published under the run folder keyed by a fingerprint
of the input files, so a restarted run on the same input skips the steps
that already completed.  Only one run holds the folder at a time; the lock of a
dead run is taken over.  A failing quality gate, or an error in any step, stops
the run: later steps are skipped.  The last step always runs and records how the
run ended in the run history and the audit log.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import health as H
from ..operators import models as MD
from ..operators import quality as Q
from ..operators import queuesync as QS
from ..sources import tables as src
from ..sources.tables import RAW_SCHEMAS, OPS_SCHEMAS, Tables
from . import jobs as J
from . import publish as PB
from . import queries as q

STEPS = ["load", "marts", "quality", "train", "score", "graph", "report", "status"]


def _done(spark, root: str, step: str) -> tuple[int, str] | None:
    """(rows, output folder) of a step completed by an earlier run on the same input."""
    text = PB._read_text(spark, f"{root}/steps/{step}.done")
    if text is None:
        return None
    rows, _, path = text.partition("|")
    return int(rows), path


def _mark(spark, root: str, step: str, rows: int, path: str) -> None:
    PB._write_text(spark, f"{root}/steps/{step}.done", f"{rows}|{path}", overwrite=False)


def daily_run(spark: SparkSession, base: str, root: str, rounds: int = MD.DEFAULT_ROUNDS,
              as_of: str | None = None, stop_on_failed_gate: bool = True) -> DataFrame:
    """Run (or resume) the daily pipeline over the tables in ``base``; one row per step.

    ``stop_on_failed_gate=False`` keeps going after a failed gate (for a
    dry run of the later steps on data known to be dirty)."""
    names = list(RAW_SCHEMAS) + list(OPS_SCHEMAS)
    fp = PB.input_fingerprint(spark, [src.table_path(base, n) for n in names])
    run_root = f"{root}/runs/{fp}"
    run_id = f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    results: list[tuple[str, int, str, int | None]] = []
    errors: dict[str, str] = {}
    with PB.RunLock(spark, root, run_id):
        stopped = False
        for i, step in enumerate(STEPS[:-1], start=1):
            prior = None if stopped else _done(spark, run_root, step)
            if stopped or prior is not None:
                results.append((step, i, "skipped", None) if stopped else (step, i, "success", prior[0]))
                continue
            # every output of this run goes to its own folder; nothing of an earlier run is replaced
            out = f"{run_root}/out/{run_id}/{step}"
            try:
                status, rows = _run_step(spark, base, run_root, out, step, rounds, as_of)
            except Exception as error:  # whatever a step raises ends the run in order, and is recorded
                status, rows, errors[step] = "failed", None, f"{type(error).__name__}: {error}"[:2000]
            if status == "success":
                _mark(spark, run_root, step, rows, out)
            results.append((step, i, status, rows))
            stopped = status == "failed" and (stop_on_failed_gate or step != "quality")
        _record(spark, base, root, run_id, results, errors)
        results.append(("status", len(STEPS), "success", 1))
    return spark.createDataFrame(results, "step string, ordinal int, status string, rows bigint")


def _record(spark: SparkSession, base: str, root: str, run_id: str, results: list[tuple], errors: dict[str, str]) -> None:
    """Add the run to the run history and to the audit log."""
    status = "failed" if any(r[2] == "failed" for r in results) else "success"
    finished = dt.datetime.now(dt.timezone.utc)
    row = (run_id, status, len(STEPS), finished, json.dumps({"steps": {r[0]: r[2] for r in results}, "errors": errors}))
    spark.createDataFrame([row], "run_id string, status string, step_count int, finished_at timestamp, detail string") \
        .write.mode("append").parquet(f"{root}/run_history")
    J.log_run(spark, root, Tables(spark, base).activity_log, run_id, status, len(STEPS))


def _run_step(spark, base, run_root, out, step, rounds, as_of):
    t = Tables(spark, base)
    if step == "load":
        counts = src.raw_table_counts(spark, base)
        return "success", counts.count()
    if step == "marts":
        root = f"{run_root}/marts"
        if PB.current_version(spark, root) is None:
            PB.publish_tables(spark, root, q.build_mart_tables(spark, base), {"model_features": ["ship_date"]})
        return "success", PB.publish_counts(spark, root, q.MART_TABLES).count()
    if step == "quality":
        mart = PB.read_published(spark, f"{run_root}/marts", "model_features")
        report = Q.quality_gate_report(Q.dq_schema(spark, base), Q.dq_row_count(mart), Q.dq_nulls(mart),
                                       q.dq_foreign_keys(spark, base), Q.dq_ranges(mart), Q.dq_psi(mart))
        report.write.json(f"{out}/quality_report")
        report = spark.read.json(f"{out}/quality_report")
        try:
            Q.enforce_gate(report)
        except Q.QualityGateFailed:
            return "failed", report.count()
        return "success", report.count()
    mart = PB.read_published(spark, f"{run_root}/marts", "model_features")
    if step == "train":
        rows = MD.training_rows(mart).persist()
        comparison, models = MD.model_selection(rows.where("split = 'train'"), rows.where("split = 'test'"), rounds)
        comparison.write.json(f"{out}/model_comparison")
        models["baseline"][0].write().save(f"{out}/models/baseline")
        models["challenger"].write().save(f"{out}/models/challenger")
        chosen = comparison.where("selected").first()
        artifact = {"selected": chosen.model, "threshold": chosen.best_threshold,
                    "reason": "higher test AUC (ties: lower Brier score)",
                    "scale": models["baseline"][1], "metrics": [r.asDict() for r in comparison.collect()]}
        PB._write_text(spark, f"{out}/models/artifact.json", json.dumps(artifact, default=str), overwrite=False)
        return "success", 2
    if step == "score":
        from pyspark.ml import PipelineModel
        trained = _done(spark, run_root, "train")[1]
        artifact = json.loads(PB._read_text(spark, f"{trained}/models/artifact.json") or "{}")
        models = {"baseline": (PipelineModel.load(f"{trained}/models/baseline"),
                               {k: tuple(v) for k, v in artifact["scale"].items()}),
                  "challenger": PipelineModel.load(f"{trained}/models/challenger"),
                  "_means": {k: tuple(v) for k, v in artifact["scale"].items()}}
        queue_rows = MD.score_batch(mart, artifact["selected"], models, artifact["threshold"])
        queue_rows.write.parquet(f"{out}/risk_queue_export")
        export = spark.read.parquet(f"{out}/risk_queue_export")
        J.apply_export(spark, t, run_root, QS.as_export(export, F.now()), None, "store-pipeline")
        return "success", export.count()
    if step == "graph":
        triples = G.graph_materialize(mart, t.carriers, t.warehouses, t.customers, t.products, t.delay_events,
                                      t.service_queue)
        triples.write.parquet(f"{out}/triples")
        triples = spark.read.parquet(f"{out}/triples")
        for qid, fn in G.QUESTIONS:
            fn(triples).write.json(f"{out}/{qid}")
        return "success", G.competency_suite(triples).count()
    if step == "report":
        payload = q.monitoring_payload(spark, base, as_of)
        H.payload_json(payload).write.text(f"{out}/monitoring")
        H.metric_series(payload, as_of).write.json(f"{out}/series")
        return "success", 1
    raise ValueError(step)
