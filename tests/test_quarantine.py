"""Quarantined raw rows and status histories against plain walks over the tables."""

import json
import math
from collections import defaultdict

from tidewatch.functions.common import parse_ts
from tidewatch.operators import audit as A
from tidewatch.operators.quarantine import RULES
from tidewatch.plans import queries as P
from tidewatch.sources.tables import Tables


def test_quarantine_passes_faults_on_to_children(spark, sf0001, tmp_path):
    t, bad, clean_keys, kept = Tables(spark, sf0001), {}, {}, {}
    for name, (ranges, parents) in RULES.items():
        rows = {tuple(r): r for r in t.raw(name).collect()}.values()
        for r in rows:
            reasons = [f"range:{c}" for c, (lo, hi) in ranges.items() if r[c] is not None and not math.isnan(r[c]) and not lo <= r[c] <= hi]
            reasons += [f"orphan:{c}" for c, parent in parents.items() if r[c] not in clean_keys[parent]]
            if reasons:
                bad[name, r[0]] = sorted(reasons)
        clean_keys[name] = {r[0] for r in rows if (name, r[0]) not in bad}
        kept[name] = len(clean_keys[name])
    got = P.raw_quarantine(spark, sf0001, str(tmp_path)).collect()
    assert {(r.table_name, r.row_id): r.reasons for r in got} == bad and len(got) == len(bad) > 20
    clean = str(tmp_path / "clean")
    assert {n: spark.read.parquet(f"{clean}/{n}.parquet").count() for n in RULES} == kept
    checks = {r.check_name: r.status for r in P.quality_gate_report(spark, clean).collect()}
    assert checks["referential_integrity"] == checks["range_checks"] == "pass"


def walked(rows):
    """The stretches of one status in (time, id, status, actor) rows."""
    out = []
    for at, _, status, actor in sorted(rows):
        if out and out[-1][0] == status:
            out[-1][4] += 1
            continue
        if out:
            out[-1][2] = at
        out.append([status, at, None, actor, 1])
    return [tuple(x) for x in out]


def test_status_history_equals_a_walk_over_the_log(spark, sf001):
    log = Tables(spark, sf001).raw("activity_log")
    rows = defaultdict(list)
    for r in log.withColumn("at", parse_ts("created_at")).dropDuplicates(["id"]).collect():
        if r.action not in ("queue_update", "bulk_queue_update") or r["at"] is None:
            continue
        try:
            state, payload = json.loads(r.new_state_json), json.loads(r.payload_json) if r.entity_id == "bulk" else {}
        except ValueError:
            continue
        if isinstance(state, dict) and isinstance(state.get("status"), str):
            for s in set(payload.get("shipment_ids") or []) if r.entity_id == "bulk" else [r.entity_id]:
                rows[s].append((r["at"], r.id, state["status"], r.actor))
    got = defaultdict(list)
    for r in A.status_history(log).orderBy("shipment_id", "seq").collect():
        assert r.seq == len(got[r.shipment_id]) + 1
        got[r.shipment_id].append((r.status, r.valid_from, r.valid_to, r.changed_by, r.updates))
    assert got == {s: walked(x) for s, x in rows.items()} and len(got) > 100
