import datetime as dt
import hashlib
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import audit as A
from tidewatch.operators import audit_sql as S
from tidewatch.plans import queries as P
from tidewatch.sources.tables import Tables

from .oracle import assert_same, duck

CASES = [
    ("activity_window", S.ACTIVITY_WINDOW_SQL, False),
    ("activity_recent", S.ACTIVITY_RECENT_SQL, True),
    ("run_history", S.RUN_HISTORY_SQL, True),
    ("activity_for_entity", S.ACTIVITY_FOR_ENTITY_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql, ordered=ordered)


def _log(base):
    a = pd.read_parquet(f"{base}/activity_log.parquet").drop_duplicates("id").sort_values("id")
    return a.astype(object).where(a.notna(), None)


def _canon(r):
    try:
        objs = [json.loads(r[c]) for c in ("new_state_json", "payload_json", "previous_state_json")]
    except (TypeError, ValueError):
        return None
    if not all(isinstance(o, dict) for o in objs):
        return None
    doc = {k: r[k] for k in ("actor", "actor_role", "action", "created_at", "entity_id", "entity_type", "reason",
                             "request_id")}
    doc.update(new_state=objs[0], payload=objs[1], previous_state=objs[2])
    return json.dumps(doc, sort_keys=True)


def _legacy(r):
    e, p = r["event_hash"], r["prev_hash"]
    return e is None or len(e) != 64 or (p not in (None, "", "GENESIS") and len(p) != 64)


def brute_verify(base):
    """Walk each chain sequentially, one row at a time."""
    out = {}
    for store, g in _log(base).groupby("store_id"):
        expected, checked, skipped, fail, latest, first = "GENESIS", 0, 0, None, "GENESIS", True
        for r in g.to_dict("records"):
            if _legacy(r):
                skipped += 1
                continue
            if fail:
                continue
            prev = r["prev_hash"] or "GENESIS"
            canon = _canon(r)
            if canon is None:
                fail = (r["id"], "invalid_payload_json")
            elif first and prev != "GENESIS":
                fail = (r["id"], "first_prev_hash_mismatch")
            elif not first and prev == "GENESIS":
                fail = (r["id"], "unexpected_genesis_reset")
            elif not first and prev != expected:
                fail = (r["id"], "prev_hash_mismatch")
            elif hashlib.sha256((prev + "|" + canon).encode()).hexdigest() != r["event_hash"]:
                fail = (r["id"], "event_hash_mismatch")
            else:
                checked += 1
                expected = latest = r["event_hash"]
            first = False
        out[store] = (fail is None, checked, skipped, fail[0] if fail else None, fail[1] if fail else None, latest)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_verify_equals_sequential_walk(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.store_id: (r.valid, r.checked, r.skipped_legacy, r.failed_id, r.reason, r.latest_hash)
           for r in P.audit_verify(spark, base).collect()}
    assert got == brute_verify(base)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hash_equals_sequential_chain(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {}
    for store, g in _log(base).groupby("store_id"):
        prev = "GENESIS"
        for r in g.to_dict("records"):
            if _legacy(r):
                continue
            canon = _canon(r)
            h = None if canon is None else hashlib.sha256((prev + "|" + canon).encode()).hexdigest()
            want[r["id"]] = (store, prev, h)
            prev = h or prev
    got = {r.id: (r.store_id, r.expected_prev_hash, r.expected_hash) for r in P.audit_hash(spark, base).collect()}
    assert got == want


def test_verify_small_block_same_result(spark, sf001):
    log = P._log(spark, sf001)
    a = sorted(tuple(r) for r in A.audit_verify(log).collect())
    b = sorted(tuple(r) for r in A.audit_verify(log, block=7).collect())
    assert a == b


def test_verify_moves_hashes_and_not_the_rows(spark, sf001):
    log = Tables(spark, sf001).raw("activity_log")
    checked = A.audit_verify(log)
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, checked.collect())) == sorted(map(tuple, A.audit_verify(log.unionByName(log), block=7).collect()))
    # rows are judged as they are read: nothing is shuffled below that step
    above, below = plan.split("ArrowEvalPython")
    assert "Exchange" in above and "Exchange" not in below


def test_lockout_sequence(spark):
    # made-up login attempts for the test: fail, fail, success inside the lock, then after it
    t0 = dt.datetime(2026, 1, 1, 12, 0, 0)
    rows = [(1, "u", "login_failure", t0), (2, "u", "login_failure", t0 + dt.timedelta(seconds=10)),
            (3, "u", "login_success", t0 + dt.timedelta(seconds=20)),
            (4, "u", "login_success", t0 + dt.timedelta(seconds=75)),
            (5, "v", "login_failure", t0)]
    df = spark.createDataFrame(rows, "id long, actor string, action string, created_at timestamp")
    df = df.selectExpr("id", "actor", "action", "cast(created_at as string) as created_at")
    got = {r.id: (r.outcome, r.failures, r.attempts_remaining) for r in A.login_lockout(df, 2, 1).collect()}
    assert got == {1: ("failure", 1, 1), 2: ("locked", 2, 0), 3: ("blocked", 2, 0), 4: ("success", 0, 2),
                   5: ("failure", 1, 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lockout_matches_python_replay(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    log = _log(sf001)
    log = log[log.action.isin(["login_success", "login_failure"])].copy()
    log["t"] = pd.to_datetime(log.created_at, utc=True, format="ISO8601", errors="coerce")
    want = {}
    for actor, g in log.sort_values(["t", "id"]).groupby("actor"):
        fails, until = 0, None
        for r in g.itertuples():
            if until is not None and until > r.t:
                want[r.id] = ("blocked", fails, 0)
                continue
            if r.action == "login_failure":
                fails += 1
                if fails >= 5:
                    until = r.t + pd.Timedelta(minutes=1)
                    want[r.id] = ("locked", fails, 0)
                else:
                    want[r.id] = ("failure", fails, 5 - fails)
            else:
                fails, until = 0, None
                want[r.id] = ("success", 0, 5)
    got = {r.id: (r.outcome, r.failures, r.attempts_remaining) for r in P.login_lockout(spark, sf001).collect()}
    assert got == want


def test_lockout_segments_split_users(spark, sf001):
    attempts = A.login_attempts(P._log(spark, sf001))
    seg = A.lockout_segments(attempts, 1.0, block=1 << 30)
    per_user = seg.groupBy("actor").agg(F.countDistinct("_seg").alias("n")).collect()
    assert all(r.n > 1 for r in per_user)
    small = A.lockout_segments(attempts, 1.0, block=3_600_000_000)
    a = sorted((r.id, r._seg) for r in seg.collect())
    b = sorted((r.id, r._seg) for r in small.collect())
    assert a == b
