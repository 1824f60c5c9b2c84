import json

import pandas as pd
import pytest

from tidewatch.functions.status import OPERATOR_MOVES, STATUS_ALIASES, STATUSES
from tidewatch.operators import audit_sql as S
from tidewatch.plans import queries as P

from .oracle import assert_same, duck

CASES = [
    ("bulk_update_outcome", S.BULK_UPDATE_OUTCOME_SQL),
    ("action_permissions", S.ACTION_PERMISSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql)


def _norm(s):
    if s is None:
        return None
    t = s.strip()
    if t in STATUSES:
        return t
    low = t.lower()
    for c in STATUSES:
        if c.lower() == low:
            return c
    return STATUS_ALIASES.get(low)


def _ts(text):
    if text is None or not str(text).strip():
        return None
    v = pd.to_datetime(text, utc=True, errors="coerce", format="ISO8601")
    return None if pd.isna(v) else v


def _iso(ts):
    return ts.to_pydatetime().isoformat()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_equals_python_walk(spark, request, folder):
    base = request.getfixturevalue(folder)
    q = pd.read_parquet(f"{base}/service_queue.parquet")
    q = q.astype(object).where(q.notna(), None)
    a = pd.read_parquet(f"{base}/queue_actions.parquet").drop_duplicates("action_id")
    a = a.astype(object).where(a.notna(), None)
    a = a[a.action_id == a.groupby("request_id").action_id.transform("min")]
    state = {r["shipment_id"]: dict(r, norm=_norm(r["status"]), applied=0, rejected=0) for r in q.to_dict("records")}
    a = a.assign(_sid=a.shipment_id.str.strip()).sort_values(["requested_at", "action_id"])
    for r in a.to_dict("records"):
        s = state.get(r["_sid"])
        if s is None:
            continue
        new = _norm(r["requested_status"])
        eta_blank = r["eta_action_at"] is None or not r["eta_action_at"].strip()
        eta = None if eta_blank else _ts(r["eta_action_at"])
        ok = (r["actor_role"] in ("operator", "admin") and new is not None and (eta_blank or eta is not None)
              and (new == s["norm"] or r["actor_role"] == "admin" or new in OPERATOR_MOVES.get(s["norm"], [])))
        if not ok:
            s["rejected"] += 1
            continue
        s["norm"] = s["status"] = new
        if r["owner"] is not None:
            s["owner"] = r["owner"]
        if r["note"] is not None:
            s["note"] = r["note"]
        if eta is not None:
            s["eta_action_at"] = _iso(eta)
        s["updated_at"] = _iso(pd.Timestamp(r["requested_at"]).tz_convert("UTC")
                               if pd.Timestamp(r["requested_at"]).tzinfo else pd.Timestamp(r["requested_at"], tz="UTC"))
        s["applied"] += 1
    want = {k: (v["status"], v["owner"], v["note"], v["eta_action_at"], v["updated_at"], v["applied"], v["rejected"])
            for k, v in state.items()}
    got = {r.shipment_id: (r.status, r.owner, r.note, r.eta_action_at, r.updated_at, r.applied, r.rejected)
           for r in P.action_replay(spark, base).collect()}
    assert got == want
