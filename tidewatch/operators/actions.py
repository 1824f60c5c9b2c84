"""Operator update requests: permission, validation, transition guard, replay."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import blank, iso_utc_text, parse_ts
from ..functions.status import OPERATOR_MOVES, STATUSES, can_update_queue, normalize_status, transition_allowed
from .sequences import fold_split


def judged_requests(actions: DataFrame) -> DataFrame:
    """Requests with ``_retry`` = not the first action of its request_id, plus the
    stateless checks: permission, status vocabulary and ETA format."""
    first = actions.groupBy("request_id").agg(F.min("action_id").alias("_first"))
    eta = parse_ts(F.col("eta_action_at"))
    pre = (F.when(~can_update_queue(F.col("actor_role")), F.lit("denied"))
           .when(F.col("new_status").isNull(), F.lit("invalid_status"))
           .when(~blank(F.col("eta_action_at")) & eta.isNull(), F.lit("invalid_eta")))
    return (actions.join(first, "request_id", "left")
            .withColumn("_retry", F.col("action_id") != F.col("_first"))
            .withColumn("new_status", normalize_status(F.col("requested_status")))
            .withColumn("_sid", F.trim(F.col("shipment_id")))
            .withColumn("_eta_text", F.when(~blank(F.col("eta_action_at")), iso_utc_text(eta)))
            .withColumn("_pre", pre))


def bulk_update_outcome(actions: DataFrame, queue: DataFrame) -> DataFrame:
    """Outcome of every request judged against the queue as stored."""
    req = judged_requests(actions)
    current = queue.select(F.col("shipment_id").alias("_sid"), normalize_status(F.col("status")).alias("_cur"),
                           F.lit(True).alias("_in_q"))
    # blank ids can match no queue row: keep them out of the join so they cannot pile up in one task
    has_id = F.col("_sid").isNotNull() & (F.col("_sid") != "")
    j = req.where(has_id).join(current, "_sid", "left").unionByName(
        req.where(~has_id).select("*", F.lit(None).cast("string").alias("_cur"),
                                  F.lit(None).cast("boolean").alias("_in_q")))
    outcome = (F.when(F.col("_retry"), F.lit("retry"))
               .when(F.col("_pre").isNotNull(), F.col("_pre"))
               .when(F.col("_in_q").isNull(), F.lit("missing"))
               .when(~transition_allowed(F.col("_cur"), F.col("new_status"), F.col("actor_role")),
                     F.lit("invalid_transition"))
               .otherwise(F.lit("updated")))
    return j.select("action_id", "request_id", "shipment_id", "new_status", outcome.alias("outcome"))


def action_permissions(actions: DataFrame) -> DataFrame:
    permitted = can_update_queue(F.col("actor_role"))
    return (actions.groupBy("actor", "actor_role")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(permitted).alias("permitted"))
            .select("actor", "actor_role", "requests", "permitted",
                    (F.col("requests") - F.col("permitted")).alias("denied")))


_REPLAY_SCHEMA = ("shipment_id string, status string, owner string, note string, eta_action_at string, "
                  "updated_at string, applied bigint, rejected bigint")


_UNCHANGED = ("unchanged",)  # stands for a value that requests have left as it was
_STATE = {"status": "status", "owner": "owner", "note": "note", "eta": "eta_action_at", "updated": "updated_at"}


def _judge(state, row):
    """(state, outcome) after one request; an applied one gives a new state."""
    outcome = row["_pre"]
    new, cur, role = row["new_status"], state["norm"], row["actor_role"]
    if outcome is None and not (new == cur or role == "admin" or new in OPERATOR_MOVES.get(cur, [])):
        outcome = "invalid_transition"
    if outcome is not None:
        return {**state, "rejected": state["rejected"] + 1}, outcome
    given = {"owner": row["owner"], "note": row["note"], "eta": row["_eta_text"], "updated": row["_req_text"]}
    return {**state, "norm": new, "status": new, **{k: v for k, v in given.items() if v is not None},
            "applied": state["applied"] + 1}, "updated"


def _stored_state(row):
    return {"sid": row["_sid"], "norm": row["_cur"], "applied": 0, "rejected": 0, **{k: row[c] for k, c in _STATE.items()}}


def _replay_step(state, row):
    return (_stored_state(row) if row["_kind"] == 0 else _judge(state, row)[0]), None


def _state_text(state, names):
    """The state as JSON text in the form that the audit log hashes."""
    values = {_STATE[k]: state[k] for k in names}
    return json.dumps(values | ({"shipment_id": state["sid"]} if "updated" in names else {}), sort_keys=True)


def _outcome_step(state, row):
    if row["_kind"] == 0:
        return _stored_state(row), None
    after, outcome = _judge(state, row)
    texts = {}
    if outcome == "updated":
        texts = {"payload_json": _state_text(after, [k for k in _STATE if k != "updated"]),
                 "previous_state_json": _state_text(state, list(_STATE)), "new_state_json": _state_text(after, list(_STATE))}
    return after, {"action_id": row["action_id"], "shipment_id": row["_sid"], "new_status": row["new_status"],
                   "outcome": outcome, "actor": row["actor"], "actor_role": row["actor_role"],
                   "request_id": row["request_id"], "requested_at": row["_req_text"], **texts}


def _replay_finish(key, state):
    return {"shipment_id": state["sid"], "applied": state["applied"], "rejected": state["rejected"],
            **{c: state[k] for k, c in _STATE.items()}}


def _blank_states():
    """A state for each status that earlier requests may have left, with nothing else known."""
    return {s: {"sid": _UNCHANGED, "norm": s, "applied": 0, "rejected": 0, **dict.fromkeys(_STATE, _UNCHANGED)}
            for s in [*STATUSES, None]}


def _merged(state, outcome):
    counts = {k: state[k] + outcome[k] for k in ("applied", "rejected")}
    return {k: state[k] if v == _UNCHANGED else v for k, v in outcome.items()} | counts


def _replay_rows(actions: DataFrame, queue: DataFrame) -> DataFrame:
    """The requests for queued shipments, each shipment's led by its queue row; shipments without requests are left out."""
    req = (judged_requests(actions).where(~F.col("_retry"))
           .select("_sid", F.lit(1).alias("_kind"), "requested_at", "action_id", "actor", "actor_role", "request_id",
                   "new_status", "owner", "note", "_eta_text", "_pre", iso_utc_text(F.col("requested_at")).alias("_req_text")))
    base = queue.select(F.col("shipment_id").alias("_sid"), F.lit(0).alias("_kind"),
                        normalize_status(F.col("status")).alias("_cur"), "status", "owner", "note",
                        "eta_action_at", "updated_at")
    # blank ids can match no shipment: keep them out of the join so they cannot pile up in one task
    req = req.where(F.col("_sid") != "").join(base.select("_sid"), "_sid", "left_semi")
    return base.join(req.select("_sid"), "_sid", "left_semi").unionByName(req, allowMissingColumns=True)


def _replayed(actions: DataFrame, queue: DataFrame, step, schema: str, finish=None) -> DataFrame:
    return fold_split(_replay_rows(actions, queue), ["_sid"], ["_kind", "requested_at", "action_id"], step, lambda k: None,
                      schema, _blank_states, lambda state: state["norm"], _merged, finish)


def action_replay_outcomes(actions: DataFrame, queue: DataFrame) -> DataFrame:
    """Outcome of every replayed request for a queued shipment, judged against the state left by the requests before it.

    Applied ones come with the shipment's state before and after them as JSON texts."""
    return _replayed(actions, queue, _outcome_step,
                     "action_id bigint, shipment_id string, new_status string, outcome string, actor string, "
                     "actor_role string, request_id string, requested_at string, payload_json string, "
                     "previous_state_json string, new_state_json string")


def action_replay(actions: DataFrame, queue: DataFrame) -> DataFrame:
    """Workflow state per queue shipment after applying all requests in time order.

    A request's guard depends on the status left by the requests before it, so
    they are folded in order (``fold_split``).  Shipments without a request
    keep their stored row.
    """
    touched = _replayed(actions, queue, _replay_step, _REPLAY_SCHEMA, _replay_finish)
    asked = judged_requests(actions).where(~F.col("_retry")).select(F.col("_sid").alias("shipment_id"))
    rest = queue.join(asked, "shipment_id", "left_anti").select(
        "shipment_id", *_STATE.values(), F.lit(0).cast("bigint").alias("applied"), F.lit(0).cast("bigint").alias("rejected"))
    return touched.unionByName(rest)
