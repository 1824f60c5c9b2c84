import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from tidewatch.operators import actions as AC
from tidewatch.operators import audit as A
from tidewatch.plans import auditlog as L
from tidewatch.plans import jobs as J
from tidewatch.plans import queries as P
from tidewatch.sources.tables import Tables


def check_chains(spark, root, base):
    """The appended rows, which must have ids of their own and continue the stores' chains."""
    log = Tables(spark, base).activity_log
    new = L.appended_rows(spark, f"{root}/audit")
    whole = L.whole_log(spark, f"{root}/audit", log)
    assert whole.count() == whole.select("id").distinct().count()
    before = {r.store_id: r for r in A.audit_verify(log).collect()}
    for r in A.audit_verify(whole).collect():
        known = before.get(r.store_id)
        assert r.valid or (known and known.failed_id == r.failed_id), r
    return new


def test_appends_continue_ids_and_chains(spark, sf0001, tmp_path):
    root = str(tmp_path / "svc")
    q = J.sync_export(spark, sf0001, root)
    assert q.count() == P.queue_sync(spark, sf0001).count()
    J.sync_export(spark, sf0001, root)
    J.open_incidents(spark, sf0001, root)
    J.log_run(spark, root, Tables(spark, sf0001).activity_log, "run-1", "failed", 3)
    new = check_chains(spark, root, sf0001).orderBy("id").collect()
    assert [r.action for r in new[:2]] == ["queue_sync"] * 2 and new[-1].action == "pipeline_run"
    assert new[1].prev_hash == new[0].event_hash and new[-1].prev_hash == new[1].event_hash
    assert len({r.id for r in new}) == new[-1].id - new[0].id + 1


def test_an_append_that_comes_second_starts_again(spark, sf0001, tmp_path, monkeypatch):
    root, log = str(tmp_path / "svc"), Tables(spark, sf0001).activity_log
    real, calls = L.create_once, []

    def late(spark, path, text):
        calls.append(path)
        if len(calls) == 1:  # another run appends while this one is about to commit
            J.log_run(spark, root, log, "other", "success", 8)
        return real(spark, path, text)

    monkeypatch.setattr(L, "create_once", late)
    J.log_run(spark, root, log, "this", "success", 8)
    assert [r.entity_id for r in check_chains(spark, root, sf0001).orderBy("id").collect()] == ["other", "this"]


def test_replay_logs_each_applied_request(spark, sf001, tmp_path):
    root = str(tmp_path / "svc")
    queue, rows = J.replay_actions(spark, sf001, root)
    new = check_chains(spark, root, sf001)
    state = {r.shipment_id: r for r in P.action_replay(spark, sf001).collect()}
    assert queue.count() == len(state) and new.count() == rows.count() == sum(r.applied for r in state.values())
    stored = {r.shipment_id: r for r in Tables(spark, sf001).service_queue.collect()}
    last, order = {}, []
    for r in new.orderBy("id").collect():
        before, after, payload = (json.loads(x) for x in (r.previous_state_json, r.new_state_json, r.payload_json))
        expected = last.get(r.entity_id) or {c: stored[r.entity_id][c] for c in [*payload, "shipment_id", "updated_at"]}
        assert before == expected and payload == {k: after[k] for k in payload} and after["updated_at"] == r.created_at
        last[r.entity_id] = after
        order.append(dt.datetime.fromisoformat(r.created_at))
    assert order == sorted(order)
    assert all(after[c] == state[k][c] for k, after in last.items() for c in after)


def test_a_shipment_with_most_requests_is_split_over_tasks(spark):
    """Requests made up for the test: 4,000 of 5,000 are for one shipment."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would go to one task
    queue = spark.createDataFrame(
        [(f"S{i}", "New", "", None, None, "2026-01-01") for i in range(50)],
        "shipment_id string, status string, owner string, note string, eta_action_at string, updated_at string")
    wanted = ["check", "fix", "Resolved", "nonsense", "start", "skip"]
    pick = lambda values, key: F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(F.xxhash64("id", F.lit(key)), F.lit(len(values))) + 1).cast("int"))
    actions = spark.range(5000).select(
        F.col("id").alias("action_id"), F.col("id").cast("string").alias("request_id"), F.lit("ann").alias("actor"),
        pick(["operator", "operator", "operator", "viewer", "admin"], 1).alias("actor_role"),
        F.concat(F.lit("S"), F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id") % 49)).alias("shipment_id"),
        pick(wanted, 2).alias("requested_status"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).alias("owner"),
        F.lit(None).cast("string").alias("note"), F.lit("").alias("eta_action_at"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.floor(F.col("id") / 3)).alias("requested_at"))
    got = {r.action_id: r for r in AC.action_replay_outcomes(actions, queue).withColumn("task", F.spark_partition_id()).collect()}
    assert len({r.task for r in got.values() if r.shipment_id == "S7"}) > 3
    # the same requests one after the other
    status, owner = {f"S{i}": "New" for i in range(50)}, {}
    names = {"check": "Investigating", "fix": "Mitigating", "start": "New", "skip": "Dismissed", "Resolved": "Resolved"}
    for a in actions.orderBy("requested_at", "action_id").collect():
        new, now = names.get(a.requested_status), status[a.shipment_id]
        ok = a.actor_role != "viewer" and new and (new == now or a.actor_role == "admin" or new in AC.OPERATOR_MOVES.get(now, []))
        assert (got[a.action_id].outcome == "updated") == bool(ok), a
        if ok:
            status[a.shipment_id] = new
            owner[a.shipment_id] = a.owner or owner.get(a.shipment_id, "")
    final = {r.shipment_id: r for r in AC.action_replay(actions, queue).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {k: r.status for k, r in final.items()} == status and len(final) == 50
    assert all(r.owner == owner.get(k, "") for k, r in final.items())
    assert final["S7"].applied + final["S7"].rejected == sum(r.shipment_id == "S7" for r in got.values())


def test_incident_job_logs_and_keeps_rejected_requests(spark, sf0001, tmp_path):
    root = str(tmp_path / "svc")
    table = J.upsert_incidents(spark, sf0001, root)
    new = check_chains(spark, root, sf0001)
    assert table.agg(F.sum("requests")).first()[0] == new.count()
    assert new.where("action = 'incident_create'").count() == table.count() - Tables(spark, sf0001).incidents.count()
    asked = Tables(spark, sf0001).raw("incident_requests").select("request_id").distinct().count()
    assert spark.read.parquet(f"{root}/rejected_incident_requests").count() + new.count() == asked


def test_risk_queue_job(spark, sf0001, tmp_path):
    root = str(tmp_path / "svc")
    mart = P.feature_mart(spark, sf0001)
    got = {r.shipment_id: r for r in J.sync_risk_queue(spark, sf0001, root, mart, as_of="2026-07-01T00:00:00Z").collect()}
    stored = {r.shipment_id: r for r in Tables(spark, sf0001).service_queue.collect()}
    queue = P.risk_queue(spark, sf0001).collect()
    assert len(got) == len(queue) > 0
    for r in queue:
        own, old = got[r.shipment_id], stored.get(r.shipment_id)
        assert (own.risk_score, own.ship_date, own.prediction) == (r.risk_score, str(r.ship_date), r.prediction)
        assert (own.status, own.owner) == ((old.status, old.owner) if old else ("New", ""))
        assert own.updated_at == "2026-07-01T00:00:00+00:00"
    assert [r.action for r in check_chains(spark, root, sf0001).collect()] == ["queue_sync"]
