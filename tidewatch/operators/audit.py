"""Hash-chained activity log: chain recomputation and verification, activity
listings, login lockout and pipeline run history.

Each store keeps its own chain: event_hash = SHA-256(prev_hash + '|' +
canonical JSON of the row).  Verification is row-local (recompute the row's
hash from its stored prev_hash, compare prev_hash with the predecessor's
stored event_hash); up to a store's first violation this equals walking the
chain, so the first violation, its reason and the count of rows checked are
exact, and every row is checked in parallel.  Recomputing the chain itself
(``audit_hash``) is sequential by definition of a hash chain and streams
each store's rows in order through one fold.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.audit_json import canonical_json, canonical_text, chain_hash
from ..functions.common import as_of_ts, parse_ts
from .ranking import top_n
from .sequences import fold_sorted, previous_in_order, running_count_in_order

GENESIS = "GENESIS"
#: Rows of one key are compared by the hour, in microseconds, to find the one before each.
HOUR = 3_600_000_000


def legacy(prev: Column, event: Column) -> Column:
    """Rows written before chaining: no 64-char event hash, or a prev_hash that is
    neither empty, GENESIS nor a 64-char hash."""
    bad_event = event.isNull() | (F.length(event) != 64)
    bad_prev = prev.isNotNull() & (prev != "") & (prev != GENESIS) & (F.length(prev) != 64)
    return bad_event | bad_prev


# ---------------------------------------------------------------- chain recomputation

_HASH_SCHEMA = "id bigint, store_id string, expected_prev_hash string, expected_hash string"
_ROW_COLS = ["id", "store_id", "actor", "actor_role", "action", "created_at", "entity_id", "entity_type", "reason",
             "request_id", "new_state_json", "payload_json", "previous_state_json"]


def _hash_step(state, row):
    text = canonical_text(row)
    if text is None:
        return state, {"id": row["id"], "store_id": row["store_id"], "expected_prev_hash": state,
                       "expected_hash": None}
    h = hashlib.sha256((state + "|" + text).encode("utf-8")).hexdigest()
    return h, {"id": row["id"], "store_id": row["store_id"], "expected_prev_hash": state, "expected_hash": h}


def _seeded_step(state, row):
    if row["_seed"] is not None:
        return row["_seed"], None
    return _hash_step(state, row)


def audit_hash(log: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Expected prev/event hash of every chained row, per store in id order.

    Up to a store's first violation the recomputed chain equals the stored
    one (each of those rows was verified row-locally, in parallel), so only
    the rows from the first violation on are recomputed sequentially, seeded
    with the last good hash.  A healthy chain needs no sequential pass.
    """
    checked = checked_rows(log, block).cache()
    fail = first_failures(checked)
    tagged = checked.join(F.broadcast(fail), "store_id", "left")
    good = F.col("_f").isNull() | (F.col("id") < F.col("_f.id"))
    prefix = tagged.where(good).select("id", "store_id", F.col("_prev").alias("expected_prev_hash"),
                                       F.col("event_hash").alias("expected_hash"))
    seeds = (tagged.where(good & F.col("_f").isNotNull()).groupBy("store_id")
             .agg(F.max_by("event_hash", "id").alias("_seed"), F.max("id").alias("id")))
    failed_stores = fail.select("store_id", F.col("_f.id").alias("_fid"))
    seeds = (failed_stores.join(seeds, "store_id", "left")
             .select("store_id", F.coalesce("id", F.col("_fid") - 1).alias("id"),
                     F.coalesce("_seed", F.lit(GENESIS)).alias("_seed")))
    rest = tagged.where(~good).select(*_ROW_COLS, F.lit(None).cast("string").alias("_seed"))
    feed = rest.unionByName(seeds, allowMissingColumns=True)
    redone = fold_sorted(feed, ["store_id"], ["id"], _seeded_step, lambda k: GENESIS, _HASH_SCHEMA)
    return prefix.unionByName(redone)


# ---------------------------------------------------------------- verification

REASONS = ["invalid_payload_json", "first_prev_hash_mismatch", "unexpected_genesis_reset", "prev_hash_mismatch",
           "event_hash_mismatch"]


def judged_rows(log: DataFrame) -> DataFrame:
    """Every chained (non-legacy) row with its normalised prev hash (``_prev``) and the
    test that it fails by itself (``_own``): its JSON, or its hash after that prev hash."""
    prev = F.when((F.col("prev_hash").isNull()) | (F.col("prev_hash") == ""), F.lit(GENESIS)).otherwise(F.col("prev_hash"))
    own = (F.when(F.col("_canon").isNull(), F.lit(REASONS[0]))
           .when(chain_hash(F.col("_prev"), F.col("_canon")) != F.col("event_hash"), F.lit(REASONS[4])))
    return (log.where(~legacy(F.col("prev_hash"), F.col("event_hash")))
            .withColumn("_prev", prev).withColumn("_canon", canonical_json()).withColumn("_own", own).drop("_canon"))


def failed_test(own: Column, prev: Column, before: Column) -> Column:
    """The first test that a row fails, NULL when it passes; ``before`` is the stored hash
    of the row before it, NULL for a store's first row."""
    first = before.isNull()
    return (F.when(own == REASONS[0], own)
            .when(first & (prev != GENESIS), F.lit(REASONS[1]))
            .when(~first & (prev == GENESIS), F.lit(REASONS[2]))
            .when(~first & (prev != before), F.lit(REASONS[3]))
            .otherwise(own))


def checked_rows(log: DataFrame, block: int = 1 << 16) -> DataFrame:
    """The judged rows with the first test that each fails (``_fail``), seen after its stored predecessor."""
    rows = previous_in_order(judged_rows(log), "store_id", "id", ["event_hash"], block)
    return rows.withColumn("_fail", failed_test(F.col("_own"), F.col("_prev"), F.col("prev_event_hash")))


def first_failures(checked: DataFrame) -> DataFrame:
    """(store_id, _f = struct(id, reason)) of each store's first failing row."""
    return (checked.where(F.col("_fail").isNotNull()).groupBy("store_id")
            .agg(F.min_by(F.struct("id", F.col("_fail").alias("reason")), F.col("id")).alias("_f")))


def audit_verify(log: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Per store: valid, rows checked before the first violation, legacy rows skipped,
    the first failing id with its reason, and the last good hash.

    This takes the log as stored.  Rows are judged where they are read, and only
    their hashes and verdicts are moved, once, to blocks of ``block`` ids of a
    store.  Copies of a row meet there and count once.  A block's first row is
    compared with the end of the block before it when there is one row a block.
    """
    flagged = log.select("id", "store_id", legacy(F.col("prev_hash"), F.col("event_hash")).alias("_legacy"))
    stores = flagged.dropDuplicates(["id"]).groupBy("store_id").agg(F.count_if("_legacy").alias("skipped_legacy"))

    key = ["store_id", "_blk"]
    rows = (judged_rows(log).where(F.col("id").isNotNull())
            .select("store_id", F.floor(F.col("id") / F.lit(block)).cast("long").alias("_blk"), "id", "event_hash", "_prev", "_own")
            .repartition(*key).dropDuplicates([*key, "id"]))
    inside = Window.partitionBy(*key).orderBy("id")
    rows = rows.withColumn("_before", F.lag("event_hash").over(inside))
    rows = rows.withColumn("_fail", F.when(F.col("_before").isNotNull(), failed_test(F.col("_own"), F.col("_prev"), F.col("_before"))))
    good = F.count("_fail").over(inside.rowsBetween(Window.unboundedPreceding, 0)) == 0
    blocks = rows.withColumn("_good_id", F.when(good, F.col("id"))).groupBy(*key).agg(
        F.min_by(F.struct("id", "_own", "_prev"), "id").alias("_first"), F.max_by("event_hash", "id").alias("_end"),
        F.count("_good_id").alias("_good"), F.max_by("event_hash", "_good_id").alias("_latest"),
        F.min(F.when(F.col("_fail").isNotNull(), F.struct("id", F.col("_fail").alias("reason")))).alias("_f"))

    in_store = Window.partitionBy("store_id").orderBy("_blk")
    blocks = blocks.withColumn("_fail", failed_test(F.col("_first._own"), F.col("_first._prev"), F.lag("_end").over(in_store)))
    starts_well = F.col("_fail").isNull()
    blocks = blocks.select(
        *key, F.when(starts_well, F.col("_f")).otherwise(F.struct("_first.id", F.col("_fail").alias("reason"))).alias("_f"),
        F.when(starts_well, F.col("_good")).otherwise(0).alias("_good"), F.when(starts_well, F.col("_latest")).alias("_latest"))
    earlier = F.count("_f").over(in_store.rowsBetween(Window.unboundedPreceding, -1))
    summary = (blocks.withColumn("_earlier", earlier).where("_earlier = 0").groupBy("store_id")
               .agg(F.min("_f").alias("_f"), F.sum("_good").alias("checked"),
                    F.max_by("_latest", F.when(F.col("_latest").isNotNull(), F.col("_blk"))).alias("_latest")))
    return (stores.join(summary, "store_id", "left")
            .select("store_id", F.col("_f").isNull().alias("valid"),
                    F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
                    F.col("skipped_legacy").cast("bigint").alias("skipped_legacy"),
                    F.col("_f.id").alias("failed_id"), F.col("_f.reason").alias("reason"),
                    F.coalesce("_latest", F.lit(GENESIS)).alias("latest_hash")))


# ---------------------------------------------------------------- listings

def activity_for_entity(log: DataFrame, entity_id: str | None = None) -> DataFrame:
    """History of one entity plus bulk actions, newest first, payload keys expanded.

    Like the other listings, this takes the log as stored: copies of a row are
    dropped once the rows wanted are chosen."""
    if entity_id is None:
        busiest = (log.where(F.col("entity_id") != "bulk").groupBy("entity_id").agg(F.count_distinct("id").alias("_n"))
                   .orderBy(F.col("_n").desc(), F.col("entity_id").asc()).limit(1).select(F.col("entity_id").alias("_e")))
    else:
        busiest = log.sparkSession.createDataFrame([(entity_id,)], "_e string")
    rows = log.join(F.broadcast(busiest), (F.col("entity_id") == F.col("_e")) | (F.col("entity_id") == "bulk"),
                    "left_semi").dropDuplicates(["id"])
    parsed = F.from_json(F.col("payload_json"), "map<string,string>")
    return (rows.select("id", "created_at", "actor", "action", "entity_id", parsed.alias("_m"))
            .select("id", "created_at", "actor", "action", "entity_id", F.col("_m").isNotNull().alias("payload_ok"),
                    F.when(F.col("_m").isNotNull(), F.array_sort(F.map_keys("_m")))
                    .otherwise(F.array(F.lit("raw"))).alias("payload_keys"))
            .orderBy(F.col("id").desc()))


def activity_window(log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with start <= created_at <= end (blank bounds defaulted, reversed bounds swapped)."""
    e = as_of_ts(end) if end and end.strip() else as_of_ts(None)
    s = (as_of_ts(start) if start and start.strip() else e - F.expr("INTERVAL 48 HOURS"))
    lo, hi = F.least(s, e), F.greatest(s, e)
    ts = parse_ts(F.col("created_at"))
    return (log.select("id", "store_id", "actor", "action", "entity_id", ts.alias("created_at"))
            .where((F.col("created_at") >= lo) & (F.col("created_at") <= hi)).dropDuplicates(["id"]))


def activity_recent(log: DataFrame, n: int = 200) -> DataFrame:
    # the n greatest ids first, of which only the ids are moved
    newest = log.select("id").distinct().orderBy(F.col("id").desc()).limit(n)
    rows = log.join(F.broadcast(newest), "id", "left_semi").dropDuplicates(["id"])
    return top_n(rows, [F.col("id").desc()], n, None).select(
        "id", "store_id", "actor", "action", "entity_type", "entity_id", "created_at")


def run_history(log: DataFrame) -> DataFrame:
    runs = log.where(F.col("action") == "pipeline_run").select(
        "id", F.get_json_object("payload_json", "$.run_id").alias("run_id"),
        F.get_json_object("payload_json", "$.status").alias("status"),
        F.get_json_object("payload_json", "$.step_count").try_cast("int").alias("step_count"),
        parse_ts(F.col("created_at")).alias("finished_at")).where(F.col("run_id").isNotNull())
    latest = runs.groupBy("run_id").agg(F.max_by(F.struct("status", "step_count", "finished_at"), F.col("id")).alias("_r"))
    return (latest.select("run_id", "_r.status", "_r.step_count", "_r.finished_at")
            .orderBy(F.col("finished_at").desc_nulls_last(), F.col("run_id")))


def status_history(log: DataFrame) -> DataFrame:
    """Which status each queue item had from when to when, who set it, and how many log rows confirm it.

    ``log`` is taken as stored.  A bulk update concerns every shipment that its
    payload lists.  Rows without a readable time or a status in text are left
    out.  A shipment's rows are compared by the hour and then across hours, so a
    busy one is spread over many tasks.
    """
    state = F.try_variant_get(F.try_parse_json("new_state_json"), "$.status", "variant")
    used = log.where(F.col("action").isin("queue_update", "bulk_queue_update")).dropDuplicates(["id"]).select(
        "id", "actor", parse_ts("created_at").alias("at"), F.when(F.schema_of_variant(state) == "STRING", state.cast("string")).alias("status"),
        F.when(F.col("entity_id") == "bulk", F.array_distinct(F.from_json("payload_json", "shipment_ids array<string>")["shipment_ids"]))
        .otherwise(F.array("entity_id")).alias("ids")).where("at is not null and status is not null")
    rows = used.withColumn("shipment_id", F.explode("ids")).where("shipment_id is not null").drop("ids").withColumn("_us", F.unix_micros("at"))
    rows = previous_in_order(rows, "shipment_id", "_us", ["status"], HOUR, tiebreak="id")
    rows = rows.withColumn("_new", ~F.col("status").eqNullSafe(F.col("prev_status")))
    rows = running_count_in_order(rows, "shipment_id", "_us", "_new", "seq", HOUR, tiebreak="id")
    spans = rows.groupBy("shipment_id", F.col("seq").cast("int").alias("seq")).agg(
        F.min("status").alias("status"), F.min("at").alias("valid_from"),
        F.min_by("actor", F.struct("at", "id")).alias("changed_by"), F.count(F.lit(1)).alias("updates"))
    following = spans.select("shipment_id", (F.col("seq") - 1).alias("seq"), F.col("valid_from").alias("valid_to"))
    return spans.join(following, ["shipment_id", "seq"], "left").select(
        "shipment_id", "seq", "status", "valid_from", "valid_to", "changed_by", "updates")


# ---------------------------------------------------------------- login lockout

LOCKOUT_SCHEMA = "id bigint, actor string, attempt_at timestamp, outcome string, failures int, attempts_remaining int"


def login_attempts(log: DataFrame) -> DataFrame:
    return (log.where(F.col("action").isin("login_success", "login_failure"))
            .select("id", "actor", "action", parse_ts(F.col("created_at")).alias("attempt_at")))


def lockout_step(max_failures: int, lock_minutes: float):
    """The per-user lockout transition shared by the batch and streaming jobs.

    State is (failures, locked_until); returns (new state, outcome row)."""
    import datetime as _dt
    lock = _dt.timedelta(minutes=lock_minutes)

    def step(state, row):
        failures, locked_until = state
        t = row["attempt_at"]
        if t is not None and locked_until is not None and locked_until > t:
            outcome = "blocked"
        elif row["action"] == "login_failure":
            failures += 1
            if failures >= max_failures:
                outcome = "locked"
                locked_until = t + lock if t is not None else locked_until
            else:
                outcome = "failure"
        else:
            outcome, failures, locked_until = "success", 0, None
        remaining = 0 if outcome in ("locked", "blocked") else max(0, max_failures - failures)
        return (failures, locked_until), {"id": row["id"], "actor": row["actor"], "attempt_at": t,
                                          "outcome": outcome, "failures": failures,
                                          "attempts_remaining": remaining}
    return step


def lockout_segments(attempts: DataFrame, lock_minutes: float, block: int = HOUR) -> DataFrame:
    """Split each user's attempts into independent segments (column ``_seg``).

    A success at least ``lock_minutes`` after the user's previous attempt
    cannot be blocked (any lock ended by then), so it resets the state to
    the initial one: the replay can restart there.  Segments are cut at such
    successes, so a busy user's attempts spread over many tasks.
    """
    timed = attempts.where(F.col("attempt_at").isNotNull()).withColumn("_us", F.unix_micros("attempt_at"))
    timed = previous_in_order(timed, "actor", "_us", ["_us"], block, tiebreak="id")
    reset = ((F.col("action") == "login_success") & F.col("prev__us").isNotNull()
             & (F.col("_us") - F.col("prev__us") >= F.lit(int(lock_minutes * 60_000_000))))
    timed = running_count_in_order(timed.withColumn("_reset", reset), "actor", "_us", "_reset", "_seg", block,
                                   tiebreak="id")
    # attempts without a time sort first in the replay: they belong to the first segment
    untimed = attempts.where(F.col("attempt_at").isNull()).withColumn("_seg", F.lit(0).cast("long"))
    return timed.select(*attempts.columns, "_seg").unionByName(untimed)


def login_lockout(log: DataFrame, max_failures: int = 5, lock_minutes: float = 1.0) -> DataFrame:
    """Outcome of every login attempt, replayed per user in (time, id) order,
    segment by segment (see ``lockout_segments``)."""
    step = lockout_step(max_failures, lock_minutes)
    segmented = lockout_segments(login_attempts(log), lock_minutes)
    return fold_sorted(segmented, ["actor", "_seg"], ["attempt_at", "id"], step, lambda k: (0, None),
                       LOCKOUT_SCHEMA)
