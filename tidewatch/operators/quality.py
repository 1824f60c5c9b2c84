"""Data-quality gate: schema, size, nulls, foreign keys, ranges and drift.

Each check is one fused aggregate over its table (all columns in one scan)
and produces rows (check, count, status); ``quality_gate_report`` unions the
verdicts and computes the overall status.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scorecard import FEATURES
from ..sources.tables import COPY_KEYS, RAW_SCHEMAS, stored_columns
from ..session import work_dir
from .ranking import with_position

# Value ranges (inclusive) of the mart columns checked by the gate.
RANGES = [
    ("weather_severity", 0.0, 1.0),
    ("warehouse_load_pct", 0.0, 1.0),
    ("carrier_reliability_score", 0.0, 1.0),
    ("distance_km", 1.0, 10000.0),
    ("promised_days", 1.0, 30.0),
    ("order_value_usd", 0.01, 1000000.0),
    ("avg_pick_minutes", 1.0, 300.0),
    ("product_weight_kg", 0.01, 2000.0),
]

# Foreign-key edges: (label, child table, child column, parent table, parent column, gates the run).
FK_EDGES = [
    ("customer_orders.customer_id->customers", "customer_orders", "customer_id", "customers", "customer_id", True),
    ("customer_orders.product_id->products", "customer_orders", "product_id", "products", "product_id", True),
    ("customer_orders.warehouse_id->warehouses", "customer_orders", "warehouse_id", "warehouses", "warehouse_id", True),
    ("shipments.order_id->customer_orders", "shipments", "order_id", "customer_orders", "order_id", True),
    ("shipments.carrier_id->carriers", "shipments", "carrier_id", "carriers", "carrier_id", True),
    ("delay_events.shipment_id->shipments", "delay_events", "shipment_id", "shipments", "shipment_id", False),
]

PSI_COLUMNS = ["distance_km", "weather_severity", "warehouse_load_pct", "order_value_usd"]
PSI_PROBS = [i / 10 for i in range(11)]
PSI_EPS = 1e-6
PSI_MIN_COUNT = 20
STATUS_RANK = {"pass": 0, "warn": 1, "fail": 2}


def psi_status(psi: Column) -> Column:
    return F.when(psi >= 0.35, "fail").when(psi >= 0.2, "warn").otherwise("pass")


# ---------------------------------------------------------------- schema and size

def dq_schema(spark: SparkSession, base: str) -> DataFrame:
    """Stored column names of each raw table against the declared list (footer metadata only)."""
    rows = []
    for name, schema in RAW_SCHEMAS.items():
        expected = [f.name for f in schema.fields]
        stored = stored_columns(spark, base, name)
        if stored is None:
            rows.append((name, "fail", sorted(expected), []))
            continue
        status = "pass" if stored == expected else "fail"
        rows.append((name, status, sorted(set(expected) - set(stored)), sorted(set(stored) - set(expected))))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
                           T.StructField("missing_columns", T.ArrayType(T.StringType())),
                           T.StructField("extra_columns", T.ArrayType(T.StringType()))])
    return spark.createDataFrame(rows, schema)


def dq_row_count(mart: DataFrame, min_rows: int = 10000) -> DataFrame:
    return mart.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("row_count:model_features").alias("check_name"), "rows",
        F.when(F.col("rows") >= min_rows, "pass").otherwise("fail").alias("status"))


# ---------------------------------------------------------------- nulls and ranges (one scan each)

NULL_COLUMNS = FEATURES + ["delivered_late"]


def _unpivot(agg: DataFrame, names: list[str], value_name: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, {value_name})")


def dq_nulls(mart: DataFrame) -> DataFrame:
    agg = mart.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
                     for c in NULL_COLUMNS])
    return _unpivot(agg, NULL_COLUMNS, "null_count").select(
        "column_name", "null_count", F.when(F.col("null_count") == 0, "pass").otherwise("warn").alias("status"))


def dq_ranges(mart: DataFrame) -> DataFrame:
    aggs = [F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c) for c, lo, hi in RANGES]
    aggs.append(F.count_if(~F.col("delivered_late").isin(0, 1)).alias("delivered_late"))
    names = [c for c, _, _ in RANGES] + ["delivered_late"]
    bounds = F.create_map(*[x for c, lo, hi in RANGES + [("delivered_late", 0.0, 1.0)]
                            for x in (F.lit(c), F.array(F.lit(lo), F.lit(hi)))])
    return _unpivot(mart.agg(*aggs), names, "bad_rows").select(
        "column_name",
        F.element_at(F.element_at(bounds, F.col("column_name")), 1).alias("lo"),
        F.element_at(F.element_at(bounds, F.col("column_name")), 2).alias("hi"),
        "bad_rows",
        F.when(F.col("bad_rows") == 0, "pass").otherwise("fail").alias("status"))


# ---------------------------------------------------------------- foreign keys

def dq_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows per edge; a NULL key is an orphan.

    ``tables`` maps table names to DataFrames as stored; copies of a row count once.
    Only distinct keys are compared, and copies are dropped among the orphans
    alone.  The keys without a parent are kept, so that Spark knows their size
    when it looks up the children: where they are few, no child row is moved.
    """
    def keys(name: str, side: int) -> DataFrame:
        pairs = [F.struct(F.lit(i).alias("_e"), F.col(e[side + 1]).alias("_k")) for i, e in enumerate(FK_EDGES) if e[side] == name]
        return tables[name].select(F.col(*COPY_KEYS[name]).alias("_id"), F.explode(F.array(*pairs)).alias("_p")).select("_id", "_p.*")

    def side(at: int) -> DataFrame:
        return reduce(DataFrame.unionByName, [keys(n, at) for n in dict.fromkeys(e[at] for e in FK_EDGES)])

    parents = side(3).select("_e", "_k").distinct()
    missing = side(1).select("_e", "_k").distinct().join(parents, ["_e", "_k"], "left_anti").select(
        F.col("_e").alias("_me"), F.col("_k").alias("_mk")).persist()
    missing.count()
    found = side(1).join(missing, (F.col("_e") == F.col("_me")) & F.col("_k").eqNullSafe(F.col("_mk")), "left_semi")
    orphans = found.select("_e", "_id").distinct().groupBy("_e").agg(F.count(F.lit(1)).alias("n"))
    edges = missing.sparkSession.createDataFrame([(i, e[0]) for i, e in enumerate(FK_EDGES)], "_e int, edge string")
    return edges.join(orphans, "_e", "left").select(
        "edge", F.coalesce("n", F.lit(0)).alias("orphan_rows"), F.when(F.col("n") > 0, "fail").otherwise("pass").alias("status"))


# ---------------------------------------------------------------- drift (PSI)

def exact_quantiles(values: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """Linear-interpolation quantiles per key group, exact.

    No group is gathered, whatever its size: values are sorted with a
    distributed sort and numbered (``with_position``), and only the two ranks
    around each requested quantile are picked.  Returns keys + ``cuts``
    (doubles in ``probs`` order).
    """
    pos = with_position(values.select(*keys, "value"), [F.col(k) for k in keys] + [F.col("value")], "_gpos")
    counts = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # one row per group (a few columns x windows): bounded window input
    starts = counts.select(*keys, "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    need = (starts.select(*keys, "_n", "_start", F.posexplode(probs_arr).alias("_pi", "_p"))
            .withColumn("_h", (F.col("_n") - 1).cast("double") * F.col("_p"))
            .withColumn("_lo", F.floor("_h").cast("long"))
            .withColumn("_hi", F.ceil("_h").cast("long")))
    ranks = need.select(*keys, "_start", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_r"))
    ranks = ranks.select(*keys, (F.col("_start") + F.col("_r") + 1).alias("_gpos"), F.col("_r")).distinct()
    picked = pos.join(F.broadcast(ranks), keys + ["_gpos"]).select(*keys, "_r", "value")
    lo = picked.select(*keys, F.col("_r").alias("_lo"), F.col("value").alias("_vlo"))
    hi = picked.select(*keys, F.col("_r").alias("_hi"), F.col("value").alias("_vhi"))
    q = (need.join(lo, keys + ["_lo"]).join(hi, keys + ["_hi"])
         .withColumn("_q", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_h") - F.col("_lo"))))
    # one small row per group, read by several later joins: materialise it once
    return q.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pi", "_q"))), lambda s: s["_q"]).alias("cuts")
    ).checkpoint(eager=True)


def psi_from_cuts(values: DataFrame, cuts: DataFrame, keys: list[str]) -> DataFrame:
    """PSI per key group from long values (keys, side in {recent, baseline}, value) and raw cuts.

    Cuts are rounded to 6 decimals and deduplicated; bins are [c_i, c_i+1),
    the last one closed; values outside [c_0, c_last] are dropped on both
    sides.  Returns keys + recent_n, baseline_n, psi.
    """
    c = cuts.select(*keys, F.array_sort(F.array_distinct(
        F.transform("cuts", lambda x: F.round(x, 6)))).alias("cuts"))
    sizes = values.groupBy(*keys).agg(F.count_if(F.col("side") == "recent").alias("recent_n"),
                                      F.count_if(F.col("side") == "baseline").alias("baseline_n"))
    # cuts: one small row per group, broadcast to the value scan
    binned = (values.join(F.broadcast(c), keys)
              .where((F.size("cuts") > 2) & (F.col("value") >= F.element_at("cuts", 1))
                     & (F.col("value") <= F.element_at("cuts", -1)))
              .withColumn("_bin", F.least(F.size(F.filter("cuts", lambda x: x <= F.col("value"))) - 1,
                                          F.size("cuts") - 2)))
    counts = binned.groupBy(*keys, "side", "_bin").agg(F.count(F.lit(1)).alias("_cnt"))
    psi = _psi_from_counts(counts, c, keys)
    return (sizes.join(psi, keys, "left")
            .select(*keys, "recent_n", "baseline_n",
                    F.when((F.col("recent_n") < PSI_MIN_COUNT) | (F.col("baseline_n") < PSI_MIN_COUNT), F.lit(0.0))
                    .otherwise(F.coalesce(F.col("_psi"), F.lit(0.0))).alias("psi")))


def _long_values(df: DataFrame, extra: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in PSI_COLUMNS])
    return (df.select(*extra, F.explode(arr).alias("_cv"))
            .select("_cv.column_name", *extra, "_cv.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")
                   & (F.col("value") != float("inf")) & (F.col("value") != float("-inf"))))


def dq_psi(mart: DataFrame, recent_days: int = 14, baseline_days: int = 90) -> DataFrame:
    """PSI of the drift columns between the newest ``recent_days`` ship dates and the
    ``baseline_days`` before them (calendar days counted back from the newest date)."""
    newest = mart.agg(F.max("ship_date").alias("_d"))
    d = F.col("_d")
    windowed = (mart.crossJoin(F.broadcast(newest))
                .where((F.col("ship_date") > F.date_sub(d, recent_days + baseline_days))
                       & (F.col("ship_date") <= d))
                .withColumn("side", F.when(F.col("ship_date") > F.date_sub(d, recent_days), "recent")
                            .otherwise("baseline")))
    # read four times below (sizes, cuts, binning): keep the narrow long form once
    values = _long_values(windowed, ["side"]).persist()
    cuts = exact_quantiles(values.where(F.col("side") == "baseline"), ["column_name"], PSI_PROBS)
    out = psi_from_cuts(values, cuts, ["column_name"])
    names = mart.sparkSession.createDataFrame([(c,) for c in PSI_COLUMNS], "column_name string")
    return (names.join(out, "column_name", "left")
            .select("column_name",
                    F.coalesce("recent_n", F.lit(0)).cast("bigint").alias("recent_n"),
                    F.coalesce("baseline_n", F.lit(0)).cast("bigint").alias("baseline_n"),
                    F.coalesce("psi", F.lit(0.0)).alias("psi"))
            .withColumn("status", psi_status(F.col("psi"))))


def dq_psi_rows(mart: DataFrame, recent_rows: int = 14, baseline_rows: int = 90) -> DataFrame:
    """PSI with row-count windows: the newest ``recent_rows`` mart rows by
    (ship_date, shipment_id) descending against the next ``baseline_rows``.

    Only ``recent_rows + baseline_rows`` rows are taken (a per-task top-k), so
    numbering them needs no global window over the mart.  With the default 14
    recent rows the minimum of 20 values is never met and PSI is 0: row
    windows that small cannot show drift, which is why the gate itself uses
    day windows (``dq_psi``).
    """
    order = [F.col("ship_date").desc(), F.col("shipment_id").desc()]
    top = mart.orderBy(*order).limit(recent_rows + baseline_rows)
    # at most recent_rows + baseline_rows rows
    top = top.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    top = top.withColumn("side", F.when(F.col("_r") <= recent_rows, "recent").otherwise("baseline"))
    values = _long_values(top, ["side"])
    cuts = exact_quantiles(values.where(F.col("side") == "baseline"), ["column_name"], PSI_PROBS)
    out = psi_from_cuts(values, cuts, ["column_name"])
    return out.withColumn("status", psi_status(F.col("psi")))


def dq_psi_history_approx(mart: DataFrame, sketch_k: int = 2000) -> DataFrame:
    """Monthly PSI of each drift column against all earlier months.

    Cuts: one KLL quantile sketch per (column, month), merged over the
    preceding months by a cumulative window aggregate (one row per month, so
    the window input stays tiny); k = 2000 keeps the rank error far below 1%
    of the baseline size.

    Counts are exact for those cuts and need one linear pass: every value is
    mapped to its slot on the grid of all cut values of its column (a few
    hundred at most), counted per (column, month, slot), and each month's
    recent and cumulative baseline bins are summed from that small table.
    """
    months = mart.select(F.trunc("ship_date", "month").alias("month"), *PSI_COLUMNS)
    values = _long_values(months, ["month"])
    sketches = values.groupBy("column_name", "month").agg(F.kll_sketch_agg_double("value", sketch_k).alias("_sk"))
    w = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    hist = sketches.select("column_name", "month", F.kll_merge_agg_double("_sk").over(w).alias("_base"),
                           F.count(F.lit(1)).over(w).alias("_earlier"))
    probs = F.array(*[F.lit(float(p)) for p in PSI_PROBS])
    cuts = (hist.where(F.col("_earlier") > 0)
            .select("column_name", F.col("month").alias("_target"),
                    F.array_sort(F.array_distinct(F.transform(
                        F.kll_sketch_get_quantile_double("_base", probs), lambda x: F.round(x, 6)))).alias("cuts")))
    # sketches depend on merge order: fix the cuts once so every branch of the plan sees the same
    work_dir(mart.sparkSession)
    cuts = cuts.checkpoint(eager=True)
    grid = cuts.groupBy("column_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("cuts")))).alias("grid"))
    # grid: at most (months x 11) values per column -> broadcast
    slotted = (values.join(F.broadcast(grid), "column_name")
               .select("column_name", "month",
                       F.size(F.filter("grid", lambda x: x <= F.col("value"))).alias("_slot"),
                       F.array_contains("grid", F.col("value")).alias("_on_cut")))
    slot_counts = slotted.groupBy("column_name", "month", "_slot", "_on_cut").agg(F.count(F.lit(1)).alias("_c"))
    # slot lower bound: grid[_slot - 1] (slot 0 lies below every cut)
    slot_counts = (slot_counts.join(F.broadcast(grid), "column_name")
                   .select("column_name", "month", "_c", "_on_cut",
                           F.when(F.col("_slot") > 0, F.element_at("grid", F.col("_slot"))).alias("_lb")))
    # (month, target month) pairs over the small slot table only
    pairs = slot_counts.join(F.broadcast(cuts), "column_name").where(F.col("month") <= F.col("_target"))
    side = F.when(F.col("month") == F.col("_target"), "recent").otherwise("baseline")
    last = F.element_at("cuts", -1)
    inside = (F.col("_lb").isNotNull() & (F.col("_lb") >= F.element_at("cuts", 1))
              & ((F.col("_lb") < last) | ((F.col("_lb") == last) & F.col("_on_cut"))))
    binned = (pairs.where((F.size("cuts") > 2) & inside)
              .select("column_name", "_target", side.alias("side"), "_c",
                      F.least(F.size(F.filter("cuts", lambda x: x <= F.col("_lb"))) - 1,
                              F.size("cuts") - 2).alias("_bin")))
    counts = binned.groupBy("column_name", "_target", "side", "_bin").agg(F.sum("_c").alias("_cnt"))
    sizes = (pairs.groupBy("column_name", "_target")
             .agg(F.sum(F.when(F.col("month") == F.col("_target"), F.col("_c"))).alias("recent_n"),
                  F.sum(F.when(F.col("month") < F.col("_target"), F.col("_c"))).alias("baseline_n")))
    keys = ["column_name", "_target"]
    psi = _psi_from_counts(counts, cuts, keys)
    first = values.agg(F.min("month").alias("_m0"))
    return (sizes.join(psi, keys, "left").crossJoin(F.broadcast(first))
            .where(F.col("_target") > F.col("_m0"))
            .select("column_name", F.col("_target").alias("month"),
                    F.when((F.coalesce("recent_n", F.lit(0)) < PSI_MIN_COUNT)
                           | (F.coalesce("baseline_n", F.lit(0)) < PSI_MIN_COUNT), F.lit(0.0))
                    .otherwise(F.coalesce(F.col("_psi"), F.lit(0.0))).alias("psi")))


def _psi_from_counts(counts: DataFrame, cuts: DataFrame, keys: list[str]) -> DataFrame:
    """sum over bins of (a - e) * ln(a / e), shares with empty bins at eps."""
    totals = counts.groupBy(*keys, "side").agg(F.sum("_cnt").alias("_tot"))
    bins = cuts.where(F.size("cuts") > 2).select(*keys, F.explode(F.sequence(F.lit(0), F.size("cuts") - 2)).alias("_bin"))
    per_bin = (bins.join(counts, keys + ["_bin"], "left")
               .groupBy(*keys, "_bin")
               .agg(F.sum(F.when(F.col("side") == "recent", F.col("_cnt"))).alias("_ra"),
                    F.sum(F.when(F.col("side") == "baseline", F.col("_cnt"))).alias("_ea")))
    tot = totals.groupBy(*keys).agg(F.sum(F.when(F.col("side") == "recent", F.col("_tot"))).alias("_rt"),
                                    F.sum(F.when(F.col("side") == "baseline", F.col("_tot"))).alias("_et"))
    def share(cnt: Column, total: Column) -> Column:
        return F.coalesce(cnt, F.lit(0)) / F.greatest(F.coalesce(total, F.lit(0)), F.lit(1)) + F.lit(PSI_EPS)

    return (per_bin.join(tot, keys, "left")
            .select(*keys, share(F.col("_ra"), F.col("_rt")).alias("_a"), share(F.col("_ea"), F.col("_et")).alias("_e"))
            .groupBy(*keys).agg(F.sum((F.col("_a") - F.col("_e")) * F.log(F.col("_a") / F.col("_e"))).alias("_psi")))


# ---------------------------------------------------------------- the gate

GATE_COLUMNS = ["check_name", "status", "detail", "overall", "pass_count", "warn_count", "fail_count"]


def quality_gate_report(schema: DataFrame, row_count: DataFrame, nulls: DataFrame, fks: DataFrame,
                        ranges: DataFrame, psi: DataFrame) -> DataFrame:
    """All gate checks in fixed order with the overall (worst) status repeated on each row."""
    def worst(status: Column) -> Column:
        r = F.max(F.when(status == "fail", 2).when(status == "warn", 1).otherwise(0))
        return F.when(r == 2, "fail").when(r == 1, "warn").otherwise("pass")

    parts = [
        _schema_checks(schema),
        row_count.select("check_name", "status", F.concat(F.lit("rows="), F.col("rows").cast("string")).alias("detail"),
                         F.lit(1).alias("_grp"), F.lit("").alias("table_name")),
        nulls.agg(worst(F.col("status")).alias("status"),
                  F.concat(F.lit("null cells="), F.sum("null_count").cast("string")).alias("detail"))
        .select(F.lit("nulls:model_features").alias("check_name"), "status", "detail",
                F.lit(2).alias("_grp"), F.lit("").alias("table_name")),
        fks.agg(worst(F.when(F.col("edge").startswith("delay_events."), F.lit("pass")).otherwise(F.col("status")))
                .alias("status"),
                F.concat(F.lit("orphans="), F.sum("orphan_rows").cast("string")).alias("detail"))
        .select(F.lit("referential_integrity").alias("check_name"), "status", "detail",
                F.lit(3).alias("_grp"), F.lit("").alias("table_name")),
        ranges.agg(worst(F.col("status")).alias("status"),
                   F.concat(F.lit("out of range="), F.sum("bad_rows").cast("string")).alias("detail"))
        .select(F.lit("range_checks").alias("check_name"), "status", "detail",
                F.lit(4).alias("_grp"), F.lit("").alias("table_name")),
        psi.agg(worst(F.col("status")).alias("status"),
                F.concat(F.lit("max psi="), F.format_number(F.max("psi"), 4)).alias("detail"))
        .select(F.lit("drift:psi").alias("check_name"), "status", "detail",
                F.lit(5).alias("_grp"), F.lit("").alias("table_name")),
    ]
    return _rolled_up(reduce(DataFrame.unionByName, parts))


def gate_without_tables(schema: DataFrame) -> DataFrame:
    """The gate's checks where a raw table is missing: its schema row tells which, and the checks that need a mart fail."""
    names = ["row_count:model_features", "nulls:model_features", "referential_integrity", "range_checks", "drift:psi"]
    rest = schema.sparkSession.createDataFrame(
        [(n, "fail", "not run: a table is missing", i, "") for i, n in enumerate(names, start=1)],
        "check_name string, status string, detail string, _grp int, table_name string")
    return _rolled_up(_schema_checks(schema).unionByName(rest))


def _schema_checks(schema: DataFrame) -> DataFrame:
    return schema.select(F.concat(F.lit("schema:"), "table_name").alias("check_name"), "status",
                         F.concat(F.lit("missing="), F.array_join("missing_columns", ","),
                                  F.lit(" extra="), F.array_join("extra_columns", ",")).alias("detail"),
                         F.lit(0).alias("_grp"), "table_name")


def _rolled_up(checks: DataFrame) -> DataFrame:
    """The checks in order, with the worst status and the counts on every row."""
    # a dozen check rows: an unpartitioned window over them is bounded
    w = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.when(F.col("status") == "fail", 2).when(F.col("status") == "warn", 1).otherwise(0)
    top = F.max(rank).over(w)
    return (checks.select(
        "check_name", "status", "detail",
        F.when(top == 2, "fail").when(top == 1, "warn").otherwise("pass").alias("overall"),
        F.count_if(F.col("status") == "pass").over(w).cast("int").alias("pass_count"),
        F.count_if(F.col("status") == "warn").over(w).cast("int").alias("warn_count"),
        F.count_if(F.col("status") == "fail").over(w).cast("int").alias("fail_count"),
        "_grp", "table_name")
        .orderBy("_grp", "table_name").drop("_grp", "table_name"))


class QualityGateFailed(RuntimeError):
    """Raised by a run when the gate's overall status is fail."""


def enforce_gate(report: DataFrame) -> str:
    """Overall status of a materialised gate report; raises when it is fail."""
    overall = report.select("overall").first()[0]
    if overall == "fail":
        raise QualityGateFailed("data-quality gate failed; see the quality report")
    return overall
