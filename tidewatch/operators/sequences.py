"""Ordered, per-key computations without collecting a key's rows in memory.

``fold_sorted`` clusters rows by key, sorts them inside each partition and
streams them through a Python fold in Arrow batches, carrying the fold state
across batch boundaries: memory stays one batch whatever the key size.
``previous_in_order`` finds each row's predecessor inside its key with
windows over bounded (key, block) groups, so a hot key is spread over many
tasks.  ``fold_split`` does the same for folds whose state can only take a few
courses.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir


def fold_sorted(df: DataFrame, keys: list[str], order: list[str], step: Callable, init: Callable,
                schema: str, finish: Callable | None = None) -> DataFrame:
    """Run ``step(state, row) -> (state, out_row | None)`` over each key's rows in order.

    ``init(key_tuple)`` gives a key's initial state; ``finish(key, state)``,
    when given, may emit one more row after a key's last row.  Rows arrive as
    dicts; the output rows must match ``schema``.
    """
    names = [f.split(" ")[0] for f in _fields(schema)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state = None
        for pdf in batches:
            out = []
            pdf = pdf.astype(object).where(pdf.notna(), None)
            for row in pdf.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if k != current:
                    if current is not None and finish is not None:
                        last = finish(current, state)
                        if last is not None:
                            out.append(last)
                    current, state = k, init(k)
                state, emitted = step(state, row)
                if emitted is not None:
                    out.append(emitted)
            yield pd.DataFrame(out, columns=names)
        if current is not None and finish is not None:
            last = finish(current, state)
            if last is not None:
                yield pd.DataFrame([last], columns=names)

    clustered = df.repartition(*keys).sortWithinPartitions(*(keys + order))
    return clustered.mapInPandas(run, schema)


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, dict, bool]]:
    """(key, row, is the key's first row here) of sorted rows, None first of all for each new batch."""
    current = object()
    for pdf in batches:
        yield None
        pdf = pdf.astype(object).where(pdf.notna(), None)
        for row in pdf.to_dict("records"):
            key = tuple(row[c] for c in keys)
            yield key, row, key != current
            current = key


def fold_split(df: DataFrame, keys: list[str], order: list[str], step: Callable, init: Callable, schema: str,
               courses: Callable, course: Callable, merge: Callable, finish: Callable | None = None) -> DataFrame:
    """``fold_sorted`` for keys of any size: a busy key is spread over as many tasks as its rows need.

    Rows are sorted by range, so a key may go on from one task to the next.
    What the rows of one task do to such a key depends on the state before them
    only by its ``course(state)``, one of a few values: ``courses()`` maps each
    of them to a blank starting state.  Each task first folds its part of such
    keys from every blank state; ``merge(state, outcome)`` then carries the true
    state from part to part (one row a part, on the driver), and a second pass
    folds all rows from the true states.
    """
    names = [f.split(" ")[0] for f in _fields(schema)]
    work_dir(df.sparkSession)  # a reliable checkpoint keeps the parts as they are for both passes
    parts = (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
             .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    key = F.struct(*keys)
    ends = parts.groupBy("_part").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    split = (ends.select("_part", F.explode(F.array_distinct(F.array("low", "high"))).alias("key")).groupBy("key")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_part").alias("_opens")).where("_n > 1")
             .select("_opens", *[F.col("key")[k].alias(f"_key_{k}") for k in keys]))

    def outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        for run in _runs(batches, keys):
            if run is not None:
                own, row, new = run
                if new:
                    opens = row["_part"] == row["_opens"]
                    found.append((row["_part"], own, {"init": init(own)} if opens else courses()))
                states = found[-1][2]
                for name, state in states.items():
                    states[name] = step(state, row)[0]
        yield pd.DataFrame({"part": [p for p, _, _ in found], "found": [pickle.dumps(x) for x in found]})

    # at most two keys a part go on elsewhere
    busy = parts.join(F.broadcast(split), [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    begin, goes_on, last = {}, set(), {}
    for row in sorted(busy.mapInPandas(outcomes, "part int, found binary").collect(), key=lambda r: r.part):
        part, own, states = pickle.loads(row.found)
        if own in last:
            before, state = last[own]
            begin[part, own] = state
            goes_on.add((before, own))
            state = merge(state, states[course(state)])
        else:
            state = states["init"]
        last[own] = part, state

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, part, out = None, None, None, []

        def close() -> None:
            if current is not None and finish is not None and (part, current) not in goes_on:
                made = finish(current, state)
                if made is not None:
                    out.append(made)

        for item in _runs(batches, keys):
            if item is None:
                if out:
                    yield pd.DataFrame(out, columns=names)
                    out.clear()
                continue
            own, row, new = item
            if new:
                close()
                current, part = own, row["_part"]
                state = begin[part, own] if (part, own) in begin else init(own)
            state, emitted = step(state, row)
            if emitted is not None:
                out.append(emitted)
        close()
        yield pd.DataFrame(out, columns=names)

    return parts.mapInPandas(run, schema)


def _fields(schema: str) -> list[str]:
    depth, cur, parts = 0, "", []
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts


def previous_in_order(df: DataFrame, key: str, order: str, cols: list[str], block: int = 1 << 16,
                      prefix: str = "prev_", tiebreak: str | None = None) -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` in the previous row of the same key by ``order`` (a
    non-negative integer such as a write sequence or epoch microseconds), then ``tiebreak``;
    NULL for a key's first row.

    Rows are grouped into blocks of ``block`` consecutive order values: the
    lag inside a block is a window over one (key, block) group, and a block's
    first row takes the last row of the key's previous non-empty block (one
    summary row per block, so that window is ``block`` times smaller).
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    d = df.withColumn("_blk", blk)
    sort = [order] + ([tiebreak] if tiebreak else [])
    w = Window.partitionBy(key, "_blk").orderBy(*sort)
    for c in cols:
        d = d.withColumn(f"_in_{c}", F.lag(c).over(w))
    d = d.withColumn("_first_in_blk", F.row_number().over(w) == 1)
    lasts = d.groupBy(key, "_blk").agg(F.max_by(F.struct(*cols), F.struct(*sort)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_blk")
    lasts = lasts.select(key, "_blk", F.lag("_last").over(wb).alias("_prev_last"))
    d = d.join(lasts, [key, "_blk"])
    for c in cols:
        d = d.withColumn(prefix + c, F.when(F.col("_first_in_blk"), F.col("_prev_last")[c])
                         .otherwise(F.col(f"_in_{c}")))
    return d.drop("_blk", "_first_in_blk", "_prev_last", *[f"_in_{c}" for c in cols])


def running_count_in_order(df: DataFrame, key: str, order: str, flag: str, name: str, block: int = 1 << 16,
                           tiebreak: str | None = None) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true up to and including this row,
    within its key in (order, tiebreak) order; hot keys are split into order blocks
    as in ``previous_in_order``."""
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    d = df.withColumn("_blk", blk)
    sort = [order] + ([tiebreak] if tiebreak else [])
    inside = Window.partitionBy(key, "_blk").orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.sum(F.col(flag).cast("long")).over(inside))
    totals = d.groupBy(key, "_blk").agg(F.sum(F.col(flag).cast("long")).alias("_t"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_blk", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return d.join(totals, [key, "_blk"]).withColumn(name, F.col("_off") + F.col("_in")).drop("_blk", "_in", "_off")
