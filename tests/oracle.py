"""Compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["customers", "products", "warehouses", "carriers", "customer_orders", "shipments",
          "delay_events", "queue_batches", "service_queue", "queue_actions", "activity_log", "incidents"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NA:
        return None
    return v


def rows_of_spark(df, digits):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c], digits) if not isinstance(r[c], dict)
                         else _norm(r[c], digits) for c in cols))
    return cols, out


def rows_of_duck(con, sql, digits):
    rel = con.sql(sql)
    cols = rel.columns
    out = [tuple(_norm(v, digits) for v in row) for row in rel.fetchall()]
    return cols, out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, con, sql, digits=6, ordered=False):
    scols, srows = rows_of_spark(df, digits)
    dcols, drows = rows_of_duck(con, sql, digits)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"
    for a, b in zip(srows, drows):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
