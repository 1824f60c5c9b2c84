"""Separating raw rows that break a range or point to nothing from the clean ones.

Tables are judged parents first: a row whose parent is quarantined is an orphan
among the clean rows, so it is quarantined too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: For each table, parents first: inclusive ranges of its columns, and the columns that are keys of a parent.
RULES: dict[str, tuple[dict[str, tuple[float, float]], dict[str, str]]] = {
    "customers": ({}, {}),
    "products": ({"weight_kg": (0.01, 2000)}, {}),
    "warehouses": ({"avg_pick_minutes": (1, 300)}, {}),
    "carriers": ({"reliability_score": (0, 1)}, {}),
    "customer_orders": ({"promised_days": (1, 30), "order_value_usd": (0.01, 1_000_000)},
                        {"customer_id": "customers", "product_id": "products", "warehouse_id": "warehouses"}),
    "shipments": ({"distance_km": (1, 10_000), "weather_severity": (0, 1), "warehouse_load_pct": (0, 1), "delivered_on_time": (0, 1)},
                  {"order_id": "customer_orders", "carrier_id": "carriers"}),
}


def _outside(column: str, low: float, high: float) -> Column:
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value) & ((value < low) | (value > high)), F.lit(f"range:{column}"))


def judged_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's distinct rows with ``reasons``, sorted and empty for clean rows.

    Of a table's keys only the distinct ones are compared with the parent's.
    Those that it lacks are few and go back to the rows, so a key that very many
    rows share needs no task of its own.
    """
    judged: dict[str, DataFrame] = {}
    for name, (ranges, parents) in RULES.items():
        rows = tables[name].distinct()
        reasons = [_outside(c, low, high) for c, (low, high) in ranges.items()]
        for column, parent in parents.items():
            clean = judged[parent].where(F.size("reasons") == 0).select(F.col(judged[parent].columns[0]).alias(column))
            missing = (tables[name].select(column).where(F.col(column).isNotNull()).distinct().join(clean, column, "left_anti")
                       .withColumn(f"_no_{column}", F.lit(True)))
            rows = rows.join(missing, column, "left")
            reasons.append(F.when(F.col(column).isNull() | F.col(f"_no_{column}"), F.lit(f"orphan:{column}")))
        found = F.array_sort(F.array_compact(F.array(*reasons))) if reasons else F.array().cast("array<string>")
        # children read their parents' verdicts several times
        judged[name] = rows.select(*tables[name].columns, found.alias("reasons")).checkpoint()
    return judged


def quarantined(judged: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, reasons) of every row that isn't clean."""
    out = None
    for name, rows in judged.items():
        part = rows.where(F.size("reasons") > 0).select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), "reasons")
        out = part if out is None else out.unionByName(part)
    return out
