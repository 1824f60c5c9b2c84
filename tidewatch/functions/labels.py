"""Display text for identifiers shown to operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the nine model drivers.
DRIVER_LABELS = {
    "distance_km": "Distance (km)", "weather_severity": "Weather severity", "warehouse_load_pct": "Warehouse load",
    "carrier_reliability_score": "Carrier reliability", "promised_days": "Promised days",
    "order_value_usd": "Order value (USD)", "peak_flag": "Peak period", "avg_pick_minutes": "Pick time (min)",
    "product_weight_kg": "Product weight (kg)",
}


def display_label(name: Column, labels: dict[str, str] | None = None) -> Column:
    """Known label, else the name with underscores as spaces in title case."""
    m = F.create_map(*[x for k, v in (labels or DRIVER_LABELS).items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, name), F.initcap(F.regexp_replace(name, "_", " ")))


def age_text(seconds: Column) -> Column:
    """Humanised age: '5m ago', '3h ago', '2d ago' ('just now' under a minute)."""
    s = F.greatest(seconds, F.lit(0))
    return (F.when(seconds.isNull(), F.lit(None))
            .when(s < 60, F.lit("just now"))
            .when(s < 3600, F.concat(F.floor(s / 60).cast("string"), F.lit("m ago")))
            .when(s < 86400, F.concat(F.floor(s / 3600).cast("string"), F.lit("h ago")))
            .otherwise(F.concat(F.floor(s / 86400).cast("string"), F.lit("d ago"))))
