"""The fixed delay scorecard: a logistic score over nine shipment features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine model features, in the order used for contribution arrays and
# driver tie-breaks.
FEATURES = ["distance_km", "weather_severity", "warehouse_load_pct", "carrier_reliability_score",
            "promised_days", "order_value_usd", "peak_flag", "avg_pick_minutes", "product_weight_kg"]

# Scorecard weights per feature (reliability lowers risk), and the intercept
# once 3.2*(1 - reliability) is expanded.
SCORECARD_COEF = {
    "distance_km": 0.0008, "weather_severity": 3.5, "warehouse_load_pct": 3.3,
    "carrier_reliability_score": -3.2, "promised_days": -0.3, "order_value_usd": 0.00035,
    "peak_flag": 0.9, "avg_pick_minutes": 0.04, "product_weight_kg": 0.05,
}
SCORECARD_BASE = -4.7
SCORECARD_RELIABILITY_OFFSET = 3.2

# Band cut-offs on the unrounded score, highest first.
BANDS = [(0.82, "Critical"), (0.68, "High"), (0.45, "Medium")]
BAND_ORDER = ["Critical", "High", "Medium", "Low"]

# Recommended action = band prefix + a sentence chosen by the key driver.
ACTION_PREFIX = {
    "Critical": "Escalate now:",
    "High": "Act today:",
    "Medium": "Monitor:",
    "Low": "Routine:",
}
DRIVER_ACTIONS = {
    "weather_severity": "reroute or rebook around the weather-affected lane.",
    "warehouse_load_pct": "rebalance picking load to a less busy warehouse.",
    "carrier_reliability_score": "switch to or alert a more reliable carrier.",
    "distance_km": "split the route or use a closer fulfilment point.",
}
GENERIC_ACTION = "review the shipment plan and confirm the promised date."

# Default action per band when a queue row carries none.
DEFAULT_BAND_ACTION = {
    "Critical": "Escalate to the response lead and confirm a mitigation within the hour.",
    "High": "Assign an owner and review the shipment plan today.",
    "Medium": "Monitor the shipment and check upstream signals.",
    "Low": "No action needed beyond routine monitoring.",
}
FALLBACK_ACTION = "Review the item and set a band."


def scorecard_logit(prefix: str = "") -> Column:
    """Logit of the scorecard, NULL when any feature is NULL."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return (F.lit(SCORECARD_BASE)
            + F.lit(3.5) * c("weather_severity")
            + F.lit(3.3) * c("warehouse_load_pct")
            + F.lit(3.2) * (F.lit(1.0) - c("carrier_reliability_score"))
            + F.lit(0.9) * c("peak_flag")
            + F.lit(0.0008) * c("distance_km")
            - F.lit(0.3) * c("promised_days")
            + F.lit(0.00035) * c("order_value_usd")
            + F.lit(0.04) * c("avg_pick_minutes")
            + F.lit(0.05) * c("product_weight_kg"))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def band_of(score: Column) -> Column:
    expr = None
    for cut, name in BANDS:
        expr = (F.when(score >= cut, name) if expr is None else expr.when(score >= cut, name))
    return F.when(score.isNotNull(), expr.otherwise("Low"))


def recommended_action(band: Column, key_driver: Column) -> Column:
    prefix = F.create_map(*[x for k, v in ACTION_PREFIX.items() for x in (F.lit(k), F.lit(v))])
    sentence = F.create_map(*[x for k, v in DRIVER_ACTIONS.items() for x in (F.lit(k), F.lit(v))])
    return F.concat_ws(" ", F.coalesce(F.try_element_at(prefix, band), F.lit("Review:")),
                       F.coalesce(F.try_element_at(sentence, key_driver), F.lit(GENERIC_ACTION)))


def default_band_action(band_trimmed: Column) -> Column:
    m = F.create_map(*[x for k, v in DEFAULT_BAND_ACTION.items() for x in (F.lit(k.lower()), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.lower(band_trimmed)), F.lit(FALLBACK_ACTION))
