"""Declared schemas of the input tables and typed readers.

Tables are stored one folder (or file) per table, ``<base>/<name>.parquet``.
Readers apply the declared schema: a column whose stored type differs is
converted with ``try_cast`` so a cell that does not fit becomes NULL instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import keep_keys_together

S, D, I, L, DT, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                      T.DateType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The seven raw domain tables, columns in their declared order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(("customer_id", S), ("segment", S), ("region", S), ("join_date", DT)),
    "products": _schema(("product_id", S), ("category", S), ("weight_kg", D), ("price_usd", D)),
    "warehouses": _schema(("warehouse_id", S), ("region", S), ("capacity_tier", S), ("avg_pick_minutes", D)),
    "carriers": _schema(("carrier_id", S), ("name", S), ("mode", S), ("reliability_score", D)),
    "customer_orders": _schema(("order_id", S), ("customer_id", S), ("product_id", S), ("warehouse_id", S),
                               ("order_date", DT), ("promised_days", D), ("order_value_usd", D),
                               ("peak_flag", I), ("quantity", I)),
    "shipments": _schema(("shipment_id", S), ("order_id", S), ("carrier_id", S), ("ship_date", DT),
                         ("delivery_date", DT), ("distance_km", D), ("weather_severity", D),
                         ("warehouse_load_pct", D), ("transit_days_actual", D), ("delivered_on_time", I),
                         ("delay_hours", D), ("ingested_at", TS)),
    "delay_events": _schema(("event_id", S), ("shipment_id", S), ("event_type", S), ("severity", S),
                            ("event_time", DT)),
}

# Operational tables of the service.
OPS_SCHEMAS: dict[str, T.StructType] = {
    "queue_batches": _schema(("batch_id", L), ("row_no", I), ("scored_at", TS), ("shipment_id", S),
                             ("ship_date", S), ("order_id", S), ("risk_score", S), ("risk_band", S),
                             ("prediction", S), ("key_driver", S), ("driver_2", S), ("driver_3", S),
                             ("recommended_action", S)),
    "service_queue": _schema(("shipment_id", S), ("ship_date", S), ("order_id", S), ("risk_score", D),
                             ("risk_band", S), ("prediction", I), ("key_driver", S), ("driver_2", S),
                             ("driver_3", S), ("recommended_action", S), ("status", S), ("owner", S),
                             ("note", S), ("eta_action_at", S), ("created_at", S), ("updated_at", S)),
    "queue_actions": _schema(("action_id", L), ("request_id", S), ("actor", S), ("actor_role", S),
                             ("shipment_id", S), ("requested_status", S), ("owner", S), ("note", S),
                             ("eta_action_at", S), ("requested_at", TS)),
    "activity_log": _schema(("id", L), ("store_id", S), ("actor", S), ("actor_role", S), ("action", S),
                            ("entity_type", S), ("entity_id", S), ("payload_json", S),
                            ("previous_state_json", S), ("new_state_json", S), ("reason", S),
                            ("request_id", S), ("prev_hash", S), ("event_hash", S), ("created_at", S)),
    "incidents": _schema(("incident_id", S), ("title", S), ("severity", S), ("description", S),
                         ("status", S), ("owner", S), ("source_rule", S), ("opened_at", TS),
                         ("updated_at", TS), ("closed_at", TS)),
    "incident_requests": _schema(("request_no", L), ("request_id", S), ("actor", S), ("actor_role", S),
                                 ("incident_id", S), ("title", S), ("severity", S), ("description", S), ("status", S),
                                 ("owner", S), ("source_rule", S), ("requested_at", TS)),
}

SCHEMAS = {**RAW_SCHEMAS, **OPS_SCHEMAS}

# Key column of each table: rows equal in it are full copies of each other,
# so deduplicating on the key equals deduplicating whole rows but compares
# less data in the shuffle.
COPY_KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"], "products": ["product_id"], "warehouses": ["warehouse_id"],
    "carriers": ["carrier_id"], "customer_orders": ["order_id"], "shipments": ["shipment_id"],
    "delay_events": ["event_id"], "queue_batches": ["batch_id", "row_no"],
    "service_queue": ["shipment_id"], "queue_actions": ["action_id"], "activity_log": ["id"],
    "incidents": ["incident_id"], "incident_requests": ["request_no"],
}


# Tables kept with one row per key by their writers: reading them needs no deduplication shuffle.
UNIQUE_TABLES = {"customers", "products", "warehouses", "carriers", "service_queue", "incidents", "queue_batches"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def stored_columns(spark: SparkSession, base: str, name: str) -> list[str] | None:
    """Column names as stored (parquet footer only), or None if the table is missing."""
    path = table_path(base, name)
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).columns


def read_table(spark: SparkSession, base: str, name: str, dedup: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    A missing table raises.  When the stored types equal the declared ones
    the scan itself carries the schema; otherwise each differing column is
    ``try_cast`` (cells that do not fit become NULL).  ``dedup`` drops
    repeated copies of a row.
    """
    schema = SCHEMAS[name]
    path = table_path(base, name)
    if not table_exists(spark, path):
        raise FileNotFoundError(f"table {name} not found at {path}")
    stored = spark.read.parquet(path)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    if all(stored_types.get(f.name) == f.dataType for f in schema.fields):
        df = spark.read.schema(schema).parquet(path)
    else:
        cols = []
        for f in schema.fields:
            if f.name not in stored_types:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            elif stored_types[f.name] == f.dataType:
                cols.append(F.col(f.name))
            else:
                cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        df = stored.select(*cols)
    if dedup and name not in UNIQUE_TABLES:
        df = df.dropDuplicates(COPY_KEYS[name])
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``t.shipments``, ``t.raw("shipments")``.

    Attribute access returns the deduplicated table (repeated copies count
    once, which every analytic query wants); ``raw`` returns rows as stored.
    """

    def __init__(self, spark: SparkSession, base: str):
        keep_keys_together(spark)
        self.spark = spark
        self.base = base

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name, dedup=True)
        raise AttributeError(name)


def raw_table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each raw domain table as stored (all seven must exist).

    Every table is checked before any count runs, so a missing table fails
    the job without output; the counts come from parquet metadata where the
    format allows, via a union of seven global counts.
    """
    missing = [n for n in RAW_SCHEMAS if not table_exists(spark, table_path(base, n))]
    if missing:
        raise FileNotFoundError(f"raw tables missing under {base}: {', '.join(missing)}")
    parts = [read_table(spark, base, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in RAW_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
