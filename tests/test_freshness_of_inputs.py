"""Results follow the files of a folder, and odd inputs are refused."""

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.common import parse_ts
from tidewatch.functions.status import normalize_status
from tidewatch.operators.quality import exact_quantiles
from tidewatch.plans import queries as q


def test_mart_follows_changed_files(spark, sf0001, tmp_path):
    for name in ("warehouses", "carriers", "customers", "products", "customer_orders", "shipments", "delay_events"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = q.feature_mart(spark, str(tmp_path)).count()
    half = spark.read.parquet(f"{sf0001}/shipments.parquet").where(F.pmod(F.xxhash64("shipment_id"), F.lit(2)) == 0)
    half.write.mode("overwrite").parquet(f"{tmp_path}/shipments.parquet")
    assert 0 < q.feature_mart(spark, str(tmp_path)).count() < before


def test_only_full_dates_are_times(spark):
    texts = ["2026", "12:30", "2026-05", "2026-05-01", "2026-05-01T10:00:00+02:00", "2026-05-01 10:00", "yesterday", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ts("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [False, False, False, True, True, True, False, False]


def test_status_is_trimmed_of_any_white_space(spark):
    rows = spark.createDataFrame([("\tNew\r\n",), (" resolved ",)], "s string").select(normalize_status(F.col("s")).alias("s"))
    assert [r.s for r in rows.collect()] == ["New", "Resolved"]


def test_export_without_ids_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="no row with a shipment id"):
        q.queue_sync(spark, sf0001, batch_id=-1)


def test_quantiles_are_interpolated_exactly(spark):
    values = spark.createDataFrame([("a", float(v)) for v in (5, 1, 4, 2)] + [("b", 7.0)], "k string, value double")
    got = {r.k: r.cuts for r in exact_quantiles(values, ["k"], [0.0, 0.5, 0.9]).collect()}
    assert got["a"] == pytest.approx([1.0, 3.0, 4.7]) and got["b"] == [7.0, 7.0, 7.0]


def test_mart_is_published_once_for_each_state_of_its_files(spark, sf0001):
    first, again = q.feature_mart(spark, sf0001).inputFiles(), q.feature_mart(spark, sf0001).inputFiles()
    assert sorted(first) == sorted(again)
