import hashlib
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.labels import age_text, display_label
from tidewatch.operators import quality as Q
from tidewatch.plans import queries as P
from tidewatch.sources.files import read_report_csv


def test_display_label_and_age_text(spark):
    df = spark.createDataFrame([("weather_severity", 30), ("route_change", 600), ("x", 7200), ("y", 200000)],
                               "name string, secs long")
    got = [(r.l, r.a) for r in df.select(display_label(F.col("name")).alias("l"), age_text(F.col("secs")).alias("a"))
           .collect()]
    assert got == [("Weather severity", "just now"), ("Route Change", "10m ago"), ("X", "2h ago"), ("Y", "2d ago")]


def test_kpi_recent(spark, sf001):
    rows = P.kpi_recent(spark, sf001, 5).collect()
    k = sorted(r.ship_date for r in P.kpi_daily(spark, sf001).collect())
    assert [r.ship_date for r in rows] == k[-5:]


def test_evidence_manifest(spark, sf0001):
    rows = {os.path.basename(r.path): r for r in P.evidence_manifest(spark, sf0001).collect()}
    data = open(os.path.join(sf0001, "shipments.parquet"), "rb").read()
    assert rows["shipments.parquet"].sha256 == hashlib.sha256(data).hexdigest()
    assert rows["shipments.parquet"].size_bytes == len(data)


def test_report_csv(spark, tmp_path):
    # made-up report rows for the test, with a blank and a non-number
    p = tmp_path / "r.csv"
    p.write_text("feature,mean_abs_contribution\nweather_severity, 0.5\ndistance_km,\npeak_flag,n/a\n")
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("mean_abs_contribution", T.DoubleType())])
    got = [tuple(r) for r in read_report_csv(spark, str(p), schema).collect()]
    assert got == [("weather_severity", 0.5), ("distance_km", 0.0), ("peak_flag", 0.0)]
    assert read_report_csv(spark, str(tmp_path / "missing.csv"), schema).count() == 0


def test_row_window_psi_is_zero(spark, sf001):
    rows = Q.dq_psi_rows(P.feature_mart(spark, sf001)).collect()
    assert len(rows) == 4 and all(r.psi == 0.0 and r.recent_n == 14 for r in rows)
