from pyspark.sql import functions as F

from tidewatch.session import MERGED_BYTES, PARTITION_BYTES, fit_shuffles, keep_keys_together


def test_rows_of_a_key_stay_together_after_a_union(spark):
    """Two inputs partitioned alike, of which adaptive execution merges only one's partitions."""
    keep_keys_together(spark)
    few = spark.range(0, 400, 1, 4).groupBy((F.col("id") % 50).alias("k")).agg(F.max("id").alias("v"))
    many = (spark.range(0, 200_000, 1, 4).select((F.col("id") % 50).alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("t"))
            .repartition(8, "k").groupBy("k").agg(F.max(F.length("t")).cast("long").alias("v")))
    both = few.union(many).repartition("k").withColumn("task", F.spark_partition_id()).collect()
    assert len({(r.k, r.task) for r in both}) == 50


def test_shuffles_start_with_more_partitions_for_larger_input(spark):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    spark.conf.unset(key)
    try:
        fit_shuffles(spark, 5)
        assert spark.conf.get(key, None) is None  # the session's own number is enough
        fit_shuffles(spark, 300 * PARTITION_BYTES)
        fit_shuffles(spark, 5)
        assert spark.conf.get(key) == "300"
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_merged_shuffle_partitions_stay_small_unless_the_session_says_otherwise(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.getAll.get(key)
    spark.conf.unset(key)
    try:
        fit_shuffles(spark, 5)
        assert spark.conf.get(key) == str(MERGED_BYTES)
        spark.conf.set(key, "16k")
        fit_shuffles(spark, 5)
        assert spark.conf.get(key) == "16k"
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
