"""Odd input of the filtering steps and classifiers: repeated rows, missing ids, empty tables, clashing column names.
All texts are made up."""

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import decontamination, exact_dedup, language, mixture, ngram_join, quality, samples, toxicity

WIDE = "doc_id long, text string, source string, lang string, _id long, taken long, key string, id long, document string"


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with every column that the steps might use for themselves."""
    def row(doc_id, text, source="a"):
        return doc_id, text, source, "en", 1, 2, "k", 3, "d"

    plain = " ".join(f"w{i}" for i in range(30))
    return spark.createDataFrame([row(1, plain), row(1, plain), row(1, "one two three"), row(None, "four five six"),
                                  row(None, None, None), row(2, ""), row(3, plain + " end", None)], WIDE)


def test_filters_keep_columns_and_rows_without_id(spark, odd):
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(30)))], "item_id long, text string")
    kept = decontamination.without_leaks(odd, items)
    assert kept.columns == odd.columns
    # ids that hold an item go with all their rows
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "four five six"), (2, "")]
    kept = exact_dedup.without_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({r.text or "" for r in odd.collect()})
    kept = ngram_join.without_similar(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 2}


def test_mix_takes_each_repeated_row_once(odd):
    got = mixture.mixed_documents(odd)
    assert sorted(got.columns) == sorted(odd.columns)
    rows = got.collect()
    expected = mixture.mixture(odd).where("taken > 0").select("doc_id", "size", "taken").collect()
    assert sorted((r.doc_id or 0, len(r.text.split()), r.taken) for r in rows) == sorted(
        (r.doc_id or 0, r.size, r.taken) for r in expected)


def test_empty_tables_give_no_row(spark, odd):
    none, labels = odd.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.quality_scores(none, labels).count() == 0
    assert quality.good_documents(none, labels).columns == odd.columns
    assert toxicity.toxicity_scores(none, labels).count() == 0
    assert language.languages(none).count() == 0
    assert mixture.mixed_documents(none).count() == 0
    assert exact_dedup.without_duplicates(none).count() == 0


def test_sample_is_that_of_a_full_sort(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(1).alias("quality"))
    got = samples.labelled_texts(rows, rows.union(rows), "quality", F.lit(True), 500)
    full = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(500)
    assert {r.doc_id for r in got.collect()} == {r.doc_id for r in full.collect()}
