"""The corpus operators applied to a folder of tables, each a function of (spark, table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import (decontamination, exact_dedup, language, licenses, line_dedup, mixture, ngram_join, quality, tokens,
               toxicity)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is worth keeping, learned from labelled documents."""
    return quality.quality_scores(_table(spark, base, "documents"), _table(spark, base, "labels"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that stand in documents, so that they can be left out of training."""
    return decontamination.benchmark_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def licence_matches(spark: SparkSession, base: str) -> DataFrame:
    """Licences that documents name or contain, with the place of each."""
    return licenses.licence_matches(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, by a network trained on documents with a known one."""
    return language.languages(_table(spark, base, "documents"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    return tokens.token_counts(_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are 85% alike or more."""
    return ngram_join.similarity_components(_table(spark, base, "documents"), ngram=4, percent=85)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words to take from each document so that the sources meet their target weights."""
    return mixture.mixture(_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents."""
    return toxicity.toxicity_scores(_table(spark, base, "documents"), _table(spark, base, "labels"))


def line_digests(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document once lines that an earlier document holds are gone."""
    return line_dedup.line_digests(_table(spark, base, "documents"))
