"""From raw documents to a training mix: filter, classify, remove near copies and benchmark leaks, then weigh the sources.

Each stage takes the documents that the one before it kept, and returns them
with the same columns; the last adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmark.llm import decontamination, mixing, ngram_join, quality_classifier, quality_rules
from nearmark.llm.queries import quality_model, table
from nearmark.llm.rows import flagged, numbered, with_value
from nearmark.operators.materialize import materialize, temporary_tables

#: Documents that score lower are dropped.
LEAST_QUALITY = 0.3


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier finds good enough.  It learns from the raw documents, which hold all kinds of bad text."""
    model = quality_model(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality_classifier.keep_good(docs, model, LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or the first row where ids are equal or missing."""
    rows = numbered(docs)
    with temporary_tables(spark):
        texts = rows.select(F.col("doc.doc_id").alias("key"), F.col("doc.text").alias("text"), "row")
        copies = materialize(ngram_join.similar_rows(texts).where("first.row <> row").select("row"), "copies", keep=True)
    return with_value(rows, flagged(copies)).where("value = 0").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.  Each row is judged by its own text, whatever its id."""
    rows = numbered(docs)
    leaks = decontamination.find_items(rows.select("row", F.col("doc.text").alias("text")), table(spark, folder, "benchmark"), key="row")
    return with_value(rows, flagged(leaks.select("row").distinct())).where("value = 0").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with how often: mix_copies."""
    rows = numbered(docs)
    mixed = mixing.mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), key="row", draw="doc_id")
    taken = with_value(rows, mixed.select("row", F.col("copies").cast("tinyint").alias("value"))).where("value > 0")
    return taken.select(*(F.col(f"doc.`{name}`") for name in docs.columns if name != "mix_copies"), F.col("value").cast("long").alias("mix_copies"))


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result before the next reads it."""
    docs = table(spark, folder, "documents")
    with temporary_tables(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"), keep=stage is STAGES[-1][1])
    return docs
