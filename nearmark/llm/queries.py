"""Corpus jobs over a folder of parquet tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmark.llm import decontamination, language, lm_scoring, mixing, ngram_join, quality_classifier, quality_rules, resampling, sharding, token_counts, toxicity, warc
from nearmark.llm.sampling import fold
from nearmark.session import fresh_output_path
from nearmark.sources.extracts import spread


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; the model hasn't seen those held out."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model, ["doc_id", held_out.alias("held_out")])


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality_rules.judge(table(spark, folder, "documents"), ["doc_id"], measures)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, base_failed.alias("base_failed"), "kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; labels of those held out aren't learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model, ["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """Trust the documents labelled good; the prior is their share among all labelled ones."""
    prior = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return quality_classifier.fit(docs, labels.where("quality = 1").select("doc_id"), 0.5 if prior is None else prior)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; labels of those held out aren't learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    model = quality_model(docs.where(~held_out), labels.where(~held_out))
    scored = quality_classifier.score(docs, model, ["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens and documents that every context limit keeps.

    ``vocabulary`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.limit_totals(token_counts.length_histogram(table(spark, folder, "documents"), vocabulary))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a masked model trained on all of them."""
    docs = table(spark, folder, "documents")
    return lm_scoring.score(docs, lm_scoring.fit(docs), ["doc_id"])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    path = fresh_output_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    fields = F.col("fields")
    page = lambda name: F.regexp_extract(fields[name], "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    revisit = fields["warc-type"] == "revisit"
    return warc.read_archives(spark, path).where("problem is null").select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, fields["warc-payload-length"].cast("long")).otherwise(F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(fields["warc-payload-digest"], ":", -1)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        F.when(revisit, page("warc-refers-to")).alias("refers_to"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each one belongs to by links of nine tenths of their 3-word shingles."""
    return ngram_join.similar_groups(table(spark, folder, "documents"), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, word for word or nearly so."""
    return decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn by it."""
    docs = spread(table(spark, folder, "documents"))
    drawn = resampling.resample(docs, table(spark, folder, "benchmark"), percent=5, least_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight, and among nine, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    keep = ["doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")]
    sharded = sharding.assign_shards(table(spark, folder, "documents"), 8, keep)
    return sharded.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
