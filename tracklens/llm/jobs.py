"""The corpus operators applied to the tables of a folder, one function (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm import decontamination, language, language_model, lines, mixing, near_duplicates, neighbours, packing, ranked_search, resampling, secrets, sharding, toxicity
from tracklens.llm.common import held_fold, read

# A document counts as toxic from this score on.
TOXIC_FROM = 0.7


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 40, its place there, and its shard out of 41."""
    return sharding.shard_manifest(read(spark, folder, "documents"), 40)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mixed = mixing.mix(read(spark, folder, "documents"), weights=(3.0, 1.0, 2.0), growth=1.5, repeats=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in every document, and whether they contaminate it."""
    judged = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base kinds, and all spans."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["place"] < len(secrets.BASE_RULES))
    return found.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in secrets.BASE_RULES],
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("spans")).alias("spans"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of two thirds of the ids."""
    fold = held_fold(F.col("doc_id"), 3)
    scored = toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), usable=fold != 1)
    return scored.select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the languages given for two thirds of the ids."""
    fold = held_fold(F.col("doc_id"), 3)
    found = language.identify_language(read(spark, folder, "documents"), usable=fold != 1)
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score", "sure")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and how many different texts it is linked with."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"), least=0.8)
    return found.select("doc_id", F.col("group").alias("class_id"), "links")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document is predicted by models of the other six sevenths of the ids."""
    return language_model.score_texts(read(spark, folder, "documents"), held_fold(F.col("doc_id"), 7) == 2)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier ones repeat, at most one edit apart."""
    return lines.drop_repeated_lines(read(spark, folder, "documents"), edits=1, shortest=20)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, by inner product."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def resample_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words and word pairs look like the benchmark's."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=25)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), count=10)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer, capacity=4096)
