"""From raw documents to a sharded training mix, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.planning import unique_subdir
from tracklens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from tracklens.llm.common import read
from tracklens.llm.jobs import TOXIC_FROM

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, does not reject."""
    scored = toxicity.score_toxicity(docs, read(spark, folder, "labels"))
    return scored.where(F.col("score") < TOXIC_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return near_duplicates.one_of_each(docs, near_duplicates.near_duplicates(docs, least=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a telling share of benchmark passages."""
    judged = decontamination.contamination(docs, read(spark, folder, "benchmark"))
    return judged.where("not contaminated").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: documents repeated or left out so that sources meet their weights."""
    return mixing.repeat_documents(mixing.mix(docs))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix with the shard of every document; copies of a document share one."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * 40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is kept below the shared work folder."""
    docs = read(spark, folder, "documents")
    base = unique_subdir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
