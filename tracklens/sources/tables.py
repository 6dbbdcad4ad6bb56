"""Readers for the landed tables.

Every table is read with its declared schema, so column pruning and filter
pushdown reach the Parquet scan and a drifting file cannot silently change a
type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry heavy per-row work (JSON bodies to parse).
PARSE_HEAVY = {"feature_responses"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an under-split scan over the cluster's cores.

    A table stored as few large row groups scans as few tasks, which then
    parse alone. Only then is a round-robin shuffle added; a large input
    already scans as many splits and passes through unchanged.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view (such as Spark Connect) keep the scan as it is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    return spread(df) if name in PARSE_HEAVY else df


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
