"""Sharding by rendezvous hashing of record keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.common import running_total, uniform


def _bid(key: Column, shard: int, weight: float) -> Column:
    """What a shard bids for a key: the larger its weight, the likelier it bids highest."""
    return F.struct((-F.lit(float(weight)) / F.log(uniform(key, F.lit(shard)))).alias("bid"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard that bids highest for a key; shard i gets a share proportional to ``weights[i]``.

    A bid depends on the key and that shard alone. Adding a shard therefore
    moves only the keys that the new shard wins, and removing one moves only
    its own keys. Rows with a null key share one shard.
    """
    text = key.cast("string")
    bids = [_bid(text, i, w) for i, w in enumerate(weights) if w > 0]
    if not bids:
        raise ValueError("at least one shard needs a positive weight")
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(frame: DataFrame, key: str, weights: Sequence[float], into: str = "shard") -> DataFrame:
    """Add each row's shard, without moving any row. An existing column of that name is replaced."""
    return frame.withColumn(into, shard_of(F.col(key), weights))


def write_shards(frame: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder of Parquet files per shard; large shards are split over several tasks."""
    frame.hint("rebalance", shard).write.partitionBy(shard).parquet(path)


def shard_manifest(documents: DataFrame, shards: int) -> DataFrame:
    """Where every document goes: its shard, its place there, and its shard if there were one more.

    Size is the text's UTF-8 length plus 16 bytes of framing; a null text has
    no bytes. Places (``slot``) count from 0 within a shard without gaps, in
    key order. Equal rows are counted as one until their places are dealt, so
    a key or text that fills much of the table stays spread.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = documents.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    )
    merged = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
    placed = merged.withColumn("shard", shard_of(F.col("doc_id"), [1.0] * shards)).withColumn(
        "grown_shard", shard_of(F.col("doc_id"), [1.0] * (shards + 1))
    )
    numbered = running_total(placed, ["shard"], ["doc_id", "size", "text_crc32"], "copies", "first")
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1)).alias("slot"),
        "grown_shard",
    )
