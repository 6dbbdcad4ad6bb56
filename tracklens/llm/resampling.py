"""Importance resampling: draw the documents that look most like a target collection.

Words and word pairs fall into hashed buckets. A bucket's gain says how much
more frequent it is in the target than in the corpus, and a document weighs the
mean gain of its features. Random noise that depends on the document's id turns
the best weights into a sample. The last score that still gets in is found by a
distributed quickselect, so only the drawn documents are ever sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.common import store
from tracklens.llm.words import Words, crc32, cut, slices

PIVOTS = 16
_PLACE_BITS = 33


def _features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and of every pair that a word ends; -1 where it opens its text."""
    single = crc32(words)
    pairs = crc32(words, np.concatenate([single[:1], single[:-1]])).astype(np.int64) % buckets
    pairs[words.first[:-1][words.per_text > 0]] = -1
    return single.astype(np.int64) % buckets, pairs


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; one row a bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                single, pairs = _features(cut(part["text"]), buckets)
                total += np.bincount(single, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares that each bucket has in target and corpus."""
    ratio = (target + 1.0) * (corpus.sum() + float(len(corpus))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, print (hash of the text), n_words, n_features and weight of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = cut(part["text"])
                single, pairs = _features(words, len(gains))
                both = gains[single] + np.where(pairs >= 0, gains[pairs], 0)
                total = np.diff(np.concatenate([[0], np.cumsum(both)])[words.first])
                features = np.maximum(0, 2 * words.per_text - 1)
                weight = np.where(features > 0, total // np.maximum(1, features), 0)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["print"], pa.array(words.per_text), pa.array(features), pa.array(weight)],
                    ["doc_id", "print", "n_words", "n_features", "weight"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("print"), "text").mapInArrow(
        score, f"doc_id {kind}, print long, n_words long, n_features long, weight long"
    )


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id; a missing id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def kth_smallest(keys: DataFrame, k: int, pivots: int = PIVOTS) -> Column:
    """The k-th smallest value, from 1, of the column ``key``: a struct of numbers that no two rows share.

    Each turn draws random pivot keys, counts the rows that equal them and lie
    between them, and goes on between the two that enclose the k-th key.
    """
    names = keys.schema["key"].dataType.fieldNames()
    literal = lambda row: F.struct(*[F.lit(row[name]).cast("long").alias(name) for name in names])
    key, turn = F.col("key"), 0
    while True:
        turn += 1
        drawn = keys.orderBy(F.xxhash64(F.lit(turn), *[key[name] for name in names]), "key").limit(pivots).collect()
        drawn = [literal(row.key) for row in sorted(drawn)]
        below = F.size(F.filter(F.array(*drawn), lambda pivot: pivot < key))
        parts = keys.groupBy(below.alias("below"), F.array_contains(F.array(*drawn), key).alias("pivot")).count().collect()
        sizes = {(row.below, row.pivot): row["count"] for row in parts}
        for place in range(len(drawn) + 1):
            between = sizes.get((place, False), 0)
            if k <= between:
                break
            k -= between + 1
            if k == 0:
                return drawn[place]
        if place:
            keys = keys.where(key > drawn[place - 1])
        if place < len(drawn):
            keys = keys.where(key < drawn[place])


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, buckets: int = 10_000, fewest_words: int = 20, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``fewest_words`` words, the likest to the target's texts first.

    Returns doc_id, n_features, weight, score and rank of every document; rank
    counts the drawn ones from 1 and is null for the others. Ties go to the
    smaller doc_id, missing ids last. Null and empty texts have no features,
    weigh 0 and are never drawn. Repeated rows are documents of their own.
    """
    gains = bucket_gains(bucket_counts(target, buckets), bucket_counts(documents, buckets))
    score = F.col("weight") + noise(F.col("doc_id"), seed)
    key = F.struct(
        (-F.col("score")).alias("score"),
        F.col("doc_id").isNull().cast("long").alias("missing"),
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"),
        "print",
        F.monotonically_increasing_id().alias("row"),
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    scored = store(
        weigh(documents, gains).withColumn("score", score).select(*columns, (F.col("n_words") >= fewest_words).alias("open"), key.alias("key")),
        "scored-documents",
    )
    candidates = scored.where("open")
    draw = percent * candidates.count() // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not draw:
        return scored.select(*columns, unranked)
    last = kth_smallest(candidates.select("key"), draw)
    drawn = F.col("open") & (F.col("key") <= last)
    return _ranked(scored.where(drawn), columns).unionAll(scored.where(~drawn).select(*columns, unranked))


def _ranked(winners: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with their rank by ``key``: their place in a sorted slice plus the sizes of the slices before it."""
    slices_wanted = int(winners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = store(
        winners.repartitionByRange(slices_wanted, "key").sortWithinPartitions("key").select(*columns, F.monotonically_increasing_id().alias("place")),
        "drawn-documents",
    )
    slice_no = F.shiftright("place", _PLACE_BITS)
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(slice_no.alias("slice")).count().select("slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + 1
    return placed.join(starts, slice_no == F.col("slice")).select(*columns, rank.alias("rank"))
