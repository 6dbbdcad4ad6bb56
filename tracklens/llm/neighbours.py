"""Approximate nearest neighbours along shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.common import running_total, store

BITS = 5
DIMS = 8
# Vectors and queries that one task compares at a time.
BLOCK = 4096


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each grid cell on a Hilbert curve; one row per cell, at most 63 bits in all.

    Cells that follow each other on the curve touch in space.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(dims):
            here = (x[i] & bit) != 0
            swap = np.where(here, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(here, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << 1) | ((x[i] >> level) & 1)
    return keys


def _keys(curves: int, size: int, longest: float, spread: float):
    """Every vector's place on each curve: as something to be found, and also as a query if it is one.

    Found vectors get a last coordinate that makes them all equally long, and
    queries a zero there; then the largest inner product is the nearest point.
    """
    pick = np.random.default_rng(11)
    turns = [np.linalg.qr(pick.normal(size=(size + 1, size + 1)))[0][:, : min(DIMS, size)] for _ in range(curves)]
    shifts = pick.uniform(0, 0.5, (curves, min(DIMS, size)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"].to_numpy()) / longest
            last = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1)))
            asked = batch["asked"].to_numpy()
            points = np.vstack([np.c_[vectors, last], np.c_[vectors[asked], np.zeros(asked.sum())]])
            rows = np.r_[batch["row"].to_numpy(), batch["row"].to_numpy()[asked]]
            found = np.r_[np.ones(len(batch), int), np.zeros(asked.sum(), int)]
            for curve, (turn, shift) in enumerate(zip(turns, shifts)):
                cells = ((points @ turn) / spread + shift) / 6 + 0.5
                keys = hilbert_keys(np.clip(cells * (1 << BITS), 0, (1 << BITS) - 1).astype(int))
                yield pd.DataFrame({"curve": curve, "key": keys, "row": rows, "found": found})

    return place


def _best(count: int):
    """The best matches of a block's queries among the block's vectors."""

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query": [], "row": [], "score": []})
        vectors = vectors.sort_values("first_id")
        scores = np.stack(queries["vector"].to_numpy()) @ np.stack(vectors["vector"].to_numpy()).T
        # A stable sort leaves equal scores in order of id; one more is kept, as a query may find itself.
        order = np.argsort(-scores, axis=1, kind="stable")[:, : count + 1]
        return pd.DataFrame(
            {
                "query": np.repeat(queries["row"].to_numpy(), order.shape[1]),
                "row": vectors["row"].to_numpy()[order].ravel(),
                "score": np.take_along_axis(scores, order, axis=1).ravel(),
            }
        )

    return compare


def nearest(
    embeddings: DataFrame, asked: Column, count: int = 20, curves: int = 16, share: float = 0.08
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for every vector for which ``asked`` holds.

    Vectors are projected and ordered along several shifted Hilbert curves. On
    each curve a query is compared with the ``share`` of all vectors around its
    own place; the finds of all curves are merged and ranked by their exact
    inner product. A larger share finds more and costs more. Orders are cut
    into blocks of bounded size, so a task's memory does not grow.

    Equal vectors are placed once and expanded at the end, ties going to the
    smaller vec_id. Vectors that are null, zero or hold null or non-finite
    numbers take no part, nor do those whose length is not the usual one.
    Returns query_id, rank (from 1), vec_id and score; rows that repeat a
    vec_id count as one if their vectors are equal.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (
        embeddings.select("vec_id", vector.alias("vector"))
        .where("vec_id is not null")
        .where(F.forall("vector", fine) & F.exists("vector", lambda x: x != 0))
        .withColumn("asked", F.coalesce(asked, F.lit(False)))
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], result)
    usable = usable.where(F.size("vector") == sizes["size"])

    # One row per different vector, with as many of its smallest ids as an answer can need.
    same = Window.partitionBy("vector").orderBy("vec_id")
    smallest = usable.select("vector", "vec_id").withColumn("_place", F.dense_rank().over(same)).where(F.col("_place") <= count + 1)
    ids = smallest.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    wanted = usable.where("asked").select("vector", "vec_id").distinct()
    queried = wanted.select("vector").distinct().withColumn("asked", F.lit(True))
    points = store(
        ids.join(queried, "vector", "left")
        .select("vector", "ids", F.get("ids", F.lit(0)).alias("first_id"), F.coalesce("asked", F.lit(False)).alias("asked"))
        .withColumn("row", F.monotonically_increasing_id()),
        "points",
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, questions, longest, mean = points.agg(
        F.count("*"), F.count(F.when(F.col("asked"), 1)), F.max(length), F.avg(length * length)
    ).first()
    spread = (mean / sizes["size"]) ** 0.5 / longest
    placed = points.select("row", "vector", "asked").mapInPandas(
        _keys(curves, sizes["size"], longest, spread), "curve int, key long, row long, found int"
    )
    ordered = store(running_total(store(placed, "curve-keys"), ["curve"], ["key", "row", "found"], "found", "place"), "places")

    reach = max(1, int(total * share / 2))
    slices = max(1, int(questions * share // BLOCK) + 1)
    last = (total - 1) // BLOCK
    block = lambda place: F.greatest(F.lit(0), F.least(F.lit(last), F.floor(place / BLOCK))).cast("long")
    slice_of = F.pmod(F.xxhash64("row"), F.lit(slices))
    queries = (
        ordered.where("found = 0")
        .select("curve", "row", F.explode(F.sequence(block(F.col("place") - reach), block(F.col("place") + reach))).alias("block"))
        .withColumn("slice", slice_of)
        .join(points.select("row", "vector"), "row")
    )
    vectors = (
        ordered.where("found = 1")
        .select("curve", "row", block(F.col("place")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
        .withColumn("slice", F.col("slice").cast("long"))
        .join(points.select("row", "vector", "first_id"), "row")
    )
    # New column identities, as both sides of the co-group stem from the same tables.
    vectors = vectors.toDF(*vectors.columns)
    group = ["curve", "block", "slice"]
    finds = (
        queries.groupBy(*group)
        .cogroup(vectors.groupBy(*group))
        .applyInPandas(_best(count), "query long, row long, score double")
        .groupBy("query", "row")
        .agg(F.max("score").alias("score"))
    )
    asked_by = points.where("asked").join(wanted, "vector").select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "row")
    answers = (
        finds.withColumn("_place", F.row_number().over(by_score))
        .where(F.col("_place") <= 4 * (count + 1))
        .join(points.select("row", "ids"), "row")
        .join(asked_by, "query")
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id != query_id")
    )
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        answers.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
