"""Nearest tracks by audio features, found in cells of bounded size.

The tracks are cut into cells along random directions until no cell is too
large. Neighbours on the other side of a cut would be missed, so the whole is
done several times with other directions, and the nearest of all cells count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.planning import use_checkpoint_dir

CELL = 2048
VIEWS = 8
ROWS_AT_ONCE = 256
CUTS = (0.25, 0.5, 0.75)


def standardized(tracks: DataFrame, measures: Sequence[str]) -> DataFrame:
    """uri and point: the measures less their mean, by their sample deviation; a constant one is 0."""
    complete = tracks.dropna(subset=list(measures))
    figures = complete.agg(
        *[F.avg(m).alias(f"{m}_mean") for m in measures],
        *[F.when(F.min(m) < F.max(m), F.stddev_samp(m)).alias(f"{m}_deviation") for m in measures],
    ).first()
    scaled = [
        (F.col(m) - figures[f"{m}_mean"]) / figures[f"{m}_deviation"] if figures[f"{m}_deviation"] else F.lit(0.0) for m in measures
    ]
    return complete.select("uri", F.array(*scaled).alias("point"))


def _along(direction: np.ndarray, points: Column) -> Column:
    """Places of the points along a direction. Equal points are spread a little, so that a crowd of them can be cut."""
    weights = F.array(*[F.lit(float(x)) for x in direction])
    products = F.zip_with(points, weights, lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x) + F.xxhash64("uri") / float(1 << 63) * 1e-6


def cells(points: DataFrame, dimensions: int, view: int, largest: int) -> DataFrame:
    """The points with the number of their ``cell``; each cell has at most about ``largest`` of them."""
    pick = np.random.default_rng(view)
    placed = points.withColumn("cell", F.lit(0).cast("long"))
    while True:
        crowded = placed.groupBy("cell").count().where(F.col("count") > largest)
        if crowded.isEmpty():
            return placed
        placed = placed.withColumn("place", _along(pick.normal(size=dimensions), F.col("point")))
        cuts = placed.join(crowded, "cell", "left_semi").groupBy("cell").agg(F.percentile_approx("place", list(CUTS)).alias("cuts"))
        side = F.size(F.filter("cuts", lambda cut: cut < F.col("place")))
        numbered = F.when(F.col("cuts").isNull(), F.struct("cell", F.lit(-1).alias("side"))).otherwise(F.struct("cell", side.alias("side")))
        placed = placed.join(cuts, "cell", "left").select("uri", "point", F.xxhash64(numbered).alias("cell")).checkpoint()


def _neighbours(count: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        uris, points = rows["uri"].to_numpy(), np.vstack(rows["point"])
        count_here, found = min(count, len(uris) - 1), []
        squares = (points**2).sum(axis=1)
        for start in range(0, len(uris) if count_here else 0, ROWS_AT_ONCE):
            own = points[start : start + ROWS_AT_ONCE]
            rough = squares[None, :] - 2 * own @ points.T
            line = np.arange(len(own))
            rough[line, line + start] = np.inf
            near = np.argpartition(rough, count_here - 1, axis=1)[:, :count_here]
            exact = np.sqrt(((points[near] - own[:, None, :]) ** 2).sum(axis=2))
            found.append(
                pd.DataFrame(
                    {"uri": np.repeat(uris[start : start + len(own)], count_here), "other_uri": uris[near.ravel()], "distance": exact.ravel()}
                )
            )
        return pd.concat(found) if found else pd.DataFrame({"uri": [], "other_uri": [], "distance": []})

    return search


def nearest_tracks(
    tracks: DataFrame, measures: Sequence[str], count: int = 10, largest: int = CELL, views: int = VIEWS
) -> DataFrame:
    """The ``count`` tracks of the smallest Euclidean distance to each track.

    ``tracks`` has one row a uri; those lacking a measure take no part. Returns
    uri, rank, other_uri and distance. Distances are exact. A neighbour is missed
    only when every view has cut it off; more views or larger cells miss fewer.
    """
    use_checkpoint_dir(tracks.sparkSession)
    points = standardized(tracks, measures).checkpoint()
    schema = "uri string, other_uri string, distance double"
    found = None
    for view in range(views):
        near = cells(points, len(measures), view, largest).groupBy("cell").applyInPandas(_neighbours(count), schema)
        found = near if found is None else found.unionAll(near)
    order = Window.partitionBy("uri").orderBy("distance", "other_uri")
    pairs = found.groupBy("uri", "other_uri").agg(F.min("distance").alias("distance"))
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("uri", "rank", "other_uri", "distance")
