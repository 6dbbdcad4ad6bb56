"""Eras of steady values in dated series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.operators.stats import unpivot_measures

# Costs and values that differ by less than this, relatively, are equal.
EQUAL = 1e-9

ERAS = "genre string, feature string, era int, start_date date, end_date date, dates long, mean_value double"


def era_starts(values: np.ndarray) -> list[int]:
    """Where to cut a series so that its eras cost least.

    An era costs the squared distances of its values from their mean, plus a
    fixed price: 2 ln(n) times half the mean squared step between neighbours.
    Of equally cheap cuts, the one with fewer eras wins, then the one whose last
    era is longer, and so on backwards.
    """
    n = len(values)
    if n < 2 or np.ptp(values) <= EQUAL * np.abs(values).max():
        return [0]
    price = np.log(n) * np.mean(np.diff(values) ** 2)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    cost, count, last = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = cost[:end] + np.maximum(spread, 0.0) + price
        cheapest = start[total <= total.min() * (1 + EQUAL)]
        # The first of those with the fewest eras before it leaves the longest last era.
        last[end] = cheapest[np.argmin(count[cheapest])]
        cost[end], count[end] = total[last[end]], count[last[end]] + 1
    starts, end = [], n
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1]


def _cut(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    era = np.zeros(len(series), dtype=int)
    era[era_starts(series["value"].to_numpy())] = 1
    found = series.assign(era=era.cumsum()).groupby(["genre", "feature", "era"], as_index=False)
    return found.agg(start_date=("date", "first"), end_date=("date", "last"), dates=("date", "size"), mean_value=("value", "mean"))


def genre_eras(observations: DataFrame, genres: DataFrame) -> DataFrame:
    """The eras of every measure's daily mean in each genre.

    ``genres`` names the genre of each playlist; others are 'unknown'. The means
    are aggregated first, so a series has one row a date however many tracks a
    genre lists, and each is cut in one task.
    """
    placed = observations.join(genres, "playlist", "left").withColumn("genre", F.coalesce("genre", F.lit("unknown")))
    long = unpivot_measures(placed, ["genre", "date"]).where("value is not null")
    series = long.groupBy("genre", "feature", "date").agg(F.avg("value").alias("value"))
    return series.groupBy("genre", "feature").applyInPandas(_cut, ERAS)
