"""Forecasts of the popularity of listed tracks, learned from earlier dates."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.planning import stored
from tracklens.schemas import FEATURES


def with_past(observations: DataFrame) -> DataFrame:
    """Observations with what was known before their date.

    ``track_past`` is the track's mean popularity on the latest earlier date that
    listed it, ``list_past`` that of its playlist, and ``past`` that of everything.
    Each is null where nothing is earlier.
    """

    def past(keys: list[str], name: str) -> DataFrame:
        daily = observations.groupBy(*keys, "date").agg(F.avg("popularity").alias("mean"))
        earlier = F.lag("mean").over(Window.partitionBy(*keys).orderBy("date"))
        return daily.select(*keys, "date", earlier.alias(name))

    return (
        observations.join(past(["uri"], "track_past"), ["uri", "date"])
        .join(past(["playlist"], "list_past"), ["playlist", "date"])
        .join(past([], "past"), "date")
    )


def forecast_popularity(observations: DataFrame, held_share: float = 0.25) -> DataFrame:
    """Forecast the popularity of the latest dates' observations from all earlier ones.

    The last quarter of the dates, rounded up, is held out; a linear model learns
    from the others. It sees a track's own features and what was known before the
    date, never a popularity of the same or a later date. Missing features take
    their mean. Returns playlist, date, pos, uri, actual and predicted (0 to 100);
    with a single date there is nothing to learn from and no row. Observations,
    and then their pasts, are stored once, as the learner reads them many times.
    """
    columns = ["playlist", "date", "pos", "uri", *FEATURES, "popularity"]
    rated = stored(observations.where(F.col("popularity").isNotNull()).select(*columns), "rated")
    dates = [row.date for row in rated.select("date").distinct().orderBy("date").collect()]
    if len(dates) < 2:
        return _result(rated.where("false").withColumn("prediction", F.lit(0.0)))
    first_held = dates[-math.ceil(len(dates) * held_share)]
    means = rated.where(F.col("date") < first_held).agg(*[F.avg(c).alias(c) for c in [*FEATURES, "popularity"]]).first()
    base = F.coalesce("list_past", "past", F.lit(means["popularity"]))
    known = F.col("track_past").isNotNull()
    inputs = stored(with_past(rated), "with-past").withColumns(
        {
            **{f"x_{c}": F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)) for c in FEATURES},
            "x_base": base,
            "x_known": known.cast("double"),
            "x_beyond": F.when(known, F.col("track_past") - base).otherwise(0.0),
        }
    )
    names = [c for c in inputs.columns if c.startswith("x_")]
    ready = VectorAssembler(inputCols=names, outputCol="inputs").transform(inputs)
    learner = LinearRegression(featuresCol="inputs", labelCol="popularity", regParam=0.01, solver="normal")
    model = learner.fit(ready.where(F.col("date") < first_held))
    return _result(model.transform(ready.where(F.col("date") >= first_held)))


def _result(rows: DataFrame) -> DataFrame:
    predicted = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("prediction")))
    return rows.select("playlist", "date", "pos", "uri", F.col("popularity").alias("actual"), predicted.alias("predicted"))
