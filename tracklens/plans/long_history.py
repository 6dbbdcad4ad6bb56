"""Jobs over the whole history of observations, archived and landed, and over what is still to be looked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import normalize_genre
from tracklens.functions.planning import unique_subdir
from tracklens.operators import eras, long_history, stats
from tracklens.plans.core import catalog, observations, snapshot_rows
from tracklens.schemas import FEATURE_BUCKET
from tracklens.sinks import tables as sink
from tracklens.sources import archive
from tracklens.sources.tables import Tables


def counted_observations(spark: SparkSession, root: str) -> DataFrame:
    """Archived and landed observations as one history, durations in milliseconds."""
    archived, _ = archive.observation_files(Tables(spark, root).stored_objects.where(F.col("bucket") == FEATURE_BUCKET))
    return long_history.durations_in_ms(long_history.one_history(archived, observations(spark, root)))


def _genres(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).playlist_registry.select("playlist", normalize_genre("genre").alias("genre"))


def full_history_profile(spark: SparkSession, root: str, reports: str | None = None) -> DataFrame:
    """Per-date statistics of the 13 measures from the first archived file to the latest lookup.

    Also publishes them below ``reports``, one headed CSV file a measure, in
    place of an earlier set.
    """
    figures = stats.measure_stats(
        counted_observations(spark, root), ["date"], extra=[F.countDistinct("playlist").alias("playlists")], carry=["playlist"]
    )
    rounded = figures.withColumns({c: stats.round_stat(c) for c in ("min_value", "max_value", "stddev_value", "mean_value")})
    table = unique_subdir(spark, "history-profile")
    rounded.select("date", "feature", "playlists", "n", "min_value", "max_value", "stddev_value", "mean_value").write.parquet(table)
    profile = spark.read.parquet(table)
    sink.publish_reports(profile, reports or unique_subdir(spark, "history-reports"))
    return profile


def genre_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Whether each genre's sound differs from the same month a year earlier, with the strength of the evidence."""
    return long_history.year_over_year(counted_observations(spark, root), _genres(spark, root))


def genre_eras(spark: SparkSession, root: str) -> DataFrame:
    """When each genre's sound changed: the history of every measure, cut into eras of steady values."""
    return eras.genre_eras(counted_observations(spark, root), _genres(spark, root))


def explain_feature_change(spark: SparkSession, root: str) -> DataFrame:
    """How much of each change in a playlist's sound comes from tracks that entered, left and stayed."""
    return long_history.explain_change(observations(spark, root))


def plan_feature_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Requests for the listed tracks that have no features for their snapshot yet."""
    return long_history.lookup_requests(snapshot_rows(spark, root, with_uri=True), catalog(spark, root))
