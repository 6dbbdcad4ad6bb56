"""Jobs that compare playlists and tracks with each other, suggest tracks and forecast popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators import forecast, lookups, overlap, similar
from tracklens.operators.catalog import valid_records
from tracklens.plans.core import observations, snapshot_rows
from tracklens.sources.tables import Tables

SOUND = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]


def playlist_overlap_topk(spark: SparkSession, root: str, count: int = 5) -> DataFrame:
    """For each playlist and date, the other playlists that share the most tracks with it."""
    sets = snapshot_rows(spark, root).select("snapshot_date", F.col("playlist").alias("owner"), F.col("uri").alias("member")).distinct()
    best = overlap.top_partners(sets, "snapshot_date", count)
    return best.select("snapshot_date", F.col("owner").alias("playlist"), "rank", "other", "shared", "jaccard")


def playlist_continuation(spark: SparkSession, root: str, count: int = 10) -> DataFrame:
    """Tracks to add to each playlist: those of the playlists most like it, as of their latest snapshots.

    Returns playlist, rank, uri, score (summed similarity of the playlists that
    list the track) and supporters (how many those are).
    """
    rows = snapshot_rows(spark, root)
    latest = rows.groupBy("playlist").agg(F.max("snapshot_date").alias("snapshot_date"))
    current = rows.join(latest, ["playlist", "snapshot_date"])
    sets = current.select(F.lit(0).alias("all"), F.col("playlist").alias("owner"), F.col("uri").alias("member")).distinct()
    found = overlap.suggest_members(sets, "all", count)
    return found.select(F.col("owner").alias("playlist"), "rank", F.col("member").alias("uri"), "score", "supporters")


def similar_tracks(spark: SparkSession, root: str, count: int = 10) -> DataFrame:
    """For every track, the others with the closest audio features."""
    tracks = lookups.current_features(valid_records(Tables(spark, root).feature_responses))
    return similar.nearest_tracks(tracks.select("uri", *SOUND), SOUND, count)


def popularity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual popularity of every track listed on the latest quarter of the dates."""
    return forecast.forecast_popularity(observations(spark, root))
