"""Jobs over every snapshot, archived or landed: stays, turnover, trendsetters and missing genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import normalize_genre
from tracklens.operators import genres, listings
from tracklens.plans.core import snapshot_rows
from tracklens.schemas import SNAPSHOT_BUCKET
from tracklens.sources import archive
from tracklens.sources.tables import Tables


def whole_history(spark: SparkSession, root: str) -> DataFrame:
    """The listing history of archived snapshot files and, from their first date on, landed pages."""
    t = Tables(spark, root)
    files = archive.labels(t.stored_objects.where(F.col("bucket") == SNAPSHOT_BUCKET)).where("dataset = 'playlist'")
    archived = listings.history_of(
        files.select("playlist", F.col("label_date").alias("snapshot_date")), archive.backfill_snapshots(t.stored_objects)
    )
    dates = t.playlist_pages.select("playlist_uri", "snapshot_date").distinct()
    landed = listings.history_of(dates.join(t.playlist_registry, "playlist_uri"), snapshot_rows(spark, root))
    return listings.archive_then_landed(archived, landed)


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stay of a track in a playlist, with the dates it entered and left."""
    return listings.stays(whole_history(spark, root))


def listing_survival(spark: SparkSession, root: str) -> DataFrame:
    """The share of tracks still listed so many days after entering a playlist, per genre."""
    labels = Tables(spark, root).playlist_registry.select("playlist", normalize_genre("genre").alias("genre"))
    return listings.survival(listing_history(spark, root), labels)


def trendsetting_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Which playlists list tracks before the others do, and how many days ahead."""
    return listings.trendsetters(whole_history(spark, root))


def infer_playlist_genres(spark: SparkSession, root: str) -> DataFrame:
    """A genre for each playlist registered without one, from the tracks it shares with others."""
    known = F.when(F.col("genre").isNotNull(), normalize_genre("genre"))
    labels = Tables(spark, root).playlist_registry.select("playlist", known.alias("genre"))
    return genres.spread_genres(snapshot_rows(spark, root).select("playlist", "uri"), labels)
