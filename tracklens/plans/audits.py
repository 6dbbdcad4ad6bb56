"""Jobs auditing landed pages, the registry and object notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators import audits
from tracklens.sources.tables import Tables


def page_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pages missing from a landed snapshot, judged by the reported length."""
    return audits.page_gaps(Tables(spark, root).playlist_pages)


def registry_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Playlists fetched without a registry entry, and registered ones never fetched."""
    t = Tables(spark, root)
    return audits.registry_orphans(t.playlist_pages, t.playlist_registry)


def landing_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, pages landed late and the worst delay."""
    return audits.landing_delay(Tables(spark, root).playlist_pages)


def refetch_differences(spark: SparkSession, root: str) -> DataFrame:
    """Positions whose popularity differs between two fetches of a page."""
    return audits.refetch_differences(Tables(spark, root).playlist_pages)


def notification_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Object notifications collapsed to one row per event."""
    return audits.dedup_notifications(Tables(spark, root).object_events)


def live_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects that the notification log says still exist."""
    return audits.live_objects(Tables(spark, root).object_events)


def filter_equals(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The playlist URI of registry rows named ``name`` (default: the first name)."""
    registry = Tables(spark, root).playlist_registry
    if name is None:
        first = registry.agg(F.min("playlist").alias("playlist"))
        return registry.join(first, "playlist", "left_semi").select("playlist_uri")
    return audits.filter_equals(registry, "playlist", name, "playlist_uri")


def first_match(spark: SparkSession, root: str, genre: str = "mixed") -> DataFrame:
    """The playlist URI of the first playlist of a genre; fails if there is none."""
    return audits.first_match(Tables(spark, root).playlist_registry, "genre", genre, "playlist_uri", "playlist")
