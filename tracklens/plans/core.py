"""The main batch jobs: snapshot, catalog, enrichment and profile.

Each job takes a SparkSession and the folder holding the landed tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import duration_seconds as seconds_of
from tracklens.operators import catalog as cat
from tracklens.operators import enrich as enr
from tracklens.operators import snapshot as snap
from tracklens.operators import stats
from tracklens.sources.tables import Tables


def snapshot_rows(spark: SparkSession, root: str, with_uri: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return snap.snapshot_rows(t.playlist_pages, t.playlist_registry, with_uri=with_uri)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.feature_catalog(Tables(spark, root).feature_responses)


def observations(spark: SparkSession, root: str, run_date: bool = False) -> DataFrame:
    return enr.enrich(snapshot_rows(spark, root, with_uri=True), catalog(spark, root), run_date=run_date)


def snapshot_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages flattened into snapshot rows of registered playlists."""
    return snapshot_rows(spark, root)


def explode_items(spark: SparkSession, root: str) -> DataFrame:
    """Every landed page item, registered or not, with raw nested values."""
    return snap.raw_items(Tables(spark, root).playlist_pages)


def quarantine_bad_items(spark: SparkSession, root: str) -> DataFrame:
    """Entries that cannot become snapshot rows, with the reason."""
    t = Tables(spark, root)
    return snap.quarantined_items(t.playlist_pages, t.playlist_registry)


def feature_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Typed feature rows, one per track per enriched snapshot."""
    return catalog(spark, root)


def enrich_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Dated observations: snapshot rows with their features and popularity."""
    return observations(spark, root)


def enrich_with_run_date(spark: SparkSession, root: str) -> DataFrame:
    """Observations dated by the day the lookup ran, as the legacy job did."""
    obs = observations(spark, root, run_date=True)
    return obs.select("playlist", "snapshot_date", "pos", "uri", "date", "popularity", "energy", "tempo")


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per date, rounded min, max, sample deviation and mean of the 13 measures."""
    return stats.profile(observations(spark, root), ["date"])


def duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Track duration in seconds beside the stored milliseconds."""
    obs = observations(spark, root)
    return obs.select("playlist", "date", "pos", "duration_ms", seconds_of("duration_ms").alias("duration_seconds"))


def unpivot_measures(spark: SparkSession, root: str) -> DataFrame:
    """One row per observation and measure."""
    return stats.unpivot_measures(observations(spark, root), ["playlist", "date", "pos"])


def playlist_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded statistics with counts per playlist, date and measure."""
    return stats.measure_stats(observations(spark, root), ["playlist", "date"])


def genre_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and deviation per normalized genre, date and measure."""
    from tracklens.functions.columns import normalize_genre

    t = Tables(spark, root)
    genres = t.playlist_registry.select("playlist", normalize_genre("genre").alias("genre"))
    obs = observations(spark, root).join(genres, "playlist", "left")
    obs = obs.withColumn("genre", F.coalesce("genre", F.lit("unknown")))
    return stats.measure_stats(obs, ["genre", "date"], stats=("n", "mean_value", "stddev_value"))


def weekly_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per calendar week (Monday start), with the number of runs."""
    obs = observations(spark, root).withColumn("week", F.date_trunc("week", "date").cast("date"))
    long = stats.measure_stats(obs, ["week"], extra=[F.countDistinct("date").alias("runs")], carry=["date"])
    return long.select(
        "week", "feature", "runs", "n", "min_value", "max_value", "stddev_value", "mean_value"
    )


def catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lookups and records the catalog sets aside, with the reason."""
    return cat.quarantined_lookups(Tables(spark, root).feature_responses)


def unmatched_snapshot_entries(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows without a catalog match, set aside by the enrichment."""
    rows = snapshot_rows(spark, root, with_uri=True)
    unmatched = enr.unmatched_entries(rows, catalog(spark, root))
    return unmatched.select("playlist", "snapshot_date", "pos", "uri", "reason")


def market_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and deviation per registry market, date and measure ('unknown' if unset)."""
    t = Tables(spark, root)
    markets = t.playlist_registry.select("playlist", F.coalesce("market", F.lit("unknown")).alias("market"))
    obs = observations(spark, root).join(markets, "playlist", "left")
    obs = obs.withColumn("market", F.coalesce("market", F.lit("unknown")))
    return stats.measure_stats(obs, ["market", "date"], stats=("n", "mean_value", "stddev_value"))
