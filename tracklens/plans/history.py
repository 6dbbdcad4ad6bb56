"""Jobs over the snapshot history: churn, movement, tenure and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklens.operators import history as hist
from tracklens.operators import snapshot as snap
from tracklens.sources.tables import Tables


def _rows_and_snaps(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows and the snapshot table from one shared page selection."""
    t = Tables(spark, root)
    pages, registry = t.playlist_pages, t.playlist_registry
    labelled = snap.label_pages(pages, registry)
    return snap.snapshot_rows(pages, registry, labelled=labelled), snap.snapshots(pages, registry, labelled=labelled)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.snapshot_rows(t.playlist_pages, t.playlist_registry)


def snapshot_size_series(spark: SparkSession, root: str) -> DataFrame:
    """Entries per playlist snapshot and the change from the previous one."""
    t = Tables(spark, root)
    return hist.size_series(snap.snapshots(t.playlist_pages, t.playlist_registry))


def playlist_churn(spark: SparkSession, root: str) -> DataFrame:
    """Tracks added, removed and kept between consecutive snapshots."""
    return hist.churn(*_rows_and_snaps(spark, root))


def playlist_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change records: each track entering or leaving a playlist."""
    return hist.changes(*_rows_and_snaps(spark, root))


def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Position change of every listed track since the previous snapshot."""
    return hist.rank_movement(*_rows_and_snaps(spark, root))


def date_added_resets(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose added date changed while the track stayed listed."""
    return hist.date_added_resets(*_rows_and_snaps(spark, root))


def track_tenure(spark: SparkSession, root: str) -> DataFrame:
    """How long and how high each track was listed in each playlist."""
    return hist.track_tenure(_rows(spark, root))


def top_tracks_by_presence(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks listed in the most playlist snapshots."""
    return hist.top_by_presence(_rows(spark, root), 10)


def artist_share_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Share of each playlist snapshot held by each main artist."""
    return hist.artist_share(_rows(spark, root))


def popularity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Listed tracks per snapshot date in ten-point popularity buckets."""
    return hist.popularity_histogram(_rows(spark, root))


def distinct_tracks_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tracks listed per snapshot date."""
    return hist.distinct_tracks_approx(_rows(spark, root))


def new_tracks_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Tracks listed and tracks debuting in any playlist, per date."""
    return hist.new_tracks(_rows(spark, root))


def title_multiple_uris(spark: SparkSession, root: str) -> DataFrame:
    """Titles by one main artist listed under more than one track URI."""
    return hist.title_multiple_uris(_rows(spark, root))


def artist_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Per main artist: tracks, snapshots, playlists, first and last dates."""
    return hist.artist_tenure(_rows(spark, root))


def popularity_leaders_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The five most popular distinct tracks listed on each snapshot date."""
    return hist.popularity_leaders(_rows(spark, root), 5)


def missing_snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Run dates on which a tracked playlist has no snapshot."""
    t = Tables(spark, root)
    return hist.missing_dates(snap.snapshots(t.playlist_pages, t.playlist_registry))
