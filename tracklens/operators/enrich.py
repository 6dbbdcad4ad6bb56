"""Snapshot rows plus the feature catalog give dated observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.schemas import FEATURES

JOIN_KEY = ["playlist_uri", "snapshot_date", "uri"]


def _matched(snap: DataFrame, catalog: DataFrame, how: str, *more: str) -> DataFrame:
    cat = catalog.select(*JOIN_KEY, "lookup_date", *FEATURES, *more)
    return snap.join(cat, JOIN_KEY, how)


def enrich(snap: DataFrame, catalog: DataFrame, run_date: bool = False) -> DataFrame:
    """Attach features to each snapshot row by (playlist_uri, snapshot_date, uri).

    ``snap`` must carry ``playlist_uri`` (see ``snapshot_rows(with_uri=True)``)
    and ``catalog`` must be unique on the join key, so every matched snapshot
    row gives exactly one observation and repeated entries stay repeated.

    ``date`` is the snapshot day. With ``run_date`` it is the day the lookup
    ran instead, as the legacy job stamped it, and ``snapshot_date`` is kept.
    """
    return dated(_matched(snap, catalog, "inner"), run_date)


def with_features(snap: DataFrame, catalog: DataFrame) -> DataFrame:
    """All snapshot rows with their features; ``matched`` is null where the catalog has none."""
    return _matched(snap, catalog.withColumn("matched", F.lit(True)), "left", "matched")


def dated(joined: DataFrame, run_date: bool = False) -> DataFrame:
    """Observations from snapshot rows that have their features (see ``enrich``)."""
    date = F.col("lookup_date") if run_date else F.col("snapshot_date")
    extra = [F.col("snapshot_date")] if run_date else []
    return joined.select(
        "playlist",
        *extra,
        date.alias("date"),
        "pos",
        "uri",
        F.col("lookup_date").alias("enriched_on"),
        *FEATURES,
        F.col("popularity").cast("double").alias("popularity"),
    )


def unmatched_entries(snap: DataFrame, catalog: DataFrame) -> DataFrame:
    """Snapshot rows that no catalog row matches, kept aside with a reason."""
    return snap.join(catalog.select(*JOIN_KEY), JOIN_KEY, "left_anti").withColumn(
        "reason", F.lit("no_features")
    )
