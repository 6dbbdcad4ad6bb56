"""Landed playlist pages to dated snapshot rows.

A playlist response is paged; each landed page carries the snapshot it
belongs to and its offset. Pages can land twice (identical copies under one
``fetch_id``) or be fetched again later under a new ``fetch_id``; for each
page position the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.columns import first_name, iso_date_prefix
from tracklens.schemas import SNAPSHOT_COLUMNS

PAGE_KEY = ["playlist_uri", "snapshot_date", "page_offset"]


def kept_pages(pages: DataFrame, columns: tuple[str, ...] = ("items",)) -> DataFrame:
    """One page per (playlist_uri, snapshot_date, page_offset).

    The fetch with the latest ``fetched_at`` wins, ties going to the larger
    ``fetch_id``; exact copies collapse on the way. This is a grouped
    ``max_by``, so each map task already drops the losing fetches before the
    shuffle. Only ``columns`` (plus ``fetch_id``) travel with the winner, so
    the shuffle carries no page field the caller does not use.
    """
    winner = F.max_by(F.struct("fetch_id", *columns), F.struct("fetched_at", "fetch_id"))
    return pages.groupBy(*PAGE_KEY).agg(winner.alias("p")).select(*PAGE_KEY, "p.*")


def label_pages(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Kept pages with the registry name of their playlist (null if unregistered).

    The registry is a small dimension: Spark broadcasts it when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution re-checks with the measured size at run time; a registry too
    large for either stays a shuffle join.
    """
    names = registry.select("playlist_uri", "playlist").where(F.col("playlist_uri").isNotNull())
    return kept_pages(pages).join(names, "playlist_uri", "left")


def bad_item_reason(item: Column) -> Column:
    """Why an item cannot become a snapshot row, or null for a good item."""
    track = item.getField("track")
    return (
        F.when(track.isNull(), F.lit("null_track"))
        .when(track.getField("uri").isNull(), F.lit("null_uri"))
        .when(first_name(track.getField("album").getField("artists")).isNull(), F.lit("no_album_artist"))
    )


def explode_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per page item with ``pos`` = page_offset + index in the page."""
    exploded = pages.select(*keep, "page_offset", F.posexplode("items").alias("idx", "item"))
    return exploded.select(
        *keep, (F.col("page_offset") + F.col("idx")).cast("int").alias("pos"), "item"
    )


def snapshot_entries(pages: DataFrame, registry: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every item of a kept page of a registered playlist, valid or not.

    Columns: playlist, playlist_uri, snapshot_date, pos, the snapshot fields and
    ``reason`` (null for a valid entry). Pass ``labelled`` (from
    ``label_pages``) to share one page selection between several outputs.
    """
    labelled = labelled if labelled is not None else label_pages(pages, registry)
    registered = labelled.where(F.col("playlist").isNotNull())
    items = explode_pages(registered, "playlist", "playlist_uri", "snapshot_date")
    track = F.col("item.track")
    return items.select(
        "playlist",
        "playlist_uri",
        "snapshot_date",
        "pos",
        track.getField("uri").alias("uri"),
        iso_date_prefix(F.col("item.added_at")).alias("date_added"),
        first_name(track.getField("album").getField("artists")).alias("main_artist"),
        track.getField("name").alias("track_name"),
        track.getField("popularity").alias("popularity"),
        bad_item_reason(F.col("item")).alias("reason"),
    )


def snapshot_rows(
    pages: DataFrame,
    registry: DataFrame,
    with_uri: bool = False,
    labelled: DataFrame | None = None,
    on_error: str = "quarantine",
) -> DataFrame:
    """Valid snapshot rows keyed (playlist, snapshot_date, pos).

    With ``with_uri`` the playlist's URI is kept as well, for joins with data
    keyed by URI. With ``on_error="quarantine"`` (the default) bad items are
    left out here and reported by ``quarantined_items``; with
    ``on_error="fail"`` the job fails on the first bad item instead.
    """
    cols = SNAPSHOT_COLUMNS + (["playlist_uri"] if with_uri else [])
    entries = snapshot_entries(pages, registry, labelled)
    if on_error == "fail":
        message = F.concat_ws(" ", F.lit("bad playlist item:"), "reason", "playlist", F.col("snapshot_date").cast("string"), F.col("pos").cast("string"))
        checked = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
        return entries.where(checked).select(*cols)
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return entries.where(F.col("reason").isNull()).select(*cols)


def quarantined_items(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Entries that cannot become snapshot rows, with the reason.

    Bad items of registered playlists come with their position; a kept page of
    an unregistered playlist gives one row with a null position.
    """
    labelled = label_pages(pages, registry)
    items = explode_pages(labelled.where(F.col("playlist").isNotNull()), "playlist_uri", "snapshot_date")
    bad = items.select(
        "playlist_uri", "snapshot_date", "pos", bad_item_reason(F.col("item")).alias("reason")
    ).where(F.col("reason").isNotNull())
    orphans = labelled.where(F.col("playlist").isNull()).select(
        "playlist_uri",
        "snapshot_date",
        F.lit(None).cast("int").alias("pos"),
        F.lit("unregistered_playlist").alias("reason"),
    )
    return bad.unionByName(orphans)


def raw_items(pages: DataFrame) -> DataFrame:
    """Every item of every landed page, repeats included, with raw nested values."""
    items = explode_pages(pages, "fetch_id", "playlist_uri", "snapshot_date")
    track = F.col("item.track")
    return items.select(
        "fetch_id",
        "playlist_uri",
        "snapshot_date",
        "pos",
        F.col("item.added_at").alias("added_at"),
        track.getField("uri").alias("track_uri"),
        track.getField("name").alias("track_name"),
        track.getField("popularity").alias("popularity"),
        first_name(track.getField("album").getField("artists")).alias("album_artist"),
        first_name(track.getField("artists")).alias("track_artist"),
    )


def snapshots(pages: DataFrame, registry: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per snapshot of a registered playlist, with entry counts.

    A snapshot exists once any page of it is kept, even if its items are empty
    or all bad. Columns: playlist, playlist_uri, snapshot_date, entries,
    quarantined.
    """
    labelled = labelled if labelled is not None else label_pages(pages, registry)
    registered = labelled.where(F.col("playlist").isNotNull())
    items = registered.select(
        "playlist",
        "playlist_uri",
        "snapshot_date",
        F.posexplode_outer("items").alias("idx", "item"),
    )
    present = F.col("idx").isNotNull()
    reason = bad_item_reason(F.col("item"))
    return items.groupBy("playlist", "playlist_uri", "snapshot_date").agg(
        F.count(F.when(present & reason.isNull(), 1)).alias("entries"),
        F.count(F.when(present & reason.isNotNull(), 1)).alias("quarantined"),
    )
