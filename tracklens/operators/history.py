"""How playlists change from one snapshot to the next.

Snapshots of a playlist come at an irregular cadence, so "previous" always
means the latest earlier snapshot of the same playlist, found with a window
over the (small) table of snapshots. Comparisons between consecutive
snapshots are equi-joins on (playlist, snapshot_date, uri): each snapshot's
track set is re-keyed to the date of the playlist's next snapshot and matched
with that snapshot's own set, so no pairs are enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAP_KEY = ["playlist", "snapshot_date"]


def with_previous(snaps: DataFrame) -> DataFrame:
    """Adds ``prev_date`` and ``next_date`` to a table of snapshots."""
    w = Window.partitionBy("playlist").orderBy("snapshot_date")
    return snaps.withColumn("prev_date", F.lag("snapshot_date").over(w)).withColumn(
        "next_date", F.lead("snapshot_date").over(w)
    )


def track_sets(rows: DataFrame) -> DataFrame:
    """One row per (playlist, snapshot_date, uri): smallest pos and its date_added."""
    return rows.groupBy("playlist", "snapshot_date", "uri").agg(
        F.min("pos").alias("pos"),
        F.min_by("date_added", "pos").alias("date_added"),
    )


def consecutive_sets(sets: DataFrame, snaps: DataFrame) -> DataFrame:
    """Track sets of each snapshot matched with those of its previous snapshot.

    One row per (playlist, snapshot_date, uri) in either set of a snapshot
    that has a previous one: ``prev_date``, ``in_now``/``in_prev`` flags, the
    position and date_added now and before.
    """
    links = with_previous(snaps.select(*SNAP_KEY).distinct())
    now = sets.join(links.where(F.col("prev_date").isNotNull()).select(*SNAP_KEY, "prev_date"), SNAP_KEY)
    before = sets.join(links.where(F.col("next_date").isNotNull()).select(*SNAP_KEY, "next_date"), SNAP_KEY).select(
        "playlist",
        F.col("next_date").alias("snapshot_date"),
        F.col("snapshot_date").alias("prev_date"),
        "uri",
        F.col("pos").alias("prev_pos"),
        F.col("date_added").alias("prev_date_added"),
    )
    return now.withColumn("in_now", F.lit(True)).join(
        before.withColumn("in_prev", F.lit(True)),
        ["playlist", "snapshot_date", "prev_date", "uri"],
        "full",
    ).select(
        "playlist",
        "snapshot_date",
        "prev_date",
        "uri",
        F.coalesce("in_now", F.lit(False)).alias("in_now"),
        F.coalesce("in_prev", F.lit(False)).alias("in_prev"),
        "pos",
        "prev_pos",
        "date_added",
        "prev_date_added",
    )


def churn(rows: DataFrame, snaps: DataFrame) -> DataFrame:
    """Tracks added, removed and kept versus the previous snapshot."""
    pairs = consecutive_sets(track_sets(rows), snaps)
    counts = pairs.groupBy("playlist", "snapshot_date", "prev_date").agg(
        F.count(F.when(F.col("in_now") & ~F.col("in_prev"), 1)).alias("added"),
        F.count(F.when(~F.col("in_now") & F.col("in_prev"), 1)).alias("removed"),
        F.count(F.when(F.col("in_now") & F.col("in_prev"), 1)).alias("kept"),
    )
    linked = with_previous(snaps.select(*SNAP_KEY).distinct()).where(F.col("prev_date").isNotNull())
    return linked.select(*SNAP_KEY, "prev_date").join(counts, [*SNAP_KEY, "prev_date"], "left").select(
        *SNAP_KEY,
        "prev_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "kept")],
    )


def changes(rows: DataFrame, snaps: DataFrame) -> DataFrame:
    """One change record per track entering or leaving between snapshots."""
    pairs = consecutive_sets(track_sets(rows), snaps).where(F.col("in_now") != F.col("in_prev"))
    return pairs.select(
        *SNAP_KEY,
        "prev_date",
        "uri",
        F.when(F.col("in_now"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.when(F.col("in_now"), F.col("pos")).otherwise(F.col("prev_pos")).alias("pos"),
    )


def rank_movement(rows: DataFrame, snaps: DataFrame) -> DataFrame:
    """Position now and in the previous snapshot for every listed track."""
    sets = track_sets(rows)
    pairs = consecutive_sets(sets, snaps).where(F.col("in_now") & F.col("in_prev")).select(
        *SNAP_KEY, "uri", "prev_pos"
    )
    return sets.join(pairs, [*SNAP_KEY, "uri"], "left").select(
        *SNAP_KEY,
        "uri",
        "pos",
        "prev_pos",
        (F.col("prev_pos") - F.col("pos")).alias("moved"),
    )


def date_added_resets(rows: DataFrame, snaps: DataFrame) -> DataFrame:
    """Tracks still listed whose added date differs from the previous snapshot."""
    pairs = consecutive_sets(track_sets(rows), snaps)
    changed = pairs.where(
        F.col("in_now") & F.col("in_prev") & ~F.col("date_added").eqNullSafe(F.col("prev_date_added"))
    )
    return changed.select(*SNAP_KEY, "uri", "prev_date", "prev_date_added", "date_added")


def size_series(snaps: DataFrame) -> DataFrame:
    """Entries per snapshot with the change from the previous snapshot."""
    w = Window.partitionBy("playlist").orderBy("snapshot_date")
    prev = F.lag("entries").over(w)
    return snaps.select(
        *SNAP_KEY,
        "entries",
        "quarantined",
        prev.alias("prev_entries"),
        (F.col("entries") - prev).alias("change"),
    )


def track_tenure(rows: DataFrame) -> DataFrame:
    """First and last listing, distinct snapshots and best position per track."""
    return rows.groupBy("playlist", "uri").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.countDistinct("snapshot_date").alias("snapshots"),
        F.min("pos").alias("best_pos"),
    )


def top_by_presence(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks listed in the most playlist snapshots.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only ``k`` rows per partition move.
    """
    presence = rows.select("uri", "playlist", "snapshot_date").distinct().groupBy("uri").agg(
        F.count(F.lit(1)).alias("presence")
    )
    top = presence.orderBy(F.col("presence").desc(), F.col("uri").asc()).limit(k)
    # The ranking window only sees the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("presence").desc(), F.col("uri").asc()))
    return top.select(rank.cast("int").alias("rank"), "uri", "presence")


def artist_share(rows: DataFrame) -> DataFrame:
    """Entries and share of each main artist in each snapshot."""
    per_artist = rows.groupBy("playlist", "snapshot_date", "main_artist").agg(F.count(F.lit(1)).alias("entries"))
    total = F.sum("entries").over(Window.partitionBy("playlist", "snapshot_date"))
    return per_artist.select(*SNAP_KEY, "main_artist", "entries", (F.col("entries") / total).alias("share"))


def popularity_histogram(rows: DataFrame) -> DataFrame:
    """Entries per snapshot date and ten-point popularity bucket (100 in bucket 9)."""
    bucket = F.when(F.col("popularity") == 100, F.lit(9)).otherwise(F.floor(F.col("popularity") / 10)).cast("int")
    return rows.groupBy("snapshot_date", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("entries"))


def distinct_tracks_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact entries and HyperLogLog++ estimate of distinct tracks per date."""
    return rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("uri", rsd).alias("approx_tracks"),
    )


def new_tracks(rows: DataFrame) -> DataFrame:
    """Distinct tracks listed and tracks listed for the first time, per date."""
    listed = rows.select("snapshot_date", "uri").distinct()
    debut = F.min("snapshot_date").over(Window.partitionBy("uri"))
    flagged = listed.withColumn("debut", debut == F.col("snapshot_date"))
    return flagged.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("debut"), 1)).alias("debuts"),
    )


def title_multiple_uris(rows: DataFrame) -> DataFrame:
    """Titles of one main artist listed under two or more track URIs."""
    per_uri = rows.groupBy("main_artist", "track_name", "uri").agg(F.min("snapshot_date").alias("first_seen"))
    return (
        per_uri.groupBy("main_artist", "track_name")
        .agg(F.count(F.lit(1)).alias("uris"), F.min("first_seen").alias("first_seen"))
        .where(F.col("uris") >= 2)
    )


def artist_tenure(rows: DataFrame) -> DataFrame:
    """Tracks, snapshots, playlists and first/last dates per main artist."""
    return rows.groupBy("main_artist").agg(
        F.countDistinct("uri").alias("tracks"),
        F.countDistinct("playlist", "snapshot_date").alias("snapshots"),
        F.countDistinct("playlist").alias("playlists"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )


def popularity_leaders(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most popular distinct tracks per snapshot date.

    The rank filter on ``row_number`` lets Spark limit each date to ``k``
    rows per partition before the shuffle, so a large date never lands on one
    task whole.
    """
    per_track = (
        rows.where(F.col("popularity").isNotNull())
        .groupBy("snapshot_date", "uri")
        .agg(F.max("popularity").alias("popularity"), F.countDistinct("playlist").alias("playlists"))
    )
    w = Window.partitionBy("snapshot_date").orderBy(F.col("popularity").desc(), F.col("uri").asc())
    ranked = per_track.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("snapshot_date", F.col("rank").cast("int").alias("rank"), "uri", "popularity", "playlists")


def missing_dates(snaps: DataFrame) -> DataFrame:
    """Run dates inside a playlist's tracked span on which it has no snapshot.

    Each playlist's span is expanded into calendar days (bounded by the span
    length), kept where some playlist ran that day, and matched against the
    playlist's own snapshot dates with an anti-join.
    """
    spans = snaps.groupBy("playlist").agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    days = spans.where(F.datediff("last", "first") >= 2).select(
        "playlist", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("missing_date")
    )
    run_dates = snaps.select(F.col("snapshot_date").alias("missing_date")).distinct()
    on_run_dates = days.join(run_dates, "missing_date", "left_semi")
    present = snaps.select("playlist", F.col("snapshot_date").alias("missing_date"))
    return on_run_dates.join(present, ["playlist", "missing_date"], "left_anti").select("playlist", "missing_date")
