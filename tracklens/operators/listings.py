"""Stays of tracks in playlists over the whole history, and what they tell.

A listing history has the columns playlist, snapshot_date and uri: one row for
every track of a snapshot, and one with a null uri for the snapshot itself, so
that snapshots without tracks count too. Rows may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.operators.history import with_previous

HISTORY = ["playlist", "snapshot_date", "uri"]


def history_of(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """A listing history from snapshots (playlist, snapshot_date) and their rows."""
    marks = snapshots.select("playlist", "snapshot_date", F.lit(None).cast("string").alias("uri"))
    return marks.unionAll(rows.where("uri is not null").select(*HISTORY))


def archive_then_landed(archived: DataFrame, landed: DataFrame) -> DataFrame:
    """One history of both: archived snapshots count before a playlist's first landed one."""
    first = landed.where("uri is null").groupBy("playlist").agg(F.min("snapshot_date").alias("first_landed"))
    before = archived.join(first, "playlist", "left").where("first_landed is null or snapshot_date < first_landed")
    return before.select(*HISTORY).unionAll(landed.select(*HISTORY))


def _snapshots(history: DataFrame) -> DataFrame:
    return history.where("uri is null").select("playlist", "snapshot_date").distinct()


def stays(history: DataFrame) -> DataFrame:
    """Every unbroken run of a playlist's snapshots that list a track.

    left_on is the date of the first snapshot without the track, null while it
    is still listed. known_start is false for runs that begin with the
    playlist's first snapshot, as the track may have been there before.
    """
    in_order = Window.partitionBy("playlist").orderBy("snapshot_date")
    numbered = with_previous(_snapshots(history)).withColumn("number", F.row_number().over(in_order))
    listed = history.where("uri is not null").distinct().join(numbered, ["playlist", "snapshot_date"])
    # Along a run both numbers grow by one, so their difference stays the same.
    run = F.col("number") - F.row_number().over(Window.partitionBy("playlist", "uri").orderBy("number"))
    return (
        listed.withColumn("run", run)
        .groupBy("playlist", "uri", "run")
        .agg(
            F.min("snapshot_date").alias("entered_on"),
            F.max("snapshot_date").alias("last_on"),
            F.max_by("next_date", "snapshot_date").alias("left_on"),
            F.count("number").alias("snapshots"),
            (F.min("number") > 1).alias("known_start"),
        )
        .drop("run")
    )


def survival(stays: DataFrame, genres: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per genre of how long a track stays listed.

    Stays with an unknown start are left out; those that go on count as at risk
    up to their last snapshot. ``genres`` names the genre of each playlist;
    others are 'unknown'. The windows see one row per genre and number of days.
    """
    days = F.datediff(F.coalesce("left_on", "last_on"), "entered_on")
    spans = stays.where("known_start").join(genres, "playlist", "left").select(
        F.coalesce("genre", F.lit("unknown")).alias("genre"), days.alias("days"), F.col("left_on").isNotNull().alias("over")
    )
    counts = spans.groupBy("genre", "days").agg(F.count("days").alias("stays"), F.count_if("over").alias("ended"))
    by_days = Window.partitionBy("genre").orderBy("days")
    at_risk = F.sum("stays").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = 1 - F.col("ended") / F.col("at_risk")
    return (
        counts.withColumn("at_risk", at_risk)
        .where("ended > 0")
        .select("genre", "days", "at_risk", "ended", F.product(left).over(by_days).alias("survival"))
    )


def trendsetters(history: DataFrame) -> DataFrame:
    """How many tracks each playlist adopted, and how many of them before or after others.

    What a playlist lists in its first snapshot is not adopted, but still counts
    as its debut of the track for the others. Playlists are never paired: each
    track is summed up by its first two debut dates.
    """
    firsts = _snapshots(history).groupBy("playlist").agg(F.min("snapshot_date").alias("first"))
    debuts = history.where("uri is not null").groupBy("playlist", "uri").agg(F.min("snapshot_date").alias("debut"))
    days = debuts.groupBy("uri", "debut").agg(F.count("playlist").alias("playlists"))
    tracks = days.groupBy("uri").agg(
        F.min("debut").alias("earliest"),
        F.min_by("playlists", "debut").alias("pioneers"),
        # At most one element a calendar day.
        F.get(F.sort_array(F.collect_list("debut")), 1).alias("second"),
    )
    adopted = debuts.join(firsts, "playlist").where("debut > first").join(tracks, "uri")
    ahead = F.when(F.expr("debut = earliest and pioneers = 1"), F.datediff("second", "debut"))
    per_lead = adopted.groupBy("playlist", ahead.alias("lead")).agg(
        F.count("uri").alias("adopted"), F.count_if(F.expr("debut > earliest")).alias("followed")
    )
    led = F.when(F.col("lead").isNotNull(), F.col("adopted")).otherwise(0)
    all_led = F.sum("led").over(Window.partitionBy("playlist"))
    up_to = F.sum("led").over(Window.partitionBy("playlist").orderBy("lead"))
    figures = (
        per_lead.withColumn("led", led)
        .withColumn("middle", F.when(2 * up_to >= all_led, F.col("lead")))
        .groupBy("playlist")
        .agg(*[F.sum(c).alias(c) for c in ("adopted", "led", "followed")], F.min("middle").alias("lead_days"))
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("adopted", "led", "followed")]
    return firsts.join(figures, "playlist", "left").select("playlist", *counts, "lead_days")
