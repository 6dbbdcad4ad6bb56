"""Audits of the landed pages, the registry and the object notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.operators.snapshot import kept_pages


def page_gaps(pages: DataFrame) -> DataFrame:
    """Page offsets missing from a snapshot, judged by the reported total.

    Each snapshot's expected offsets (0, step, 2*step, ... below total) are
    generated per snapshot, so the work is bounded by the playlist's length,
    and matched against the kept pages with an anti-join.
    """
    kept = kept_pages(pages, ("total", "page_limit"))
    per_snap = kept.groupBy("playlist_uri", "snapshot_date").agg(
        F.max("total").alias("total"), F.max("page_limit").alias("step")
    )
    expected = per_snap.where((F.col("total") > 0) & (F.col("step") > 0)).select(
        "playlist_uri",
        "snapshot_date",
        F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.col("step"))).alias("missing_offset"),
    )
    present = kept.select("playlist_uri", "snapshot_date", F.col("page_offset").alias("missing_offset"))
    return expected.join(present, ["playlist_uri", "snapshot_date", "missing_offset"], "left_anti").select(
        "playlist_uri", "snapshot_date", F.col("missing_offset").cast("int").alias("missing_offset")
    )


def registry_orphans(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Fetched playlists missing from the registry, and registered ones never fetched."""
    fetched = pages.groupBy("playlist_uri").agg(F.countDistinct("fetch_id").alias("pages"))
    names = registry.select("playlist_uri", "playlist")
    unregistered = fetched.join(names, "playlist_uri", "left_anti").select(
        "playlist_uri", F.lit("unregistered").alias("kind"), F.lit(None).cast("string").alias("playlist"), "pages"
    )
    never = names.join(fetched.select("playlist_uri"), "playlist_uri", "left_anti").select(
        "playlist_uri", F.lit("never_fetched").alias("kind"), "playlist", F.lit(0).cast("long").alias("pages")
    )
    return unregistered.unionByName(never)


def landing_delay(pages: DataFrame) -> DataFrame:
    """Pages, late pages and the worst delay in hours per run date."""
    distinct = pages.select("fetch_id", "snapshot_date", "fetched_at").dropDuplicates(["fetch_id"])
    # Both ends are zone-less, so the difference never passes through the
    # session time zone (a daylight-saving change would shift it by an hour).
    start = F.col("snapshot_date").cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", start, F.col("fetched_at")) / 3.6e9
    delays = distinct.select("snapshot_date", hours.alias("delay_hours"))
    return delays.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("delay_hours") >= 24, 1)).alias("late_pages"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def refetch_differences(pages: DataFrame) -> DataFrame:
    """Positions whose popularity changed between the first and last fetch of a page."""
    key = ["playlist_uri", "snapshot_date", "page_offset"]
    order = F.struct("fetched_at", "fetch_id")
    fetches = pages.groupBy(*key).agg(
        F.countDistinct("fetch_id").alias("fetches"),
        F.min_by("items", order).alias("first_items"),
        F.max_by("items", order).alias("last_items"),
    ).where(F.col("fetches") >= 2)
    pairs = fetches.select(
        *key,
        F.posexplode(F.arrays_zip(F.col("first_items").alias("a"), F.col("last_items").alias("b"))).alias("idx", "p"),
    )
    a, b = F.col("p.a.track"), F.col("p.b.track")
    same_track = F.col("p.a").isNotNull() & F.col("p.b").isNotNull() & (a.getField("uri") == b.getField("uri"))
    differs = ~a.getField("popularity").eqNullSafe(b.getField("popularity"))
    return pairs.where(same_track & differs).select(
        "playlist_uri",
        "snapshot_date",
        (F.col("page_offset") + F.col("idx")).cast("int").alias("pos"),
        a.getField("popularity").alias("first_popularity"),
        b.getField("popularity").alias("last_popularity"),
    )


def dedup_notifications(events: DataFrame) -> DataFrame:
    """One row per event id with the number of deliveries that carried it."""
    cols = ["event_time", "event_name", "bucket", "object_key", "object_size"]
    return events.groupBy("event_id").agg(
        F.first(F.struct(*cols)).alias("e"), F.count(F.lit(1)).alias("deliveries")
    ).select("event_id", *[F.col("e").getField(c).alias(c) for c in cols], "deliveries")


def live_objects(events: DataFrame) -> DataFrame:
    """Objects whose latest notification is a creation."""
    distinct = events.dropDuplicates(["event_id"])
    latest = distinct.groupBy("bucket", "object_key").agg(
        F.max_by(
            F.struct("event_time", "event_name", "object_size"),
            F.struct("event_time", "sequencer", "event_id"),
        ).alias("e")
    )
    return latest.where(F.col("e.event_name").startswith("ObjectCreated")).select(
        "bucket", "object_key", F.col("e.event_time").alias("created_at"), F.col("e.object_size").alias("object_size")
    )


def filter_equals(df: DataFrame, column: str, value, select: str) -> DataFrame:
    """One column of the rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value)).select(select)


def first_match(df: DataFrame, column: str, value, select: str, order: str) -> DataFrame:
    """The ``select`` value of the first matching row by ``order``; fails if none.

    The lookup stays a lazy one-row DataFrame: ``raise_error`` makes the job
    fail when it runs and finds no match, instead of returning nothing.
    """
    matches = df.where(F.col(column) == F.lit(value))
    agg = matches.agg(F.min_by(F.col(select), F.col(order)).alias(select), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.when(F.col("n") > 0, F.col(select))
        .otherwise(F.raise_error(F.lit(f"no row with {column} = {value!r}")).cast("string"))
        .alias(select)
    )
