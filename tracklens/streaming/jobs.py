"""Structured Streaming jobs over landed files.

Each job reads its input with a file stream source, so progress is kept in
a checkpoint: a restart resumes after the last committed micro-batch, never
repeating or skipping a file. ``trigger(availableNow=True)`` processes what
has landed and stops, which is how a scheduled run uses them; a long-running
deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators.legacy import pair_by_position
from tracklens.schemas import FEATURE_RESPONSES, OBJECT_EVENTS, PLAYLIST_PAGES, SNAPSHOT_BUCKET
from tracklens.streaming.store import TrackingStore, touched_dates


def file_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def ingest_pages(
    store: TrackingStore,
    registry: DataFrame,
    source: str,
    *,
    enrich: bool = False,
    max_files: int | None = None,
    trigger: dict | None = None,
):
    """Land page files and refresh the snapshot table for the dates they touch.

    With ``enrich`` the observations and statistics of those dates are
    refreshed as well, so a late page updates everything downstream. Dates of
    playlists whose registry entry has changed are derived again first.
    """
    spark = store.spark
    store.follow_registry(registry, enrich)
    pages = file_stream(spark, source, PLAYLIST_PAGES, max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        dates = touched_dates(batch)
        if not dates:
            return
        store.land(batch, store.pages, dates)
        store.refresh_snapshots(registry, dates)
        if enrich:
            store.refresh_observations(store.snapshot_rows(registry, dates), dates)
            store.refresh_statistics(dates)

    writer = pages.writeStream.foreachBatch(each_batch).option("checkpointLocation", store.checkpoint("pages"))
    return _run(writer, trigger)


def enrich_lookups(
    store: TrackingStore,
    source: str,
    snapshot_rows: DataFrame | None = None,
    registry: DataFrame | None = None,
    *,
    statistics: bool = False,
    versions: bool = False,
    max_files: int | None = None,
    trigger: dict | None = None,
):
    """Land lookup files and refresh the catalog and observations of the dates they touch.

    Snapshot rows come from ``snapshot_rows`` (a static DataFrame with
    playlist_uri) or else from the stored snapshot table. Only touched
    dates are rewritten; with ``statistics`` their statistics follow, and
    with ``versions`` the feature-version table is merged as well.
    """
    spark = store.spark
    lookups = file_stream(spark, source, FEATURE_RESPONSES, max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        dates = touched_dates(batch)
        if not dates:
            return
        store.land(batch, store.lookups, dates)
        store.refresh_catalog(dates)
        rows = snapshot_rows if snapshot_rows is not None else store.snapshot_rows(registry, dates)
        store.refresh_observations(rows, dates)
        if statistics:
            store.refresh_statistics(dates)
        if versions:
            store.refresh_versions(batch)

    writer = lookups.writeStream.foreachBatch(each_batch).option("checkpointLocation", store.checkpoint("lookups"))
    return _run(writer, trigger)


def dedup_events(spark: SparkSession, source: str, out: str, checkpoint: str, *, max_files=None, trigger=None):
    """Write each notification once, whenever its repeats arrive.

    Seen event ids live in the streaming state store (use the RocksDB
    provider for large state); the file sink commits each micro-batch
    exactly once.
    """
    events = file_stream(spark, source, OBJECT_EVENTS, max_files)
    unique = events.dropDuplicates(["event_id"]).select(
        "event_id", "event_time", "event_name", "bucket", "object_key", "object_size"
    )
    writer = unique.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


def arrival_counts(spark: SparkSession, source: str, out: str, checkpoint: str, *, max_files=None, trigger=None):
    """Objects created and deleted per bucket and event day, late events included.

    Repeats are dropped by event id, then a stateful aggregation keeps one
    row per (bucket, day); there is no watermark, so an event counts in its
    own day however late it arrives. Each micro-batch rewrites the small
    result table with the complete counts.
    """
    events = file_stream(spark, source, OBJECT_EVENTS, max_files).dropDuplicates(["event_id"])
    created = F.col("event_name").startswith("ObjectCreated")
    counts = events.groupBy("bucket", F.to_date("event_time").alias("day")).agg(
        F.count(F.when(created, 1)).alias("created"),
        F.count(F.when(F.col("event_name").startswith("ObjectRemoved"), 1)).alias("deleted"),
        F.sum(F.when(created, F.col("object_size"))).alias("bytes"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


def enrich_notified_files(
    spark: SparkSession,
    source: str,
    objects: DataFrame,
    registry: DataFrame,
    responses: DataFrame,
    out: str,
    checkpoint: str,
    *,
    max_files=None,
    trigger=None,
):
    """Enrich archived snapshot files by position when their creation notice arrives.

    Notices are deduplicated per object in the state store, so an object is
    processed once however often it is announced; a notice for an object
    that is not stored gives nothing. Each micro-batch writes its output
    under its own batch folder, so a replayed batch replaces itself.
    """
    events = file_stream(spark, source, OBJECT_EVENTS, max_files)
    created = events.where(F.col("event_name").startswith("ObjectCreated") & (F.col("bucket") == SNAPSHOT_BUCKET))
    notices = created.dropDuplicates(["bucket", "object_key"]).select("bucket", "object_key")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        notified = objects.join(batch, ["bucket", "object_key"], "left_semi")
        rows = pair_by_position(notified, registry, responses)
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = notices.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


