"""Streaming jobs equal their batch counterparts, across restarts and repeats.

Each test lands a table as several Parquet files (in row order) in a fresh
folder, runs the stream over part of them, lands the rest plus a repeated
file, and runs it again from the same checkpoint.
"""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import as_multiset
from tests.conftest import data_dir
from tracklens.operators import audits
from tracklens.operators.legacy import pair_by_position
from tracklens.plans import core
from tracklens.schemas import OBSERVATION_COLUMNS, SNAPSHOT_COLUMNS
from tracklens.sinks.tables import STATS_SCHEMA, read_reports
from tracklens.sources.tables import Tables
from tracklens.streaming import jobs
from tracklens.streaming.store import TrackingStore


def land_parts(table: str, folder: str, parts: int = 4, scale: str = "sf0.01") -> list[str]:
    """Split a table into ``parts`` files in row order; returns their paths (not yet landed)."""
    data = pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    staged = []
    os.makedirs(folder + "_staged", exist_ok=True)
    for i in range(parts):
        path = os.path.join(folder + "_staged", f"part-{i:04d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        staged.append(path)
    os.makedirs(folder, exist_ok=True)
    return staged


def arrive(staged: list[str], folder: str, name: str | None = None) -> None:
    for path in staged:
        target = os.path.join(folder, name or os.path.basename(path))
        with open(path, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())


def same(a, b):
    cols = list(a.columns)
    assert as_multiset(a.toPandas(), cols) == as_multiset(b.select(*cols).toPandas(), cols)


def test_snapshot_ingest_survives_restart_and_repeats(spark, scratch):
    root = data_dir("sf0.01")
    landing = os.path.join(scratch, "pages")
    staged = land_parts("playlist_pages", landing)
    store = TrackingStore(spark, os.path.join(scratch, "store"))
    registry = Tables(spark, root).playlist_registry
    arrive(staged[:2], landing)
    jobs.ingest_pages(store, registry, landing, max_files=1)
    arrive(staged[2:], landing)
    arrive(staged[:1], landing, "again-0000.parquet")
    jobs.ingest_pages(store, registry, landing, max_files=1)
    table = spark.read.parquet(store.snapshots).select(*SNAPSHOT_COLUMNS)
    same(table, core.snapshot_playlist(spark, root))
    before = table.count()
    jobs.ingest_pages(store, registry, landing, max_files=1)
    assert spark.read.parquet(store.snapshots).count() == before


def test_enrichment_and_statistics_follow_lookups(spark, scratch):
    root = data_dir("sf0.01")
    landing = os.path.join(scratch, "lookups")
    staged = land_parts("feature_responses", landing, parts=3)
    store = TrackingStore(spark, os.path.join(scratch, "store"))
    rows = core.snapshot_rows(spark, root, with_uri=True)
    arrive(staged[2:], landing)
    jobs.enrich_lookups(store, landing, snapshot_rows=rows, statistics=True)
    arrive(staged[:2], landing)
    jobs.enrich_lookups(store, landing, snapshot_rows=rows, statistics=True, max_files=1)
    same(spark.read.parquet(store.observations).select(*OBSERVATION_COLUMNS), core.enrich_snapshot(spark, root))
    same(spark.read.parquet(store.statistics).select(*STATS_SCHEMA.fieldNames()), core.feature_profile(spark, root))


def test_notification_streams(spark, scratch):
    root = data_dir("sf0.01")
    landing = os.path.join(scratch, "events")
    staged = land_parts("object_events", landing, parts=3)
    out, ckpt = os.path.join(scratch, "dedup"), os.path.join(scratch, "dedup_ckpt")
    counts_out, counts_ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "counts_ckpt")
    arrive(staged[:2], landing)
    jobs.dedup_events(spark, landing, out, ckpt, max_files=1)
    jobs.arrival_counts(spark, landing, counts_out, counts_ckpt, max_files=1)
    arrive(staged[2:], landing)
    arrive(staged[:1], landing, "again-0000.parquet")
    jobs.dedup_events(spark, landing, out, ckpt, max_files=1)
    jobs.arrival_counts(spark, landing, counts_out, counts_ckpt, max_files=1)
    events = Tables(spark, root).object_events
    got = spark.read.parquet(out)
    assert got.count() == got.select("event_id").distinct().count() == events.select("event_id").distinct().count()
    same(got, audits.dedup_notifications(events).drop("deliveries"))
    unique = events.dropDuplicates(["event_id"])
    created = F.col("event_name").startswith("ObjectCreated")
    want = unique.groupBy("bucket", F.to_date("event_time").alias("day")).agg(
        F.count(F.when(created, 1)).alias("created"),
        F.count(F.when(F.col("event_name").startswith("ObjectRemoved"), 1)).alias("deleted"),
        F.sum(F.when(created, F.col("object_size"))).alias("bytes"),
    )
    same(spark.read.parquet(counts_out), want)


def test_archived_files_enriched_once_per_notice(spark, scratch):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    landing = os.path.join(scratch, "events")
    staged = land_parts("object_events", landing, parts=2)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    arrive(staged[:1], landing)
    jobs.enrich_notified_files(spark, landing, t.stored_objects, t.playlist_registry, t.feature_responses, out, ckpt)
    arrive(staged, landing, None)
    arrive(staged[:1], landing, "again.parquet")
    jobs.enrich_notified_files(spark, landing, t.stored_objects, t.playlist_registry, t.feature_responses, out, ckpt)
    notified = t.object_events.where(F.col("event_name").startswith("ObjectCreated") & (F.col("bucket") == "snapshots-playlist"))
    objects = t.stored_objects.join(notified.select("bucket", "object_key").distinct(), ["bucket", "object_key"], "left_semi")
    same(spark.read.parquet(out).drop("batch"), pair_by_position(objects, t.playlist_registry, t.feature_responses))


def test_feature_versions_merge_into_the_stored_table(spark, scratch):
    from tracklens.operators import lookups

    root = data_dir("sf0.01")
    landing = os.path.join(scratch, "lookups")
    staged = land_parts("feature_responses", landing, parts=3)
    store = TrackingStore(spark, os.path.join(scratch, "store"))
    rows = core.snapshot_rows(spark, root, with_uri=True)
    # The last part of the table lands first, so earlier lookups arrive late.
    arrive(staged[2:], landing)
    jobs.enrich_lookups(store, landing, snapshot_rows=rows, versions=True)
    arrive(staged[:2], landing)
    arrive(staged[2:], landing, "again.parquet")
    jobs.enrich_lookups(store, landing, snapshot_rows=rows, versions=True, max_files=1)
    stored = spark.read.parquet(store.versions).drop("uri_bucket")
    same(stored, lookups.feature_versions(Tables(spark, root).feature_responses))
    store.compact(max_files=1)
    from tracklens.operators.catalog import valid_records

    distinct = valid_records(Tables(spark, root).feature_responses).select("request_id", "idx").distinct().count()
    assert spark.read.parquet(store.records).count() == distinct
    same(spark.read.parquet(store.catalog).select(*core.feature_catalog(spark, root).columns), core.feature_catalog(spark, root))


def test_compaction_keeps_the_landed_rows(spark, scratch):
    import glob

    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "pages")
    staged = land_parts("playlist_pages", landing, parts=6, scale="sf0.001")
    store = TrackingStore(spark, os.path.join(scratch, "store"))
    registry = Tables(spark, root).playlist_registry
    arrive(staged, landing)
    arrive(staged, landing, "again.parquet")
    jobs.ingest_pages(store, registry, landing, max_files=1)
    before = {d: len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{store.pages}/snapshot_date=*")}
    done = store.compact(max_files=1)
    assert done
    after = {d: len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{store.pages}/snapshot_date=*")}
    assert sum(after.values()) < sum(before.values())
    pages = Tables(spark, root).playlist_pages
    assert spark.read.parquet(store.pages).count() == pages.select("fetch_id").distinct().count()
    dates = [r[0] for r in pages.select("snapshot_date").distinct().collect()]
    store.refresh_snapshots(registry, dates)
    same(spark.read.parquet(store.snapshots).select(*SNAPSHOT_COLUMNS), core.snapshot_playlist(spark, root))


def page(fetch_id, uri, day, hour, tracks):
    """A made-up page of one playlist; its tracks are named by single letters."""
    import datetime as dt

    items = [
        {"added_at": "2024-01-01T00:00:00Z", "track": {"uri": f"mus:track:{t}", "name": t, "popularity": 5, "artists": [], "album": {"artists": [{"name": "x"}]}}}
        for t in tracks
    ]
    day = dt.date.fromisoformat(day)
    return (fetch_id, uri, day, 0, 50, len(items), dt.datetime(day.year, day.month, day.day, hour), f"{fetch_id}.json", items)


def test_feature_versions_move_records_once(spark):
    from tests.test_plans import plan_text
    from tracklens.operators.lookups import versions_of_records
    from tracklens.schemas import FEATURES

    records = spark.range(4).selectExpr(
        "concat('t', id % 2) uri", "id request_id", "int(id % 3) idx", "timestamp_ntz'2024-01-01 00:00:00' requested_at", "date_add(date'2024-01-01', int(id)) lookup_date",
        *[f"double(id) {name}" for name in FEATURES],
    )
    plan = plan_text(versions_of_records(records))
    assert "hashpartitioning(request_id" not in plan and "REPARTITION_BY_COL" in plan
