"""The stored tables of the tracking job and their incremental refresh.

Landed pages and lookups are appended, partitioned by snapshot date, to two
raw stores. Everything else is derived per snapshot date: when new input
touches a date, that date's snapshot rows, observations and statistics are
recomputed from the stores and written over just that date's partitions.
Recomputing from the stores makes every step idempotent, so a micro-batch
replayed after a failure, or a run started again, reaches the same state.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.planning import stored, use_checkpoint_dir
from tracklens.operators import catalog as cat
from tracklens.operators import enrich as enr
from tracklens.operators import lookups as lookups_ops
from tracklens.operators import snapshot as snap
from tracklens.operators import stats
from tracklens.schemas import FEATURE_RESPONSES, OBSERVATION_COLUMNS, PLAYLIST_PAGES, SNAPSHOT_COLUMNS
from tracklens.sinks.tables import publish_reports, read_if_present, replace_partitions, write_partitions


@dataclass
class TrackingStore:
    """Folder layout of one deployment of the tracking job under ``base``."""

    spark: SparkSession
    base: str
    # Partitions that this object has appended to, by folder; ``compact`` looks at no others.
    appended: defaultdict[str, set] = field(default_factory=lambda: defaultdict(set), repr=False)

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    @property
    def pages(self) -> str:
        return self.path("landed/pages")

    @property
    def lookups(self) -> str:
        return self.path("landed/lookups")

    @property
    def snapshots(self) -> str:
        return self.path("tables/snapshots")

    @property
    def observations(self) -> str:
        return self.path("tables/observations")

    @property
    def statistics(self) -> str:
        return self.path("tables/statistics")

    @property
    def catalog(self) -> str:
        return self.path("tables/catalog")

    @property
    def records(self) -> str:
        return self.path("landed/records")

    @property
    def versions(self) -> str:
        return self.path("tables/feature_versions")

    @property
    def quarantine_lookups(self) -> str:
        return self.path("quarantine/lookups")

    @property
    def item_status(self) -> str:
        """Every item of every kept page with its quarantine reason (null if good)."""
        return self.path("quarantine/item_status")

    @property
    def entry_status(self) -> str:
        """Every snapshot entry with its enrichment reason (null if matched)."""
        return self.path("quarantine/entry_status")

    @property
    def registry(self) -> str:
        """The registry that the snapshot table was last derived with."""
        return self.path("landed/registry")

    @property
    def reports(self) -> str:
        return self.path("reports")

    def checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def read(self, path: str) -> DataFrame | None:
        return read_if_present(self.spark, path)

    # Raw stores ---------------------------------------------------------

    def land(self, batch: DataFrame, path: str, dates: list) -> None:
        """Append landed rows, partitioned by snapshot date.

        A replayed batch appends copies of rows already there; every reader
        collapses copies by their id, so replays change nothing.
        """
        self.appended[path].update(dates)
        batch.write.mode("append").partitionBy("snapshot_date").parquet(path)

    def landed(self, path: str, schema, dates: list) -> DataFrame | None:
        df = self.read(path)
        if df is None:
            return None
        df = df.where(F.col("snapshot_date").isin(dates))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def compact(self, max_files: int = 4) -> list:
        """Rewrite crowded date partitions of the landed stores as few files.

        Micro-batches append small files; of the partitions (a snapshot date,
        or a URI bucket of the parsed records) appended to since the last call,
        those holding more than ``max_files`` files are rewritten with their
        copies collapsed by id. The rows are first checkpointed to the shared
        checkpoint folder, which cuts their lineage from the files being
        replaced. Returns the partitions rewritten per store.
        """
        done = []
        stores = (
            (self.pages, "snapshot_date", ["fetch_id"]),
            (self.lookups, "snapshot_date", ["request_id"]),
            (self.records, "uri_bucket", ["request_id", "idx"]),
        )
        for path, part_col, key in stores:
            values = self.appended.pop(path, None)
            if not values:
                continue
            stored = self.read(path).where(F.col(part_col).isin(list(values)))
            files = stored.select(part_col, F.input_file_name().alias("file")).distinct().groupBy(part_col).count()
            crowded = [row[0] for row in files.where(F.col("count") > max_files).collect()]
            if not crowded:
                continue
            use_checkpoint_dir(self.spark)
            rows = stored.where(F.col(part_col).isin(crowded)).dropDuplicates(key).checkpoint()
            write_partitions(rows, path, [part_col])
            done.append((path, crowded))
        return done

    # Derived tables -----------------------------------------------------

    def replace_dates(self, df: DataFrame, path: str, column: str, dates: list) -> None:
        """Replace the given dates of a table; a date without rows ends up empty."""
        touched = self.spark.createDataFrame([(date,) for date in dates], f"{column} date")
        replace_partitions(df, path, column, touched)

    def follow_registry(self, registry: DataFrame, enrich: bool) -> None:
        """Derive again the dates of playlists registered, renamed or removed since the last run.

        Their pages may have landed long ago. The registry is stored last, so a
        run that stops before that does the same again.
        """
        names = registry.select("playlist", "playlist_uri").distinct()
        before, pages = self.read(self.registry), self.read(self.pages)
        if pages is not None:
            changed = names if before is None else names.exceptAll(before).union(before.exceptAll(names))
            dates = touched_dates(pages.join(changed.select("playlist_uri").distinct(), "playlist_uri", "left_semi"))
            if dates:
                self.refresh_snapshots(registry, dates)
                if enrich:
                    self.refresh_observations(self.snapshot_rows(registry, dates), dates)
                    self.refresh_statistics(dates)
        names.write.mode("overwrite").parquet(self.registry)

    def refresh_snapshots(self, registry: DataFrame, dates: list) -> None:
        """Rewrite the snapshot table and the item status for ``dates``.

        The status table holds every item of the kept pages (reason null when
        good) plus one row per page of an unregistered playlist. A date whose
        pages were fetched again as empty loses its rows.
        """
        pages = self.landed(self.pages, PLAYLIST_PAGES, dates)
        if pages is None:
            return
        labelled = stored(snap.label_pages(pages, registry), "labelled")
        entries = snap.snapshot_entries(pages, registry, labelled)
        rows = entries.where(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)
        self.replace_dates(rows, self.snapshots, "snapshot_date", dates)
        orphans = labelled.where(F.col("playlist").isNull()).select(
            "playlist_uri",
            "snapshot_date",
            F.lit(None).cast("int").alias("pos"),
            F.lit("unregistered_playlist").alias("reason"),
        )
        status = entries.select("playlist_uri", "snapshot_date", "pos", "reason").unionByName(orphans)
        self.replace_dates(status, self.item_status, "snapshot_date", dates)

    def quarantined_items(self) -> DataFrame | None:
        status = self.read(self.item_status)
        return None if status is None else status.where(F.col("reason").isNotNull())

    def snapshot_rows(self, registry: DataFrame, dates: list) -> DataFrame | None:
        """Stored snapshot rows of ``dates`` with their playlist URI."""
        rows = self.read(self.snapshots)
        if rows is None:
            return None
        uris = registry.select("playlist", "playlist_uri")
        return rows.where(F.col("snapshot_date").isin(dates)).join(uris, "playlist")

    def refresh_catalog(self, dates: list) -> None:
        """Rewrite the feature catalog and the lookup quarantine for ``dates``."""
        lookups = self.landed(self.lookups, FEATURE_RESPONSES, dates)
        if lookups is None:
            return
        self.replace_dates(cat.feature_catalog(lookups), self.catalog, "snapshot_date", dates)
        self.replace_dates(cat.quarantined_lookups(lookups), self.quarantine_lookups, "snapshot_date", dates)

    def refresh_observations(self, rows: DataFrame | None, dates: list) -> None:
        """Rewrite observations and the entry status for ``dates``.

        The catalog is read back from its stored partitions, so it is
        computed once per refresh and its lineage is cut. The status table
        holds every snapshot entry of the dates (reason null when matched),
        so a date whose entries all found features replaces its partition
        too; before any lookup has landed every entry is unmatched.
        """
        if rows is None:
            return
        rows = rows.where(F.col("snapshot_date").isin(dates))
        catalog = self.read(self.catalog)
        if catalog is None:
            status = rows.withColumn("reason", F.lit("no_features"))
        else:
            catalog = catalog.where(F.col("snapshot_date").isin(dates))
            # Both tables come from one join.
            joined = stored(enr.with_features(rows, catalog), "joined")
            matched = joined.where(F.col("matched"))
            self.replace_dates(enr.dated(matched).select(*OBSERVATION_COLUMNS), self.observations, "date", dates)
            status = joined.select(*rows.columns, F.when(F.col("matched").isNull(), F.lit("no_features")).alias("reason"))
        self.replace_dates(status, self.entry_status, "snapshot_date", dates)

    def unmatched_entries(self) -> DataFrame | None:
        status = self.read(self.entry_status)
        return None if status is None else status.where(F.col("reason").isNotNull())

    def refresh_versions(self, batch: DataFrame) -> None:
        """Merge newly landed lookups into the stored feature-version table.

        Parsed records are appended to a record store partitioned by
        ``uri_bucket`` (a hash of the track URI), and versions are stored by
        the same bucket. The buckets of tracks in ``batch`` are rebuilt from
        their stored records only, so a late or repeated lookup lands in the
        right place, the rebuild reads just the touched buckets, and all
        other buckets stay as they are. Replayed batches append copies, which
        collapse by (request_id, idx).
        """
        records = cat.valid_records(batch).withColumn("uri_bucket", uri_bucket("uri"))
        records.write.mode("append").partitionBy("uri_bucket").parquet(self.records)
        stored = self.read(self.records)
        buckets = [r[0] for r in records.select("uri_bucket").distinct().collect()]
        self.appended[self.records].update(buckets)
        if stored is None or not buckets:
            return
        touched = stored.where(F.col("uri_bucket").isin(buckets))
        versions = lookups_ops.versions_of_records(touched).withColumn("uri_bucket", uri_bucket("uri"))
        write_partitions(versions, self.versions, ["uri_bucket"])

    def refresh_statistics(self, dates: list) -> None:
        """Rewrite the per-date statistics for ``dates`` from the observations."""
        obs = self.read(self.observations)
        if obs is None:
            return
        self.replace_dates(stats.profile(obs.where(F.col("date").isin(dates)), ["date"]), self.statistics, "date", dates)

    def republish(self) -> None:
        stats_table = self.read(self.statistics)
        if stats_table is not None:
            publish_reports(stats_table, self.reports)


VERSION_BUCKETS = 256


def uri_bucket(column: str):
    """Stable bucket of a track URI, the partition key of the version table."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(VERSION_BUCKETS)).cast("int")


def touched_dates(batch: DataFrame) -> list:
    """Snapshot dates present in a micro-batch (at most one per calendar day)."""
    return [r[0] for r in batch.select("snapshot_date").distinct().collect()]

