"""The legacy enrichment by position and checks of the archive against itself
and against snapshots flattened from landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import cast_feature, explode_with_position, parse_double, parse_int
from tracklens.functions.csv_text import text_lines
from tracklens.operators.catalog import record_array
from tracklens.schemas import FEATURES, SNAPSHOT_BUCKET
from tracklens.sources.archive import label_columns, string_records

SNAP_KEY = ["playlist", "snapshot_date"]


def snapshot_files(objects: DataFrame) -> DataFrame:
    """Archived snapshot files with the playlist and date their names carry."""
    label_date, dataset, playlist = label_columns()
    files = objects.where(F.col("bucket") == SNAPSHOT_BUCKET).select("body", label_date, dataset, playlist)
    return files.where(F.col("dataset") == "playlist")


def snapshot_file_entries(objects: DataFrame) -> DataFrame:
    """Entries of each archived snapshot file in line order, index 0 first.

    The URI and popularity of an entry are the first and last
    comma-separated fields of its line, as the legacy trigger read them.
    """
    files = snapshot_files(objects)
    all_lines = text_lines(F.col("body"))
    body_lines = F.filter(F.slice(F.concat(all_lines, F.array(F.lit(""))), 2, F.size(all_lines)), lambda l: l != "")
    dated = files.withColumn("snapshot_date", F.col("label_date"))
    entries = explode_with_position(dated, ["playlist", "snapshot_date"], body_lines, "idx", "line")
    return entries.select(
        *SNAP_KEY,
        F.col("idx").cast("int").alias("idx"),
        F.substring_index("line", ",", 1).alias("entry_uri"),
        parse_int(F.substring_index("line", ",", -1)).cast("double").alias("popularity"),
    )


def positional_records(responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Lookup records of the given snapshots, numbered across batches.

    For each (playlist_uri, snapshot_date, batch_no) the latest lookup wins;
    records are numbered by batch, then array position, nulls included. The
    numbering uses per-batch offsets from a window over one row per batch.
    """
    wanted = responses.join(snapshots.select("playlist_uri", "snapshot_date"), ["playlist_uri", "snapshot_date"], "left_semi")
    batches = wanted.groupBy("playlist_uri", "snapshot_date", "batch_no").agg(
        F.max_by(F.struct("requested_at", "body"), F.struct("requested_at", "request_id")).alias("b")
    )
    parsed = batches.select(
        "playlist_uri",
        "snapshot_date",
        "batch_no",
        F.col("b.requested_at").alias("requested_at"),
        record_array(F.col("b.body")).alias("records"),
    ).withColumn("n", F.coalesce(F.size("records"), F.lit(0)))
    w = Window.partitionBy("playlist_uri", "snapshot_date").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parsed.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    exploded = explode_with_position(
        offsets, ["playlist_uri", "snapshot_date", "requested_at", "offset"], F.col("records"), "pos", "record"
    )
    fields = F.col("record")
    return exploded.select(
        "playlist_uri",
        "snapshot_date",
        (F.col("offset") + F.col("pos")).cast("int").alias("idx"),
        F.to_date("requested_at").alias("date"),
        fields.getField("uri").alias("uri"),
        *[cast_feature(f, fields.getField(f)).alias(f) for f in FEATURES],
    )


def pair_by_position(objects: DataFrame, registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Record i of a snapshot's lookups paired with entry i of its archived file."""
    entries = snapshot_file_entries(objects)
    names = registry.select("playlist", "playlist_uri")
    files = snapshot_files(objects).select("playlist", F.col("label_date").alias("snapshot_date"))
    snaps = files.join(names, "playlist")
    recs = positional_records(responses, snaps).join(snaps, ["playlist_uri", "snapshot_date"])
    paired = recs.join(entries, [*SNAP_KEY, "idx"], "left")
    return paired.select(
        *SNAP_KEY, "idx", "uri", "entry_uri", "date", *FEATURES, "popularity"
    )


def popularity_check(objects: DataFrame) -> DataFrame:
    """Each archived observation record against its snapshot file's record.

    An observation file pairs with the snapshot file of the same playlist
    with the latest label date on or before its own (a window over one row
    per file), and records pair by record number.
    """
    label_date, dataset, playlist = label_columns()
    files = objects.select("object_key", label_date, dataset, playlist).where(F.col("label_date").isNotNull())
    w = (
        Window.partitionBy("playlist")
        .orderBy("label_date", F.when(F.col("dataset") == "playlist", 0).otherwise(1))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_snapshot = F.last(F.when(F.col("dataset") == "playlist", F.col("object_key")), ignorenulls=True).over(w)
    links = files.withColumn("snapshot_key", latest_snapshot).where(F.col("dataset") == "audiofeatures").select(
        "object_key", "snapshot_key"
    )
    recs = string_records(objects, ["uri", "popularity"])
    obs = recs.join(links, "object_key")
    snap_recs = recs.select(
        F.col("object_key").alias("snapshot_key"),
        "record_no",
        F.col("uri").alias("s_uri"),
        F.col("popularity").alias("s_pop"),
        F.lit(True).alias("found"),
    )
    joined = obs.join(snap_recs, ["snapshot_key", "record_no"], "left")
    same = (F.col("uri") == F.col("s_uri")) & (parse_double("popularity") == parse_double("s_pop"))
    status = (
        F.when(F.col("found").isNull(), F.lit("no_snapshot_row"))
        .when(F.coalesce(same, F.lit(False)), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.select("object_key", "record_no", "snapshot_key", status.alias("status"))


def reconcile(archive_rows: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Position-by-position comparison on snapshots present in both sources."""
    both = archive_rows.select(*SNAP_KEY).distinct().join(page_rows.select(*SNAP_KEY).distinct(), SNAP_KEY)
    cols = ["uri", "track_name", "main_artist", "popularity"]
    a = archive_rows.join(both, SNAP_KEY, "left_semi").select(
        *SNAP_KEY, "pos", F.lit(True).alias("in_a"), *[F.col(c).alias("a_" + c) for c in cols]
    )
    b = page_rows.join(both, SNAP_KEY, "left_semi").select(
        *SNAP_KEY, "pos", F.lit(True).alias("in_b"), *[F.col(c).alias("b_" + c) for c in cols]
    )
    joined = a.join(b, [*SNAP_KEY, "pos"], "full")
    equal = F.lit(True)
    for c in cols:
        equal = equal & F.col("a_" + c).eqNullSafe(F.col("b_" + c))
    status = (
        F.when(F.col("in_b").isNull(), F.lit("only_archive"))
        .when(F.col("in_a").isNull(), F.lit("only_pages"))
        .when(equal, F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.select(*SNAP_KEY, "pos", F.col("a_uri").alias("archive_uri"), F.col("b_uri").alias("pages_uri"), status.alias("status"))
