"""Jobs that load folders of files into stored tables.

``base`` names the folder of the stored tables; a second run with the same one
replaces what the same files held before. Without it a fresh folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.planning import unique_subdir
from tracklens.operators import snapshot as snap
from tracklens.schemas import FEATURE_BUCKET, OBSERVATION_HEADER, SNAPSHOT_COLUMNS
from tracklens.sinks.tables import read_if_present, replace_groups
from tracklens.sources import archive
from tracklens.sources.files import playlist_responses, whole_files

HISTORY_COLUMNS = ["playlist", "file_date", "pos", *OBSERVATION_HEADER.split(",")]


def ingest_json_responses(spark: SparkSession, folder: str, registry: DataFrame, base: str | None = None) -> DataFrame:
    """Raw JSON playlist responses, one document a file, as dated snapshot rows.

    Writes the snapshot table and two quarantine tables: files that are no
    response, by name, and items that cannot become rows, with the reason.
    Returns the snapshot table.
    """
    base = base or unique_subdir(spark, "responses")
    found = playlist_responses(spark, folder)
    # Files are read and parsed once; every table is derived from what was found in them.
    parsed = unique_subdir(spark, "parsed-responses")
    found.write.parquet(parsed)
    stored = spark.read.schema(found.schema).parquet(parsed)
    pages = stored.where("reason is null").drop("reason")
    aside = stored.where("reason is not null").select(F.col("source_key").alias("object_key"), "reason")
    aside.write.mode("overwrite").parquet(f"{base}/quarantined_files")
    dates = pages.select("snapshot_date")
    bad = snap.quarantined_items(pages, registry)
    replace_groups(bad, f"{base}/quarantined_items", "snapshot_date", ["snapshot_date"], dates)
    replace_groups(snap.snapshot_rows(pages, registry), f"{base}/snapshots", "snapshot_date", ["snapshot_date"], dates)
    return read_if_present(spark, f"{base}/snapshots").select(*SNAPSHOT_COLUMNS)


def backfill_archived_observations(spark: SparkSession, folder: str, base: str | None = None, separator: str = ",") -> DataFrame:
    """A folder of legacy observation files as the observation history, keyed by playlist, file date and position.

    Writes the history and a quarantine table of the files that lack a column.
    Each file owns the rows of its playlist and date: loading it again replaces
    them and nothing else. Returns the history.
    """
    base = base or unique_subdir(spark, "archived-observations")
    files = whole_files(spark, folder).withColumn("bucket", F.lit(FEATURE_BUCKET))
    rows, aside = archive.observation_files(files, separator)
    loaded = archive.labels(files).where("dataset = 'audiofeatures'").select("playlist", F.col("label_date").alias("file_date"))
    for table, path in ((aside, "quarantined_files"), (rows, "observation_history")):
        replace_groups(table, f"{base}/{path}", "file_date", ["file_date", "playlist"], loaded)
    return read_if_present(spark, f"{base}/observation_history").select(*HISTORY_COLUMNS)
