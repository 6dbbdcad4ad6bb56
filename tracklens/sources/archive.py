"""Reading the legacy CSV archive held in the ``stored_objects`` table.

Each stored object is one row with the file's whole text. Lines and CSV
records are cut out within that row (see ``functions.csv_text``), so a
file never needs a shuffle or a per-file ordering step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.columns import explode_with_position, has_suffix, parse_double, parse_int
from tracklens.functions.csv_text import csv_records, field_by_name, separated_fields, text_lines
from tracklens.schemas import (
    FEATURE_BUCKET,
    INT_FEATURES,
    OBSERVATION_HEADER,
    SNAPSHOT_BUCKET,
    SNAPSHOT_HEADER,
)

SNAPSHOT_FIELDS = SNAPSHOT_HEADER.split(",")
OBSERVATION_FIELDS = OBSERVATION_HEADER.split(",")

# yyyyMMdd_DATASET_PLAYLIST.csv, the naming of archived files.
LABEL_PATTERN = r"^([0-9]{8})_(playlist|audiofeatures)_([a-z0-9_]+)\.csv$"


def csv_objects(objects: DataFrame) -> DataFrame:
    """Objects named like CSV files: key ends in '.csv', case-sensitive."""
    return objects.where(has_suffix("object_key", ".csv"))


def lines(objects: DataFrame) -> DataFrame:
    """One row per text line: bucket, object_key, line_no (0 = header), line."""
    exploded = explode_with_position(objects, ["bucket", "object_key"], text_lines(F.col("body")), "line_no", "line")
    return exploded.select("bucket", "object_key", F.col("line_no").cast("int").alias("line_no"), "line")


def data_lines(objects: DataFrame) -> DataFrame:
    """Lines after each CSV file's first line, blank lines left out."""
    return lines(csv_objects(objects)).where((F.col("line_no") > 0) & (F.col("line") != ""))


def first_last_fields(objects: DataFrame) -> DataFrame:
    """Track URI and popularity from archived snapshot lines by first and last comma."""
    snap_lines = data_lines(objects.where(F.col("bucket") == SNAPSHOT_BUCKET))
    return snap_lines.select(
        "object_key",
        "line_no",
        F.substring_index("line", ",", 1).alias("uri"),
        parse_int(F.substring_index("line", ",", -1)).alias("popularity"),
    )


def label_columns(key: str = "object_key") -> tuple:
    """(label_date, dataset, playlist) decoded from a file name column.

    All three are null unless the whole name follows the naming and its
    digits form a real date (a name like 20240230 does not).
    """
    parts = [F.regexp_extract(key, LABEL_PATTERN, i) for i in (1, 2, 3)]
    parsed = F.try_to_date(parts[0], "yyyyMMdd")
    valid = F.col(key).rlike(LABEL_PATTERN) & (F.date_format(parsed, "yyyyMMdd") == parts[0])
    return (
        F.when(valid, parsed).alias("label_date"),
        F.when(valid, parts[1]).alias("dataset"),
        F.when(valid, parts[2]).alias("playlist"),
    )


def labels(objects: DataFrame) -> DataFrame:
    """Date, dataset and playlist decoded from archived file names."""
    return objects.select("bucket", "object_key", *label_columns()).where(F.col("label_date").isNotNull())


def header_check(objects: DataFrame) -> DataFrame:
    """Status of each CSV file's header against its dataset's expected header."""
    files = csv_objects(objects)
    all_lines = text_lines(F.col("body"))
    expected = (
        F.when(F.col("bucket") == SNAPSHOT_BUCKET, F.lit(SNAPSHOT_HEADER))
        .when(F.col("bucket") == FEATURE_BUCKET, F.lit(OBSERVATION_HEADER))
    )
    header = F.get(all_lines, 0)
    rest = F.filter(F.slice(F.concat(all_lines, F.array(F.lit(""))), 2, F.size(all_lines)), lambda l: l != "")
    return files.select(
        "bucket",
        "object_key",
        F.when(F.col("body") == "", F.lit("empty"))
        .when(header == expected, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
        F.size(rest).cast("long").alias("data_lines"),
    )


def records(objects: DataFrame, separator: str = ",") -> DataFrame:
    """One row per CSV data record: bucket, object_key, record_no (1-based),
    ``header`` (field names) and ``fields`` (unquoted text)."""
    parsed = objects.select("bucket", "object_key", csv_records(F.col("body"), separator).alias("recs")).select(
        "bucket", "object_key", "recs", separated_fields(F.get(F.col("recs"), 0), separator).alias("header")
    )
    data = F.slice(F.concat(F.col("recs"), F.array(F.lit(""))), 2, F.greatest(F.size("recs") - 1, F.lit(0)))
    with_header = explode_with_position(parsed, ["bucket", "object_key", "header"], data, "i", "rec")
    return with_header.select(
        "bucket",
        "object_key",
        (F.col("i") + 1).cast("int").alias("record_no"),
        "header",
        separated_fields(F.col("rec"), separator).alias("fields"),
    )


def string_records(objects: DataFrame, names: list[str]) -> DataFrame:
    """CSV records of the given objects as text, fields ``names`` bound by header name."""
    recs = records(csv_objects(objects))
    return recs.select(
        "bucket",
        "object_key",
        "record_no",
        *[field_by_name(F.col("header"), F.col("fields"), f).alias(f) for f in names],
    )


def snapshot_strings(objects: DataFrame) -> DataFrame:
    """Archived snapshot records as text, bound by header name."""
    snaps = objects.where(F.col("bucket") == SNAPSHOT_BUCKET)
    return string_records(snaps, SNAPSHOT_FIELDS).drop("bucket")


def observation_typed(objects: DataFrame, quarantine: bool = False) -> DataFrame:
    """Archived observation records with typed columns.

    Files whose header is not exactly the observation header are left out;
    with ``quarantine`` the result is instead those files, one row each, with
    their header.
    """
    files = csv_objects(objects.where(F.col("bucket") == FEATURE_BUCKET))
    # One test on the raw first line decides, so no file is both read and set aside.
    exact = F.coalesce(F.regexp_extract("body", r"\A([^\r\n]*+)", 1) == OBSERVATION_HEADER, F.lit(False))
    if quarantine:
        return files.where(~exact).select(
            "object_key", F.get(csv_records(F.col("body")), 0).alias("header"), F.lit("header_mismatch").alias("reason")
        )
    return records(files.where(exact)).select(
        "object_key", "record_no", *[typed_field(f).alias(f) for f in OBSERVATION_FIELDS]
    )


def typed_field(name: str) -> Column:
    """A field of an observation record, found by its header name and typed."""
    text = field_by_name(F.col("header"), F.col("fields"), name)
    if name == "uri":
        return text
    if name == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if name in INT_FEATURES:
        return parse_int(text)
    return parse_double(text)


def observation_files(objects: DataFrame, separator: str = ",") -> tuple[DataFrame, DataFrame]:
    """Observations of archived files whatever the order of their columns, and the files set aside.

    ``objects`` has columns bucket, object_key and body; files count when their
    name is that of an observation file. Columns bind by exact header name and
    extra ones are ignored; duration_seconds stands in for a missing duration_ms.
    The first result has one row per record with the playlist and date of the
    file name and the record's position; the second names each file that lacks a
    column, with the missing names.
    """
    label_date, dataset, playlist = label_columns()
    named = objects.select("bucket", "object_key", "body", label_date, dataset, playlist).where("dataset = 'audiofeatures'")
    header = F.coalesce(separated_fields(F.get(csv_records(F.col("body"), separator), 0), separator), F.array().cast("array<string>"))
    missing = F.array_except(F.array(*[F.lit(f) for f in OBSERVATION_FIELDS]), F.col("header"))
    seconds = F.array_contains("header", "duration_seconds")
    missing = F.when(seconds, F.array_remove(missing, "duration_ms")).otherwise(missing)
    judged = named.withColumn("header", header).withColumn("missing", missing)
    aside = judged.where(F.size("missing") > 0).select(
        "object_key", "playlist", F.col("label_date").alias("file_date"), F.array_join("missing", ",").alias("missing")
    )
    in_seconds = ~F.array_contains("header", "duration_ms")
    value = {f: typed_field(f) for f in OBSERVATION_FIELDS}
    value["duration_ms"] = F.when(in_seconds, typed_field("duration_seconds") * 1000).otherwise(value["duration_ms"])
    label_date, _, playlist = label_columns()
    rows = records(judged.where(F.size("missing") == 0), separator).select(
        playlist,
        label_date.alias("file_date"),
        (F.col("record_no") - 1).cast("int").alias("pos"),
        *[column.alias(f) for f, column in value.items()],
    )
    return rows, aside


def backfill_snapshots(objects: DataFrame) -> DataFrame:
    """Archived snapshot files as snapshot rows, playlist and date from the file name."""
    label_date, dataset, playlist = label_columns()
    recs = snapshot_strings(objects).select("*", label_date, dataset, playlist)
    return recs.where(F.col("dataset") == "playlist").select(
        "playlist",
        F.col("label_date").alias("snapshot_date"),
        (F.col("record_no") - 1).cast("int").alias("pos"),
        "uri",
        F.try_to_date("date_added", "yyyy-MM-dd").alias("date_added"),
        "main_artist",
        "track_name",
        parse_int("popularity").alias("popularity"),
    )

