"""Readers for folders of files: JSON playlist responses and delimited text.

Every file is read whole, as one value, so a broken file spoils nothing but
itself and can be named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import parse_int
from tracklens.schemas import ITEM, PLAYLIST_PAGES

# Fields that a response needs to become snapshot rows, and the type of each.
PAGE_FIELDS = {
    "fetch_id": "bigint",
    "playlist_uri": "string",
    "snapshot_date": "date",
    "offset": "int",
    "fetched_at": "timestamp_ntz",
}


def whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder: object_key (the file's name) and body (its text). Spark passes over files of no bytes."""
    return spark.read.format("binaryFile").load(folder).select(
        F.col("_metadata.file_name").alias("object_key"), F.col("content").cast("string").alias("body")
    )


def _items(texts: Column) -> Column:
    """Playlist entries from their texts. A popularity that is no whole number is null and costs nothing else.

    Each step parses one level for all entries, so that no text is parsed once for every field taken from it.
    """
    entries = F.transform(texts, lambda text: F.from_json(text, "added_at string, track string"))
    kind = "uri string, name string, popularity string, artists string, album string"
    tracks = F.transform(
        entries, lambda e: F.struct(e["added_at"].alias("added_at"), F.when(e["track"].startswith("{"), F.from_json(e["track"], kind)).alias("t"))
    )
    artists = lambda value: F.transform(
        F.from_json(value, "array<string>"), lambda artist: F.struct(F.from_json(artist, "name string")["name"].alias("name"))
    )

    def item(entry: Column) -> Column:
        track = entry["t"]
        parsed = F.struct(
            track["uri"].alias("uri"),
            track["name"].alias("name"),
            parse_int(track["popularity"]).alias("popularity"),
            artists(track["artists"]).alias("artists"),
            F.struct(artists(F.from_json(track["album"], "artists string")["artists"]).alias("artists")).alias("album"),
        )
        return F.struct(entry["added_at"].alias("added_at"), F.when(track.isNotNull(), parsed).alias("track")).cast(ITEM)

    return F.transform(tracks, item)


def playlist_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages from a folder of JSON responses, one document a file; ``reason`` tells which files to set aside.

    Fields may come in any order and unknown ones are ignored. A file that is no
    JSON object, or lacks a field of ``PAGE_FIELDS`` or the list of items, has
    a reason; its name is in source_key. Items are parsed one by
    one, so a bad one is left for the item quarantine and costs no other.
    """
    files = whole_files(spark, folder)
    document = F.from_json("body", ", ".join(f"{name} string" for name in [*PAGE_FIELDS, "limit", "total", "items"]))
    # As the only element of an array, a document cannot be followed by anything else.
    alone = F.concat(F.lit("["), "body", F.lit("]"))
    whole = F.from_json(alone, "array<string>")
    valid = F.try_parse_json(alone).isNotNull() & (F.size(whole) == 1) & F.is_valid_utf8("body") & F.col("body").rlike(r"\A\s*\{")
    read = files.select("object_key", F.coalesce(valid, F.lit(False)).alias("valid"), document.alias("d"))
    typed = {name: F.col("d")[name].try_cast(kind) for name, kind in PAGE_FIELDS.items()}
    items = F.when(F.col("d")["items"].startswith("["), F.from_json(F.col("d")["items"], "array<string>"))
    lacking = F.concat_ws(",", *[F.when(column.isNull(), F.lit(name)) for name, column in {**typed, "items": items}.items()])
    reason = F.when(~F.col("valid"), F.lit("not a JSON object")).when(lacking != "", F.concat(F.lit("lacks "), lacking))
    number = lambda name: F.col("d")[name].try_cast("int")
    pages = read.select(
        typed["fetch_id"].alias("fetch_id"),
        typed["playlist_uri"].alias("playlist_uri"),
        typed["snapshot_date"].alias("snapshot_date"),
        typed["offset"].alias("page_offset"),
        number("limit").alias("page_limit"),
        number("total").alias("total"),
        typed["fetched_at"].alias("fetched_at"),
        F.col("object_key").alias("source_key"),
        _items(items).alias("items"),
        reason.alias("reason"),
    )
    return pages.select(*PLAYLIST_PAGES.fieldNames(), "reason")
