"""Landed audio-feature lookups to a typed, dated feature catalog.

A lookup row holds the raw JSON response for up to 100 tracks. The body is
parsed once with ``from_json`` into an array of records whose fields are all
read as text, by name and whatever their order; each field is then cast to
its stored type, so a value that is not a number nulls only its own field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.functions.columns import cast_feature, explode_with_position
from tracklens.schemas import FEATURES

# Every record field is read as text first and cast afterwards, so a value
# that is not a number only nulls its own field.
RECORD_TEXT = T.StructType(
    [T.StructField("uri", T.StringType())] + [T.StructField(f, T.StringType()) for f in FEATURES]
)

# The same record with its features as JSON numbers; text such as "0.5" is none and gives null.
RECORD_NUMBERS = T.StructType(
    [T.StructField("uri", T.StringType())] + [T.StructField(f, T.DoubleType()) for f in FEATURES]
)

REQUEST_COLUMNS = ["request_id", "playlist_uri", "snapshot_date", "batch_no", "requested_at"]


def record_array(body: Column, record: T.StructType = RECORD_TEXT) -> Column:
    """A lookup body as an array of records, or null unless it is a JSON array.

    ``from_json`` would wrap a lone JSON object into a one-element array, so
    the body must open with '[' to count as a response. It also gives up on a
    whole array for one element that is no object; such bodies are read again
    element by element, and the odd element becomes a record without fields.
    """
    no_fields = F.from_json(F.lit("{}"), record)
    one_by_one = F.transform(
        F.from_json(body, T.ArrayType(T.StringType())),
        lambda element: F.when(element.startswith("{"), F.from_json(element, record)).when(
            element.isNotNull(), no_fields
        ),
    )
    return F.when(body.rlike(r"^\s*\["), F.coalesce(F.from_json(body, T.ArrayType(record)), one_by_one))


def parsed_records(responses: DataFrame) -> DataFrame:
    """Each lookup with its body as an array of text-field records (null if unparsable)."""
    return responses.select(*REQUEST_COLUMNS, record_array(F.col("body")).alias("records"))


def lookup_records(responses: DataFrame) -> DataFrame:
    """One row per record of each lookup, in array order.

    Columns: the request columns, ``idx`` (0-based array position), ``is_null``
    (the record is JSON null), ``uri`` and the 12 typed features, plus
    ``raw`` (the record's fields as text, for validation). Repeated copies of
    a request are not removed here.
    """
    exploded = explode_with_position(parsed_records(responses), REQUEST_COLUMNS, F.col("records"), "idx", "raw")
    return exploded.select(
        *REQUEST_COLUMNS,
        "idx",
        F.col("raw").isNull().alias("is_null"),
        F.col("raw.uri").alias("uri"),
        *[cast_feature(f, F.col("raw").getField(f)).alias(f) for f in FEATURES],
        "raw",
    )


def valid_records(responses: DataFrame) -> DataFrame:
    """Non-null records that name a track, with ``lookup_date``."""
    records = lookup_records(responses)
    keep = [c for c in records.columns if c not in ("raw", "is_null")]
    return records.where(~F.col("is_null") & F.col("uri").isNotNull()).select(
        *keep, F.to_date("requested_at").alias("lookup_date")
    )


def feature_catalog(responses: DataFrame) -> DataFrame:
    """One typed feature row per (playlist_uri, snapshot_date, uri).

    The record comes from the lookup with the latest ``requested_at`` that
    holds the track (ties: larger ``request_id``), and within it the first
    record for the track. A grouped ``max_by`` keeps only the winner per map
    task before the shuffle, and copies of one request collapse for free.
    """
    records = valid_records(responses)
    winner = F.max_by(
        F.struct("lookup_date", *FEATURES),
        F.struct("requested_at", "request_id", (-F.col("idx")).alias("first")),
    )
    return (
        records.groupBy("playlist_uri", "snapshot_date", "uri")
        .agg(winner.alias("w"))
        .select("playlist_uri", "snapshot_date", "uri", "w.*")
    )


def quarantined_lookups(responses: DataFrame) -> DataFrame:
    """Lookups and records that cannot enter the catalog, with the reason.

    A body that is not a JSON array gives one row with a null ``idx``
    ('bad_body'); a null record gives 'null_record', a record without a track
    URI 'no_uri'. Repeated copies of a request count once; only what is set
    aside is compared for that, not the bodies.
    """
    bodies = parsed_records(responses)
    bad_bodies = bodies.where(F.col("records").isNull()).select(
        *REQUEST_COLUMNS, F.lit(None).cast("int").alias("idx"), F.lit("bad_body").alias("reason")
    )
    records = lookup_records(responses)
    bad_records = records.select(
        *REQUEST_COLUMNS,
        "idx",
        F.when(F.col("is_null"), F.lit("null_record"))
        .when(F.col("uri").isNull(), F.lit("no_uri"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    return bad_bodies.dropDuplicates(["request_id"]).unionByName(bad_records.dropDuplicates(["request_id", "idx"]))
