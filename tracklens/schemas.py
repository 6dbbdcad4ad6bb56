"""Column lists and schemas of the playlist-tracking data model.

The model is a periodic snapshot fact table: every run records a playlist
again, so the snapshot table is keyed by (playlist, snapshot_date, pos) and
the observation table by (playlist, date, pos).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 audio features of a lookup record, in the order the legacy
# observation files list them.
FEATURES = [
    "danceability",
    "energy",
    "key",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
]

# Features stored as integers; all others are doubles.
INT_FEATURES = ["key", "mode", "time_signature"]

# The 13 measures profiled per date: the 12 features plus popularity.
MEASURES = FEATURES + ["popularity"]

# Header lines of the two archived CSV datasets.
SNAPSHOT_HEADER = "uri,date_added,main_artist,track_name,popularity"
OBSERVATION_HEADER = (
    "uri,date,danceability,energy,key,mode,speechiness,acousticness,"
    "instrumentalness,liveness,valence,tempo,duration_ms,time_signature,popularity"
)

# Buckets of the legacy object store.
SNAPSHOT_BUCKET = "snapshots-playlist"
FEATURE_BUCKET = "snapshots-features"


def feature_type(name: str) -> T.DataType:
    return T.IntegerType() if name in INT_FEATURES else T.DoubleType()


ARTIST = T.StructType([T.StructField("name", T.StringType())])

ITEM = T.StructType(
    [
        T.StructField("added_at", T.StringType()),
        T.StructField(
            "track",
            T.StructType(
                [
                    T.StructField("uri", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("popularity", T.IntegerType()),
                    T.StructField("artists", T.ArrayType(ARTIST)),
                    T.StructField(
                        "album",
                        T.StructType([T.StructField("artists", T.ArrayType(ARTIST))]),
                    ),
                ]
            ),
        ),
    ]
)

PLAYLIST_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("playlist_uri", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

PLAYLIST_REGISTRY = T.StructType(
    [
        T.StructField("playlist", T.StringType()),
        T.StructField("playlist_uri", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)

FEATURE_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("playlist_uri", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

STORED_OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("size", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

OBJECT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("object_size", T.LongType()),
        T.StructField("sequencer", T.StringType()),
    ]
)

TABLES = {
    "playlist_pages": PLAYLIST_PAGES,
    "playlist_registry": PLAYLIST_REGISTRY,
    "feature_responses": FEATURE_RESPONSES,
    "stored_objects": STORED_OBJECTS,
    "object_events": OBJECT_EVENTS,
}

# Stored forms of the snapshot and observation tables.
SNAPSHOT_COLUMNS = [
    "playlist",
    "snapshot_date",
    "pos",
    "uri",
    "date_added",
    "main_artist",
    "track_name",
    "popularity",
]

OBSERVATION_COLUMNS = ["playlist", "date", "pos", "uri", "enriched_on"] + FEATURES + ["popularity"]

STATS_COLUMNS = ["date", "feature", "min_value", "max_value", "stddev_value", "mean_value"]
