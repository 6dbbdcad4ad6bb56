"""The archive readers agree with Python's csv module and plain string splitting.

Bodies come from the test tables and from rows made up for the tests.
"""

import csv
import io

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tracklens.schemas import STORED_OBJECTS
from tracklens.sources import archive


def stored(scale="sf0.01"):
    return pq.read_table(f"{data_dir(scale)}/stored_objects.parquet").to_pylist()


def expected_lines(body):
    if body == "":
        return []
    text = body[:-2] if body.endswith("\r\n") else body[:-1] if body.endswith("\n") else body
    return [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]


def test_lines_match_plain_splitting(spark):
    objects = spark.createDataFrame(stored(), STORED_OBJECTS)
    got = sorted((r.bucket, r.object_key, r.line_no, r.line) for r in archive.lines(objects).collect())
    want = sorted(
        (o["bucket"], o["object_key"], i, line) for o in stored() for i, line in enumerate(expected_lines(o["body"]))
    )
    assert got == want


def python_records(body):
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_snapshot_records_match_python_csv(spark, scale):
    objs = [o for o in stored(scale) if o["bucket"] == "snapshots-playlist" and o["object_key"].endswith(".csv")]
    objects = spark.createDataFrame(stored(scale), STORED_OBJECTS)
    got = sorted(tuple(r) for r in archive.snapshot_strings(objects).collect())
    want = []
    for o in objs:
        rows = python_records(o["body"])
        if not rows:
            continue
        header = rows[0]
        for n, rec in enumerate(rows[1:], start=1):
            value = dict(zip(header, rec))
            fields = [value.get(f) for f in archive.SNAPSHOT_FIELDS]
            want.append((o["object_key"], n, *[None if v == "" else v for v in fields]))
    assert got == sorted(want)


def test_made_up_bodies(spark):
    # Made-up file bodies: quoted commas, doubled quotes, a newline inside a
    # quoted title, LF and CRLF line ends, a blank line and no final line end.
    bodies = {
        "20240105_playlist_mix_a.csv": 'uri,date_added,main_artist,track_name,popularity\r\n'
        't:1,2024-01-01,"Band, The","Say ""hi""",5\r\n'
        't:2,,Solo,"two\r\nlines",87\r\n'
        '\r\n'
        't:3,2024-01-02, spaced ,plain,9',
        "20240106_playlist_mix_a.csv": "uri,date_added,main_artist,track_name,popularity\n",
        "20240230_playlist_mix_a.csv": "uri,date_added,main_artist,track_name,popularity\n",
        "20240107_playlist_mix_a.CSV": "x\n",
    }
    rows = [{"object_key": k, "bucket": "snapshots-playlist", "last_modified": None, "size": len(b), "body": b} for k, b in bodies.items()]
    objects = spark.createDataFrame(rows, STORED_OBJECTS)
    recs = sorted(tuple(r) for r in archive.snapshot_strings(objects).collect())
    assert recs == [
        ("20240105_playlist_mix_a.csv", 1, "t:1", "2024-01-01", "Band, The", 'Say "hi"', "5"),
        ("20240105_playlist_mix_a.csv", 2, "t:2", None, "Solo", "two\r\nlines", "87"),
        ("20240105_playlist_mix_a.csv", 3, "t:3", "2024-01-02", " spaced ", "plain", "9"),
    ]
    labels = sorted(r.object_key for r in archive.labels(objects).collect())
    assert labels == ["20240105_playlist_mix_a.csv", "20240106_playlist_mix_a.csv"]
    last = {(r.line_no, r.uri, r.popularity) for r in archive.first_last_fields(objects).collect()}
    assert (2, "t:2", None) in last and (3, 'lines"', 87) in last and (1, "t:1", 5) in last
    status = {r.object_key: (r.status, r.data_lines) for r in archive.header_check(objects).collect()}
    assert status["20240105_playlist_mix_a.csv"] == ("ok", 4)
    assert status["20240106_playlist_mix_a.csv"] == ("ok", 0)


def test_label_round_trip(spark):
    from tracklens.functions.columns import dataset_label

    objects = spark.createDataFrame(stored("sf0.1"), STORED_OBJECTS)
    decoded = archive.labels(objects)
    rebuilt = decoded.select("object_key", dataset_label("label_date", "dataset", "playlist").alias("again")).collect()
    assert rebuilt and all(r.object_key == r.again for r in rebuilt)
    for r in decoded.collect():
        assert f"{r.label_date:%Y%m%d}_{r.dataset}_{r.playlist}.csv" == r.object_key


def test_observation_files_with_another_header_are_set_aside(spark):
    # Made-up observation files: one with the expected header, one whose
    # duration column carries another name.
    good = archive.OBSERVATION_FIELDS
    bad = [("duration_seconds" if f == "duration_ms" else f) for f in good]
    row = "t:1,2024-01-02,0.5,0.6,5,1,0.05,0.1,1.2e-05,0.2,0.3,120.0,201.5,4,87.0"
    rows = [
        {"object_key": "20240102_audiofeatures_mix_a.csv", "bucket": "snapshots-features", "last_modified": None, "size": 1, "body": ",".join(good) + "\r\n" + row + "\r\n"},
        {"object_key": "20240103_audiofeatures_mix_a.csv", "bucket": "snapshots-features", "last_modified": None, "size": 1, "body": ",".join(bad) + "\r\n" + row + "\r\n"},
    ]
    objects = spark.createDataFrame(rows, STORED_OBJECTS)
    typed = archive.observation_typed(objects).collect()
    assert [(r.object_key, r.instrumentalness, r.duration_ms, r.key, r.popularity) for r in typed] == [
        ("20240102_audiofeatures_mix_a.csv", 1.2e-05, 201.5, 5, 87.0)
    ]
    set_aside = archive.observation_typed(objects, quarantine=True).collect()
    assert [(r.object_key, r.reason) for r in set_aside] == [("20240103_audiofeatures_mix_a.csv", "header_mismatch")]


def labelled(key):
    import datetime as dt
    import re

    m = re.fullmatch(r"([0-9]{8})_(playlist|audiofeatures)_([a-z0-9_]+)\.csv", key)
    if not m:
        return None
    try:
        day = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None
    return day, m.group(2), m.group(3)


def python_files(objs, bucket):
    """{object_key: list of dict records} for the CSV objects of a bucket."""
    out = {}
    for o in objs:
        if o["bucket"] != bucket or not o["object_key"].endswith(".csv"):
            continue
        rows = python_records(o["body"])
        if rows:
            out[o["object_key"]] = [dict(zip(rows[0], r)) for r in rows[1:]]
        else:
            out[o["object_key"]] = []
    return out


def as_int(text):
    text = (text or "").strip(" \t\r\n")
    return int(text) if text.lstrip("+-").isdigit() and -(2**31) <= int(text) < 2**31 else None


def test_typed_observation_scan_matches_python(spark):
    import datetime as dt

    objs = stored("sf0.01")
    want = {}
    for key, recs in python_files(objs, "snapshots-features").items():
        body = next(o["body"] for o in objs if o["object_key"] == key and o["bucket"] == "snapshots-features")
        rows = python_records(body)
        if not rows or ",".join(rows[0]) != ",".join(archive.OBSERVATION_FIELDS):
            continue
        for n, r in enumerate(recs, start=1):
            def num(f):
                try:
                    return float(r[f]) if r.get(f) not in (None, "") else None
                except ValueError:
                    return None
            want[(key, n)] = (
                r.get("uri") or None,
                dt.date.fromisoformat(r["date"]) if r.get("date") else None,
                num("energy"),
                as_int(r.get("key")),
                num("duration_ms"),
                num("popularity"),
            )
    objects = spark.createDataFrame(objs, STORED_OBJECTS)
    got = {
        (r.object_key, r.record_no): (r.uri, r.date, r.energy, r.key, r.duration_ms, r.popularity)
        for r in archive.observation_typed(objects).collect()
    }
    assert got == want and want


def test_stray_quotes_follow_common_csv_rules(spark):
    from pyspark.sql import functions as F

    from tracklens.functions import csv_text

    # Made-up bodies: a quote inside an unquoted field, text after a closing
    # quote, doubled quotes, and a quoted line break.
    bodies = ['x,"a"b,c\n', 'a,b"c,d\r\ne,"f,g",h\r\n', 'x,"y""z",w\ni,j k"l,m"\n', 'p,"two\nlines",q']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = df.select("i", F.transform(csv_text.csv_records(F.col("body")), csv_text.csv_fields).alias("recs")).collect()
    for r in got:
        want = [[None if v == "" else v for v in row] for row in python_records(bodies[r.i])]
        assert [list(x) for x in r.recs] == want
