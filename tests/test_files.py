"""Folders of JSON responses and delimited files, with broken ones among them. All contents are made up."""

import json
import os


from tracklens.plans import files
from tracklens.sinks.tables import read_if_present
from tracklens.schemas import OBSERVATION_HEADER, PLAYLIST_REGISTRY


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def response(number, day, items, hour=5, **more):
    return {
        "unknown": {"a": [1]}, "items": items, "fetch_id": number, "playlist_uri": "p:1", "snapshot_date": day,
        "offset": 0, "limit": 50, "total": len(items), "fetched_at": f"{day}T{hour:02d}:00:00.123456", **more,
    }


def entry(name, **track):
    own = {"name": name, "uri": f"u:{name}", "popularity": 7, "album": {"artists": [{"name": "A"}]}, "artists": [], **track}
    return {"track": own, "added_at": "2024-01-02T23:00:00-08:00"}


def test_json_responses(spark, scratch):
    folder, base = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    registry = spark.createDataFrame([("one", "p:1", None, None, None)], PLAYLIST_REGISTRY)
    odd = 'Qu"ote,\n\\ é 漢 ' + "x" * 5000
    good = [entry(odd), entry("b", popularity="many"), {"track": None}, "no entry", 5, None, entry("c", album="none"), entry("d")]
    put(folder, "1.json", json.dumps(response(1, "2024-05-04", good), indent=2, ensure_ascii=False))
    put(folder, "2.json", json.dumps(response(2, "2024-05-04", [entry("older")], hour=1)))
    put(folder, "3.json", json.dumps(response(3, "2024-05-11", [entry("e")])))
    put(folder, "cut.json", json.dumps(response(4, "2024-05-11", [entry("f")], hour=9))[:-5])
    put(folder, "twice.json", json.dumps(response(5, "2024-05-11", [entry("g")], hour=9)) + " {}")
    put(folder, "no_date.json", json.dumps(response(6, "2024-05-11", [], snapshot_date=None)))
    put(folder, "no_items.json", json.dumps(response(7, "2024-05-11", {}, hour=9)))
    put(folder, "list.json", "[]")
    put(folder, "empty.json", "\n")
    with open(os.path.join(folder, "bytes.json"), "wb") as out:
        out.write(json.dumps(response(8, "2024-05-11", [entry("h")], hour=9)).encode().replace(b'"h"', b'"\xff"'))
    rows = files.ingest_json_responses(spark, folder, registry, base).orderBy("snapshot_date", "pos").collect()
    assert [(r.snapshot_date.isoformat(), r.pos, r.track_name, r.popularity, str(r.date_added)) for r in rows] == [
        ("2024-05-04", 0, odd, 7, "2024-01-02"), ("2024-05-04", 1, "b", None, "2024-01-02"),
        ("2024-05-04", 7, "d", 7, "2024-01-02"), ("2024-05-11", 0, "e", 7, "2024-01-02"),
    ]
    aside = {r.object_key: r.reason for r in spark.read.parquet(f"{base}/quarantined_files").collect()}
    assert aside == {
        "cut.json": "not a JSON object", "twice.json": "not a JSON object", "list.json": "not a JSON object",
        "empty.json": "not a JSON object", "bytes.json": "not a JSON object", "no_date.json": "lacks snapshot_date", "no_items.json": "lacks items",
    }
    bad = read_if_present(spark, f"{base}/quarantined_items")
    assert sorted((r.pos, r.reason) for r in bad.collect()) == [(2, "null_track"), (3, "null_track"), (4, "null_track"), (5, "null_track"), (6, "no_album_artist")]


def test_delimited_observation_files(spark, scratch):
    base, names = os.path.join(scratch, "out"), OBSERVATION_HEADER.split(",")
    values = {name: "1" for name in names} | {"uri": "u;1", "date": "2024-01-06", "tempo": "1.2e2", "duration_ms": "180000"}

    def text(header, *changes):
        quoted = lambda v: f'"{v}"' if ";" in v else v
        return "\r\n".join([";".join(header), *[";".join(quoted({**values, **c}.get(n, "")) for n in header) for c in changes]]) + "\r\n"

    first = os.path.join(scratch, "first")
    put(first, "20240106_audiofeatures_one.csv", text(names, {}, {}, {"energy": "", "key": "x"}))
    put(first, "20240106_audiofeatures_two.csv", text(["extra", *names[::-1]], {"extra": "?", "uri": "u2"}))
    seconds = ["duration_seconds" if n == "duration_ms" else n for n in names]
    put(first, "20240113_audiofeatures_one.csv", text(seconds, {"duration_seconds": "180.5"}))
    put(first, "20240113_audiofeatures_two.csv", text([n for n in names if n != "mode"], {}))
    put(first, "20240113_playlist_two.csv", text(names, {}))
    put(first, "20249999_audiofeatures_two.csv", text(names, {}))
    load = lambda folder: {
        (r.playlist, r.file_date.isoformat(), r.pos): (r.uri, r.energy, r.key, r.tempo, r.duration_ms)
        for r in files.backfill_archived_observations(spark, folder, base, separator=";").collect()
    }
    found = load(first)
    assert found == {
        ("one", "2024-01-06", 0): ("u;1", 1.0, 1, 120.0, 180000.0), ("one", "2024-01-06", 1): ("u;1", 1.0, 1, 120.0, 180000.0),
        ("one", "2024-01-06", 2): ("u;1", None, None, 120.0, 180000.0), ("two", "2024-01-06", 0): ("u2", 1.0, 1, 120.0, 180000.0),
        ("one", "2024-01-13", 0): ("u;1", 1.0, 1, 120.0, 180500.0),
    }
    aside = lambda: [(r.object_key, r.missing) for r in read_if_present(spark, f"{base}/quarantined_files").collect()]
    assert aside() == [("20240113_audiofeatures_two.csv", "mode")]
    # Loading some files again replaces their rows only, also where none are left.
    second = os.path.join(scratch, "second")
    put(second, "20240106_audiofeatures_one.csv", text(names, {"uri": "new"}))
    put(second, "20240113_audiofeatures_one.csv", text(names))
    put(second, "20240113_audiofeatures_two.csv", text(names, {"uri": "mended"}))
    found = {key: row for key, row in found.items() if key[0] == "two"}
    found["one", "2024-01-06", 0] = ("new", 1.0, 1, 120.0, 180000.0)
    found["two", "2024-01-13", 0] = ("mended", 1.0, 1, 120.0, 180000.0)
    assert load(second) == found and load(second) == found and aside() == []
