"""Worked examples and edge cases on small rows built by the tests.

All names, URIs and values here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tracklens.operators import catalog as cat
from tracklens.operators import enrich as enr
from tracklens.operators import snapshot as snap
from tracklens.operators import stats
from tracklens.schemas import FEATURE_RESPONSES, PLAYLIST_PAGES, PLAYLIST_REGISTRY

D = dt.date
TS = dt.datetime


def track(uri, name, pop, album_artists, track_artists=None):
    return {
        "uri": uri,
        "name": name,
        "popularity": pop,
        "artists": [{"name": a} for a in (track_artists or [])],
        "album": None if album_artists is None else {"artists": [{"name": a} for a in album_artists]},
    }


def page(fetch_id, uri, day, offset, items, fetched=None, total=None):
    return {
        "fetch_id": fetch_id,
        "playlist_uri": uri,
        "snapshot_date": day,
        "page_offset": offset,
        "page_limit": 2,
        "total": total if total is not None else offset + len(items),
        "fetched_at": fetched or TS(day.year, day.month, day.day, 6),
        "source_key": f"landing/{fetch_id}",
        "items": items,
    }


def registry(spark, rows=(("night", "pl:night"),)):
    return spark.createDataFrame(
        [{"playlist": p, "playlist_uri": u, "genre": None, "market": None, "registered_at": TS(2024, 1, 1)} for p, u in rows],
        PLAYLIST_REGISTRY,
    )


def pages_df(spark, pages):
    return spark.createDataFrame(pages, PLAYLIST_PAGES)


def test_payload_to_snapshot(spark):
    items = [
        {
            "added_at": "2024-01-05T23:30:00-08:00",
            "track": track("track:a", 'Salt, "Live"', 80, ["North, The Band", "Second"], ["Guest"]),
        },
        {"added_at": "2024-01-04T00:00:00Z", "track": track("track:b", "Café", 0, ["Zoë"])},
    ]
    df = snap.snapshot_rows(pages_df(spark, [page(1, "pl:night", D(2024, 1, 6), 0, items)]), registry(spark))
    rows = sorted(df.collect(), key=lambda r: r.pos)
    assert [(r.uri, r.date_added, r.main_artist, r.track_name, r.popularity) for r in rows] == [
        ("track:a", D(2024, 1, 5), "North, The Band", 'Salt, "Live"', 80),
        ("track:b", D(2024, 1, 4), "Zoë", "Café", 0),
    ]


def test_bad_items_are_quarantined_and_positions_continue_across_pages(spark):
    day = D(2024, 2, 3)
    first = [
        {"added_at": "2024-02-01T10:00:00Z", "track": None},
        {"added_at": None, "track": track("track:c", "C", None, [])},
    ]
    second = [
        {"added_at": "2024-02-02T10:00:00.123+05:30", "track": track(None, "X", 5, ["A"])},
        {"added_at": "2024-02-02T10:00:00Z", "track": track("track:d", "D\nnewline", 7, ["B"])},
    ]
    pages = pages_df(
        spark,
        [
            page(10, "pl:night", day, 0, first),
            page(11, "pl:night", day, 2, second),
            page(12, "pl:stray", day, 0, second),
            page(13, "pl:night", D(2024, 2, 10), 0, []),
        ],
    )
    reg = registry(spark)
    good = snap.snapshot_rows(pages, reg).collect()
    assert [(r.pos, r.uri, r.track_name) for r in good] == [(3, "track:d", "D\nnewline")]
    bad = sorted((r.playlist_uri, r.pos, r.reason) for r in snap.quarantined_items(pages, reg).collect())
    assert bad == [
        ("pl:night", 0, "null_track"),
        ("pl:night", 1, "no_album_artist"),
        ("pl:night", 2, "null_uri"),
        ("pl:stray", None, "unregistered_playlist"),
    ]
    sizes = {(r.snapshot_date, r.entries, r.quarantined) for r in snap.snapshots(pages, reg).collect()}
    assert sizes == {(day, 1, 3), (D(2024, 2, 10), 0, 0)}


def test_latest_fetch_of_a_page_wins_and_copies_collapse(spark):
    day = D(2024, 3, 2)
    old = [{"added_at": "2024-03-01T00:00:00Z", "track": track("track:e", "E", 10, ["A"])}]
    new = [{"added_at": "2024-03-01T00:00:00Z", "track": track("track:e", "E", 12, ["A"])}]
    pages = pages_df(
        spark,
        [
            page(20, "pl:night", day, 0, old, TS(2024, 3, 2, 6)),
            page(20, "pl:night", day, 0, old, TS(2024, 3, 2, 6)),
            page(21, "pl:night", day, 0, new, TS(2024, 3, 2, 9)),
            page(22, "pl:night", day, 0, old, TS(2024, 3, 2, 9)),
        ],
    )
    rows = snap.snapshot_rows(pages, registry(spark)).collect()
    # Ties on fetched_at go to the larger fetch_id.
    assert [(r.pos, r.popularity) for r in rows] == [(0, 10)]


def responses_df(spark, rows):
    return spark.createDataFrame(rows, FEATURE_RESPONSES)


def record(uri, **over):
    base = {
        "danceability": 0.5,
        "energy": 0.6,
        "key": 5,
        "mode": 1,
        "speechiness": 0.05,
        "acousticness": 0.1,
        "instrumentalness": 1.2e-05,
        "liveness": 0.2,
        "valence": 0.3,
        "tempo": 120.0,
        "duration_ms": 200000,
        "time_signature": 4,
        "loudness": -5.0,
        "type": "audio_features",
        "id": uri.split(":")[-1],
        "uri": uri,
    }
    base.update(over)
    return base


def test_catalog_reads_fields_by_name_and_quarantines_bad_input(spark):
    day = D(2024, 4, 6)
    body1 = json.dumps([record("track:a"), None, dict(reversed(list(record("track:b", energy=None).items())))])
    body2 = '[{"uri": "track:a", "energy": 1e-3'  # made-up truncated body
    body3 = json.dumps([record("track:a", energy=0.9), record("track:a", energy=0.1)])
    rows = [
        {"request_id": 1, "playlist_uri": "pl:night", "snapshot_date": day, "batch_no": 0, "requested_at": TS(2024, 4, 6, 8), "body": body1},
        {"request_id": 1, "playlist_uri": "pl:night", "snapshot_date": day, "batch_no": 0, "requested_at": TS(2024, 4, 6, 8), "body": body1},
        {"request_id": 2, "playlist_uri": "pl:night", "snapshot_date": day, "batch_no": 1, "requested_at": TS(2024, 4, 7, 8), "body": body2},
        {"request_id": 3, "playlist_uri": "pl:night", "snapshot_date": day, "batch_no": 0, "requested_at": TS(2024, 4, 8, 8), "body": body3},
    ]
    responses = responses_df(spark, rows)
    catalog = {r.uri: r for r in cat.feature_catalog(responses).collect()}
    assert set(catalog) == {"track:a", "track:b"}
    # The latest lookup holding the track wins; within it the first record.
    assert catalog["track:a"].energy == 0.9 and catalog["track:a"].lookup_date == D(2024, 4, 8)
    assert catalog["track:a"].instrumentalness == pytest.approx(1.2e-05)
    assert catalog["track:b"].energy is None and catalog["track:b"].tempo == 120.0
    assert catalog["track:b"].key == 5 and catalog["track:b"].duration_ms == 200000.0
    bad = sorted((r.request_id, r.idx, r.reason) for r in cat.quarantined_lookups(responses).collect())
    assert bad == [(1, 1, "null_record"), (2, None, "bad_body")]


def test_enrichment_keeps_repeats_and_sets_aside_unmatched(spark):
    day = D(2024, 5, 4)
    items = [
        {"added_at": "2024-05-01T00:00:00Z", "track": track("track:a", "A", 50, ["X"])},
        {"added_at": "2024-05-01T00:00:00Z", "track": track("track:a", "A", 50, ["X"])},
        {"added_at": "2024-05-01T00:00:00Z", "track": track("track:z", "Z", 5, ["Y"])},
    ]
    rows = snap.snapshot_rows(pages_df(spark, [page(1, "pl:night", day, 0, items)]), registry(spark), with_uri=True)
    responses = responses_df(
        spark,
        [{"request_id": 9, "playlist_uri": "pl:night", "snapshot_date": day, "batch_no": 0, "requested_at": TS(2024, 5, 6, 8), "body": json.dumps([record("track:a")])}],
    )
    catalog = cat.feature_catalog(responses)
    obs = enr.enrich(rows, catalog).collect()
    assert sorted((r.pos, r.date, r.enriched_on, r.popularity) for r in obs) == [
        (0, day, D(2024, 5, 6), 50.0),
        (1, day, D(2024, 5, 6), 50.0),
    ]
    stamped = enr.enrich(rows, catalog, run_date=True).collect()
    assert {(r.snapshot_date, r.date) for r in stamped} == {(day, D(2024, 5, 6))}
    assert [r.pos for r in enr.unmatched_entries(rows, catalog).collect()] == [2]


def test_statistics_example(spark):
    rows = [
        ("track:a", D(2023, 12, 30), 4e-05),
        ("track:b", D(2023, 12, 30), None),
        ("track:a", D(2024, 1, 6), 0.5),
        ("track:b", D(2024, 1, 6), 0.7),
        ("track:c", D(2024, 1, 6), 0.9),
        ("track:a", D(2024, 1, 13), 0.0625),
        ("track:a", D(2024, 1, 20), None),
    ]
    obs = spark.createDataFrame(rows, "uri string, date date, energy double")
    got = {r.date: r for r in stats.profile(obs, ["date"], ["energy"]).collect()}
    assert (got[D(2023, 12, 30)].min_value, got[D(2023, 12, 30)].stddev_value, got[D(2023, 12, 30)].mean_value) == (0.0, None, 0.0)
    assert (got[D(2024, 1, 6)].min_value, got[D(2024, 1, 6)].max_value) == (0.5, 0.9)
    assert got[D(2024, 1, 6)].stddev_value == 0.2 and got[D(2024, 1, 6)].mean_value == 0.7
    assert got[D(2024, 1, 13)].mean_value == 0.063
    # A measure all null on a date keeps its row, with four nulls.
    empty = got[D(2024, 1, 20)]
    assert (empty.min_value, empty.max_value, empty.stddev_value, empty.mean_value) == (None, None, None, None)
    report = stats.measure_report(stats.profile(obs, ["date"], ["energy"]), "energy").collect()
    assert [r.date for r in report] == ["12-30-2023", "01-06-2024", "01-13-2024", "01-20-2024"]


def test_statistics_do_not_depend_on_partitioning_or_time_zone(spark):
    from tests.conftest import data_dir
    from tracklens.plans.core import observations

    root = data_dir("sf0.001")
    obs = observations(spark, root)
    base = sorted(stats.profile(obs, ["date"]).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = sorted(stats.profile(observations(spark, root).repartition(3), ["date"]).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert base == shifted
    for r in stats.measure_stats(obs, ["date"]).collect():
        if r.n:
            assert r.min_value <= r.mean_value + 1e-9 and r.mean_value <= r.max_value + 1e-9


def physical_plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_feature_profile_plan_has_no_python_and_one_shuffle_for_all_measures(spark):
    from tests.conftest import data_dir
    from tracklens.plans.core import feature_profile

    plan = physical_plan(feature_profile(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    obs = spark.range(3).select(F.lit(D(2024, 1, 1)).alias("date"), F.col("id").alias("energy"), (F.col("id") * 2).alias("tempo"))
    assert physical_plan(stats.measure_stats(obs, ["date"], ["energy", "tempo"])).count("Exchange hashpartitioning") == 1


def test_first_match_fails_loudly_and_filter_equals_is_exact(spark):
    from pyspark.errors import PySparkException

    from tracklens.operators import audits

    reg = registry(spark, (("b_list", "pl:b"), ("a_list", "pl:a"), ("A_list", "pl:c")))
    reg = reg.withColumn("genre", F.when(F.col("playlist") != "A_list", F.lit("mixed")))
    assert audits.first_match(reg, "genre", "mixed", "playlist_uri", "playlist").collect()[0][0] == "pl:a"
    assert [r[0] for r in audits.filter_equals(reg, "playlist", "A_list", "playlist_uri").collect()] == ["pl:c"]
    assert audits.filter_equals(reg, "playlist", " a_list", "playlist_uri").count() == 0
    with pytest.raises(PySparkException):
        audits.first_match(reg, "genre", "jazz", "playlist_uri", "playlist").collect()


def test_landing_delay_ignores_the_session_time_zone(spark):
    from tracklens.operators import audits

    day = D(2024, 3, 10)
    pages = pages_df(spark, [page(1, "pl:night", day, 0, [], TS(2024, 3, 10, 12)), page(2, "pl:night", day, 0, [], TS(2024, 3, 11, 13))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A daylight-saving change happens on this day in this zone.
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = audits.landing_delay(pages).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.pages, row.late_pages, row.max_delay_hours) == (2, 1, 37.0)


def test_strict_flattening_fails_on_a_bad_item(spark):
    from pyspark.errors import PySparkException

    good = [{"added_at": "2024-06-01T00:00:00Z", "track": track("track:a", "A", 1, ["X"])}]
    bad = good + [{"added_at": "2024-06-01T00:00:00Z", "track": None}]
    ok = pages_df(spark, [page(1, "pl:night", D(2024, 6, 1), 0, good)])
    assert snap.snapshot_rows(ok, registry(spark), on_error="fail").count() == 1
    with pytest.raises(PySparkException):
        snap.snapshot_rows(pages_df(spark, [page(2, "pl:night", D(2024, 6, 1), 0, bad)]), registry(spark), on_error="fail").collect()
    with pytest.raises(ValueError):
        snap.snapshot_rows(ok, registry(spark), on_error="skip")


def test_a_body_that_is_not_a_json_array_is_unparsable(spark):
    # Made-up bodies: a lone object, a JSON null and an empty array.
    day = D(2024, 7, 6)
    rows = [
        {"request_id": i, "playlist_uri": "pl:night", "snapshot_date": day, "batch_no": 0, "requested_at": TS(2024, 7, 6, 8), "body": b}
        for i, b in enumerate([json.dumps(record("track:a")), "null", "[]", " " + json.dumps([record("track:b")])])
    ]
    responses = responses_df(spark, rows)
    assert [r.uri for r in cat.feature_catalog(responses).collect()] == ["track:b"]
    bad = sorted((r.request_id, r.reason) for r in cat.quarantined_lookups(responses).collect())
    assert bad == [(0, "bad_body"), (1, "bad_body")]


def test_good_records_stay_beside_odd_elements(spark):
    from tracklens.operators import lookups

    # A made-up lookup with a number, a text and a null among its records.
    day = D(2024, 7, 13)
    bodies = [json.dumps([record("track:a"), 5, None, "x"]), json.dumps([record("track:b")]).replace("120.0", '"NaN"')]
    rows = [
        {"request_id": i, "playlist_uri": "pl:night", "snapshot_date": day, "batch_no": 0, "requested_at": TS(2024, 7, 13, 8), "body": b}
        for i, b in enumerate(bodies)
    ]
    responses = responses_df(spark, rows)
    assert sorted(r.uri for r in cat.feature_catalog(responses).collect()) == ["track:a", "track:b"]
    bad = sorted((r.request_id, r.idx, r.reason) for r in cat.quarantined_lookups(responses).collect())
    assert bad == [(0, 1, "no_uri"), (0, 2, "null_record"), (0, 3, "no_uri")]
    got = sorted((r.request_id, r.records, r.null_records, r.bad_records, r.valid) for r in lookups.validate_lookups(responses).collect())
    assert got == [(0, 4, 1, 2, False), (1, 1, 0, 1, False)]
