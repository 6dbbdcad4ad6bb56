"""Stays, turnover, trendsetters and spread genres on invented rows."""

import datetime
import random

import numpy as np
import pytest

from tracklens.operators import genres, listings


def day(n):
    return datetime.date(2024, 1, 1) + datetime.timedelta(n)


def history(spark, snapshots):
    """snapshots: {(playlist, day number): tracks}"""
    rows = [(p, day(d), u) for (p, d), tracks in snapshots.items() for u in [None, *tracks]]
    return spark.createDataFrame(rows, "playlist string, snapshot_date date, uri string")


def test_stays_give_back_every_snapshot(spark):
    pick = random.Random(3)
    snapshots = {(p, 7 * i + pick.randint(0, 3)): pick.sample("abcdef", pick.randint(0, 5)) for p in "xyz" for i in range(8)}
    rows = history(spark, snapshots)
    got = listings.stays(rows.unionAll(rows)).collect()
    back = {(p, day(d)): set() for p, d in snapshots}
    for stay in got:
        dates = sorted(d for p, d in back if p == stay.playlist)
        inside = [d for d in dates if stay.entered_on <= d <= stay.last_on]
        assert len(inside) == stay.snapshots and stay.known_start == (stay.entered_on > dates[0])
        assert stay.left_on == next((d for d in dates if d > stay.last_on), None)
        for d in inside:
            assert stay.uri not in back[stay.playlist, d]
            back[stay.playlist, d].add(stay.uri)
        assert stay.left_on is None or stay.uri not in snapshots[stay.playlist, (stay.left_on - day(0)).days]
    assert back == {(p, day(d)): set(tracks) for (p, d), tracks in snapshots.items()}


def test_archived_snapshots_count_before_the_first_landed_one(spark):
    archived = history(spark, {("p", 0): "a", ("p", 5): "b", ("old", 9): "c"})
    landed = history(spark, {("p", 5): "", ("p", 8): "d"})
    got = {tuple(r) for r in listings.archive_then_landed(archived, landed).where("uri is not null").collect()}
    assert got == {("p", day(0), "a"), ("old", day(9), "c"), ("p", day(8), "d")}


def test_survival_counts_unfinished_stays(spark):
    rows = history(spark, {("p", 0): "z", ("p", 10): "abcd", ("p", 20): "bcd", ("p", 30): "cde", ("p", 40): "d"})
    got = [tuple(r) for r in listings.survival(listings.stays(rows), spark.createDataFrame([("q", "pop")], "playlist string, genre string")).orderBy("days").collect()]
    # a and e last 10 days, b 20, c 30, and d is still listed after 30.
    assert got == [("unknown", 10, 5, 2, pytest.approx(0.6)), ("unknown", 20, 3, 1, pytest.approx(0.4)), ("unknown", 30, 2, 1, pytest.approx(0.2))]


def test_trendsetters(spark):
    rows = history(
        spark,
        {("p", 0): "", ("p", 1): "abcd", ("q", 0): "c", ("q", 4): "ab", ("r", 0): "", ("r", 1): "b", ("r", 9): "a", ("none", 3): ""},
    )
    got = {r.playlist: tuple(r)[1:] for r in listings.trendsetters(rows).collect()}
    # p is first with a alone; b has two pioneers, q had c from the start, and nobody else lists d.
    assert got == {"p": (4, 1, 1, 3), "q": (2, 0, 2, None), "r": (2, 0, 1, None), "none": (0, 0, 0, None)}


def test_spread_genres_solve_the_equations(spark):
    pick = random.Random(5)
    labels = {f"p{i}": ["pop", "jazz", None, None][i % 4] for i in range(24)}
    tracks = {p: set(pick.sample(range(60), pick.randint(1, 6))) for p in labels}
    # A chain far from any known genre, two playlists apart from all others, and a tie.
    labels |= {f"chain{i}": None if i else "rock" for i in range(9)} | {"alone1": None, "alone2": None, "even": None, "one": "b", "two": "a"}
    tracks |= {f"chain{i}": {f"c{i}", f"c{i + 1}"} for i in range(9)} | {"alone1": {"x"}, "alone2": {"x", "y"}}
    tracks |= {"even": {"e1", "e2"}, "one": {"e1"}, "two": {"e2"}}
    names, uris = sorted(labels), sorted({t for own in tracks.values() for t in own}, key=str)
    holds = np.array([[t in tracks[p] for t in uris] for p in names], dtype=float)
    unknown = np.array([labels[p] is None for p in names])
    step = 0.5 * unknown[:, None] * (holds / holds.sum(1, keepdims=True)) @ (holds / holds.sum(0)).T
    kinds = sorted({g for g in labels.values() if g})
    scores = np.linalg.solve(np.eye(len(names)) - step, np.array([[labels[p] == g for g in kinds] for p in names], dtype=float))
    listed = spark.createDataFrame([(p, str(t)) for p in names for t in tracks[p] for _ in range(2)], "playlist string, uri string")
    known = spark.createDataFrame(list(labels.items()), "playlist string, genre string")
    got = {r.playlist: r for r in genres.spread_genres(listed, known).collect()}
    assert set(got) == {p for p in names if labels[p] is None}
    for p, row in zip(names, scores):
        if p not in got:
            continue
        assert got[p].tracks == len(tracks[p])
        if row.max() < 1e-12:
            assert got[p].genre is None and got[p].score is None
        else:
            assert got[p].score == pytest.approx(row.max(), rel=1e-5)
            assert got[p].genre == next(g for g, s in zip(kinds, row) if s >= row.max() * (1 - 1e-4))
    assert genres.spread_genres(listed.where("false"), known).count() == 0
