"""Overlaps, neighbours, suggestions and forecasts against brute force and simpler guesses, on invented rows."""

import collections
import random

import numpy as np
import pytest

from tests.conftest import data_dir
from tracklens.operators import forecast, overlap, similar
from tracklens.plans import core, suggestions
from tracklens.schemas import FEATURES


def brute_partners(sets, count):
    held = collections.defaultdict(set)
    for day, owner, member in sets:
        held[day, owner].add(member)
    found = {}
    for (day, owner), own in held.items():
        shared = [(-len(own & theirs), other, len(own | theirs)) for (d, other), theirs in held.items() if d == day and other != owner and own & theirs]
        for rank, (n, other, union) in enumerate(sorted(shared)[:count], 1):
            found[day, owner, rank] = (other, -n, -n / union)
    return found


@pytest.mark.parametrize("block", [4, 128])
def test_top_partners_equal_brute_force(spark, block):
    pick = random.Random(6)
    sets = set()
    for day in (1, 2):
        for i in range(60):
            # Families with common tracks, a track that everyone has, and one that only loners have.
            family = [f"f{i % 7}-{k}" for k in pick.sample(range(30), pick.randint(1, 12))]
            members = ["loner"] if i % 11 == 0 else ["hit", *family, f"own{i}"]
            sets |= {(day, f"p{i}", m) for m in members}
    sets.add((3, "alone", "x"))
    frame = spark.createDataFrame(sorted(sets), "day int, owner string, member string")
    got = {(r.day, r.owner, r["rank"]): (r.other, r.shared, pytest.approx(r.jaccard)) for r in overlap.top_partners(frame, "day", 5, block).collect()}
    assert got == brute_partners(sets, 5)
    assert overlap.top_partners(frame.where("false"), "day", 5).count() == 0


def test_suggestions_find_hidden_tracks_better_than_popularity(spark):
    pick = random.Random(8)
    listed, hidden = [], {}
    for i in range(80):
        # Made-up tastes: each playlist draws from the tracks of one taste, some tracks more often.
        tracks = sorted({f"t{i % 8}-{int(25 * pick.random() ** 2)}" for _ in range(25)})
        pick.shuffle(tracks)
        hidden[f"p{i}"], kept = set(tracks[:3]), tracks[3:]
        listed += [(0, f"p{i}", track) for track in kept]
    frame = spark.createDataFrame(listed, "all int, owner string, member string")
    hits = sum(row.member in hidden[row.owner] for row in overlap.suggest_members(frame, "all", 10).collect())
    popular = [track for track, _ in collections.Counter(m for _, _, m in listed).most_common()]
    own = collections.defaultdict(set)
    for _, owner, member in listed:
        own[owner].add(member)
    guessed = sum(len(set([t for t in popular if t not in own[p]][:10]) & tracks) for p, tracks in hidden.items())
    assert hits > 2 * guessed and hits > 0.5 * sum(map(len, hidden.values()))


def test_similar_tracks_are_nearest(spark):
    pick = np.random.default_rng(4)
    points = np.vstack([pick.normal(size=(1500, 4)) + 3 * pick.integers(0, 3, (1500, 1)), np.tile([9.0, 9, 9, 9], (200, 1))])
    rows = [(f"u{i}", *map(float, p), 1.0) for i, p in enumerate(points)] + [("missing", None, 1.0, 1.0, 1.0, 1.0)]
    measures = ["a", "b", "c", "d", "same"]
    tracks = spark.createDataFrame(rows, "uri string, a double, b double, c double, d double, same double")
    got = similar.nearest_tracks(tracks, measures, count=10, largest=200).toPandas()
    scaled = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    distances = np.sqrt(((scaled[:, None, :] - scaled[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    limit = np.sort(distances, axis=1)[:, 9]
    a, b = (got[c].str[1:].astype(int).to_numpy() for c in ("uri", "other_uri"))
    assert len(got) == 10 * len(points) and not got.duplicated(["uri", "other_uri"]).any()
    assert np.allclose(got["distance"], distances[a, b], atol=1e-9)
    assert np.mean(got["distance"] <= limit[a] + 1e-9) >= 0.9
    few = similar.nearest_tracks(tracks.limit(3), measures, count=10).toPandas()
    assert sorted(few.groupby("uri").size()) == [2, 2, 2]


def test_forecast_beats_the_mean_and_ignores_the_future(spark):
    root = data_dir("sf0.01")
    observations = core.enrich_snapshot(spark, root).checkpoint()
    rated = observations.where("popularity is not null").toPandas()
    dates = sorted(rated["date"].unique())
    held = dates[-(-len(dates) // 4) * -1 :]
    got = suggestions.popularity_forecast(spark, root).toPandas()
    assert len(got) == rated["date"].isin(held).sum() and got["predicted"].between(0, 100).all()
    mean = rated.loc[~rated["date"].isin(held), "popularity"].mean()
    assert (got["predicted"] - got["actual"]).abs().mean() < 0.5 * (mean - got["actual"]).abs().mean()
    # Other values on the last date leave the forecasts for it as they were.
    changed = observations.withColumn("popularity", observations.popularity * (observations.date != dates[-1]).cast("int"))
    again = forecast.forecast_popularity(changed).toPandas()
    keys = ["playlist", "date", "pos"]
    both = got[got["date"] == dates[-1]].merge(again, on=keys)
    assert len(both) and np.allclose(both["predicted_x"], both["predicted_y"])
    assert forecast.forecast_popularity(observations.where(observations.date == dates[0])).count() == 0


def test_forecast_reads_the_observations_once(spark, scratch):
    rows = [("p", f"2024-01-{day:02d}", pos, f"t{pos}", 10.0 * pos + day) for day in range(1, 9) for pos in range(6)]
    columns = [f"cast(0.1 * pos as double) {name}" for name in FEATURES]
    made_up = spark.createDataFrame(rows, "playlist string, day string, pos int, uri string, popularity double")
    made_up.selectExpr("playlist", "date(day) date", "pos", "uri", "popularity", *columns).write.parquet(f"{scratch}/observations")
    got = forecast.forecast_popularity(spark.read.parquet(f"{scratch}/observations"))
    assert got.count() == 12
    assert not [file for file in got.inputFiles() if scratch in file]


def test_owners_of_many_members_are_compared_in_slices(spark):
    pick = random.Random(3)
    # Made-up lists: one holds every track, the others a few each.
    sets = {(1, "huge", f"t{i}") for i in range(3000)}
    sets |= {(1, f"p{i}", f"t{track}") for i in range(30) for track in pick.sample(range(300), 40)}
    frame = spark.createDataFrame(sorted(sets), "day int, owner string, member string")
    for block in (8, 128):
        found = overlap.top_partners(frame, "day", 5, block, rows=500).collect()
        assert {(r.day, r.owner, r["rank"]): (r.other, r.shared, pytest.approx(r.jaccard)) for r in found} == brute_partners(sets, 5)
