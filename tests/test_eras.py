"""Eras against every possible cut of short series, and on the tables."""

import itertools

import numpy as np

from tests.conftest import data_dir
from tracklens.operators.eras import era_starts
from tracklens.plans import long_history


def cheapest_cut(values):
    n = len(values)
    price = np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0.0
    cuts = []
    for chosen in itertools.product([0, 1], repeat=n - 1):
        starts = [0] + [i + 1 for i, cut in enumerate(chosen) if cut]
        parts = np.split(values, starts[1:])
        cuts.append((sum(((p - p.mean()) ** 2).sum() + price for p in parts), len(starts), starts[::-1], starts))
    least = min(cut[0] for cut in cuts)
    return min(cut[1:] for cut in cuts if cut[0] <= least * (1 + 1e-9) + 1e-15)[2]


def test_eras_cost_least_of_all_cuts():
    pick = np.random.default_rng(2)
    for n in range(1, 11):
        for _ in range(12):
            steps = np.repeat(pick.integers(0, 4, n), pick.integers(1, 5, n))[:n].astype(float)
            for values in (steps, steps + pick.normal(0, 0.2, n)):
                assert era_starts(values) == cheapest_cut(values), values
    assert era_starts(np.full(50, 0.1) + 1e-13 * pick.random(50)) == [0]


def test_eras_cover_every_date_once(spark):
    got = long_history.genre_eras(spark, data_dir("sf0.01")).toPandas().sort_values(["genre", "feature", "era"])
    assert got["genre"].nunique() > 1 and got["feature"].nunique() == 13 and (got["era"] > 1).any()
    for _, series in got.groupby(["genre", "feature"]):
        assert list(series["era"]) == list(range(1, len(series) + 1))
        assert (series["start_date"].iloc[1:].to_numpy() > series["end_date"].iloc[:-1].to_numpy()).all()
    profile = long_history.full_history_profile(spark, data_dir("sf0.01")).toPandas()
    assert got["start_date"].min() == profile["date"].min() and got["end_date"].max() == profile["date"].max()
