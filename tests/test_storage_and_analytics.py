"""Table writers, report publishing and the analytics without SQL statements,
checked against round trips and brute-force pandas/numpy versions."""

import glob
import json
import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import as_multiset
from tests.conftest import data_dir
from tracklens.operators import lookups
from tracklens.operators.catalog import valid_records
from tracklens.plans import core, features
from tracklens.schemas import FEATURES, MEASURES
from tracklens.sinks import tables as sink
from tracklens.sources.tables import Tables


def same(a, b):
    cols = list(a.columns)
    assert as_multiset(a.toPandas(), cols) == as_multiset(b.select(*cols).toPandas(), cols)


def test_rewriting_one_day_replaces_only_that_day(spark, scratch):
    root = data_dir("sf0.01")
    rows = core.snapshot_playlist(spark, root)
    path = os.path.join(scratch, "snapshots")
    sink.write_partitions(rows, path, ["snapshot_date"])
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/snapshot_date=*/*.parquet")}
    day = rows.agg(F.max("snapshot_date")).first()[0]
    sink.write_partitions(rows.where(F.col("snapshot_date") == day), path, ["snapshot_date"])
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/snapshot_date=*/*.parquet")}
    untouched = [p for p in before if f"snapshot_date={day}" not in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    same(spark.read.parquet(path).select(*rows.columns), rows)


def test_single_csv_holds_one_data_file(spark, scratch):
    path = os.path.join(scratch, "csv")
    df = spark.createDataFrame([("a,b", 1.0, None), ('say "x"', None, 2.0)], "t string, x double, y double")
    sink.write_single_csv(df.repartition(3), path)
    sink.write_single_csv(df.repartition(3), path)
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "t,x,y" and '"a,b",1.0,' in text and '"say ""x""",,2.0' in text


def test_reports_replace_an_earlier_set(spark, scratch):
    root = data_dir("sf0.001")
    stats = core.feature_profile(spark, root)
    path = os.path.join(scratch, "reports")
    stale = stats.where(F.col("feature") == "energy").withColumn("feature", F.lit("loudness"))
    sink.publish_reports(stats.unionByName(stale), path)
    assert os.path.isdir(f"{path}/feature=loudness")
    sink.publish_reports(stats, path)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{path}/feature=*"))
    assert folders == sorted(f"feature={m}" for m in MEASURES)
    for folder in folders:
        assert len(glob.glob(f"{path}/{folder}/*.csv")) == 1
    back = sink.read_reports(spark, path)
    want = stats.select(
        "feature",
        F.date_format("date", "MM-dd-yyyy").alias("date"),
        F.col("min_value").alias("min"),
        F.col("max_value").alias("max"),
        F.col("stddev_value").alias("stddev"),
        F.col("mean_value").alias("avg"),
    )
    same(back, want)


def obs_pandas(spark, root):
    return core.enrich_snapshot(spark, root).toPandas()


def test_quantiles_are_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    got = features.feature_quantiles_approx(spark, root).toPandas()
    obs = obs_pandas(spark, root)
    for r in got.itertuples():
        values = np.sort(obs.loc[obs["date"] == r.date, r.feature].dropna().astype(float).to_numpy())
        assert r.n == len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            exact = math.ceil(q * len(values))
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - exact)) <= 0.01 * len(values) + 1e-9


def test_correlation_matches_numpy(spark):
    root = data_dir("sf0.001")
    got = features.feature_correlation(spark, root).toPandas()
    obs = obs_pandas(spark, root)
    for r in got.sample(200, random_state=1).itertuples():
        sub = obs.loc[obs["date"] == r.date, [r.feature_a, r.feature_b]].dropna().astype(float)
        assert r.n == len(sub)
        if len(sub) < 2 or sub[r.feature_a].std() == 0 or sub[r.feature_b].std() == 0:
            assert r.corr is None or math.isnan(r.corr)
        else:
            assert r.corr == pytest.approx(np.corrcoef(sub[r.feature_a], sub[r.feature_b])[0, 1], abs=1e-9)


def test_drift_matches_pandas(spark):
    root = data_dir("sf0.001")
    got = features.feature_drift(spark, root).toPandas()
    obs = obs_pandas(spark, root)
    long = obs.melt(id_vars=["date"], value_vars=MEASURES, var_name="feature").dropna(subset=["value"])
    long["value"] = long["value"].astype(float)
    want = []
    for feature, g in long.groupby("feature"):
        lo, hi = g["value"].min(), g["value"].max()
        bins = np.zeros(len(g), dtype=int) if lo == hi else np.minimum(np.floor((g["value"] - lo) / ((hi - lo) / 10)), 9).astype(int)
        g = g.assign(bin=bins)
        dates = sorted(g["date"].unique())
        shares = {d: np.maximum(np.bincount(g.loc[g["date"] == d, "bin"], minlength=10) / (g["date"] == d).sum(), 1e-4) for d in dates}
        for prev, d in zip(dates, dates[1:]):
            p, q = shares[d], shares[prev]
            want.append((d, feature, prev, float(np.sum((p - q) * np.log(p / q)))))
    want = pd.DataFrame(want, columns=["date", "feature", "prev_date", "psi"])
    merged = got.merge(want, on=["date", "feature", "prev_date"], suffixes=("", "_want"))
    assert len(merged) == len(got) == len(want)
    assert np.allclose(merged["psi"], merged["psi_want"], atol=1e-9)


def test_asof_matches_brute_force(spark):
    root = data_dir("sf0.01")
    got = features.asof_enrichment(spark, root).toPandas()
    recs = valid_records(Tables(spark, root).feature_responses).toPandas()
    recs["day"] = pd.to_datetime(recs["requested_at"]).dt.date
    recs = recs.sort_values(["requested_at", "request_id", "idx"], ascending=[True, True, False])
    for r in got.sample(300, random_state=2).itertuples():
        cand = recs[(recs["uri"] == r.uri) & (recs["day"] <= r.snapshot_date)]
        if cand.empty:
            assert pd.isna(r.as_of)
        else:
            best = cand.iloc[-1]
            assert r.as_of == best["day"] and (r.energy == best["energy"] or (pd.isna(r.energy) and pd.isna(best["energy"])))


def test_lookup_validation_matches_python_json(spark):
    root = data_dir("sf0.01")
    got = {r.request_id: r for r in features.lookup_validation(spark, root).collect()}
    raw = pq.read_table(f"{root}/feature_responses.parquet").to_pylist()
    seen = set()
    for row in raw:
        if row["request_id"] in seen:
            continue
        seen.add(row["request_id"])
        try:
            body = json.loads(row["body"])
            ok = isinstance(body, list)
        except ValueError:
            body, ok = [], False
        if not ok:
            body = []
        nulls = sum(1 for x in body if x is None)

        def bad(x):
            if x.get("uri") is None:
                return True
            return any(type(x.get(f)) not in (int, float) for f in FEATURES)

        bads = sum(1 for x in body if x is not None and bad(x))
        r = got[row["request_id"]]
        assert (r.records, r.null_records, r.bad_records, r.valid) == (len(body), nulls, bads, ok and nulls + bads == 0)


def test_numbers_written_as_text_are_no_numbers(spark):
    good = {"uri": "u", **dict.fromkeys(FEATURES, 1)}
    records = [good, good | {"energy": "0.5"}, good | {"key": True}, good | {"tempo": "NaN"}, good | {"tempo": "Infinity"}, good | {"mode": None}, good | {"tempo": 1.5e2}]
    responses = Tables(spark, data_dir("sf0.001")).feature_responses.limit(1)
    for extra, bad in (([], 5), ([None, "text"], 6)):
        got = lookups.validate_lookups(responses.withColumn("body", F.lit(json.dumps(records + extra)))).first()
        assert (got.records, got.null_records, got.bad_records) == (len(records + extra), len(extra) // 2, bad)


def test_track_clusters_cover_every_clustered_observation(spark):
    root = data_dir("sf0.01")
    got = features.track_clusters(spark, root).toPandas()
    assert got["cluster"].between(0, 5).all()
    shares = got.groupby("date")["share"].sum()
    assert np.allclose(shares.to_numpy(), 1.0)
    latest = lookups.current_features(valid_records(Tables(spark, root).feature_responses)).dropna(subset=FEATURES)
    clustered = core.enrich_snapshot(spark, root).join(latest.select("uri"), "uri").groupBy("date").count().toPandas()
    entries = got.groupby("date")["entries"].sum()
    assert dict(zip(clustered["date"], clustered["count"])) == entries.to_dict()
    again = features.track_clusters(spark, root).toPandas()
    key = ["date", "cluster"]
    assert got.sort_values(key)[key + ["entries"]].reset_index(drop=True).equals(again.sort_values(key)[key + ["entries"]].reset_index(drop=True))


def test_feature_changes_move_each_observation_once(spark):
    from tests.test_plans import plan_text
    from tracklens.operators.long_history import explain_change
    from tracklens.schemas import MEASURES

    # Track b is away on the second date, and c has no energy on the first.
    listed = [("p", 1, "a", 1.0), ("p", 1, "b", 3.0), ("p", 1, "c", None), ("p", 2, "a", 2.0), ("p", 2, "c", 4.0), ("p", 3, "b", 5.0), ("p", 3, "a", 2.0)]
    rows = spark.createDataFrame(listed, "playlist string, day int, uri string, value double")
    others = [f"cast(null as double) {name}" for name in MEASURES if name != "energy"]
    changes = explain_change(rows.selectExpr("playlist", "date_add(date'2024-01-01', day) date", "uri", "value energy", *others))
    got = [tuple(r)[4:] for r in changes.orderBy("date").collect()]
    assert got == [(1, 1, 1, 1.0, 1.0, -1.0, 1.0), (1, 1, 1, 0.5, 1.5, -1.0, 0.0)]
    moved = [line for line in plan_text(changes).splitlines() if "hashpartitioning" in line and "uri" in line]
    assert len(moved) == 1
