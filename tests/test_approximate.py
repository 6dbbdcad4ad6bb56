"""The approximate distinct count stays within its promised error."""

from tests.conftest import data_dir
from tracklens.plans import history


def test_distinct_tracks_within_five_percent(spark):
    from tracklens.plans.core import snapshot_rows
    from pyspark.sql import functions as F

    root = data_dir("sf0.01")
    got = history.distinct_tracks_approx(spark, root)
    exact = snapshot_rows(spark, root).groupBy("snapshot_date").agg(F.countDistinct("uri").alias("exact"))
    rows = got.join(exact, "snapshot_date").collect()
    assert rows
    for r in rows:
        assert abs(r.approx_tracks - r.exact) <= 0.05 * r.exact
