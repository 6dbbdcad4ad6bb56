"""Jobs over observations and lookups: distributions, trends, drift, audits."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.functions.planning import use_checkpoint_dir
from tracklens.operators import features as feat
from tracklens.operators import lookups
from tracklens.operators import snapshot as snap
from tracklens.operators import stats
from tracklens.operators.catalog import feature_catalog as build_catalog
from tracklens.operators.catalog import valid_records
from tracklens.operators.enrich import enrich
from tracklens.plans.core import catalog, observations
from tracklens.schemas import FEATURES
from tracklens.sources.tables import Tables


def feature_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of every measure per date."""
    return feat.quantiles_approx(observations(spark, root))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the correlation between every pair of measures."""
    return feat.correlations(observations(spark, root))


def feature_change_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Change in each playlist's mean of each measure since its previous snapshot."""
    profile = stats.measure_stats(observations(spark, root), ["playlist", "date"], stats=("mean_value",))
    return feat.change_between_snapshots(profile)


def feature_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """28-day moving average of each measure's daily mean."""
    return feat.moving_average(observations(spark, root), 28)


def feature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend of each playlist's per-date mean of each measure."""
    profile = stats.measure_stats(observations(spark, root), ["playlist", "date"], stats=("mean_value",))
    return feat.trend(profile, "2024-01-01")


def feature_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Observations more than three deviations from the day's mean."""
    return feat.outliers(observations(spark, root), 3.0)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of each measure between consecutive dates."""
    return feat.drift(observations(spark, root))


def duration_unit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Lookup days whose durations look like seconds rather than milliseconds."""
    return feat.duration_anomalies(catalog(spark, root))


def repaired_durations(spark: SparkSession, root: str) -> DataFrame:
    """Durations of flagged lookup days converted to milliseconds, opt-in."""
    cat = catalog(spark, root)
    return feat.repair_durations(cat, feat.duration_anomalies(cat))


def unenriched_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with rows but no observations, and whether any lookup exists."""
    t = Tables(spark, root)
    rows = snap.snapshot_rows(t.playlist_pages, t.playlist_registry, with_uri=True)
    cat = build_catalog(t.feature_responses)
    enriched = enrich(rows, cat).select("playlist", F.col("date").alias("snapshot_date")).distinct()
    sizes = rows.groupBy("playlist", "playlist_uri", "snapshot_date").agg(F.count(F.lit(1)).alias("entries"))
    lonely = sizes.join(enriched, ["playlist", "snapshot_date"], "left_anti")
    looked_up = t.feature_responses.select("playlist_uri", "snapshot_date").distinct().withColumn("has_lookup", F.lit(True))
    return lonely.join(looked_up, ["playlist_uri", "snapshot_date"], "left").select(
        "playlist", "snapshot_date", "entries", F.coalesce("has_lookup", F.lit(False)).alias("has_lookup")
    )


def asof_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot entries with the latest features known on the snapshot day."""
    t = Tables(spark, root)
    rows = snap.snapshot_rows(t.playlist_pages, t.playlist_registry)
    matched = lookups.asof_features(rows, t.feature_responses)
    return matched.select(
        "playlist", "snapshot_date", "pos", "uri", "as_of", "danceability", "energy", "tempo", "duration_ms", "key"
    )


def track_feature_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each track's feature history as versions with validity ranges."""
    return lookups.feature_versions(Tables(spark, root).feature_responses)


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tracks whose lookups for one snapshot disagree."""
    return lookups.conflicts(Tables(spark, root).feature_responses)


def lookup_validation(spark: SparkSession, root: str) -> DataFrame:
    """Good, null and malformed record counts per landed lookup."""
    return lookups.validate_lookups(Tables(spark, root).feature_responses)


def enrichment_lag(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the snapshot its lookups ran."""
    return lookups.enrichment_lag(Tables(spark, root).feature_responses)


def track_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Sound profiles: k-means over each track's latest features, shares per date.

    Tracks are clustered on their standardized latest features with Spark
    ML's distributed k-means; every observation then takes its track's
    cluster, and the job reports each cluster's share of the day's
    observations together with the cluster's mean energy, danceability and
    tempo.
    """
    t = Tables(spark, root)
    latest = lookups.current_features(valid_records(t.feature_responses))
    # k-means passes over its input many times: store the (one row per track)
    # training set once, cutting its lineage in the shared checkpoint folder.
    use_checkpoint_dir(spark)
    complete = latest.dropna(subset=FEATURES).checkpoint()
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    ).fit(complete)
    clusters = model.transform(complete).select("uri", F.col("cluster").cast("int").alias("cluster"))
    obs = observations(spark, root).join(clusters, "uri")
    per_day = obs.groupBy("date", "cluster").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("energy").alias("mean_energy"),
        F.avg("danceability").alias("mean_danceability"),
        F.avg("tempo").alias("mean_tempo"),
    )
    share = F.col("entries") / F.sum("entries").over(Window.partitionBy("date"))
    return per_day.select("date", "cluster", "entries", share.alias("share"), "mean_energy", "mean_danceability", "mean_tempo")
