"""Observations over the whole history: archived files first, landed lookups from then on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import round_stat
from tracklens.operators.features import lower_median
from tracklens.operators.stats import unpivot_measures
from tracklens.schemas import MEASURES

COLUMNS = ["playlist", "date", "uri", *MEASURES]


def one_history(archived: DataFrame, landed: DataFrame) -> DataFrame:
    """Both sources without overlap: a playlist's archived rows count only before its first landed date.

    Both have the columns playlist, date, uri and the measures. Archived rows
    without a date are left out.
    """
    first = landed.groupBy("playlist").agg(F.min("date").alias("first_landed"))
    before = archived.join(first, "playlist", "left").where(
        F.col("date").isNotNull() & (F.col("first_landed").isNull() | (F.col("date") < F.col("first_landed")))
    )
    return before.select(*COLUMNS).unionByName(landed.select(*COLUMNS))


def durations_in_ms(observations: DataFrame, factor: float = 100.0) -> DataFrame:
    """Durations that one playlist recorded in seconds on one date, converted to milliseconds.

    They are told by their median: times ``factor`` it is still below the
    median of all observations.
    """
    overall = lower_median(observations, [], "duration_ms").select("median").scalar()
    groups = lower_median(observations, ["playlist", "date"], "duration_ms").select("playlist", "date", "median")
    flagged = groups.where(F.col("median") * factor < overall).select("playlist", "date", F.lit(1000.0).alias("unit"))
    return (
        observations.join(flagged, ["playlist", "date"], "left")
        .withColumn("duration_ms", F.col("duration_ms") * F.coalesce("unit", F.lit(1.0)))
        .select(*COLUMNS)
    )


def year_over_year(observations: DataFrame, genres: DataFrame) -> DataFrame:
    """Every measure's monthly mean per genre against the same month a year earlier, with Welch's t.

    ``genres`` names the genre of each playlist; others are 'unknown'. A track
    counts once a month, with the mean of its values, however often it was
    listed. t is null where a month has fewer than two tracks or where neither
    month's values vary.
    """
    placed = observations.join(genres, "playlist", "left").withColumn("genre", F.coalesce("genre", F.lit("unknown")))
    long = unpivot_measures(placed.withColumn("month", F.trunc("date", "month")), ["genre", "month", "uri"]).where("value is not null")
    # The mean of equal values is that value, free of rounding.
    mean = F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value"))
    tracks = long.groupBy("genre", "month", "feature", "uri").agg(mean.alias("value"))
    varies = F.min("value") < F.max("value")
    months = tracks.groupBy("genre", "month", "feature").agg(
        F.count("value").alias("tracks"),
        F.avg("value").alias("mean_value"),
        F.when(varies, F.var_samp("value")).otherwise(0.0).alias("variance"),
    )
    earlier = months.select(
        "genre",
        F.add_months("month", 12).alias("month"),
        "feature",
        F.col("tracks").alias("prev_tracks"),
        F.col("mean_value").alias("prev_mean"),
        F.col("variance").alias("prev_variance"),
    )
    spread = F.sqrt(F.col("variance") / F.col("tracks") + F.col("prev_variance") / F.col("prev_tracks"))
    known = (F.least("tracks", "prev_tracks") > 1) & (spread > 0)
    t = F.when(known, (F.col("mean_value") - F.col("prev_mean")) / F.when(spread > 0, spread))
    return months.join(earlier, ["genre", "month", "feature"]).select(
        "genre", "month", "feature", "tracks", "prev_tracks", "mean_value", "prev_mean", round_stat(t).alias("t")
    )


def explain_change(observations: DataFrame) -> DataFrame:
    """Changes of a playlist's mean measures, split by tracks that entered, left and stayed.

    Each date is compared with the playlist's latest earlier one that has values
    of the measure. Observations are shuffled once, all measures side by side, to
    line up each track's dates in a playlist. A track then brings the values of
    its own earlier date along, and only sums a date leave the tasks.
    """
    keys = ["playlist", "feature"]
    values = observations.dropna(subset=["playlist", "date"]).select(
        "playlist", "uri", "date", *[F.col(m).cast("double").alias(m) for m in MEASURES]
    )
    sums = [F.struct(F.count(m).alias("n"), F.sum(m).alias("total")).alias(m) for m in MEASURES]
    tracks = values.repartition("playlist", "uri").groupBy("playlist", "uri", "date").agg(*sums)
    earlier = Window.partitionBy("playlist", "uri").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    valued = lambda m: F.when(F.col(m)["n"] > 0, F.struct("date", f"{m}.n", f"{m}.total"))
    sides = [F.struct(F.lit(m).alias("feature"), F.col(m).alias("now"), F.last(valued(m), ignorenulls=True).over(earlier).alias("old")) for m in MEASURES]
    long = tracks.select("playlist", "date", F.array(*sides).alias("sides")).select("playlist", "date", F.inline("sides")).where("now.n > 0")
    by_earlier = long.groupBy(*keys, "date", F.col("old.date").alias("old_date")).agg(
        F.count("*").alias("tracks"),
        *[F.sum(f"{side}.{name}").alias(f"{side}_{name}") for side in ("now", "old") for name in ("n", "total")],
    )
    # The tracks of the previous date are those with the latest earlier date, if that is the playlist's own.
    latest = F.struct("old_date", "tracks", "now_n", "now_total", "old_n", "old_total")
    dates = by_earlier.groupBy(*keys, "date").agg(
        F.sum("tracks").alias("tracks"), (F.sum("now_total") / F.sum("now_n")).alias("mean"), F.max_by(latest, "old_date").alias("latest")
    )
    in_order = Window.partitionBy(*keys).orderBy("date")
    before = {f"prev_{name}": F.lag(name).over(in_order) for name in ("date", "tracks", "mean")}
    compared = dates.withColumns(before).where("prev_date is not null")
    stayed = compared.withColumn("stayed", F.when(F.col("latest.old_date") == F.col("prev_date"), F.col("latest")))
    count = F.coalesce("stayed.tracks", F.lit(0).cast("long"))
    s1, s0 = F.col("stayed.now_total") / F.col("stayed.now_n"), F.col("stayed.old_total") / F.col("stayed.old_n")
    return stayed.select(
        "playlist",
        "date",
        "feature",
        "prev_date",
        (F.col("tracks") - count).alias("entered"),
        (F.col("prev_tracks") - count).alias("departed"),
        count.alias("stayed"),
        round_stat(F.col("mean") - F.col("prev_mean"), 6).alias("delta"),
        round_stat(F.col("mean") - s1, 6).alias("by_entered"),
        round_stat(s0 - F.col("prev_mean"), 6).alias("by_departed"),
        round_stat(s1 - s0, 6).alias("by_stayed"),
    )


def lookup_requests(rows: DataFrame, catalog: DataFrame, size: int = 100, stretch: int = 10_000) -> DataFrame:
    """Listed tracks without features for their snapshot, in requests of ``size`` tracks.

    ``rows`` are snapshot rows with their playlist_uri. Tracks follow their first
    position in the playlist. They are numbered without gaps, and a very long
    playlist is numbered by stretches of positions, so that no task sorts it whole.
    """
    key = ["playlist_uri", "snapshot_date"]
    listed = rows.groupBy(*key, "uri").agg(F.min("pos").alias("pos"))
    wanted = listed.join(catalog.select(*key, "uri"), [*key, "uri"], "left_anti").withColumn("stretch", F.floor(F.col("pos") / stretch))
    earlier = Window.partitionBy(*key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = wanted.groupBy(*key, "stretch").count().select(*key, "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*key, "stretch").orderBy("pos", "uri")) - 1
    numbered = wanted.withColumn("place", place).join(starts, [*key, "stretch"])
    batch = F.floor((F.col("start") + F.col("place")) / size).cast("int")
    grouped = numbered.groupBy(*key, batch.alias("batch_no")).agg(F.sort_array(F.collect_list(F.struct("pos", "uri"))).alias("tracks"))
    return grouped.select(*key, "batch_no", F.size("tracks").alias("tracks"), F.col("tracks.uri").alias("uris"))
