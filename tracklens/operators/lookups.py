"""Feature lookups over time: validation, conflicts, versions and as-of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.operators.catalog import RECORD_NUMBERS, record_array, valid_records
from tracklens.schemas import FEATURES

RECORD_ORDER = ["requested_at", "request_id", "idx"]


def _not_number(value: Column) -> Column:
    # JSON has no NaN and no infinity, though Spark reads the texts of these names as such.
    return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))


def validate_lookups(responses: DataFrame) -> DataFrame:
    """Counts of good, null and malformed records per distinct lookup.

    The whole check runs on each lookup row with higher-order functions over
    the parsed array, so it needs no explode and no shuffle beyond dropping
    repeated copies.
    """
    recs = F.col("records")
    bodies = responses.dropDuplicates(["request_id"]).withColumn("records", record_array(F.col("body"), RECORD_NUMBERS))

    def bad(p: Column) -> Column:
        broken = p.getField("uri").isNull()
        for f in FEATURES:
            broken = broken | _not_number(p.getField(f))
        return p.isNotNull() & broken

    records = F.coalesce(F.size(recs), F.lit(0))
    nulls = F.coalesce(F.size(F.filter(recs, lambda r: r.isNull())), F.lit(0))
    bads = F.coalesce(F.size(F.filter(recs, bad)), F.lit(0))
    return bodies.select(
        "request_id",
        "playlist_uri",
        "snapshot_date",
        F.when(recs.isNull(), F.lit(0)).otherwise(records).cast("int").alias("records"),
        nulls.cast("int").alias("null_records"),
        bads.cast("int").alias("bad_records"),
        (recs.isNotNull() & (nulls + bads == 0)).alias("valid"),
    )


def enrichment_lag(responses: DataFrame) -> DataFrame:
    """Lookups and snapshots by days between snapshot and lookup."""
    lag = F.datediff(F.to_date("requested_at"), F.col("snapshot_date")).cast("int")
    per_request = responses.select("request_id", "playlist_uri", "snapshot_date", lag.alias("lag_days")).distinct()
    return per_request.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("playlist_uri", "snapshot_date").alias("snapshots"),
    )


def conflicts(responses: DataFrame) -> DataFrame:
    """Tracks whose records for one snapshot disagree in any feature."""
    records = valid_records(responses).select("playlist_uri", "snapshot_date", "uri", "request_id", *FEATURES)
    vector = F.struct(*FEATURES)
    grouped = records.groupBy("playlist_uri", "snapshot_date", "uri").agg(
        F.countDistinct(vector).alias("versions"),
        F.countDistinct("request_id").alias("requests"),
    )
    return grouped.where(F.col("versions") > 1)


def latest_per_day(responses: DataFrame) -> DataFrame:
    """The latest record of each track per lookup day.

    Ordering is (requested_at, request_id, first in array order). Collapsing
    a day's records first keeps the per-track history that later windows see
    bounded by the number of lookup days.
    """
    records = valid_records(responses)
    order = F.struct("requested_at", "request_id", (-F.col("idx")).alias("first"))
    return records.groupBy("uri", "lookup_date").agg(
        F.max_by(F.struct("requested_at", "request_id", *FEATURES), order).alias("r")
    ).select("uri", "lookup_date", "r.*")


def asof_features(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Each snapshot row with the latest features known on its snapshot day.

    The match runs on distinct (uri, snapshot_date) pairs against one record
    per track and lookup day, as a last-non-null scan in a window per track,
    whose size is bounded by calendar days however often a track is listed.
    The result is joined back to the snapshot rows on (uri, snapshot_date).
    """
    daily = latest_per_day(responses)
    wanted = rows.select("uri", F.col("snapshot_date").alias("day")).distinct()
    events = wanted.select(
        "uri", "day", F.lit(1).alias("kind"), F.lit(None).cast(daily.schema["lookup_date"].dataType).alias("as_of"),
        *[F.lit(None).cast(daily.schema[f].dataType).alias(f) for f in FEATURES],
    ).unionByName(
        daily.select("uri", F.col("lookup_date").alias("day"), F.lit(0).alias("kind"), F.col("lookup_date").alias("as_of"), *FEATURES)
    )
    w = (
        Window.partitionBy("uri")
        .orderBy("day", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rec = F.struct("as_of", *FEATURES)
    filled = events.withColumn("rec", F.last(F.when(F.col("kind") == 0, rec), ignorenulls=True).over(w))
    matches = filled.where(F.col("kind") == 1).select(
        "uri", F.col("day").alias("snapshot_date"), "rec.as_of", *[F.col("rec").getField(f).alias(f) for f in FEATURES]
    )
    return rows.join(matches, ["uri", "snapshot_date"], "left")


def _vector_changed(prev: Column, cur: Column) -> Column:
    return prev.isNull() | ~prev.eqNullSafe(cur)


def feature_versions(responses: DataFrame) -> DataFrame:
    """Runs of equal feature vectors per track, with validity ranges.

    Records are ordered per track by (requested_at, request_id, array
    position); a new version starts where the vector differs from the
    record before it (nulls compare equal).

    The runs are found in two levels so that no task holds a whole track's
    history: first within each (track, lookup day), then across the track's
    days, using one summary row per day (first and last vector, runs). A
    day's first run continues the previous day's last run when their vectors
    are equal, and version numbers are running sums over the day summaries.
    """
    return versions_of_records(valid_records(responses))


def versions_of_records(records: DataFrame) -> DataFrame:
    """Feature versions from valid lookup records (see ``feature_versions``).

    Records move once, to their track and day, where copies of a request meet as well.
    """
    records = records.repartition("uri", "lookup_date").dropDuplicates(["uri", "lookup_date", "request_id", "idx"])
    vector = F.struct(*FEATURES)
    in_day = Window.partitionBy("uri", "lookup_date").orderBy(*RECORD_ORDER)
    marked = records.select("uri", "lookup_date", "requested_at", "request_id", "idx", vector.alias("v")).withColumn(
        "start", _vector_changed(F.lag("v").over(in_day), F.col("v")).cast("int")
    )
    runs = marked.withColumn(
        "run", F.sum("start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    order = F.struct(*RECORD_ORDER)
    days = runs.groupBy("uri", "lookup_date").agg(
        F.min_by("v", order).alias("first_v"),
        F.max_by("v", order).alias("last_v"),
        F.max("run").alias("runs"),
    )
    across = Window.partitionBy("uri").orderBy("lookup_date")
    continues = (~_vector_changed(F.lag("last_v").over(across), F.col("first_v"))).cast("int")
    days = days.withColumn("continues", continues).withColumn("new_runs", F.col("runs") - F.col("continues"))
    before = F.coalesce(
        F.sum("new_runs").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = days.select("uri", "lookup_date", (before - F.col("continues")).alias("offset"))
    numbered = runs.join(offsets, ["uri", "lookup_date"]).withColumn(
        "version_no", (F.col("offset") + F.col("run")).cast("int")
    )
    versions = numbered.groupBy("uri", "version_no").agg(
        F.min_by("v", order).alias("v"),
        F.to_date(F.min("requested_at")).alias("valid_from"),
        F.count(F.lit(1)).alias("lookups"),
    )
    following = versions.select(
        "uri", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(following, ["uri", "version_no"], "left").select(
        "uri", "version_no", "valid_from", "valid_to", "lookups", *[F.col("v").getField(f).alias(f) for f in FEATURES]
    )


def current_features(records: DataFrame) -> DataFrame:
    """One row per track: the record with the latest (requested_at, request_id, first position)."""
    order = F.struct("requested_at", "request_id", (-F.col("idx")).alias("first"))
    return records.groupBy("uri").agg(F.max_by(F.struct("requested_at", "request_id", "idx", *FEATURES), order).alias("r")).select(
        "uri", "r.*"
    )


def merge_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert lookup records into a current-feature table keyed by uri.

    Both inputs carry uri, requested_at, request_id, idx and the features; a
    newer record replaces the row and an older one never does, so merging is
    associative and order-independent, and re-merging a day changes nothing.
    """
    cols = ["uri", "requested_at", "request_id", "idx", *FEATURES]
    return current_features(current.select(*cols).unionByName(updates.select(*cols)))
