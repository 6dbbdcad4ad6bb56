"""Writers for the snapshot, observation and statistics tables and the CSV reports.

Tables are Parquet folders partitioned by date. Writes use dynamic
partition overwrite, so rewriting a day replaces exactly that day's
partition and leaves every other day as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.functions.columns import format_report_date
from tracklens.functions.planning import use_checkpoint_dir

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("avg", T.DoubleType()),
    ]
)

STATS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("feature", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("stddev_value", T.DoubleType()),
        T.StructField("mean_value", T.DoubleType()),
    ]
)

CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` replacing only the partitions it holds rows for.

    The ``rebalance`` hint clusters rows by the partition columns, so a
    partition is written by few tasks and holds few files, while adaptive
    execution splits a hot partition (one date holding much of the data)
    over several tasks instead of funnelling it into one.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# Which write a stored row comes from. A partition that has lost all its rows
# holds one row of nulls under this mark instead, and readers leave it out.
WRITTEN_BY = "written_by"
EMPTIED = "emptied"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the Parquet table at ``path``, or None before its first write."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if WRITTEN_BY not in stored.columns:
        return stored
    return stored.where(F.coalesce(WRITTEN_BY, F.lit("")) != EMPTIED).drop(WRITTEN_BY)


def replace_partitions(df: DataFrame, path: str, partition: str, touched: DataFrame) -> None:
    """Make the partitions named by ``touched`` hold exactly the rows of ``df``, also where it has none.

    A dynamic overwrite leaves partitions without new rows as they were. Those
    are found by the mark of an earlier write and emptied.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    write_partitions(df.withColumn(WRITTEN_BY, F.lit(run)), path, [partition])
    kind = df.schema[partition].dataType.simpleString()
    stored = spark.read.schema(f"{WRITTEN_BY} string, {partition} {kind}").parquet(path)
    old = stored.where(~F.col(WRITTEN_BY).eqNullSafe(F.lit(run))).select(partition).distinct()
    stale = [row[0] for row in old.join(touched.select(partition), partition, "left_semi").collect()]
    if stale:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name != partition]
        marks = spark.createDataFrame([(value,) for value in stale], f"{partition} {kind}")
        write_partitions(marks.select(partition, *nothing, F.lit(EMPTIED).alias(WRITTEN_BY)), path, [partition])


def replace_groups(df: DataFrame, path: str, partition: str, keys: Sequence[str], groups: DataFrame) -> None:
    """Replace the rows of the given groups and leave all others as they are.

    ``groups`` names the groups by ``keys``, the partition column among them.
    Other groups that share a partition with them are written again; their rows
    are checkpointed first, because their files are being replaced.
    """
    groups = groups.select(*keys).distinct()
    stored = read_if_present(df.sparkSession, path)
    if stored is not None:
        use_checkpoint_dir(df.sparkSession)
        beside = stored.join(groups.select(partition).distinct(), partition, "left_semi").join(groups, list(keys), "left_anti")
        df = df.unionByName(beside.select(*df.columns).checkpoint())
    replace_partitions(df, path, partition, groups)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one headed CSV file holding all rows of ``df``.

    Meant for aggregated output: all rows pass through one task.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def publish_reports(stats: DataFrame, root: str) -> None:
    """Replace the report set under ``root`` with one CSV file per measure.

    The static overwrite clears the whole root first, so reports of measures
    no longer published disappear too. Rows are clustered by measure, so each
    ``feature=<measure>`` folder is written by a single task as one file,
    ordered by the real date before it is formatted as MM-dd-yyyy.
    """
    report = (
        stats.repartition("feature")
        .sortWithinPartitions("feature", "date")
        .select(
            "feature",
            format_report_date("date").alias("date"),
            F.col("min_value").alias("min"),
            F.col("max_value").alias("max"),
            F.col("stddev_value").alias("stddev"),
            F.col("mean_value").alias("avg"),
        )
    )
    report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("feature").options(
        **CSV_OPTIONS
    ).csv(root)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report under ``root`` read back, tagged with its measure."""
    schema = T.StructType(REPORT_SCHEMA.fields + [T.StructField("feature", T.StringType())])
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(root)
    return df.select("feature", "date", "min", "max", "stddev", "avg")

