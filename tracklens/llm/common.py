"""Helpers shared by the corpus operators: stored intermediates, running totals, word counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.functions.planning import unique_subdir

# ASCII white space; everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]++"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then start from files that outlive a lost executor, know the
    table's real size, and see the same rows however often they run.
    """
    path = unique_subdir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def words_in(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on the values given."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)


def held_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo the number of folds; null ids fall in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Null-safe equality of the named columns, as a join condition."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def running_total(frame: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over the rows that precede each row in its group.

    A group may hold most of the table: rows are sorted into equal slices of
    (groups, order) across the cluster, each slice sums its own rows, and the
    totals of the slices before it, one small row per slice and group, are
    added. Rows equal in groups and order land in one slice, so callers merge
    equal rows first.
    """
    slices = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = store(
        frame.repartitionByRange(slices, *groups, *order).withColumn("_slice", F.spark_partition_id()), "slices"
    )
    keys = ["_slice", *groups]
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = sliced.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(starts, same(summed, starts, keys)).select(
        *[summed[c] for c in frame.columns], (F.col("_start") + F.col("_inside")).alias(into)
    )


def numbered(frame: DataFrame, groups: Sequence[str], into: str) -> DataFrame:
    """Number the rows of each group from 1, in no particular order, without bringing a group together.

    Every task numbers its own rows; one small row per task and group tells where its numbers start.
    """
    sliced = store(frame.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    # The high bits of such an id are the task's number.
    own = [*groups, "_slice"]
    sliced = sliced.withColumn("_slice", F.shiftright("_row", 33))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*own).agg(F.count("*").alias("_rows"))
    starts = starts.select(*own, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*own).orderBy("_row"))
    placed = sliced.withColumn("_inside", inside)
    return placed.join(starts, same(placed, starts, own)).select(
        *[placed[c] for c in frame.columns], (F.col("_start") + F.col("_inside")).alias(into)
    )
