"""Per-group statistics of the measures, in one pass and one shuffle.

Each observation is unpivoted inside its task into one (feature, value) row
per measure, and a single grouped aggregate over (keys..., feature) computes
every statistic. The input is read once and shuffled once, however many
measures there are; the partial aggregate leaves one row per group and
measure per map task, so a hot group costs no more shuffle than a small
one, and the narrow aggregation buffers stay in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.columns import format_report_date, replace_columns, round_stat
from tracklens.schemas import MEASURES

STATS = ("n", "min_value", "max_value", "stddev_value", "mean_value")


def _stat_exprs(value: Column, stats: Sequence[str]) -> list[Column]:
    exprs = {
        "n": F.count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "stddev_value": F.stddev_samp(value),
        "mean_value": F.avg(value),
        "sum_value": F.sum(value),
    }
    return [exprs[s].alias(s) for s in stats]


def measure_stats(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    stats: Sequence[str] = STATS,
    extra: Sequence[Column] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Long-form statistics: one row per group and measure.

    ``n`` counts non-null values; min, max and mean ignore nulls; the
    standard deviation is the sample one (null below two values). Values are
    compared as doubles, so integer codes are averaged like any number.
    ``extra`` aggregates (named columns over the group's rows, which may
    read the ``carry`` columns) are computed in the same pass and placed
    before the feature column.
    """
    long = unpivot_measures(df, list(keys) + list(carry), measures)
    grouped = long.groupBy(*keys, "feature").agg(*extra, *_stat_exprs(F.col("value"), stats))
    extra_names = grouped.columns[len(keys) + 1 : len(keys) + 1 + len(extra)]
    return grouped.select(*keys, *extra_names, "feature", *stats)


def profile(df: DataFrame, keys: Sequence[str] = ("date",), measures: Sequence[str] = MEASURES, scale: int = 3) -> DataFrame:
    """Rounded min, max, sample standard deviation and mean per group and measure."""
    stats = ("min_value", "max_value", "stddev_value", "mean_value")
    grouped = unpivot_measures(df, list(keys), measures).groupBy(*keys, "feature")
    return replace_columns(grouped.agg(*_stat_exprs(F.col("value"), stats)), stats, lambda c: round_stat(c, scale))


def measure_report(stats: DataFrame, measure: str) -> DataFrame:
    """The legacy report of one measure: MM-dd-yyyy date and four statistics.

    Rows are ordered by the real date before it is formatted, since the
    MM-dd-yyyy text does not sort across years.
    """
    return (
        stats.where(F.col("feature") == measure)
        .orderBy("date")
        .select(
            format_report_date("date").alias("date"),
            F.col("min_value").alias("min"),
            F.col("max_value").alias("max"),
            F.col("stddev_value").alias("stddev"),
            F.col("mean_value").alias("avg"),
        )
    )


def unpivot_measures(obs: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per observation and measure, the value as a double (nulls kept)."""
    cast = obs.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(keys), list(measures), "feature", "value")
