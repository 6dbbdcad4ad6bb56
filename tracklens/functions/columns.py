"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklens.schemas import feature_type


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date_prefix(c: Column | str) -> Column:
    """The day of an ISO-8601 timestamp text: the text before the first 'T'.

    No zone conversion is applied, so '2024-01-05T23:30:00-08:00' stays on the
    5th. An unparsable day gives null.
    """
    return F.try_to_date(F.substring_index(col_or_name(c), "T", 1), "yyyy-MM-dd")


def first_name(artists: Column | str) -> Column:
    """Name of the first element of an array of artist structs, or null."""
    return F.get(col_or_name(artists), 0).getField("name")


def first_last_field(c: Column | str) -> tuple[Column, Column]:
    """First and last comma-separated fields of a line, whatever lies between."""
    line = col_or_name(c)
    return F.substring_index(line, ",", 1), F.substring_index(line, ",", -1)


def parse_int(c: Column | str) -> Column:
    """Integer text, surrounding white space removed; null if not an integer."""
    text = F.trim(col_or_name(c), F.lit(" \t\r\n"))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Decimal or exponent-notation text as a double; null if not a number."""
    return F.trim(col_or_name(c)).try_cast("double")


def cast_feature(name: str, c: Column | str) -> Column:
    """Cast a feature value to its stored type (integer codes, double otherwise)."""
    value = col_or_name(c)
    if feature_type(name).simpleString() == "int":
        return parse_int(value)
    return parse_double(value)


def duration_seconds(c: Column | str = "duration_ms") -> Column:
    """Milliseconds to seconds by true division; null stays null."""
    return col_or_name(c) / F.lit(1000.0)


def format_report_date(c: Column | str = "date") -> Column:
    """Report label of a date, MM-dd-yyyy."""
    return F.date_format(col_or_name(c), "MM-dd-yyyy")


def round_stat(c: Column | str, scale: int = 3) -> Column:
    """Round half up to ``scale`` places through an 8-place decimal.

    Going through a decimal makes the rounding of binary doubles such as
    0.5005 stable across engines.
    """
    return F.round(col_or_name(c).cast("decimal(38,8)"), scale).cast("double")


def explode_with_position(df, keep, array: Column, pos: str, value: str):
    """One row per array element with its 0-based position; empty arrays give no row.

    Written as ``posexplode_outer`` plus a filter on the position rather than
    ``posexplode``: the latter makes the optimizer infer a ``size(array) > 0``
    filter below the generator, which evaluates an expensive array expression
    (a JSON parse, a regex split) twice, and can even move it below a
    repartition meant to spread that work.
    """
    return df.select(*keep, F.posexplode_outer(array).alias(pos, value)).where(F.col(pos).isNotNull())


def replace_columns(df, columns, fn):
    """Rewrite each of ``columns`` under its own name with ``fn`` in one projection."""
    return df.withColumns({c: fn(F.col(c)) for c in columns})


def dataset_label(day: Column | str, dataset: Column | str, playlist: Column | str) -> Column:
    """File name of an archived dataset: yyyyMMdd_DATASET_PLAYLIST.csv.

    The inverse of the decoding in ``sources.archive.label_columns``.
    """
    return F.format_string(
        "%s_%s_%s.csv", F.date_format(col_or_name(day), "yyyyMMdd"), col_or_name(dataset), col_or_name(playlist)
    )


def has_suffix(c: Column | str, suffix: str = ".csv") -> Column:
    """Case-sensitive file-name suffix test."""
    return col_or_name(c).endswith(suffix)


def normalize_genre(c: Column | str = "genre") -> Column:
    """Genre label compared loosely: trimmed, lower-case, spaces as '-'.

    'rnb' is the same genre as 'r&b'; a missing genre is 'unknown'.
    """
    g = F.regexp_replace(F.lower(F.trim(col_or_name(c))), r"\s+", "-")
    return F.when(col_or_name(c).isNull(), F.lit("unknown")).when(g == "rnb", F.lit("r&b")).otherwise(g)

