"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.common import numbered, running_total, same, store, uniform, words_in


def source_targets(sizes: DataFrame, weights: Sequence[float], growth: float, repeats: float) -> DataFrame:
    """How many words each source should give: one row per source.

    ``sizes`` has source and words. Sources, by name with null last, take the
    weights in turn and share ``growth`` times all words. A source gives at
    most ``repeats`` times its own words; what it can't give goes to the others
    by weight. That settles at one level: every source gives weight x level, or
    its limit if that is less. Sources sorted by limit / weight reach their
    limits in that order, so running sums over the sources find the level.
    """
    sources = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * float(repeats))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) * float(growth) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    leveled = weighted.withColumn("level", left / F.sum("weight").over(onward)).withColumn(
        "full", F.col("limit") <= F.col("weight") * F.col("level")
    )
    # The first source that stays below its limit sees the common level; those after it see less.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return leveled.select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target")
    )


def _drawn(rows: DataFrame, sources: DataFrame, repeats: float) -> DataFrame:
    """Add the copies that a document is sure of, and its Pareto rank for one more.

    A document expects target / source size copies, times its worth relative
    to its source's mean. The whole part is certain. For the rest the rank is
    the odds of a random draw over the odds of inclusion; the lowest ranks win.
    """
    expected = F.least(
        F.lit(float(repeats)),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("worth")).otherwise(0.0),
    )
    share = F.col("_expected") - F.col("certain")
    return (
        rows.join(sources, same(rows, sources, ["source"]))
        .drop(sources["source"])
        .withColumn("_expected", expected)
        .withColumn("certain", F.floor("_expected"))
        .withColumn("rank", F.when(share > 0, F.col("draw") / (1 - F.col("draw")) * (1 - share) / share))
        .drop("_expected")
    )


def _with_draws(documents: DataFrame, worth: Column | None, seed: int) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumns(
        {
            "size": words_in(F.col("text")),
            "worth": F.lit(1.0) if worth is None else worth.cast("double"),
            "draw": uniform(F.lit(seed), F.col("doc_id").cast("string"), text),
        }
    )


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    growth: float = 1.5,
    repeats: float = 2.0,
    worth: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document, so that sources meet their word targets.

    Returns the documents' doc_id, text, lang, source and n_chars with size
    (words), source_size, target (both of the source) and copies. Whole
    documents are taken, in order of Pareto rank, until the source's words are
    as near its target as the next document allows. ``worth`` makes some
    documents of a source likelier than others; its mean should be 1.

    Null texts have no words and take part with size 0; whole texts count,
    however long. Rows equal in id and text share one draw; where they cross the
    target together, as many of them are taken as fit. An empty table gives an
    empty mix. Reruns agree, as draws come from hashes.
    """
    kept = documents.select("doc_id", "text", "lang", "source", "n_chars")
    sized = _with_draws(kept, worth, seed)
    merged = store(
        sized.groupBy("source", "doc_id", "draw", "size", "worth").agg(F.sum("size").alias("words"), F.count("*").alias("rows")), "mix-sizes"
    )
    sources = store(source_targets(merged, weights, growth, repeats), "mix-sources")
    ranked = _drawn(merged, sources, repeats)
    sure = ranked.groupBy("source").agg(F.sum(F.col("certain") * F.col("words")).alias("sure"))
    ordered = running_total(
        ranked.where("rank is not null").select("source", "rank", "draw", "size", "words", "rows"),
        ["source"],
        ["rank", "draw"],
        "words",
        "before",
    )
    rest = sources.join(sure, same(sources, sure, ["source"])).select(
        sources["source"], (F.col("target") - F.col("sure")).alias("rest")
    )
    # A document that crosses the target is taken if that ends nearer to it, and so is each of several equal ones.
    fitting = F.floor((F.col("rest") - F.col("before")) / F.when(F.col("size") > 0, F.col("size")) + 0.5)
    crossing = F.struct("rank", F.least("rows", F.coalesce(fitting, "rows")).alias("taken"), "rows")
    last = (
        ordered.join(rest, same(ordered, rest, ["source"]))
        .where(F.col("before") + F.col("size") / 2 <= F.col("rest"))
        .groupBy(ordered["source"])
        .agg(F.max(crossing).alias("last"))
    )
    plan = store(
        sources.join(last, same(sources, last, ["source"]), "left").select(
            sources["source"], "source_size", "target", F.col("last.rank").alias("last_rank"), "last.taken", "last.rows"
        ),
        "mix-plan",
    )
    drawn = _drawn(sized, plan, repeats)
    split = F.coalesce((F.col("rank") == F.col("last_rank")) & (F.col("taken") < F.col("rows")), F.lit(False))
    columns = [*kept.columns, "size", "source_size", "target"]
    extra = F.coalesce((F.col("rank") <= F.col("last_rank")).cast("long"), F.lit(0))
    whole = drawn.where(~split).select(*columns, (F.col("certain") + extra).alias("copies"))
    if plan.where("taken < rows").isEmpty():
        return whole
    equal = numbered(drawn.where(split), ["source"], "place")
    return whole.unionAll(equal.select(*columns, (F.col("certain") + (F.col("place") <= F.col("taken")).cast("long")).alias("copies")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken."""
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)
