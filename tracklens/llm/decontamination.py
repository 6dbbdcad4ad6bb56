"""Benchmark decontamination: find and remove test passages in training documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.common import store

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that separate words: all but digits and letters.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
RUN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
# A broadcast set of test windows holds at most this many; a larger benchmark is matched in several sets.
WINDOWS_PER_SET = 500_000


def normal_words(text: Column) -> Column:
    """Words with A-Z in lower case; ASCII punctuation and white space separate them. Null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Every distinct window of ``length`` words with the items that hold it.

    An item of fewer words is one window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("words"))
    width = F.least(F.size("words"), F.lit(length))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - width))
    spans = items.select("item", "words", width.alias("width"), F.explode_outer(starts).alias("start"))
    return (
        spans.where("start is not null")
        .select("item", F.slice("words", F.col("start") + 1, F.col("width")).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _probe(words: Column, start: Column | int, offsets: list[int]) -> Column:
    return F.xxhash64(*[F.get(words, start + i) for i in offsets])


def _hits(texts: DataFrame, windows: DataFrame, offsets: list[int]) -> DataFrame:
    """Places where the texts hold one of the windows.

    Windows are found by a hash of the words at ``offsets`` and then compared
    in full, so a hash that two windows share does no harm.
    """
    last = F.size("words") - (offsets[-1] + 1)
    probes = F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: _probe(F.col("words"), i, offsets))
    )
    # The outer form keeps the optimizer from filtering on the array's size, which would build it twice.
    placed = texts.select("text_key", "words", F.posexplode_outer(probes).alias("start", "probe"))
    known = windows.withColumn("probe", _probe(F.col("window"), 0, offsets))
    return placed.join(F.broadcast(known), "probe").where(
        F.slice("words", F.col("start") + 1, F.size("window")) == F.col("window")
    ).select("text_key", "start", (F.col("start") + F.size("window")).alias("end"), "items")


def text_key(text: Column) -> Column:
    """128-bit identity of a text, so that copies share one set of hits."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Per contaminated text: its key, the word spans that test items cover, and the items.

    The test windows are a broadcast hash set; training texts are only
    scanned. The set is cut into blocks of bounded size, each matched in its
    own pass, so a large benchmark costs passes and not memory. Windows of
    short items are found by their first words.
    """
    windows = store(benchmark_windows(benchmark, length), "test-windows")
    texts = documents.where("text is not null").select(
        text_key(F.col("text")).alias("text_key"), normal_words(F.col("text")).alias("words")
    )
    size = F.size("window")
    kinds = [
        (size == length, [*range(0, length - 1, 4), length - 1]),
        ((size < length) & (size > 1), [0, 1]),
        ((size < length) & (size == 1), [0]),
    ]
    passes = []
    for kind, offsets in kinds:
        chosen = windows.where(kind)
        blocks = -(-chosen.count() // WINDOWS_PER_SET)
        for block in range(blocks):
            part = chosen.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block) if blocks > 1 else chosen
            passes.append(_hits(texts, part, offsets))
    if not passes:
        passes = [
            texts.where("false").select(
                "text_key", F.lit(0).alias("start"), F.lit(0).alias("end"), F.array().cast("array<string>").alias("items")
            )
        ]
    found = reduce(DataFrame.unionAll, passes)
    return found.groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def _covered(spans: Column) -> Column:
    """Words inside at least one of the spans, which are sorted by start."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("to"), F.lit(0).alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen["to"], span["end"]).alias("to"),
            (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["to"], span["start"]))).alias("words"),
        ),
        lambda seen: seen["words"].cast("long"),
    )


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 13, least: int = 20) -> DataFrame:
    """Add n_words, n_hit, items, spans and contaminated to the documents' own columns.

    A word is hit when it lies in any occurrence of a test window. A document
    is contaminated when at least one in ``least`` of its words is hit. Null and empty texts have no words and are clean; copies of a
    text get the same answer; an empty benchmark contaminates nothing.
    """
    # Words are counted before the join, so that a caller who needs no texts moves none.
    kept = documents.select("doc_id", "text", "lang", "source", "n_chars").withColumns(
        {
            "text_key": text_key(F.col("text")),
            "n_words": F.coalesce(F.regexp_count("text", F.lit(RUN)), F.lit(0)).cast("long"),
        }
    )
    passages = store(find_passages(documents, benchmark, length), "passages")
    joined = kept.join(passages, "text_key", "left").drop("text_key")
    hit = F.coalesce(_covered(F.col("spans")), F.lit(0))
    return joined.withColumns(
        {
            "n_hit": hit,
            "items": F.coalesce("items", F.array().cast("array<string>")),
        }
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * least >= F.col("n_words")))


def without_passages(judged: DataFrame) -> DataFrame:
    """Cut the test passages out of the texts instead of dropping whole documents.

    Takes the rows of ``contamination`` and returns the documents' columns.
    Each hit word goes together with the separators behind it.
    """
    words = F.regexp_extract_all("text", F.lit(RUN), F.lit(0))
    gaps = F.split("text", RUN, -1)
    kept = F.filter(
        F.sequence(F.lit(0), F.size("_words") - 1),
        lambda i: ~F.exists("spans", lambda span: (span["start"] <= i) & (i < span["end"])),
    )
    rebuilt = F.concat(
        F.get("_gaps", F.lit(0)),
        F.array_join(F.transform(kept, lambda i: F.concat(F.get("_words", i), F.get("_gaps", i + 1))), ""),
    )
    cut = judged.withColumns({"_words": words, "_gaps": gaps}).withColumn(
        "text", F.when(F.col("n_hit") > 0, rebuilt).otherwise(F.col("text"))
    )
    return cut.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
