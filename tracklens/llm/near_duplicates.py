"""N-gram Jaccard join: near-duplicate texts found by a MinHash LSH forest and checked exactly."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tracklens.llm.common import SPACE, store
from tracklens.operators.overlap import shared_members

WORDS_PER_SHINGLE = 5
TREES = 12
DEPTH = 5
# Texts under one prefix that a task compares with each other or with as many others.
BUCKET = 1024
# Texts of a group whose links a task counts at a time.
BLOCK = 1024
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 62, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: Column) -> Column:
    """Hashes of the words in lower case; white space separates words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), f"{SPACE}+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of all runs of five words. A shorter text is one run; an empty one has none."""
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    width = min(WORDS_PER_SHINGLE, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ words[i : len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


@F.pandas_udf(ArrayType(IntegerType()))
def signature(texts: pd.Series) -> pd.Series:
    """MinHash signature of each text's shingles, TREES x DEPTH values; null without words."""
    return pd.Series([_signature(shingles(words)) for words in texts], dtype=object)


def _signature(runs: np.ndarray) -> np.ndarray | None:
    if not len(runs):
        return None
    least = [(runs * multiplier).min() >> np.uint64(33) for multiplier in _MULTIPLIERS]
    return np.array(least, np.int64).astype(np.int32)


@F.pandas_udf(DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Exact Jaccard similarity of two texts' shingles, from their word hashes."""
    return pd.Series([_similarity(shingles(a), shingles(b)) for a, b in zip(left, right)], dtype=float)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def _other_way(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """The group of every linked item: (item, group), a group being named by its smallest item.

    ``links`` has columns a and b. Each round points every item to the smallest
    one near it and replaces links by these pointers, which halves distances;
    no item's neighbours are ever gathered in one place.
    """
    links = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Larger neighbours of an item move to the smallest item around it.
        both = links.unionAll(_other_way(links))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Then an item and its smaller neighbours move to the smallest of them.
        least = moved.groupBy("a").agg(F.min("b").alias("least"))
        pulled = moved.join(least, "a")
        pulled = pulled.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b"))
        )
        links = store(pulled.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("item"), F.col("b").alias("group")).unionAll(
                links.select(F.col("b").alias("item"), F.col("b").alias("group")).distinct()
            )
        before = now


def _candidates(texts: DataFrame, depth: int, turn: int) -> DataFrame:
    """Pairs to compare: texts under one signature prefix of a tree, each with one head of that prefix.

    Texts already in the head's group are left out. The head changes with the
    tree and the turn.
    """
    prefix = lambda tree: F.xxhash64(F.lit(tree), F.slice("signature", tree * DEPTH + 1, depth))
    placed = texts.select("text", "group", F.explode(F.array(*[prefix(t) for t in range(TREES)])).alias("prefix"))
    heads = (
        placed.groupBy("prefix")
        .agg(
            F.min_by(F.struct("text", "group"), F.xxhash64(F.lit(turn), "prefix", "text")).alias("head"),
            (F.min("group") != F.max("group")).alias("mixed"),
        )
        .where("mixed")
    )
    return (
        placed.join(heads, "prefix")
        .where("group != head.group")
        .select(F.greatest("text", "head.text").alias("a"), F.least("text", "head.text").alias("b"))
        .distinct()
    )


def _slack(least: float) -> float:
    """How far the share of equal signature values may lie below the similarity, in all but one of some 30,000 cases."""
    return 4 * (least * (1 - least) / (TREES * DEPTH)) ** 0.5


def _links_between_groups(least: float):
    """Links between two blocks of texts under one prefix, or within one: enough to join all groups that have any."""

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts, groups = rows["text"].to_numpy(), pd.factorize(rows["group"])[0].copy()
        left, right = (np.flatnonzero(rows["own"] == block) for block in key[1:])
        signatures, runs, found = np.vstack(rows["signature"]), [shingles(words) for words in rows["words"]], []
        facing = signatures[right]
        for place in left:
            likely = (facing == signatures[place]).mean(axis=1) >= least - _slack(least)
            for other in right[likely & (groups[right] != groups[place])]:
                # An earlier link may have joined the two groups by now.
                if groups[other] != groups[place] and _similarity(runs[place], runs[other]) >= least:
                    found.append(sorted((texts[place], texts[other]), reverse=True))
                    groups[groups == groups[other]] = groups[place]
        return pd.DataFrame(found, columns=["a", "b"], dtype=object)

    return link


def _remaining(texts: DataFrame, documents: DataFrame, least: float, depth: int) -> DataFrame:
    """Links between texts that share a prefix and are not in one group yet.

    All texts under a prefix meet, however many they are: they are dealt into
    blocks, and each task compares two of these. Signatures rule out the clearly
    different pairs, the others are compared shingle by shingle, and only links leave.
    """
    prefix = lambda tree: F.xxhash64(F.lit(tree), F.slice("signature", tree * DEPTH + 1, depth))
    placed = texts.select("text", "group", F.explode(F.array(*[prefix(t) for t in range(TREES)])).alias("prefix"))
    buckets = placed.groupBy("prefix").agg(
        F.count("*").alias("texts"), F.min("text").alias("b"), F.max("text").alias("a"), (F.min("group") < F.max("group")).alias("mixed")
    )
    buckets = store(buckets.where("mixed"), "buckets")
    alone = _verified(buckets.where("texts = 2").select("a", "b").distinct(), texts, documents, least)
    blocks = F.ceil(F.col("texts") / BUCKET)
    several = placed.join(buckets.where("texts > 2").select("prefix", "texts"), "prefix").select(
        "text", "group", "prefix", F.pmod(F.xxhash64("text"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    bodies = _bodies(texts, several.select("text").distinct(), documents).join(texts.select("text", "signature"), "text")
    meeting = several.join(bodies, "text").groupBy("prefix", F.least("own", "other"), F.greatest("own", "other"))
    return alone.unionAll(meeting.applyInPandas(_links_between_groups(least), "a binary, b binary")).distinct()


def _bodies(texts: DataFrame, wanted: DataFrame, documents: DataFrame) -> DataFrame:
    """The word hashes of the wanted texts, each read from one document that holds it."""
    chosen = texts.join(wanted, "text").select(F.col("text").alias("_text"), F.col("doc_id").alias("_doc_id"))
    keyed = documents.select("doc_id", text_id(F.col("text")).alias("text"), F.col("text").alias("_body"))
    return store(
        keyed.join(chosen, (F.col("text") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")))
        .select("text", word_hashes(F.col("_body")).alias("words"))
        .dropDuplicates(["text"]),
        "bodies",
    )


def _verified(pairs: DataFrame, texts: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """The pairs whose similarity is at least ``least``.

    Signatures rule out the clearly different ones; the rest are compared
    shingle by shingle.
    """
    signed = lambda side: texts.select(F.col("text").alias(side), F.col("signature").alias(f"{side}_signature"))
    equal = F.size(
        F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda same: same)
    )
    likely = equal >= TREES * DEPTH * (least - _slack(least))
    close = store(pairs.join(signed("a"), "a").join(signed("b"), "b").where(likely).select("a", "b"), "close")
    wanted = close.select(F.col("a").alias("text")).union(close.select(F.col("b").alias("text"))).distinct()
    bodies = _bodies(texts, wanted, documents)
    body = lambda side: bodies.select(F.col("text").alias(side), F.col("words").alias(f"{side}_words"))
    return close.join(body("a"), "a").join(body("b"), "b").where(jaccard("a_words", "b_words") >= least).select("a", "b")


def _count_links(least: float):
    """Links of every text to those of another block, or of its own, of the same group."""

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        runs = [shingles(words) for words in rows["words"]]
        sizes = np.array([len(own) for own in runs])
        table = pd.DataFrame({"owner": np.repeat(np.arange(len(runs)), sizes), "member": np.concatenate(runs)})
        left, right = (np.flatnonzero(rows["own"] == block) for block in key[1:])
        _, _, shared = shared_members(table[np.isin(table["owner"], left)], table[np.isin(table["owner"], right)])
        linked = shared >= least * (sizes[left][:, None] + sizes[right][None, :] - shared)
        found = np.zeros(len(runs), np.int64)
        found[left] += linked.sum(axis=1)
        if key[1] == key[2]:
            found -= 1
        else:
            found[right] += linked.sum(axis=0)
        return pd.DataFrame({"text": rows["text"], "links": found})

    return count


def count_links(grouped: DataFrame, texts: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """How many other texts of its group each text is similar to: text and links.

    ``grouped`` has text and group. Two texts alone in a group are linked. Larger
    groups are compared in blocks within tasks, and only the counts leave these.
    """
    sizes = grouped.groupBy("group").agg(F.count("*").alias("texts"))
    sized = grouped.join(sizes, "group")
    several = sized.where("texts > 2")
    held = _bodies(texts, several.select("text"), documents).join(several, "text")
    blocks = F.ceil(F.col("texts") / BLOCK)
    own = held.select("group", "text", "words", F.pmod(F.xxhash64("text"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    meeting = own.groupBy("group", F.least("own", "other"), F.greatest("own", "other"))
    counted = meeting.applyInPandas(_count_links(least), "text binary, links long").groupBy("text").agg(F.sum("links").alias("links"))
    return counted.unionAll(sized.where("texts = 2").select("text", F.lit(1).cast("long").alias("links")))


def text_id(text: Column) -> Column:
    """Identity of a text: its MD5 digest; null and empty texts are the same."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def near_duplicates(documents: DataFrame, least: float = 0.8, depths: Sequence[int] = (5, 4, 3)) -> DataFrame:
    """The group of near-duplicates of every document, and its number of links.

    Texts are linked when their five-word shingles have a Jaccard similarity
    of at least ``least``; linked texts and exact copies share a group. A
    signature forest proposes pairs: first texts that agree on long prefixes,
    then on ever shorter ones, until two texts at the threshold are missed by
    all trees less than once in a thousand times. Under each prefix all texts
    are first compared with one of them, the head, which gathers large groups of
    copies at the cost of their texts. Those under the shortest prefixes that are
    in no common group after that are then compared with each other in tasks.

    Returns doc_id, text_id (digest of the text), group (hex) and links (the
    number of different texts in the group that are similar to this one). Null,
    empty and white-space texts link only with their exact copies. Texts may have
    any length, ids may be null or repeat, and an empty table gives an empty one.
    """
    signed = store(
        documents.select("doc_id", text_id(F.col("text")).alias("text"), signature(word_hashes(F.col("text"))).alias("signature")),
        "signatures",
    )
    texts = store(
        signed.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("signature").alias("signature")), "texts"
    )
    grouped = texts.where("signature is not null").withColumn("group", F.col("text"))
    links, groups = None, None
    for turn, depth in enumerate([*depths, None]):
        if depth:
            near = _verified(_candidates(grouped, depth, turn), texts, documents, least)
        else:
            near = _remaining(grouped, documents, least, min(depths))
        found = store(near, "similar")
        links = found if links is None else links.unionAll(found)
        groups = store(connected(links), "groups")
        grouped = store(
            texts.where("signature is not null")
            .join(groups.withColumnRenamed("item", "text"), "text", "left")
            .select(*texts.columns, F.coalesce("group", "text").alias("group")),
            "grouped",
        )
    degree = count_links(groups.withColumnRenamed("item", "text"), texts, documents, least)
    named = store(
        texts.select("text", "doc_id")
        .join(groups.withColumnRenamed("item", "text"), "text", "left")
        .join(degree, "text", "left")
        .select("text", "doc_id", F.coalesce("group", "text").alias("group"), F.coalesce("links", F.lit(0)).alias("links")),
        "named",
    )
    return (
        signed.select("doc_id", "text")
        .join(named.drop("doc_id"), "text")
        .select("doc_id", F.col("text").alias("text_id"), F.lower(F.hex("group")).alias("group"), "links")
    )


def one_of_each(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one document of each group of ``near_duplicates``: the smallest id, a missing id last.

    Rows equal in id and text are told apart by nothing, so one of them stays;
    only such repeated rows are deduplicated by a shuffle of their own.
    """
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_id")
    chosen = store(
        groups.groupBy("group", "doc_id", "text_id")
        .agg(F.count("*").alias("rows"))
        .groupBy("group")
        .agg(F.min_by(F.struct("doc_id", "text_id", "rows"), first).alias("kept"))
        .select(F.col("kept.doc_id").alias("_doc_id"), F.col("kept.text_id").alias("_text_id"), F.col("kept.rows").alias("_rows")),
        "kept",
    )
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    kept = documents.select(*columns, text_id(F.col("text")).alias("_id")).join(
        chosen, (F.col("_id") == F.col("_text_id")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    )
    repeated = kept.where("_rows > 1").dropDuplicates(["doc_id", "_id"])
    return kept.where("_rows = 1").unionAll(repeated).select(*columns)
