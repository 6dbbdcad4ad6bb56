"""Secret scanning with a trigram inverted index."""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.common import store


@dataclass(frozen=True)
class Rule:
    """One kind of secret: a regex, and the length below which a match is dropped, judged by one of its groups.

    A dropped match still uses up its text, so that nothing inside it counts.
    """

    kind: str
    regex: str
    shortest: int = 0
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Public formats of well-known credentials.
MORE_RULES = (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES

# A sub-pattern with more spellings than this is treated as unknown text.
MOST_SPELLINGS = 16


def _spellings(node) -> set[str] | None:
    """All texts that one parsed regex node can match, or None when they are too many."""
    op, value = str(node[0]), node[1]
    if op == "LITERAL":
        return {chr(value).lower()}
    if op == "IN":
        found = set()
        for kind, what in value:
            if str(kind) == "LITERAL":
                found.add(chr(what).lower())
            elif str(kind) == "RANGE" and what[1] - what[0] < MOST_SPELLINGS:
                found |= {chr(c).lower() for c in range(what[0], what[1] + 1)}
            else:
                return None
        return found if len(found) <= MOST_SPELLINGS else None
    if op == "SUBPATTERN":
        return _all_spellings(value[3])
    if op == "BRANCH":
        parts = [_all_spellings(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op == "MAX_REPEAT" and value[1] <= 1:
        once = _all_spellings(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def _all_spellings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _spellings(node)
        if more is None or len(found) * len(more) > MOST_SPELLINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(regex: str) -> list[list[frozenset[str]]]:
    """What every match of a regex must contain, in lower case: an AND of ORs of trigram sets.

    Runs of the pattern that can be spelled out give one clause each: the
    trigrams of one of the spellings must all be there. A clause with a
    spelling under three characters says nothing and is left out. No clause at
    all means that the rule has no mandatory trigram.
    """
    clauses, run = [], {""}

    def close() -> None:
        if all(len(text) >= 3 for text in run):
            clauses.append([frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(run)])

    for node in regex_parser.parse(regex):
        more = _spellings(node)
        if more is None or len(run) * len(more) > MOST_SPELLINGS:
            close()
            run = {""}
            if more is None:
                continue
        run = {a + b for a in run for b in more}
    close()
    return clauses


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (trigram, text_key) for each listed trigram and text that contains it in any case."""
    lowered = F.lower("text")
    present = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("_lower"), t))
    return (
        documents.select(F.xxhash64("text").alias("text_key"), lowered.alias("_lower"))
        .select("text_key", F.explode_outer(present).alias("trigram"))
        .where("trigram is not null")
        .select("trigram", "text_key")
    )


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Texts that may match, by the index: text_key and the kinds to verify.

    Each spelling of each clause is one posting list intersection: a text
    qualifies when all its trigrams point to it. Clauses then combine by AND.
    """
    spark = documents.sparkSession
    queries = {rule.kind: trigram_query(rule.regex) for rule in rules}
    needed = [
        (kind, c, s, trigram, len(spelling))
        for kind, clauses in queries.items()
        for c, clause in enumerate(clauses)
        for s, spelling in enumerate(clause)
        for trigram in sorted(spelling)
    ]
    terms = spark.createDataFrame(needed, "kind string, clause int, spelling int, trigram string, needed int")
    clause_counts = spark.createDataFrame([(k, len(q)) for k, q in queries.items()], "kind string, clauses int")
    postings = trigram_postings(documents, sorted({row[3] for row in needed})).distinct()
    return (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy("text_key", "kind", "clause", "spelling", "needed")
        .agg(F.count("*").alias("found"))
        .where("found = needed")
        .groupBy("text_key", "kind")
        .agg(F.count_distinct("clause").alias("met"))
        .join(F.broadcast(clause_counts), "kind")
        .where("met = clauses")
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


# Spans in a list while a text is searched.
BLOCK = 200
SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"


def _matches(rule: Rule, place: int, text: Column) -> Column:
    """Spans of a rule's leftmost matches, in code points, without those that are too short.

    The text between matches comes from a split, so every match starts where
    the pieces and matches before it end.
    """
    found = F.regexp_extract_all(text, F.lit(rule.regex), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.regex), F.lit(rule.group)) if rule.group else found
    pieces = F.arrays_zip(F.split(text, rule.regex, -1).alias("gap"), found.alias("match"), judged.alias("judged"))

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        long_enough = F.length(piece["judged"]) >= rule.shortest
        return F.struct(
            end.alias("at"), F.when(long_enough, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans")
        )

    # Each step copies the spans found so far, so they are gathered in short lists first.
    pieces = F.filter(pieces, lambda piece: piece["match"].isNotNull())
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int")), lambda block: F.slice(pieces, block * BLOCK + 1, BLOCK)
    )

    def gather(seen: Column, block: Column) -> Column:
        start = F.struct(seen["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        both = lambda own: F.struct(own["at"].alias("at"), F.array_append(seen["spans"], own["spans"]).alias("spans"))
        return F.aggregate(block, start, step, both)

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
    return F.aggregate(blocks, nothing, gather, lambda seen: F.flatten(seen["spans"]))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans``: every secret of the text as (start, place, kind, end), sorted.

    ``place`` is the rule's place in the list. Rules with mandatory trigrams
    are verified only on the texts that the index points to; the others scan
    every text. Null and empty texts have no spans, repeated rows the same
    ones, and texts may have any length. An empty table gives an empty one.
    """
    indexed = tuple(rule for rule in rules if trigram_query(rule.regex))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang", "source", "n_chars")
    if indexed:
        listed = store(candidates(texts, indexed), "secret-candidates")
        texts = texts.withColumn("text_key", F.xxhash64("text")).join(listed, "text_key", "left").drop("text_key")
    parts = []
    for place, rule in enumerate(rules):
        spans = _matches(rule, place, F.col("text"))
        if rule in indexed:
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(F.array().cast(SPANS))
        parts.append(spans)
    found = texts.withColumn("spans", F.array_sort(F.concat(*parts)))
    return found.drop("kinds") if indexed else found


def redact(found: DataFrame) -> DataFrame:
    """Replace every secret by its kind in brackets; overlapping spans count from the earlier start."""
    pieces = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda seen, s: F.when(
            s["start"] >= seen["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(
                    seen["text"],
                    F.substring(F.col("text"), seen["at"] + 1, s["start"] - seen["at"]),
                    F.concat(F.lit("["), s["kind"], F.lit("]")),
                ).alias("text"),
            ),
        ).otherwise(F.struct(F.greatest(seen["at"], s["end"]).alias("at"), seen["text"].alias("text"))),
        lambda seen: F.concat(seen["text"], F.substring(F.col("text"), seen["at"] + 1, F.length("text"))),
    )
    return found.withColumn("text", pieces).drop("spans")
