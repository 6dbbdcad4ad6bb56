"""Line deduplication with a segment-partition edit join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.common import store

# Letters compared from either end before two whole lines are.
END_LETTERS = 12
# Bitmaps of 4 KB each that may be sent to all tasks.
MOST_BITMAPS = 8192


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start and size of the edits + 1 segments of a line of this length."""
    cut = lambda i: F.floor(length * i / (edits + 1)).cast("int")
    return [(cut(i), cut(i + 1) - cut(i)) for i in range(edits + 1)]


def _key(length: Column, segment: int, text: Column) -> Column:
    return F.xxhash64(length, F.lit(segment), text)


def index_keys(line: Column, length: Column, edits: int) -> Column:
    """One key for each of the line's own segments."""
    return F.array(
        *[_key(length, i, F.substring(line, start + 1, size)) for i, (start, size) in enumerate(_segments(length, edits))]
    )


def probe_keys(line: Column, length: Column, edits: int) -> Column:
    """Keys of the substrings that a line within ``edits``, equal or shorter, must have as a segment.

    With so few edits, one of edits + 1 segments is whole, and it lies near its
    old place: segment i has at most i edits before it, and edits - i behind it.
    """
    keys = []
    for shorter in range(edits + 1):
        target = length - shorter
        for i, (start, size) in enumerate(_segments(target, edits)):
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                key = _key(target, i, F.substring(line, start + shift + 1, size))
                # Only a shift beyond the spare letters can leave the line.
                if shift < 0:
                    key = F.when(start + shift >= 0, key)
                if shift > shorter:
                    key = F.when(start + shift + size <= length, key)
                keys.append(key)
    return F.array(*keys)


def _diagonals(a: Column, b: Column, letters: Column, edits: int, backwards: bool = False) -> Column:
    """The diagonals still open after this many letters of ``b``, one bit each; none means too many edits.

    Only the diagonals within ``edits`` of the main one matter; each is one bit
    of a number, and there is one number for every count of edits so far.
    """
    width = 2 * edits + 1
    every = (1 << width) - 1
    start = F.struct(*[F.lit(sum(1 << (edits + d) for d in range(e + 1))).alias(f"e{e}") for e in range(edits + 1)])

    at = lambda line, place: F.get(line, F.size(line) - 1 - place if backwards else place)

    def step(seen: Column, place: Column) -> Column:
        letter = at(b, place)
        equal = reduce(
            lambda x, y: x.bitwiseOR(y),
            [F.when(at(a, place + d - edits) == letter, 1 << d).otherwise(0) for d in range(width)],
        )
        rows = [seen["e0"].bitwiseAND(equal)]
        for e in range(1, edits + 1):
            fewer = seen[f"e{e - 1}"]
            row = seen[f"e{e}"].bitwiseAND(equal).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1))
            rows.append(row.bitwiseOR(F.shiftleft(rows[-1], 1)).bitwiseAND(F.lit(every)))
        # Once no diagonal is left, the lines are too far apart whatever follows.
        moved = F.struct(*[row.alias(f"e{e}") for e, row in enumerate(rows)])
        return F.when(seen[f"e{edits}"] == 0, seen).otherwise(moved)

    steps = F.when(letters > 0, F.sequence(F.lit(0), letters - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, step, lambda seen: seen[f"e{edits}"])


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines, given as arrays of characters, are at most ``edits`` insertions, deletions or replacements apart.

    Lines that share a segment mostly differ early on either side of it, so a
    few letters from both ends settle most pairs before the whole is walked.
    """
    few = F.least(F.size(b), F.lit(END_LETTERS))
    apart = (_diagonals(a, b, few, edits) == 0) | (_diagonals(a, b, few, edits, backwards=True) == 0)
    end = F.size(a) - F.size(b) + edits
    near = F.getbit(_diagonals(a, b, F.size(b), edits), end) == 1
    return F.when((end < 0) | (end > 2 * edits) | apart, False).otherwise(near)


def _document_key(documents: DataFrame) -> DataFrame:
    return documents.withColumn("doc", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.xxhash64("text").alias("text")))


def _lines(documents: DataFrame) -> DataFrame:
    lines = _document_key(documents).select("doc", F.posexplode_outer(F.split("text", "\n")).alias("no", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def likely_wanted(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines whose digest ``id`` is in ``wanted``, and one in some thirty of the others.

    Every wanted digest sets one bit of a bitmap, which is small enough to send to
    all tasks. It has 32 bits for each digest up to ``MOST_BITMAPS``; with more
    digests than that, more of the other lines pass.
    """
    count = min(MOST_BITMAPS, 1 + wanted.count() // 1024)
    number = F.xxhash64("id")
    place = {"bitmap": F.pmod(number, F.lit(count)), "bit": F.shiftrightunsigned(number, 49)}
    # Dealt out first, so that only digests are shuffled and no half-filled bitmaps.
    bitmaps = wanted.withColumns(place).repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))
    placed = lines.withColumns(place)
    byte = F.conv(F.hex(F.expr("substring(bits, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
    is_set = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return placed.join(F.broadcast(bitmaps), (placed["bitmap"] == bitmaps["bitmap"]) & is_set, "left_semi").select(*lines.columns)


def _texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of every line whose digest is in the column ``id``.

    Most lines are not wanted, and are left out before the join shuffles texts.
    """
    wanted = store(wanted.distinct(), "wanted-lines")
    found = likely_wanted(_lines(documents).select(F.unhex(F.md5(F.col("line").cast("binary"))).alias("id"), "line"), wanted)
    return store(found.join(wanted, "id").groupBy("id").agg(F.min("line").alias("line")), "line-texts")


def _sharing_segments(lines: DataFrame, edits: int) -> DataFrame:
    """All pairs of different lines of which one holds a segment of the other near its place."""
    index = lines.select(F.col("line").alias("a"), F.explode("own").alias("key"))
    probes = lines.select(F.col("line").alias("b"), F.posexplode("probes").alias("probe", "key")).where("key is not null")
    # Lines of one length find each other; the first probes are for those, and one direction will do.
    level = sum(2 * min(i, edits - i) + 1 for i in range(edits + 1))
    once = (F.col("a") < F.col("b")) | ((F.col("probe") >= level) & (F.col("a") != F.col("b")))
    return index.join(probes, "key").where(once).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _under_shared_keys(lines: DataFrame) -> DataFrame:
    """Lines with the keys, for one edit, that others have too: line, first, place, key, level and longer.

    Places 0 and 1 are a line's own segments, 2 and 3 those that a line shorter by
    one letter would have. ``level`` says that different lines have the key as
    their own, ``longer`` that lines longer by one letter look for it.
    """
    keyed = lines.select("line", "first", F.posexplode(F.concat("own", F.slice("probes", 3, 2))).alias("place", "key"))
    own = F.when(F.col("place") < 2, F.xxhash64("line"))
    shared = (
        keyed.groupBy("key")
        .agg(F.min(own).alias("low"), F.max(own).alias("high"), F.max(F.col("place") >= 2).alias("longer"))
        .select("key", (F.col("low") < F.col("high")).alias("level"), (F.col("longer") & F.col("low").isNotNull()).alias("longer"))
        .where("level or longer")
    )
    return store(keyed.join(store(shared, "shared-keys"), "key").where("longer or place < 2"), "lines-under-shared-keys")


def _one_edit_apart(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that can be one edit apart, few for each line, from lines under shared keys.

    Lines that share a segment can only differ in the rest. The rest is halved
    again and again, and the half taken as equal joins the key. A line alone
    under its key has no partner there. At the end equally long lines differ in
    one letter at one place, so all are neighbours of each other and the earliest
    stands for all; and longer ones meet the one line that they exceed by a letter.
    """
    length, long = F.length("text"), (F.col("place") >= 2).cast("int")
    half = F.floor((length - long) / 2).cast("int")
    rest = F.when(F.col("place") % 2 == 0, F.expr("substring(text, half + 1)")).otherwise(F.expr("left(text, half + role)"))
    kinds = F.array(F.when(F.col("level") & (F.col("role") == 0), 0), F.when(F.col("longer"), 1))
    state = (
        placed.join(texts.select(F.col("id").alias("line"), F.col("line").alias("text")), "line")
        .withColumns({"role": long, "half": half})
        .select("line", "first", "role", "key", rest.alias("rest"), F.explode(kinds).alias("off"))
        .where("off is not null")
        .withColumn("key", F.xxhash64("off", "key"))
    )
    pairs = None
    while True:
        # ``off`` is 1 where lines differ by a letter in length; ``role`` is then 1 for the longer ones.
        state = store(state, "narrowed-lines")
        if state.isEmpty():
            return pairs if pairs is not None else state.select(F.col("line").alias("a"), F.col("line").alias("b"))
        side = F.when(F.col("off") == 1, F.col("role").cast("long")).otherwise(F.xxhash64("line"))
        groups = (
            state.groupBy("key")
            .agg(F.count("*").alias("lines"), F.min(side).alias("low"), F.max(side).alias("high"), F.min_by("line", F.struct("role", "first")).alias("head"))
            .where("low < high")
            .select("key", "lines", "head")
        )
        met = state.join(groups, "key").withColumn("size", F.length("rest") - F.col("role"))
        settled = (F.col("size") + F.col("off") <= 1) | (F.col("lines") == 2)
        found = met.where(settled & (F.col("line") != F.col("head"))).select(F.least("line", "head").alias("a"), F.greatest("line", "head").alias("b"))
        pairs = found if pairs is None else pairs.unionAll(found)
        children = F.inline(
            F.array(
                F.struct(F.xxhash64("key", F.lit(0), F.expr("left(rest, front)")).alias("key"), F.expr("substring(rest, front + 1)").alias("rest")),
                F.struct(F.xxhash64("key", F.lit(1), F.expr("right(rest, back)")).alias("key"), F.expr("left(rest, length(rest) - back)").alias("rest")),
            )
        )
        front = F.floor((F.col("size") + F.col("off")) / 2).cast("int")
        open_ = met.where(~settled).withColumn("front", front).withColumn("back", F.expr("size - front + off"))
        state = open_.select("line", "first", "role", "off", children)


def similar_lines(documents: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Pairs of different lines within ``edits`` of each other, by their digests a and b.

    For one edit these are enough pairs to tell which lines have an earlier
    neighbour, and their number grows with the lines. For more edits they are all
    pairs, which grow with the square of a family of similar lines.
    """
    if edits == 1:
        placed = _under_shared_keys(lines.where("own is not null"))
        texts = _texts(documents, placed.select(F.col("line").alias("id")))
        pairs = store(_one_edit_apart(placed, texts).distinct(), "line-pairs")
    else:
        pairs = store(_sharing_segments(lines, edits), "line-pairs")
        texts = _texts(documents, pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))))
    letters = lambda side: texts.select(F.col("id").alias(side), F.split("line", "").alias(f"{side}_letters"))
    # Pairs are small to store and long to compare, so they are dealt out by number and not by size.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = pairs.repartition(tasks, "a", "b").join(letters("a"), "a").join(letters("b"), "b")
    return joined.where(within_edits(F.col("a_letters"), F.col("b_letters"), edits)).select("a", "b")


def drop_repeated_lines(documents: DataFrame, edits: int = 1, shortest: int = 20) -> DataFrame:
    """Remove every line that an earlier one repeats, exactly or within ``edits`` edits.

    Earlier means a smaller (doc_id, text hash, line number), missing ids last.
    Lines of fewer than ``shortest`` characters go only when they repeat
    exactly. Blank lines stay, and a line may have any length. Returns the documents' columns with the text
    that is left, and n_lines and n_dropped. A null text stays null and has no
    lines; an empty table gives an empty one. Documents equal in id and text count
    as one and keep the same lines.
    """
    long_enough = F.col("length") >= shortest
    occurrences = store(
        # The keys name the length dozens of times; as a column it is counted once.
        _lines(documents).withColumn("length", F.length("line")).select(
            "doc",
            "no",
            F.unhex(F.md5(F.col("line").cast("binary"))).alias("line"),
            F.when(long_enough, index_keys(F.col("line"), F.col("length"), edits)).alias("own"),
            F.when(long_enough, probe_keys(F.col("line"), F.col("length"), edits)).alias("probes"),
        ),
        "line-places",
    )
    place = F.struct("doc", "no")
    lines = store(
        occurrences.groupBy("line").agg(
            F.min(place).alias("first"), F.max(place).alias("last"), F.max("own").alias("own"), F.max("probes").alias("probes")
        ),
        "different-lines",
    )
    pairs = similar_lines(documents, lines, edits)
    first = lambda side: lines.select(F.col("line").alias(side), F.col("first").alias(f"{side}_first"))
    later = (
        pairs.join(first("a"), "a")
        .join(first("b"), "b")
        .select(F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("line"))
        .distinct()
        .withColumn("late", F.lit(True))
    )
    # Only lines that repeat or come late matter from here on.
    judged = store(
        lines.join(later, "line", "left").where("late or first != last").select("line", "first", "late"), "judged-lines"
    )
    dropped = (
        occurrences.select("doc", "no", "line")
        .join(judged, "line")
        .where(F.coalesce("late", F.lit(False)) | (place != F.col("first")))
        .groupBy("doc")
        .agg(F.collect_set("no").alias("gone"))
    )
    kept = _document_key(documents.select("doc_id", "text", "lang", "source", "n_chars"))
    own = F.split("text", "\n")
    left = F.filter(F.transform(own, lambda line, no: F.when(~F.array_contains("gone", no), line)), lambda line: line.isNotNull())
    return kept.join(dropped, "doc", "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        "lang",
        "source",
        "n_chars",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(own)).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_dropped"),
    )
