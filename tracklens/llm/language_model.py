"""Language-model scoring by logistic context mixing.

A word is spelt bit by bit. Several predictors, each with a hashed context of
preceding letters, say how likely the next bit is a one; a mixer combines them
with weights chosen by how much the contexts have seen; a last table refines
the result. The spelling of all distinct words teaches the predictors. A word's
probability then mixes its own frequency with its spelling, the latter in the
share that unseen words have. This is worked out once for every distinct word.

Order matters too: every word belongs to a class, given by its ending, and the
class is predicted bit by bit from the classes of the two words before it, again
by mixed predictors with contexts of several lengths. A text's probability is
that of its classes in sequence, times that of each word within its class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.common import store
from tracklens.llm.words import NOT_SPACE, cut, slices

ORDERS = (1, 2, 3, 4, 6)
SLOTS = 1 << 19
CHUNK = 1 << 15
BINS = 32
LOG2 = float(np.log10(2))
COMMON_WORDS = 100_000
HELD_WORDS = 400_000
CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
TEXTS_AT_ONCE = 500
# Words whose mixing weights are learned one after another, and those that are predicted before the weights change.
WORDS_A_PART = 50_000
WORDS_A_STEP = 500


def tokens(text: str | None) -> list[bytes]:
    """Words as UTF-8 in lower case. Bytes know only ASCII letters and white space, as wanted here."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _spelling(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words' bytes with a closing space each: word number, byte, and one context hash per order."""
    coded = [word + b" " for word in words]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    letters = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64)
    rows = np.repeat(np.arange(len(coded)), sizes)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    contexts, running, back = [], np.zeros(len(letters), np.uint64), 0
    for order in ORDERS:
        while back < order:
            back += 1
            earlier = np.zeros_like(letters)
            earlier[back:] = letters[:-back] if back < len(letters) else letters[:0]
            running = (running + np.where(place >= back, earlier, 0) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            running ^= running >> np.uint64(31)
        contexts.append(running.copy())
    return rows, letters, np.stack(contexts)


def _bits(letters: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of a byte's eight bits: the bit, and the slot of each order's predictor."""
    node = np.ones(len(letters), np.uint64)
    for shift in range(7, -1, -1):
        bit = (letters >> np.uint64(shift)) & np.uint64(1)
        mixed = (contexts + node) * np.uint64(0xC2B2AE3D27D4EB4F)
        yield bit.astype(np.int8), (mixed >> np.uint64(45)).astype(np.int64)
        node = node * np.uint64(2) + bit


def count_bits(words: Sequence[bytes]) -> np.ndarray:
    """How often each predictor slot saw a zero and a one while the words were spelt."""
    seen = np.zeros((len(ORDERS), 2, SLOTS), np.float32)
    for start in range(0, len(words), 50_000):
        _, letters, contexts = _spelling(words[start : start + 50_000])
        for bit, slots in _bits(letters, contexts):
            for order in range(len(ORDERS)):
                both = np.bincount(slots[order] * 2 + bit, minlength=2 * SLOTS)
                seen[order] += both.reshape(SLOTS, 2).T.astype(np.float32)
    return seen


def _stretch(p: np.ndarray) -> np.ndarray:
    p = np.clip(p.astype(np.float64), 1e-5, 1 - 1e-5)
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -15, 15)))


def _inputs(seen: np.ndarray, slots: np.ndarray, bit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The predictors' votes and the gate: which contexts have seen enough. With ``bit``, that occurrence is left out."""
    order = np.arange(len(ORDERS))[:, None]
    zeros, ones = seen[order, 0, slots], seen[order, 1, slots]
    if bit is not None:
        zeros, ones = np.maximum(zeros - (bit == 0), 0), np.maximum(ones - (bit == 1), 0)
    total = zeros + ones
    gate = (total > 0).sum(axis=0) * 3 + np.minimum(2, (total[-1] > 3).astype(int) + (total[2] > 30))
    return _stretch((ones + 0.02) / (total + 0.04)), gate


@dataclass
class MixingModel:
    seen: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def _predict(self, votes: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = np.clip((self.weights[gate].T * votes).sum(axis=0), -11.9, 11.9)
        return _squash(mixed), ((mixed + 12) / 24 * BINS).astype(int)

    def log10(self, words: Sequence[bytes]) -> np.ndarray:
        """log10 probability of each word, its end included."""
        found = np.zeros(len(words))
        for start in range(0, len(words), 20_000):
            part = words[start : start + 20_000]
            rows, letters, contexts = _spelling(part)
            total = np.zeros(len(letters))
            for bit, slots in _bits(letters, contexts):
                votes, gate = _inputs(self.seen, slots)
                p, column = self._predict(votes, gate)
                p = (p + self.refined[gate, column]) / 2
                total += np.log10(np.where(bit == 1, p, 1 - p))
            found[start : start + 20_000] = np.bincount(rows, total, len(part))
        return found


def _start_mixer(seen: np.ndarray) -> tuple[MixingModel, np.ndarray]:
    """A mixer that has learned nothing yet, and the chance of a one that stands for each bin of its answers."""
    gates = 3 * (len(ORDERS) + 1)
    middles = np.tile(_squash((np.arange(BINS) + 0.5) / BINS * 24 - 12), (gates, 1))
    return MixingModel(seen, np.full((gates, len(ORDERS)), 0.3), middles), middles


def _learn_part(seen: np.ndarray, words: Sequence[bytes], rate: float = 0.02) -> np.ndarray:
    """Learn online from some words, each left out of the counts that predict it.

    Returns one row per gate: the weights times the bits seen, those bits, and for
    every bin of the mixer's answers how many bits fell there and how many were ones.
    """
    model, _ = _start_mixer(seen)
    gates = len(model.weights)
    hits, ones = np.zeros(gates * BINS), np.zeros(gates * BINS)
    for start in range(0, len(words), WORDS_A_STEP):
        _, letters, contexts = _spelling(words[start : start + WORDS_A_STEP])
        for bit, slots in _bits(letters, contexts):
            votes, gate = _inputs(seen, slots, bit)
            p, column = model._predict(votes, gate)
            place = gate * BINS + column
            hits += np.bincount(place, minlength=gates * BINS)
            ones += np.bincount(place, bit, gates * BINS)
            missed = (bit - p) * votes
            errors = np.stack([np.bincount(gate, one, gates) for one in missed], axis=1)
            model.weights += rate * errors / np.maximum(1, np.bincount(gate, minlength=gates))[:, None] ** 0.5
    bits = hits.reshape(gates, BINS).sum(axis=1, keepdims=True)
    return np.hstack([model.weights * bits, bits, hits.reshape(gates, BINS), ones.reshape(gates, BINS)])


def learn_mixer(seen: np.ndarray, words: DataFrame, distinct: int) -> MixingModel:
    """The mixing weights learned from all training words.

    Words are dealt by their hash into parts of about ``WORDS_A_PART``, so that the
    result doesn't depend on how files are split. Each part learns on its own; a gate's
    weights are the mean over the parts, which count as much as they have seen of it.
    """

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        learned = _learn_part(seen, part.sort_values(["order", "word"])["word"].tolist())
        return pd.DataFrame({"part": part["part"][:1], "learned": [learned.tobytes()]})

    hashed = words.where("n > 0").select("word", F.xxhash64("word").alias("order"))
    dealt = hashed.withColumn("part", F.pmod("order", F.lit(1 + distinct // WORDS_A_PART)))
    model, middles = _start_mixer(seen)
    total = np.zeros((len(middles), len(ORDERS) + 1 + 2 * BINS))
    # One row of some kilobytes a part comes back; their order makes the sums repeatable.
    for row in sorted(dealt.groupBy("part").applyInPandas(learn, "part long, learned binary").collect()):
        total += np.frombuffer(row.learned).reshape(total.shape)
    weights, bits, hits, ones = np.split(total, np.cumsum([len(ORDERS), 1, BINS]), axis=1)
    model.weights = np.where(bits > 0, weights / np.maximum(1, bits), model.weights)
    model.refined = np.clip((ones + 20 * middles) / (hits + 20), 1e-6, 1 - 1e-6)
    return model


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts of a task's texts, combined before the shuffle."""

    def rows(train: Counter, other: set[bytes]) -> pd.DataFrame:
        other = [word for word in other if word not in train]
        return pd.DataFrame({"word": [*train, *other], "n": [*train.values(), *[0] * len(other)]})

    train, other = Counter(), set()
    for batch in batches:
        for text, held_out in zip(batch["text"], batch["held_out"]):
            other.update(tokens(text)) if held_out else train.update(tokens(text))
            if len(train) + len(other) > HELD_WORDS:
                yield rows(train, other)
                train, other = Counter(), set()
    yield rows(train, other)


def _bit_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros((len(ORDERS), 2, SLOTS), np.float32)
    for batch in batches:
        seen += count_bits(batch["word"].tolist())
    flat = seen.reshape(-1, CHUNK)
    used = np.flatnonzero(flat.any(axis=1))
    yield pd.DataFrame({"chunk": used, "salt": np.random.default_rng(int(flat.sum())).integers(0, 16), "seen": [flat[i].tobytes() for i in used]})


def _add_up(tables: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(CHUNK, np.float32)
    for blob in tables["seen"]:
        total += np.frombuffer(blob, np.float32)
    return pd.DataFrame({"chunk": tables["chunk"][:1], "salt": tables["salt"][:1], "seen": [total.tobytes()]})


def gather_bits(words: DataFrame) -> np.ndarray:
    """Predictor counts over the whole corpus: tables of fixed size, made in each task and added up in two steps."""
    schema = "chunk long, salt long, seen binary"
    parts = words.where("n > 0").mapInPandas(_bit_tables, schema)
    once = parts.groupBy("chunk", "salt").applyInPandas(_add_up, schema)
    rows = once.groupBy("chunk").applyInPandas(_add_up, schema).collect()
    flat = np.zeros((len(ORDERS) * 2 * SLOTS // CHUNK, CHUNK), np.float32)
    for row in rows:
        flat[row.chunk] = np.frombuffer(row.seen, np.float32)
    return flat.reshape(len(ORDERS), 2, SLOTS)


def class_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word, one number for its class and those of the two words before it; and where each text's words begin.

    A class follows from the last two letters and the length up to four. Class 0
    stands for the places before a text's first word.
    """
    words = cut(texts, NOT_SPACE)
    last, before = words.letters[words.ends - 1], words.letters[np.maximum(words.ends - 2, words.starts)]
    mixed = (last.astype(np.uint64) * np.uint64(256) + before) * np.uint64(4) + np.minimum(words.ends - words.starts, 4).astype(np.uint64)
    own = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % (CLASSES - 1) + 1
    place = np.arange(len(own)) - np.repeat(words.first[:-1], words.per_text)
    back = lambda steps: np.where(place >= steps, np.roll(own, steps), 0)
    return (back(2) * CLASSES + back(1)) * CLASSES + own, words.first


def count_classes(texts: DataFrame) -> np.ndarray:
    """How often each run of three classes occurs; tasks add up their texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(class_runs(part["text"])[0], minlength=CLASSES**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"run": used, "n": total[used]})

    found = texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES**3, np.int64)
    counts[found["run"].to_numpy()] = found["n"].to_numpy()
    return counts


def class_gains(counts: np.ndarray, turns: int = 4, rate: float = 0.05) -> np.ndarray:
    """log10 of how much likelier each class is after two others than anywhere.

    The class is spelt in bits. For each, predictors that know no, one or both
    earlier classes vote; the weights depend on how much the longest context has
    seen, and are learned online with every occurrence left out of its own counts.
    """
    counts = counts.reshape(CLASSES, CLASSES, CLASSES).astype(np.float64)
    levels = [counts.reshape(CLASSES, CLASSES, 1 << bit, 2, -1).sum(axis=-1) for bit in range(CLASS_BITS)]
    flat = lambda seen, like: np.broadcast_to(seen, like.shape).reshape(-1, 2)
    orders = np.stack(
        [
            np.concatenate([flat(seen.sum(axis=axes, keepdims=True), seen) for seen in levels])
            for axes in ((0, 1), (0,), ())
        ]
    )
    times = orders[-1]
    gate = np.minimum(7, np.log2(1 + times.sum(axis=1)).astype(int))
    votes = lambda seen: _stretch((seen[..., 1] + 0.4) / (seen.sum(axis=-1) + 0.8))
    weights, middles = np.full((8, len(orders)), 1 / len(orders)), _squash((np.arange(BINS) + 0.5) / BINS * 24 - 12)
    column = lambda mixed: ((np.clip(mixed, -11.9, 11.9) + 12) / 24 * BINS).astype(int)
    hits, ones = np.full((8, BINS), 20.0), np.tile(20 * middles, (8, 1))
    pick, used = np.random.default_rng(0), np.flatnonzero(times.sum(axis=1))
    for turn in range(turns):
        for rows in np.array_split(pick.permutation(used), 1 + len(used) // 1000):
            for bit in (0, 1):
                left = orders[:, rows].copy()
                left[..., bit] = np.maximum(0, left[..., bit] - 1)
                seen, own, often = votes(left), gate[rows], times[rows, bit]
                mixed = (weights[own].T * seen).sum(axis=0)
                if turn == turns - 1:
                    np.add.at(hits, (own, column(mixed)), often)
                    np.add.at(ones, (own, column(mixed)), often * bit)
                errors, total = np.zeros_like(weights), np.bincount(own, often, 8)
                np.add.at(errors, own, (often * (bit - _squash(mixed)) * seen).T)
                weights += rate * errors / np.maximum(1, total)[:, None]
    mixed = (weights[gate].T * votes(orders)).sum(axis=0)
    p = np.clip((_squash(mixed) + (ones / hits)[gate, column(mixed)]) / 2, 1e-6, 1 - 1e-6)
    found, start = np.zeros_like(counts), 0
    for seen in levels:
        size = seen[..., 0].size
        bits = np.log10(np.stack([1 - p[start : start + size], p[start : start + size]], axis=-1)).reshape(seen.shape)
        found += np.repeat(bits.reshape(CLASSES, CLASSES, -1), CLASSES // (2 * seen.shape[2]), axis=2)
        start += size
    anywhere = counts.sum(axis=(0, 1)) + 1
    return (found - np.log10(anywhere / anywhere.sum())).reshape(-1)


def _text_scorer(common: dict[bytes, tuple[int, float]], gains: np.ndarray):
    """Sums over each text's common words and classes, and its other words one by one, to be looked up by a join."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole[start : start + TEXTS_AT_ONCE]
                runs, first = class_runs(pa.array(batch["text"], pa.string()))
                in_order = np.diff(np.concatenate([[0.0], np.cumsum(gains[runs])])[first])
                rows, words, counts, known, model = [], [], [], [], []
                for row, text, gain in zip(batch["row"], batch["text"], in_order):
                    own = Counter(tokens(text))
                    sums = [0, 0, gain]
                    for word, n in own.items():
                        if found := common.get(word):
                            sums[0] += n
                            sums[1] += n * found[0]
                            sums[2] += n * found[1]
                        else:
                            rows.append(row), words.append(word), counts.append(n), known.append(0.0), model.append(0.0)
                    rows.append(row), words.append(None), counts.append(sums[0]), known.append(sums[1]), model.append(sums[2])
                found = pd.DataFrame({"row": rows, "word": words, "n": counts, "base": known, "model": model})
                # A text's own columns travel with its sums, so that nothing has to be read and numbered again.
                summary = found["word"].isna().to_numpy()
                for name, kind in (("doc_id", "object"), ("held_out", "boolean"), ("size", "Int64")):
                    column = pd.Series(pd.NA if kind != "object" else None, index=found.index, dtype=kind)
                    column[summary] = batch[name].array
                    found[name] = column
                yield found

    return score


def score_texts(documents: DataFrame, held_out: Column, common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every text by a word-frequency baseline and by the mixing model, both learned from texts not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score, score (log10 probabilities)
    and bits_per_byte. Null texts count as empty: one end. Runs of white space
    count as one word end. Repeated rows are scored one by one, and an empty
    table gives an empty one. Counts cover the whole corpus; the most common
    words are looked up in each task, all others by a join.
    """
    texts = documents.select("doc_id", "text", held_out.alias("held_out"))
    words = store(texts.select("text", "held_out").mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    ends = texts.where(~F.col("held_out")).count()
    total, distinct, once = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1)), F.count(F.when(F.col("n") == 1, 1))
    ).first()
    train_tokens, kinds = total + ends, distinct + (ends > 0)
    end = (ends + 1) / (train_tokens + 2)

    model = learn_mixer(gather_bits(words), words, distinct)
    unseen = max(once, 1) / max(total, 1) if total else 1.0

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spelt = model.log10(batch["word"].tolist()) + np.log10(unseen)
            with np.errstate(divide="ignore"):
                frequent = np.log10((1 - unseen) * batch["n"].to_numpy() / max(total, 1))
            yield batch.assign(model=np.logaddexp2(spelt / LOG2, frequent / LOG2) * LOG2)

    coded = store(words.mapInPandas(spell, "word binary, n long, model double"), "coded-words")
    base = F.log10((F.col("n") + 1) / F.lit(float(train_tokens + kinds + 1)))
    valued = coded.select("word", F.col("n").alias("seen"), base.alias("word_base"), F.col("model").alias("word_model"))
    common = {
        bytes(row.word): (row.word_base, row.word_model)
        for row in valued.where("seen > 0").orderBy(F.desc("seen"), "word").limit(common_words).collect()
    }
    gains = class_gains(count_classes(texts.where(~F.col("held_out"))))
    size = F.greatest(F.lit(1), F.coalesce(F.octet_length("text"), F.lit(0)))
    numbered = texts.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "held_out", size.cast("long").alias("size"), "text"
    )
    parts = store(
        numbered.mapInPandas(
            _text_scorer(common, gains),
            "row long, word binary, n long, base double, model double, doc_id string, held_out boolean, size long",
        ),
        "text-parts",
    )
    rare = (
        parts.where("word is not null")
        .join(valued, "word")
        .groupBy("row")
        .agg(
            F.sum("n").alias("rare"),
            F.sum(F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("n") * F.col("word_base")).alias("rare_base"),
            F.sum(F.col("n") * F.col("word_model")).alias("rare_model"),
        )
    )
    summed = parts.where("word is null").drop("word").join(rare, "row", "left").na.fill(0, ["rare", "rare_known", "rare_base", "rare_model"])
    words_here = F.col("n") + F.col("rare")
    score = F.col("model") + F.col("rare_model") + words_here * float(np.log10(1 - end)) + float(np.log10(end))
    return (
        summed.select(
            F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
            "held_out",
            (words_here + 1).alias("n_tokens"),
            (F.col("n") + F.col("rare_known") + int(ends > 0)).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.col("rare_base") + float(np.log10((ends + 1) / (train_tokens + kinds + 1)))).alias("base_score"),
            score.alias("score"),
            (-score / LOG2 / F.col("size")).alias("bits_per_byte"),
        )
    )
