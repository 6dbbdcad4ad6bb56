"""Toxicity by a subsequence string kernel: a support vector machine on words, learned from labelled texts.

Two words are alike when they share many three-letter subsequences, gaps
allowed: "idiot", "id-iot" and "idxiot" share most of theirs. Landmark words
stand for the training words (Nyström's method), and as the kernel is a sum
over subsequences, the trained machine folds into one table of subsequence
weights. A word's score is then a sum of look-ups.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets of the second and third letter of a subsequence, up to three letters inserted.
GAPS = tuple((i, j) for j in range(2, 6) for i in range(1, j))
DECAY = 0.6
TABLE = 1 << 20
# Longer words are scored in overlapping pieces of this many letters.
PIECE = 24
NOT_LETTERS = re.compile(r"[\W\d_]+")
SPELLED_OUT = re.compile(r"\s\S(?:\s\S){2,}(?=\s|$)")
CACHED_WORDS = 300_000
# Training words that are compared with the landmarks at a time.
WORDS_AT_ONCE = 1024


def words_of(text: str) -> set[str]:
    """The distinct words of a text in lower case, letters only.

    Letters written apart are joined. What other characters part counts both
    joined and piece by piece, as they may hide a word or stand between two.
    """
    text, words = text.lower(), set()
    tokens = set(text.split())
    tokens.update("".join(run.split()) for run in SPELLED_OUT.findall(f" {text}"))
    for word in [word for word in tokens if not word.isalpha()]:
        tokens.remove(word)
        pieces = NOT_LETTERS.split(word)
        tokens.update(pieces)
        tokens.add("".join(pieces))
    for word in tokens:
        if len(word) > PIECE:
            words.update(word[i : i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2))
        elif len(word) > 2:
            words.add(word)
    return words


def subsequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of the words: the word's number, the table slot and the kernel weight.

    A word's weights are scaled to unit length, so that long words don't weigh more.
    """
    letters = np.zeros((len(words), PIECE + GAPS[-1][1]), np.uint64)
    if len(words):
        letters[:, :PIECE] = np.array(words, dtype=f"<U{PIECE}").view(np.uint32).reshape(len(words), PIECE)
    rows, slots, weights = [], [], []
    for i, j in GAPS:
        row, at = np.nonzero(letters[:, j:])
        mixed = letters[row, at] * np.uint64(0x9E3779B1) + letters[row, at + i]
        mixed = (mixed * np.uint64(0x85EBCA77) + letters[row, at + j]) * np.uint64(0xC2B2AE3D27D4EB4F)
        rows.append(row)
        slots.append((mixed >> np.uint64(44)).astype(np.int32))
        weights.append(np.full(len(row), DECAY ** (j - 2)))
    rows, slots, weights = np.concatenate(rows), np.concatenate(slots), np.concatenate(weights)
    norms = np.sqrt(np.bincount(rows, weights**2, len(words)))
    return rows, slots, weights / norms[rows]


def _kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    marks, mark_slots, mark_weights = subsequences(landmarks)
    # Only slots that a landmark has matter; number these from 0.
    used, mark_slots = np.unique(mark_slots, return_inverse=True)
    number = np.full(TABLE, -1, np.int32)
    number[used] = np.arange(len(used))
    tables = [np.bincount(mark_slots[marks == mark], mark_weights[marks == mark], len(used)) for mark in range(len(landmarks))]
    alike = np.empty((len(words), len(landmarks)))
    for start in range(0, len(words), WORDS_AT_ONCE):
        some = words[start : start + WORDS_AT_ONCE]
        rows, slots, weights = subsequences(some)
        shared = number[slots] >= 0
        rows, slots, weights = rows[shared], number[slots[shared]], weights[shared]
        for mark, table in enumerate(tables):
            alike[start : start + len(some), mark] = np.bincount(rows, table[slots] * weights, len(some))
    return alike


def _svm(features: np.ndarray, signs: np.ndarray, cost: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Linear machine with squared hinge loss, by accelerated gradient steps; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    step = 1.0 / (1e-3 + 2 * np.linalg.norm((x * cost[:, None]).T @ x, 2))
    w = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slack = np.maximum(0, 1 - signs * (x @ ahead))
        grown = ahead - step * (1e-3 * ahead - 2 * x.T @ (cost * signs * slack))
        ahead, w = grown + k / (k + 3) * (grown - w), grown
    return w


@dataclass
class ToxicityModel:
    """Subsequence weights (by table slot), the machine's bias, and the logistic fit of text margins."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def word_scorer(self):
        table = np.zeros(TABLE, np.float32)
        table[self.slots] = self.weights

        def score(words: Sequence[str]) -> np.ndarray:
            rows, slots, weights = subsequences(words)
            return np.bincount(rows, table[slots] * weights, len(words)) + self.bias

        return score

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))


def _without_copies(texts: Sequence[str], toxic: Sequence[int]) -> tuple[list[tuple[str, ...]], np.ndarray]:
    """Words and labels of the texts, without near copies, which would make all their words look telling.

    Texts that have a word in common share one string for it.
    """
    bags, labels, known = [], [], set()
    for text, label in zip(texts, toxic):
        words = text.split()
        runs = {" ".join(words[i : i + 3]).encode() for i in range(max(1, len(words) - 2))}
        marks = {(seed, min(zlib.crc32(run, seed) for run in runs)) for seed in range(3)}
        if not marks & known:
            bags.append(tuple(map(intern, words_of(text))))
            labels.append(bool(label))
        known |= marks
    return bags, np.array(labels, bool)


def _parts(word: str) -> tuple[str, ...]:
    marked = f"^{word}$"
    return tuple(intern(marked[i : i + 5]) for i in range(max(1, len(marked) - 4)))


def _pointed(bags: list[tuple[str, ...]], toxic: np.ndarray) -> list[str]:
    """Words of toxic texts that set these apart, judged by their five-letter parts."""
    bad, good = Counter(), Counter()
    parted = {word: _parts(word) for bag in bags for word in bag}
    for bag, label in zip(bags, toxic):
        (bad if label else good).update(set().union(*[parted[word] for word in bag]) if bag else ())
    worth = {part: n / (1 + 20 * good[part]) for part, n in bad.items()}
    value = {w: max(worth[p] for p in parted[w]) for bag, label in zip(bags, toxic) if label for w in bag}
    least = max(3, 0.02 * toxic.sum())
    found = {word for word, v in value.items() if v >= least}
    return sorted(found | {max(sorted(bag), key=value.get) for bag, t in zip(bags, toxic) if t and bag and found.isdisjoint(bag)})


def train(texts: Sequence[str], toxic: Sequence[int], landmarks: int = 300, seed: int = 0) -> ToxicityModel:
    """Learn from whole texts that are labelled toxic or not.

    A label says that some word of the text is an insult, not which. Toxic
    texts first point to the words whose parts set them apart. The machine
    learns these against the words of clean texts, and learns again without
    the ones that it then takes for clean. Without texts of both kinds the
    model gives every text the same score.
    """
    bags, toxic = _without_copies(texts, toxic)
    pick = np.random.default_rng(seed)
    clean = Counter(word for bag, label in zip(bags, toxic) if not label for word in bag)
    often = [word for word, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0]))]
    negatives = sorted({*often[:3000], *pick.permutation(often[3000:])[:9000].tolist()})
    positives = _pointed(bags, toxic)
    if not positives or not negatives:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0, 0.0, -5.0 if not positives else 5.0)
    for last in (False, True):
        half = pick.permutation(positives)[: landmarks // 2].tolist()
        chosen = half + pick.permutation(negatives)[: landmarks - len(half)].tolist()
        words = positives + negatives
        signs = np.r_[np.ones(len(positives)), -np.ones(len(negatives))]
        cost = np.where(signs > 0, 0.5 / len(positives), 0.5 / len(negatives))
        values, vectors = np.linalg.eigh(_kernel(chosen, chosen))
        root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        w = _svm(_kernel(words, chosen) @ root, signs, cost)
        marks, slots, weights = subsequences(chosen)
        table = np.bincount(slots, weights * (root @ w[:-1])[marks], TABLE)
        used = np.flatnonzero(table).astype(np.int32)
        model = ToxicityModel(used, table[used].astype(np.float32), float(w[-1]), 1.0, 0.0)
        score = model.word_scorer()
        if not last:
            positives = [word for word, s in zip(positives, score(positives)) if s > 0] or positives
    margins = np.array([score(sorted(bag)).max() if bag else -2.0 for bag in bags])
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    fit = np.zeros(2)
    for _ in range(50):  # Newton steps of a lightly regularized logistic fit
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slopes = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        fit -= np.linalg.solve(slopes, x.T @ (p - toxic) + 0.05 * fit)
    return replace(model, slope=float(fit[0]), offset=float(fit[1]))


def toxicity_score(model: ToxicityModel):
    """A column function: the probability that a text is toxic, by its worst word. Null and empty texts have none."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer, known = model.word_scorer(), {}
        for texts in batches:
            worst = np.full(len(texts), -2.0)
            for place, text in enumerate(texts):
                words = words_of(text or "")
                if new := [word for word in words if word not in known]:
                    if len(known) > CACHED_WORDS:
                        known, new = {}, list(words)
                    known.update(zip(new, scorer(new).tolist()))
                if words:
                    worst[place] = max(map(known.__getitem__, words))
            yield pd.Series(model.probability(worst))

    return score


def labelled_sample(documents: DataFrame, labels: DataFrame, usable: Column, each: int, longest: int) -> DataFrame:
    """A bounded training sample, text and toxic: up to ``each`` toxic and ``each`` x 2 clean texts of at most ``longest`` characters.

    ``usable`` is a condition on doc_id. The choice follows a hash of the id.
    Only ids are sorted; then the chosen texts are read.
    """
    marked = (
        documents.where(usable & (F.length("text") <= longest))
        .select("doc_id")
        .join(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    )
    # Spark keeps the first ids of every task and never sorts them all.
    first = lambda kind, count: marked.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    chosen = first("toxic > 0", each).unionAll(first("toxic <= 0", 2 * each))
    ids = {row.doc_id: row.toxic for row in chosen.collect()}
    texts = documents.where(F.col("doc_id").isin(list(ids))).where(F.length("text") <= longest)
    toxic = F.col("doc_id").isin([doc_id for doc_id, label in ids.items() if label > 0])
    # Ids may repeat, so the texts are bounded too: equal ones count once, and the choice is always the same.
    return texts.select("doc_id", "text").distinct().orderBy("doc_id", F.xxhash64("text")).limit(6 * each).select("text", toxic.alias("toxic"))


def learn(sample: DataFrame) -> ToxicityModel:
    """Train on a bounded sample in a task; of its texts and words nothing comes to the driver but the model."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in zip(batch["text"], batch["toxic"])]
        model = train([text for text, _ in rows], [toxic for _, toxic in rows])
        yield pd.DataFrame([(model.slots.tobytes(), model.weights.tobytes(), model.bias, model.slope, model.offset)])

    # The sample is sorted, and one partition keeps it so.
    found = sample.coalesce(1).mapInPandas(fit, "slots binary, weights binary, bias double, slope double, offset double").collect()
    if not found:
        return train([], [])
    slots, weights, *fitted = found[0]
    return ToxicityModel(np.frombuffer(slots, np.int32), np.frombuffer(weights, np.float32), *fitted)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, usable: Column | None = None, each: int = 800, longest: int = 50_000
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, to the documents' own columns.

    Learns from the labelled documents for which ``usable`` holds, at most
    3 x ``each`` of them. Labels, language, source and id take no part in a
    score. With no labels every text gets the same low score. Null and empty
    texts score low, repeated rows alike, and an empty table gives an empty one.
    """
    kept = documents.select("doc_id", "text", "lang", "source", "n_chars")
    sample = labelled_sample(kept, labels, F.lit(True) if usable is None else usable, each, longest)
    model = learn(sample)
    return kept.withColumn("score", toxicity_score(model)("text"))
