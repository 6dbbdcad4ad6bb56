"""Resampling, ranked search and packing, as jobs over a folder of small invented tables."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tracklens.llm import jobs, packing, ranked_search, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def invented(seed=3, n=150):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéñ1", k=pick.randint(1, 9))) for _ in range(120)]
    text = lambda size: pick.choice([" ", ", "]).join(w.title() if pick.random() < 0.2 else w for w in pick.choices(vocabulary, k=size))
    documents = [(i, text(pick.randint(0, 70))) for i in range(n)]
    # Nulls, empty texts, repeated rows and ids, a long word and a long text.
    documents += [(None, text(40)), (n, None), (n + 1, ""), (n + 2, " .;\n"), (5, documents[5][1]), (5, text(30)), (7, documents[7][1])]
    documents += [(n + 3, "x" * 300 + " " + text(25)), (n + 4, text(6000)), (n + 5, "ab<|endoftext|>AB <|ENDOFTEXT|> don't 12.5% ΑΣ ΟΔΟΣक़ é")]
    items = [(i, text(pick.randint(1, 25))) for i in range(12)] + [(12, None), (13, ""), (14, "zzzzzz yyyyyy"), (None, vocabulary[0])]
    return documents, items


def write(spark, folder, documents, items):
    rows = [(i, t, "en", "a", len(t or ""), 1.0, 2) for i, t in documents]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, rank int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    documents, items = invented()
    return write(spark, str(tmp_path_factory.mktemp("selection")), documents, items), documents, items


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("empty")), [], [])


def test_resampling_draws_the_highest_scores(spark, tables, monkeypatch):
    folder, documents, items = tables
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    runs = lambda own: own + [f"{a} {b}" for a, b in zip(own, own[1:])]
    features = lambda text: list(map(bucket, runs(words_of(text))))
    corpus = collections.Counter(b for _, text in documents for b in features(text))
    target = collections.Counter(b for _, text in items for b in features(text))
    s, t = corpus.total(), target.total()
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    expected = []
    for i, text in documents:
        own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words_of(text)) >= 20])
    ranked = sorted((row for row in expected if row[5]), key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(ranked[: 25 * len(ranked) // 100], 1):
        row[4] = rank
    found = jobs.resample_towards_benchmark(spark, folder).select("doc_id", "n_features", "weight", "score", "rank").collect()
    order = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted(map(tuple, found), key=order) == sorted((tuple(row[:5]) for row in expected), key=order)


def test_kth_smallest_key_among_many_ties(spark):
    values = [random.Random(1).choice([1, 1, 1, 2, 5]) for _ in range(200)]
    keys = spark.createDataFrame([((v, i),) for i, v in enumerate(values)], "key struct<value: long, row: long>")
    ordered = sorted((v, i) for i, v in enumerate(values))
    for k in (1, 77, 200):
        assert tuple(keys.select(resampling.kth_smallest(keys, k, pivots=3).alias("k")).first().k) == ordered[k - 1]


@pytest.mark.parametrize("block_bytes, leaf", [(1 << 18, 64), (300, 2)])
def test_search_equals_scoring_everything(spark, tables, monkeypatch, block_bytes, leaf):
    folder, documents, items = tables
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    counts = [(i, collections.Counter(words_of(text))) for i, text in documents]
    counts = [(i, own) for i, own in counts if own]
    n_all, length = len(counts), sum(own.total() for _, own in counts)
    held = collections.Counter(term for _, own in counts for term in own)
    expected = {}
    for item, text in items:
        scored = []
        for i, own in counts:
            m = 10 + 90 * own.total() * n_all // length
            weight = lambda term: math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[term] + 1)))
            score = sum(weight(w) * (1_000_000_000 * own[w] // (1000 * own[w] + 8 * m)) for w in set(words_of(text)) if own[w])
            scored.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted((s for s in scored if s[0] < 0), key=lambda s: (s[0], s[1], s[2] or 0))[:10], 1):
            expected[item, rank] = (i, -score)
    # Small leaves make even these few documents a tree of many branches.
    monkeypatch.setattr(ranked_search, "DOCUMENTS_PER_LEAF", leaf)
    found = {(row.item_id, row["rank"]): (row.doc_id, row.score) for row in jobs.search_documents(spark, folder).collect()}
    assert found == expected


def test_tree_search_leaves_branches_out(monkeypatch):
    monkeypatch.setattr(ranked_search, "DOCUMENTS_PER_LEAF", 4)
    pick = np.random.default_rng(2)
    own = [np.sort(pick.choice(40, size=pick.integers(1, 12), replace=False)) for _ in range(3000)]
    borders, terms = np.concatenate([[0], np.cumsum([len(o) for o in own])]), np.concatenate(own)
    counts, lengths = pick.integers(1, 4, len(terms)), pick.integers(20, 300, len(own))
    tree, order = ranked_search.TermTree.plant(borders, terms, counts, lengths, 40)
    assert sorted(order) == list(range(3000)) and len(tree.ranges) > 20
    weights = np.zeros(40, np.int64)
    weights[[3, 17, 25, 39]] = [100, 900, 2000, 4000]
    everything = np.concatenate([tree.scores(b, weights) for b in np.argsort([r[0] for r in tree.ranges]) if not tree.children[b]])
    looked_at = []
    scores = tree.scores
    tree.scores = lambda leaf, weights: looked_at.append(leaf) or scores(leaf, weights)
    best = ranked_search.BestDocuments(10)
    ranked_search.search_tree(tree, np.array([3, 17, 25, 39]), weights, best, np.zeros(3000, bool), order)
    assert best.scores.tolist() == sorted(everything, reverse=True)[:10]
    assert len(looked_at) < sum(not below for below in tree.children) / 2


def test_packed_pieces_hold_every_token(spark, tables):
    folder, documents, _ = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text in documents:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start : start + 4096]
            expected.append((i, piece, start, len(own), zlib.crc32(own.tobytes())))
    found = jobs.pack_documents(spark, folder).collect()
    order = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted((tuple(row[:5]) for row in found), key=order) == sorted(expected, key=order)
    sequences = collections.defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(length for _, length in places[:k]) for k in range(len(places))]
        assert sum(length for _, length in places) <= 4096
    assert len(sequences) == -(-sum(row[3] for row in expected) // 4096)


def test_words_before_marks_are_not_encoded_again(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordTokenizer(path)
    texts = ["Some words, and more words. Words!", None, "Ünïcode's (end), x2 ...", "", "<|endoftext|> words?", "more; even more:\n" * 3]
    whole = lambda text: np.array(words.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()
    # A cache this small is emptied for every text.
    monkeypatch.setattr(packing, "CACHED_WORDS", 2)
    for _ in range(2):
        assert [words.ids(pa.array([text], pa.string()))[0] for text in texts] == [whole(text) for text in texts]
        assert words.ids(pa.array(["x", *texts])[1:]) == [whole(text) for text in texts]
    encoded, encode = [], words._encode
    monkeypatch.setattr(words, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    words.known, words.older = {}, {}
    words.ids(pa.array(["apple, pear. apple! pear; plum?"]))
    assert sorted(" ".join(encoded).split()) == ["apple", "pear", "plum"]


def test_two_documents_replace_the_smallest_one():
    # 60 + 30 leaves 10 empty; 60 + 21 + 19 fills the bin.
    bins = packing.best_two_fit(np.array([60, 30, 21, 19]), 100)
    assert sorted(bins[0]) == [19, 21, 60] and bins[1] == [30]
    pick = np.random.default_rng(1)
    for lengths in (pick.integers(1, 100, 500), np.full(9, 50), np.array([99, 99, 1])):
        bins = packing.best_two_fit(lengths, 100)
        assert sorted(length for own in bins for length in own) == sorted(lengths.tolist())
        assert max(map(sum, bins)) <= 100 and len(bins) <= 1 + math.ceil(1.02 * lengths.sum() / 100)


def test_empty_tables_give_empty_results(spark, empty):
    for job in (jobs.resample_towards_benchmark, jobs.search_documents, jobs.pack_documents):
        assert job(spark, empty).count() == 0
