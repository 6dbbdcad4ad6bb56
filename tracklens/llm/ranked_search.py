"""Ranked word search over all documents with a prefix tree of their terms.

Documents are reduced to the terms that some item asks for, the most frequent
ones first, so documents with common beginnings share a path of the tree. Every
branch knows the highest count of each term and the smallest length factor
below it. These bound the scores of its documents, and a search goes depth first
into the most promising branches, leaving out those that cannot reach the best
scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tracklens.llm.common import store
from tracklens.llm.words import cut, slices

# Items are searched in blocks of about so many bytes of text.
BLOCK_BYTES = 1 << 18
DOCUMENTS_PER_TREE = 4096
DOCUMENTS_PER_LEAF = 64


def _terms(text: str | None) -> set[str]:
    return set(cut(pa.array([text], pa.string())).array().to_pylist())


def term_vectors(documents: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, n_terms (repeats counted) and the places in ``terms`` of the document's own ones, with their counts.

    Documents without any term are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(terms, pa.large_string())
        for batch in batches:
            for part in slices(batch, "text"):
                words = cut(part["text"])
                found = pc.fill_null(pc.index_in(words.array(), value_set=asked), -1).to_numpy().astype(np.int64)
                text = np.repeat(np.arange(part.num_rows), words.per_text)
                keys, counts = np.unique((text * max(1, len(terms)) + found)[found >= 0], return_counts=True)
                text, own = np.divmod(keys, max(1, len(terms)))
                borders = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
                vectors = pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(words.per_text),
                        pa.ListArray.from_arrays(borders, pa.array(own.astype(np.int32))),
                        pa.ListArray.from_arrays(borders, pa.array(counts)),
                    ],
                    ["doc_id", "n_terms", "terms", "counts"],
                )
                yield vectors.filter(pa.array(words.per_text > 0))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_terms long, terms array<int>, counts array<long>")


def _worth(weights: np.ndarray, counts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """What terms add to a score: more for higher counts, less for longer documents."""
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * length))


@dataclass
class TermTree:
    """Prefix tree of documents, as arrays by branch. Leaves hold a range of the sorted documents."""

    children: list[list[int]]
    ranges: list[tuple[int, int]]
    highest: np.ndarray
    shortest: np.ndarray
    borders: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def plant(borders: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray, size: int) -> tuple[TermTree, np.ndarray]:
        """The tree of documents whose sorted terms, of ``size`` kinds, lie between the borders; also their order in it."""
        coded = terms.astype(">u4").tobytes()
        paths = [coded[4 * a : 4 * b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        sizes = np.diff(borders)[order]
        moved = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(moved[-1]) + np.repeat(borders[:-1][order] - moved[:-1], sizes)
        terms, counts, lengths = terms[places], counts[places], lengths[order]

        children, ranges, waiting = [[]], [(0, len(order))], [(0, 0)]
        while waiting:
            branch, depth = waiting.pop()
            start, stop = ranges[branch]
            if stop - start <= DOCUMENTS_PER_LEAF:
                continue
            # Documents that share the whole path down to here part at the first place where they differ.
            first, last = terms[moved[start] : moved[start + 1]], terms[moved[stop - 1] : moved[stop]]
            common = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:common] != last[depth:common])
            depth = depth + int(differ[0]) if len(differ) else common
            has_more = sizes[start:stop] > depth
            following = np.where(has_more, terms[np.minimum(moved[start:stop] + depth, len(terms) - 1)], -1)
            cuts = [start, *(start + 1 + np.flatnonzero(following[1:] != following[:-1])).tolist(), stop]
            if len(cuts) == 2:
                continue
            # Neighbouring branches of few documents share a leaf.
            left = start
            for place, right in enumerate(cuts[1:], 1):
                following_size = cuts[place + 1] - right if place + 1 < len(cuts) else math.inf
                if right - left + following_size > DOCUMENTS_PER_LEAF:
                    children.append([])
                    ranges.append((left, right))
                    children[branch].append(len(ranges) - 1)
                    waiting.append((len(ranges) - 1, depth))
                    left = right
        highest = np.zeros((len(ranges), size), np.int64)
        shortest = np.zeros(len(ranges), np.int64)
        for branch in range(len(ranges) - 1, -1, -1):
            start, stop = ranges[branch]
            shortest[branch] = lengths[start:stop].min()
            if children[branch]:
                highest[branch] = highest[children[branch]].max(axis=0)
            else:
                own = slice(moved[start], moved[stop])
                np.maximum.at(highest[branch], terms[own], counts[own])
        return TermTree(children, ranges, highest, shortest, moved, terms, counts, lengths), order

    def scores(self, leaf: int, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of a leaf's documents, given the weight of every term (0 if not asked for)."""
        start, stop = self.ranges[leaf]
        own = slice(self.borders[start], self.borders[stop])
        document = np.repeat(np.arange(stop - start), np.diff(self.borders[start : stop + 1]))
        weights = weight_of[self.terms[own]]
        asked = weights > 0
        document = document[asked]
        worth = _worth(weights[asked], self.counts[own][asked], self.lengths[start:stop][document])
        total = np.zeros(stop - start, np.int64)
        np.add.at(total, document, worth)
        return total

    def bounds(self, branches: list[int], terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The highest score that any document below each branch could have."""
        return _worth(weights, self.highest[np.ix_(branches, terms)], self.shortest[branches][:, None]).sum(axis=1)


class BestDocuments:
    """The best documents of one item so far: by score, then by id, missing ids last."""

    def __init__(self, count: int):
        self.count = count
        self.scores, self.missing, self.ids = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document below this score is not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, missing, ids = (
            np.concatenate(pair) for pair in ((self.scores, scores[good]), (self.missing, missing[good]), (self.ids, ids[good]))
        )
        order = np.lexsort((ids, missing, -scores))[: self.count]
        self.scores, self.missing, self.ids = scores[order], missing[order], ids[order]


def search_tree(tree: TermTree, terms: np.ndarray, weight_of: np.ndarray, best: BestDocuments, missing: np.ndarray, ids: np.ndarray) -> None:
    """Depth first through the tree, the most promising branch first; equal scores are still looked at for their ids."""
    weights = weight_of[terms]
    waiting = [(int(tree.bounds([0], terms, weights)[0]), 0)]
    while waiting:
        bound, branch = waiting.pop()
        if bound < best.least:
            continue
        below = tree.children[branch]
        if below:
            waiting.extend(sorted(zip(tree.bounds(below, terms, weights).tolist(), below)))
        else:
            start, stop = tree.ranges[branch]
            best.add(tree.scores(branch, weight_of), missing[start:stop], ids[start:stop])


def _search_block(documents: DataFrame, items: dict, ids_as: pa.DataType, count: int) -> DataFrame:
    vocabulary = sorted(set().union(*items.values()))
    vectors = store(term_vectors(documents, vocabulary), "term-vectors")
    found, total = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row.term] = row["count"]
    # The most frequent terms come first on a path.
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(vocabulary))
    weights = np.zeros(len(vocabulary), np.int64)
    weights[rank] = [math.floor(1000 * math.log((2 * found + 2) / (2 * int(n) + 1))) for n in held]
    place = {term: int(rank[i]) for i, term in enumerate(vocabulary)}
    names = list(items)
    asked = [np.array(sorted(place[term] for term in items[name]), np.int64) for name in names]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(count) for _ in names]
        weight_of = np.zeros(len(weights), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_PER_TREE):
                part = batch.slice(start, DOCUMENTS_PER_TREE)
                borders = np.concatenate([[0], np.cumsum(pc.list_value_length(part["terms"]).to_numpy())])
                terms, counts = rank[part["terms"].flatten().to_numpy()], part["counts"].flatten().to_numpy()
                order = np.lexsort((terms, np.repeat(np.arange(part.num_rows), np.diff(borders))))
                lengths = np.array([10 + 90 * n * found // total for n in part["n_terms"].to_pylist()], np.int64)
                tree, placed = TermTree.plant(borders, terms[order], counts[order], lengths, len(weights))
                missing = part["doc_id"].is_null().to_numpy(zero_copy_only=False)[placed]
                ids = pc.fill_null(part["doc_id"], 0).to_numpy()[placed].astype(np.int64)
                for own, kept in zip(asked, best):
                    weight_of[own] = weights[own]
                    search_tree(tree, own, weight_of, kept, missing, ids)
                    weight_of[own] = 0
        for name, kept in zip(names, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(kept.ids), ids_as), pa.array(kept.ids, mask=kept.missing), pa.array(kept.scores)],
                ["item_id", "doc_id", "score"],
            )

    near = vectors.mapInArrow(search, f"item_id {from_arrow_type(ids_as).simpleString()}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def search_documents(documents: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents of the highest score for every item: item_id, rank, doc_id and score.

    A score adds up what each different term of the item is worth in the
    document: rare terms more, repeated ones with falling returns, and less in
    long documents. Only scores above 0 count; equal ones go to the smaller
    doc_id, missing ids last. Null and empty texts have no terms. Rows with the
    same item_id are one item with the terms of all; repeated documents are
    ranked one by one. Items are searched in blocks, each against all documents.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    results = None
    for block in range(blocks):
        own: dict = {}
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        for row in rows.to_pylist():
            own.setdefault(row["item_id"], set()).update(_terms(row["text"]))
        found = _search_block(documents, own, rows.schema.field("item_id").type, count).select("item_id", "rank", "doc_id", "score")
        results = found if results is None else results.unionAll(found)
    return results
