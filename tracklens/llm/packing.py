"""Packing tokenized documents into sequences of fixed length by best-two-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracklens.llm.common import store
from tracklens.llm.words import NOT_SPACE, cut, slices

END_ID = 1
PIECES_PER_BLOCK = 20_000
TEXT_BYTES_AT_ONCE = 1 << 21
CACHED_WORDS = 400_000


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space and marks word ends.

    No token of such a tokenizer spans white space, so each different word is
    encoded once and then looked up. A word with a mark behind it, as at the end
    of a sentence, takes the ids of the word and of the mark. When the cache is
    full, words that don't come up again while it fills anew are forgotten.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(f"the tokenizer in {path} does not mark word ends")
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.word_end[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # Marks that the tokenizer parts from the letters before them.
        self.marks = {
            mark: own.tobytes()
            for mark, own, behind in zip(punctuation, self._encode(punctuation), self._encode([f"a{mark}" for mark in punctuation]))
            if self.word_end[behind].sum() == 1 + self.word_end[own].sum()
        }
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(one.ids, "<u4") for one in found]

    def _learn(self, words: Sequence[str]) -> None:
        letters, marked, others = set(), [], []
        for word in words:
            if word.isalpha():
                letters.add(word)
            elif word[-1] in self.marks and word[:-1].isalpha():
                marked.append(word)
            else:
                others.append(word)
        letters.update({word[:-1] for word in marked}.difference(self.known))
        # Words of letters only are encoded in one go and parted at their ends.
        letters = list(letters)
        (ids,) = self._encode([" ".join(letters)])
        ends = (4 * np.flatnonzero(self.word_end[ids]) + 4).tolist()
        if len(ends) == len(letters):
            data = ids.tobytes()
            self.known.update(zip(letters, map(data.__getitem__, map(slice, [0, *ends], ends))))
        else:
            others += letters
        self.known.update(zip(others, (ids.tobytes() for ids in self._encode(others))))
        self.known.update((word, self.known[word[:-1]] + self.marks[word[-1]]) for word in marked)

    def _look_up(self, words: Sequence[str]) -> list[bytes]:
        """The ids of different words."""
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = self.known, {}
        found = list(map(self.known.get, words))
        unknown = [place for place, own in enumerate(found) if own is None]
        again = {words[place]: self.older[words[place]] for place in unknown if words[place] in self.older}
        self.known.update(again)
        if len(again) < len(unknown):
            self._learn([words[place] for place in unknown if words[place] not in again])
        for place in unknown:
            found[place] = self.known[words[place]]
        return found

    def ids(self, texts: pa.Array) -> list[bytes]:
        """Every text's ids as little-endian 32-bit numbers."""
        # Special tokens are recognised before letters are lower-cased, so texts that may hold one are encoded whole.
        special = pc.fill_null(pc.match_substring(texts, "<|"), False)
        words = cut(pc.if_else(special, "", pc.fill_null(texts, "")), NOT_SPACE)
        different = words.array().dictionary_encode()
        own = self._look_up(different.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        word = different.indices.to_numpy()
        # Each word's ids are copied to the place where the words before it end.
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        found = np.frombuffer(b"".join(own), "<u4")[np.arange(ends[-1]) + np.repeat(shift, sizes[word])]
        borders = ends[words.first].tolist()
        parted = [found[start:end].tobytes() for start, end in zip(borders, borders[1:])]
        for place in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            parted[place] = self._encode([texts[place].as_py()])[0].tobytes()
        return parted


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenize_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length and ids_crc32."""
    size = 4 * capacity
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES_AT_ONCE):
                owners, rows = [], []
                for owner, ids in enumerate(_tokenizer(tokenizer).ids(part["text"])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), size)):
                        own = ids[start : start + size]
                        owners.append(owner)
                        rows.append((piece, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(owners)), *[pa.array(column, pa.int64()) for column in zip(*rows)]],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece long, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of the given lengths, each between 1 and ``capacity``.

    A bin takes the longest document that still fits, again and again. Then its
    smallest document makes way for the two unpacked ones that fill the gap
    best, if they fill more. The lengths that are left are the bits of a
    number, so the longest one below a limit and a pair of a given sum are
    found without a search.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).tolist()
    left = mirrored = 0

    def change(length: int, by: int) -> None:
        nonlocal left, mirrored
        if not counts[length] or counts[length] + by == 0:
            left ^= 1 << length
            mirrored ^= 1 << (capacity - length)
        counts[length] += by

    for length, count in enumerate(counts):
        if count:
            left |= 1 << length
            mirrored |= 1 << (capacity - length)
    bins = []
    while left:
        own, gap = [], capacity
        while fitting := left & ((2 << gap) - 1):
            own.append(fitting.bit_length() - 1)
            change(own[-1], -1)
            gap -= own[-1]
        room = gap + own[-1]
        shortest = (left & -left).bit_length() - 1
        for total in range(room, max(own[-1], 2 * shortest - 1), -1) if left else ():
            pairs = left & (mirrored >> (capacity - total))
            if total % 2 == 0 and counts[total // 2] == 1:
                pairs &= ~(1 << (total // 2))
            if pairs:
                one = pairs.bit_length() - 1
                change(own.pop(), 1)
                for length in (one, total - one):
                    change(length, -1)
                    own.append(length)
                break
        bins.append(own)
    return bins


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` token ids.

    A document's ids end with an end id. Only longer documents are cut: into
    full pieces, which are sequences of their own, and a rest. Rests and whole
    documents are dealt at random into blocks of about ``PIECES_PER_BLOCK``,
    and each block is packed by itself, which leaves one sequence in a block
    partly empty.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset of
    every piece. Null, empty and white-space texts hold the end id only.
    Repeated rows and rows without an id are packed like all others.
    """
    pieces = store(tokenize_pieces(documents, tokenizer, capacity).withColumn("row", F.monotonically_increasing_id()), "pieces")
    columns = pieces.columns[:-1]
    whole = pieces.where(F.col("length") == capacity).select(*columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = pieces.where(F.col("length") < capacity)
    blocks = 1 + loose.count() // PIECES_PER_BLOCK

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by([("length", "ascending"), ("row", "ascending")])
        bins = best_two_fit(block["length"].to_numpy(), capacity)
        lengths = np.concatenate([np.array(own) for own in bins])
        sizes = np.array([len(own) for own in bins])
        before = np.cumsum(lengths) - lengths
        offsets = before - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
        sequences = (block["block"][0].as_py() << 32) + np.repeat(np.arange(len(bins)), sizes)
        # The n-th place for a length goes to the n-th piece of that length.
        places = np.argsort(lengths, kind="stable")
        packed = block.select(columns).append_column("sequence_id", pa.array(sequences[places]))
        return packed.append_column("offset", pa.array(offsets[places]))

    dealt = loose.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    packed = whole.unionAll(dealt.groupBy("block").applyInArrow(pack, whole.schema))
    return packed.withColumn("piece", F.col("piece").cast("int"))
