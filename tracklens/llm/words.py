"""Words of whole Arrow columns, cut with numpy.

A word is a run of digits, letters a to z and characters beyond ASCII, after A
to Z are lower-cased. Every byte of a character beyond ASCII is itself beyond
ASCII in UTF-8, so words are found on the bytes of all texts at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 22
# Words up to this long are hashed together, a byte of each at a time.
SHORT_WORD = 48

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_IN_WORD[128:] = True
# White-space separated words: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[ord(" "), *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def slices(batch: pa.RecordBatch, column: str, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of some texts: text i holds words first[i] to first[i + 1]."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def array(self) -> pa.Array:
        """The words as an Arrow array."""
        sizes = self.ends - self.starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(self.starts - offsets[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.letters[places]))


def cut(texts: pa.Array, in_word: np.ndarray = _IN_WORD) -> Words:
    """All words of the texts; null has none. ``in_word`` says which bytes belong to one."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    borders = offsets - offsets[0]
    inside = in_word[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    # Words end with their text, even where the next one goes on with a letter.
    inner = borders[(borders > 0) & (borders < len(raw))]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(opens)
    return Words(_LOWER[raw], starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, borders))


def _crc_table() -> np.ndarray:
    rows = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rows = np.where(rows & 1, (rows >> 1) ^ np.uint32(0xEDB88320), rows >> 1)
    return rows


_CRC = _crc_table()


def crc32(words: Words, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of every word; with ``before``, of something with that CRC-32, a space and the word."""
    state = np.full(len(words.starts), 0xFFFFFFFF, np.uint32)
    if before is not None:
        state = ~before
        state = _CRC[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8))
    sizes = words.ends - words.starts
    order = np.argsort(-np.minimum(sizes, SHORT_WORD + 1).astype(np.int8), kind="stable")
    longest_first = sizes[order]
    long_words = int(np.searchsorted(-longest_first.clip(max=SHORT_WORD + 1), -SHORT_WORD))
    found, places = state[order], words.starts[order]
    for row in order[:long_words]:
        word = words.letters[words.starts[row] : words.ends[row]]
        state[row] = ~np.uint32(zlib.crc32(word, int(~state[row])))
    found[:long_words] = state[order[:long_words]]
    left = np.searchsorted(-longest_first[long_words:], -np.arange(1, SHORT_WORD + 1), "right") + long_words
    for step, stop in enumerate(left):
        if stop == long_words:
            break
        some = found[long_words:stop]
        letter = words.letters[places[long_words:stop] + step]
        found[long_words:stop] = _CRC[(some ^ letter) & np.uint32(255)] ^ (some >> np.uint32(8))
    state[order] = ~found
    return state
