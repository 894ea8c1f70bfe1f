"""Vectorised word splitting and hashing of Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. All work happens on the column's UTF-8 bytes, so
no Python string is made per word or document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes handled at a time inside a task; a longer document is taken alone.
BLOCK_BYTES = 1 << 20

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20

_C1 = np.uint64(0x9E3779B97F4A7C15)
_C2 = np.uint64(0xBF58476D1CE4E5B9)
_C3 = np.uint64(0x94D049BB133111EB)
_BASE = 0xD6E8FEB86659FD93
_TAIL_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _C2
    h = (h ^ (h >> np.uint64(27))) * _C3
    return h ^ (h >> np.uint64(31))


@dataclass
class WordBlock:
    """The words of some consecutive documents.

    ``data`` are the documents' bytes, ``offsets`` where each document starts in
    them, ``starts``/``ends`` the byte range of each word, and ``first`` the
    index of each document's first word (one entry more than documents).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), np.diff(self.first))

    def hashes(self, fold: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each word; ``fold`` maps bytes before hashing."""
        data = np.concatenate([self.data if fold is None else fold[self.data], np.zeros(8, np.uint8)])
        eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data.data, strides=(1,))
        length = self.ends - self.starts
        h = length.astype(np.uint64) * _C1
        at, left, who = self.starts, length, None
        while len(at):
            v = eights[at] & _TAIL_MASK[np.minimum(left, 8)]
            if who is None:
                h = mix(h ^ v)
                who = np.flatnonzero(left > 8)
                at, left = at[who] + 8, left[who] - 8
            else:
                h[who] = mix((h[who] + _C1) ^ v)
                more = left > 8
                who, at, left = who[more], at[more] + 8, left[more] - 8
        return h


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into slices of about ``block_bytes``: (first row, slice).
    Nulls become empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, column.slice(row, stop - row)
        row = stop


def split_words(texts: pa.Array, in_word: np.ndarray = IS_WORD) -> WordBlock:
    """Find the words of a large_string array without nulls; ``in_word`` tells which
    bytes belong to words."""
    raw = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[raw[0] : raw[-1]] if body is not None and body.size else np.zeros(0, np.uint8)
    offsets = raw - raw[0]
    word = in_word[data]
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    start[heads] = word[heads]
    end[tails] = word[tails]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return WordBlock(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def word_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, WordBlock]]:
    """The words of a text column, block by block: (first row, words)."""
    for row, texts in text_blocks(column, block_bytes):
        yield row, split_words(texts)


_POWERS = {}


def _powers(n: int, base: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _POWERS[base] = have
    return have[:n]


def gram_hashes(h: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, in order.

    Runs across document borders are included; callers leave them out. Equal
    runs get equal hashes wherever they stand.
    """
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if size <= 8:
        out = np.full(n, np.uint64(seed) * _C1 + np.uint64(size), dtype=np.uint64)
        for k in range(size):
            out = (out * np.uint64(_BASE)) + h[k : k + n]
        return mix(out)
    base = _BASE + 2 * seed
    back = pow(base, -1, 1 << 64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * _powers(len(h), base), dtype=np.uint64)])
    return mix((sums[size:] - sums[:n]) * _powers(n, back))


def gram_rows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which runs of ``size`` words lie inside one document: their start words
    and the number of such runs per document."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    total = int(count.sum())
    begin = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    return np.arange(total) + begin, count
