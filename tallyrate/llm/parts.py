"""Encoding texts part by part, each distinct part once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa

from .words import WordBlock, split_words

# Distinct parts whose ids a worker remembers, about 40 bytes each.
CACHE_PARTS = 1_000_000

_ALL = np.ones(256, dtype=bool)


def text_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of a large_string array, one text after the other."""
    return split_words(texts, _ALL).data


def cut_texts(texts: pa.Array, cut: np.ndarray) -> WordBlock:
    """Parts of texts, cut before each byte that ``cut`` marks (one entry more than
    bytes) and between texts."""
    block = split_words(texts, _ALL)
    cut[block.offsets] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(block.data)) if len(starts) else starts
    return WordBlock(block.data, block.offsets, starts, ends, np.searchsorted(starts, block.offsets))


def in_a_row(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The items of some lists one after the other, and the length of each list."""
    size = np.array([len(x) for x in lists], np.int64)
    return np.fromiter(chain.from_iterable(lists), np.uint32, size.sum()), size


class PartCache:
    """Ids of texts whose parts are encoded one by one; ``look_up`` says how."""

    def __init__(self) -> None:
        self._forget()

    def look_up(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each part has."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.begin = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        found, size = self.look_up(parts)
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, found])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begin, self.size = np.insert(self.begin, at, begin), np.insert(self.size, at, size)

    def encode(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and where each text's begin."""
        hashes, first, which = np.unique(block.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHE_PARTS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            raw = block.data.tobytes()
            spans = zip(block.starts[first[new]].tolist(), block.ends[first[new]].tolist())
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        size = self.size[at][which]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[at][which] - ends[:-1], size)]
        return ids, ends[block.first]
