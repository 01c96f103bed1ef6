"""A Bloom filter over word n-grams, used to skip texts that definitely contain no match."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fleetledger.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, window_hashes
from fleetledger.llm.words import tokenize_words

_NUM_PROBES = 8


class WindowBloomFilter:
    """A Bloom filter of the items' `window`-word n-grams, as tokenized by `tokenize_words`.

    Shorter items are added whole. With about as many bytes as the items, the false positive rate is
    one per million n-grams. A smaller filter raises that rate but never gives false negatives.
    """

    def __init__(self, window: int, n_bytes: int):
        self._window = window
        self._widths: set[int] = set()
        self._bits = np.zeros(n_bytes, np.uint8)

    def add(self, items: pa.Array) -> None:
        words = tokenize_words(items)
        hashes = words.hashes()
        widths = np.minimum(words.counts, self._window)
        for width in set(widths.tolist()) - {0}:
            self._widths.add(width)
            item_indices = np.flatnonzero(widths == width)
            starts = concat_ranges(
                words.bounds[item_indices], words.counts[item_indices] - width + 1
            )
            keys = window_hashes(hashes, width)[starts]
            for _ in range(_NUM_PROBES):
                keys, byte_indices, bit_masks = self._next_probe(keys)
                np.bitwise_or.at(self._bits, byte_indices, bit_masks)

    def suspects(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an n-gram in the filter."""
        words = tokenize_words(texts)
        hashes = words.hashes()
        is_candidate = np.zeros(len(texts), bool)
        for width in self._widths:
            keys = window_hashes(hashes, width)
            starts = np.arange(len(keys))
            for _ in range(_NUM_PROBES):
                keys, byte_indices, bit_masks = self._next_probe(keys)
                is_set = self._bits[byte_indices] & bit_masks != 0
                keys, starts = keys[is_set], starts[is_set]
            is_candidate[words.texts_of(starts)] = True
        return is_candidate

    def _next_probe(
        self, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rehash the keys and return them with their byte indices and bit masks."""
        keys = mix64(keys + GOLDEN_GAMMA)
        return keys, (keys >> 3) % len(self._bits), (1 << (keys & 7)).astype(np.uint8)
