"""Vectorized tokenization of a batch of texts in one UTF-8 buffer, with no Python object per word.

Separators are ASCII and multi-byte characters contain no ASCII bytes, so bytewise matching is safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetledger.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """Texts in a contiguous byte buffer, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow string column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return TextBuffer(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]]

    def decoded(self) -> list[str]:
        """Decode the texts, substituting the replacement character for invalid UTF-8."""
        return [self[row].decode(errors="replace") for row in range(len(self))]

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return TextBuffer(self.data.lower(), self.bounds)

    def flags(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        return np.frombuffer(
            self.data.translate(bytes(b in byte_set for b in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_set`."""
        return row_sums(self.flags(byte_set), self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full text."""
        starts, ends = self.bounds[:-1], self.bounds[1:]
        return WordSpans(self.data, starts, ends, np.arange(len(self.bounds))).hashes()

    def split(self, separators: bytes) -> WordSpans:
        """Split each text into maximal runs of non-separator bytes."""
        is_separator = self.flags(separators)
        boundary_before = np.append(True, is_separator)
        boundary_after = np.append(is_separator, True)
        boundary_before[self.bounds] = boundary_after[self.bounds] = True
        starts = np.flatnonzero(boundary_before[:-1] & ~is_separator)
        ends = np.flatnonzero(boundary_after[1:] & ~is_separator) + 1
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """Word `j` is `data[starts[j]:ends[j]]`; text `i` has words `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] += row_sums(
            mix64(tail ^ mix64(offsets)), sizes_to_offsets(n_tail_blocks)
        )
        return hashes


def tokenize_words(column: pa.Array) -> WordSpans:
    """Lowercase A-Z and split on ASCII punctuation, whitespace and control characters."""
    return TextBuffer.of(column).lowered().split(NOT_ALPHANUMERIC)


class Vocabulary:
    """Assigns IDs to the distinct tokens (see `tokenize_words`) of phrases for lookup in texts."""

    def __init__(self, phrases: Sequence[str | None]):
        self._index = pd.Index(
            np.unique(tokenize_words(pa.array(phrases, pa.string())).hashes())
        )

    def __len__(self) -> int:
        return len(self._index)

    def numbers(self, words: WordSpans) -> np.ndarray:
        """Return each word's token ID, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(words.hashes())

    def spell(self, phrases: Sequence[str | None]) -> list[list[int]]:
        """Encode each phrase as a list of token IDs."""
        words = tokenize_words(pa.array(phrases, pa.string()))
        token_ids = self.numbers(words).tolist()
        bounds = words.bounds.tolist()
        return [token_ids[start:end] for start, end in zip(bounds, bounds[1:])]
