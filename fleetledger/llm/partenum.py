"""Shingle sets and their PartEnum signatures.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).

Sets are bucketed into size bands bounded by powers of two, and a pair is compared in the band of
its smaller set. Within a band, a high Jaccard similarity implies a symmetric difference of at most
`d` shingles. Each band partitions the shingle space into groups and each group into three parts.
A signature hashes a set's shingles in two of a group's three parts, so it takes one difference to
change any of a group's signatures and two to change them all.

A set emits signatures in descending order of shingle count, until changing them all would take
`d + m` differences. All sets in a band use this order, so two similar sets share at least `m`
emitted signatures. Empty signatures, on which unrelated sets would collide, are rarely needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from fleetledger.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    list_sizes,
    mix64,
    parent_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    window_hashes,
)
from fleetledger.llm.words import WHITE_SPACE, TextBuffer

_PARTS = 3
_SUBSETS = list(combinations(range(_PARTS), _PARTS - 1))


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set `i` is `hashes[bounds[i]:bounds[i + 1]]`, sorted ascending."""

    hashes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_texts(column: pa.Array, ngram_size: int) -> ShingleSets:
        """Hash each text's distinct word n-grams.

        A text with at least one word but fewer than `ngram_size` produces a single shingle.
        """
        words = TextBuffer.of(column).lowered().split(WHITE_SPACE)
        counts = words.counts
        offsets = sizes_to_offsets(np.maximum(counts, ngram_size))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = words.hashes()
        sizes = np.maximum(counts - ngram_size + 1, counts > 0)
        hashes = window_hashes(padded, ngram_size)[concat_ranges(offsets[:-1], sizes)]
        bounds = sizes_to_offsets(sizes)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = run_starts(hashes)
        is_first[bounds[:-1][sizes > 0]] = True
        return ShingleSets(
            hashes[is_first], sizes_to_offsets(row_sums(is_first, bounds))
        )

    @staticmethod
    def of_lists(column: pa.ListArray) -> ShingleSets:
        hashes = column.flatten().to_numpy().view(np.uint64)
        return ShingleSets(hashes, sizes_to_offsets(list_sizes(column)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        halves = [
            row_sums(half, self.bounds) for half in (self.hashes, mix64(self.hashes))
        ]
        return np.column_stack(halves).view("V16").ravel().tolist()


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of `percent` / 100."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be between 1 and 100 percent")

    def least_common(self, sizes: np.ndarray) -> np.ndarray:
        """Return, per set size, the minimum number of signatures shared with any similar set."""
        return self._margin(self._lowest_band(sizes))

    def signatures(
        self, sets: ShingleSets, max_diffs: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the emitted signatures and the index of the set each belongs to.

        If `max_diffs` is given, a set stops emitting once changing all its signatures would take
        that many differences, and similar sets are no longer guaranteed to share signatures.
        """
        sizes = sets.sizes
        lowest_band = self._lowest_band(sizes)
        n_bands = np.where(sizes > 0, _band(sizes) - lowest_band + 1, 0)
        set_idx = parent_row_indices(n_bands)
        band = concat_ranges(lowest_band, n_bands)
        n_groups = 3 * self._distance(1 << band) // 4 + 1
        hashes, shingle_counts = _enumerate_subsets(sets, set_idx, band, n_groups)

        required_diffs = self._distance(
            np.minimum(sizes[set_idx], 1 << band)
        ) + self._margin(band)
        if max_diffs is not None:
            required_diffs = np.minimum(required_diffs, max_diffs)
        entry_idx = parent_row_indices(n_groups * len(_SUBSETS))
        selected = _select_densest_signatures(
            shingle_counts,
            entry_idx,
            2 * sizes_to_offsets(n_groups)[:-1] + required_diffs,
        )
        return hashes.ravel()[selected].view(np.int64), set_idx[entry_idx[selected]]

    def _distance(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    def _margin(self, band: np.ndarray) -> np.ndarray:
        return self._distance(1 << band) // 6 + 1

    def _lowest_band(self, sizes: np.ndarray) -> np.ndarray:
        return _band(-(-sizes * self.percent // 100))


def _band(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest `b` such that `size <= 2**b`, for each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _enumerate_subsets(
    sets: ShingleSets, set_idx: np.ndarray, band: np.ndarray, n_groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and shingle counts of all candidate signatures.

    Both arrays have one row per group of each (set, band) entry and one column per subset.
    """
    sizes = sets.sizes[set_idx]
    n_parts = n_groups * _PARTS
    hashes = sets.hashes[concat_ranges(sets.bounds[set_idx], sizes)]
    part_offsets = sizes_to_offsets(n_parts)
    # Hashes are range-partitioned, so the shingles of each part are contiguous.
    part_idx = (hashes >> 33).view(np.int64) * np.repeat(n_parts, sizes) >> 31
    counts = np.bincount(
        part_idx + np.repeat(part_offsets[:-1], sizes), minlength=part_offsets[-1]
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))
    part_sums = np.diff(prefix_sums[sizes_to_offsets(counts)])

    def sum_by_subset(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [sum(values[p::_PARTS] for p in subset) for subset in _SUBSETS]
        )

    salts = (
        concat_ranges(band << 40, n_groups * len(_SUBSETS)).view(np.uint64)
        * GOLDEN_GAMMA
    )
    return mix64(
        sum_by_subset(part_sums) + salts.reshape(-1, len(_SUBSETS))
    ), sum_by_subset(counts)


def _select_densest_signatures(
    shingle_counts: np.ndarray, entry_idx: np.ndarray, cost_limits: np.ndarray
) -> np.ndarray:
    """Return the indices of each (set, band) entry's densest signatures.

    Signatures are selected by descending shingle count until the cumulative cost reaches the
    entry's limit in `cost_limits`. The cost is the number of differences needed to change all
    selected signatures: one for the first signature of a group and one for its last.
    """
    groups = np.arange(len(shingle_counts))
    cost = np.zeros(shingle_counts.shape, np.int64)
    cost[groups, shingle_counts.argmax(axis=1)] = 1
    cost[groups, -1 - shingle_counts[:, ::-1].argmin(axis=1)] = 1
    inverted_counts = 255 - np.minimum(shingle_counts.ravel(), 255)
    order = (
        np.sort(entry_idx << 40 | inverted_counts << 32 | np.arange(len(entry_idx)))
        & 0xFFFFFFFF
    )
    return order[sizes_to_offsets(cost.ravel()[order])[:-1] < cost_limits[entry_idx]]
