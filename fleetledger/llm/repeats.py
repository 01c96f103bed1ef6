"""Exact substring deduplication using a distributed suffix sort.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022): in a suffix
array, duplicate substrings appear as adjacent entries with a long common prefix. Shuffling every
suffix would multiply the corpus size by the window length, so two `string_sort` passes are used to
get the same result:

1. Each window is anchored at its minimizer, the position of its smallest k-gram hash. Identical
   windows have the same anchor offset. Only suffixes at anchors are sorted, each followed by the
   preceding bytes that its windows cover. A suffix whose full context equals its predecessor's is a
   duplicate. A window that extends past its anchor's common prefix with both neighbours is unique.
2. The suffixes of the remaining windows, mostly near duplicate boundaries, are sorted in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import (
    to_list_array,
    list_sizes,
    merge_spans,
    parent_row_indices,
    concat_ranges,
    run_starts,
)
from fleetledger.llm.steps import StepStore
from fleetledger.llm.string_sort import SortedRun, SortPlan, sort_strings
from fleetledger.llm.tasks import ComputedColumns, with_computed_columns
from fleetledger.llm.words import TextBuffer
from fleetledger.operators.joins import skew_safe_join
from fleetledger.sources.scratch import materialize

MAX_WINDOW = 128

# Appended to every sort key so that identical content is ordered by its position in the corpus.
_POSITION_DTYPE = np.dtype([("doc_id", ">u8"), ("start", ">u4")])
_SIGN_BIT = np.uint64(1 << 63)
_WINDOWS_PER_BATCH = 1 << 16
_MATCHES_SCHEMA = "doc_id bigint, start bigint, end bigint, undecided binary"
_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, plan: SortPlan = SortPlan()
) -> DataFrame:
    """Return `doc_id`, `text`, the `removed` byte spans and the `kept` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a `window`-byte substring that also occurs
    earlier, either in a document with a lower id or in the same document. Matches may overlap,
    never cross documents, and are computed on the original input. A span boundary may split a
    multi-byte character, so `kept` is binary.

    Null text is treated as empty. Rows with a null id are excluded from matching and left intact.
    Rows with the same id count as one document: none precedes another, and spans found in any of
    them are removed from all. Other columns are ignored. Empty input produces empty output.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"the window must be between 1 and {MAX_WINDOW} bytes")
    texts_df = docs.select("text", F.col("doc_id").cast("bigint"))
    with StepStore(docs.sparkSession) as steps:

        def find_matches(
            df: DataFrame, suffixes: _AnchoredSuffixes | _AllSuffixes
        ) -> DataFrame:
            extract_strings = suffixes.strings
            width = suffixes.width
            process_run = suffixes.read
            return steps.hold(
                sort_strings(
                    df,
                    extract_strings,
                    width,
                    process_run,
                    _MATCHES_SCHEMA,
                    steps,
                    plan,
                )
            )

        first_pass_df = find_matches(
            texts_df.filter("doc_id IS NOT NULL"), _AnchoredSuffixes(window)
        )
        undecided_df = first_pass_df.filter("undecided IS NOT NULL").select(
            "undecided", "doc_id", "start"
        )
        matches_df = first_pass_df.filter("undecided IS NULL").union(
            find_matches(undecided_df, _AllSuffixes(window))
        )
        by_document = matches_df.repartition("doc_id").groupBy("doc_id")
        spans_df = by_document.agg(
            F.expr("collect_list(shiftleft(start, 32) + end) AS spans")
        )
        spans_df = materialize(spans_df, "repeated-spans")
    joined_df = skew_safe_join(texts_df, spans_df, ["doc_id"], "left")
    return with_computed_columns(
        joined_df, _RESULT_SCHEMA, _remove_spans, "text", "spans"
    ).selectExpr(
        "doc_id", "text", "removed", "coalesce(kept, CAST(text AS binary), X'') AS kept"
    )


@dataclass(frozen=True)
class _AnchoredSuffixes:
    """First pass: each sort key holds the bytes from an anchor, those before it, and both lengths."""

    window: int

    @property
    def _anchor_bytes(self) -> int:
        return max(self.window // 4, 1)

    @property
    def _context(self) -> int:
        return 2 * self.window - self._anchor_bytes

    @property
    def width(self) -> int:
        return self._context + 2 + _POSITION_DTYPE.itemsize

    def strings(self, text: pa.Array, doc_id: pa.Array) -> Iterator[np.ndarray]:
        texts = TextBuffer.of(text)
        window = self.window
        lookback = self.window - self._anchor_bytes
        padded = np.frombuffer(bytes(lookback) + texts.data + bytes(window), np.uint8)
        context_windows = sliding_window_view(padded, self._context)
        doc_ids = doc_id.to_numpy()
        col_idx = np.arange(self._context, dtype=np.uint8)
        for starts in _iter_window_starts(texts, window):
            segment = padded[lookback + starts[0] : lookback + starts[-1] + window]
            minimizers = _find_minimizers(segment, self._anchor_bytes, lookback + 1)[
                starts - starts[0]
            ]
            group_starts = np.flatnonzero(run_starts(minimizers))
            anchors = minimizers[group_starts] + starts[0]
            span_starts = starts[group_starts]
            span_ends = starts[np.append(group_starts[1:], len(starts)) - 1] + window
            lengths = np.column_stack(
                [span_ends - anchors, anchors - span_starts]
            ).astype(np.uint8)
            context = np.roll(context_windows[anchors], -lookback, axis=1)
            context *= (col_idx < lengths[:, :1]) | (
                col_idx >= self._context - lengths[:, 1:]
            )
            row = np.searchsorted(texts.bounds, span_starts, "right") - 1
            yield np.hstack(
                [
                    context,
                    lengths,
                    _encode_positions(doc_ids[row], span_starts - texts.bounds[row]),
                ]
            )

    def read(self, run: SortedRun) -> ComputedColumns:
        run, window, context_len = _deduplicate_run(run), self.window, self._context
        doc_id, start = _places(run)
        right_lens, left_lens = (
            run.strings[:, context_len : context_len + 2].astype(np.int64).T
        )
        is_duplicate = run.lcps >= context_len + 2

        candidates = np.flatnonzero(~is_duplicate)
        # The successor of a range's last context isn't available here, so assume a full match.
        max_lcps = np.maximum(
            run.lcps[candidates], np.append(run.lcps[candidates], window)[1:]
        )
        max_lcps = np.minimum(max_lcps, right_lens[candidates])
        is_undecided = left_lens[candidates] + max_lcps >= window
        candidates, max_lcps = candidates[is_undecided], max_lcps[is_undecided]
        undecided = [
            sort_key[context_len - left_len : context_len] + sort_key[:right_len]
            for sort_key, left_len, right_len in zip(
                map(bytes, run.strings[candidates]),
                left_lens[candidates].tolist(),
                max_lcps.tolist(),
            )
        ]
        row_indices = np.append(candidates, np.flatnonzero(is_duplicate))
        return {
            "doc_id": doc_id[row_indices],
            "start": start[row_indices],
            "end": (start + left_lens + right_lens)[row_indices],
            "undecided": undecided + [None] * (len(row_indices) - len(candidates)),
        }


@dataclass(frozen=True)
class _AllSuffixes:
    """Second pass: each sort key holds one window of a segment at document offset `start`."""

    window: int

    @property
    def width(self) -> int:
        return self.window + _POSITION_DTYPE.itemsize

    def strings(
        self, segment: pa.Array, doc_id: pa.Array, start: pa.Array
    ) -> Iterator[np.ndarray]:
        texts = TextBuffer.of(segment)
        doc_ids = doc_id.to_numpy()
        windows = sliding_window_view(np.frombuffer(texts.data, np.uint8), self.window)
        offset_deltas = start.to_numpy() - texts.bounds[:-1]
        for starts in _iter_window_starts(texts, self.window):
            row = np.searchsorted(texts.bounds, starts, "right") - 1
            yield np.hstack(
                [
                    windows[starts],
                    _encode_positions(doc_ids[row], starts + offset_deltas[row]),
                ]
            )

    def read(self, run: SortedRun) -> ComputedColumns:
        run = _deduplicate_run(run)
        doc_id, start = (values[run.lcps >= self.window] for values in _places(run))
        nulls = pa.nulls(len(start), pa.binary())
        return {
            "doc_id": doc_id,
            "start": start,
            "end": start + self.window,
            "undecided": nulls,
        }


def _iter_window_starts(texts: TextBuffer, window: int) -> Iterator[np.ndarray]:
    """Yield the start offsets of windows contained in a single text, batched by byte range."""
    for batch_start in range(0, len(texts.data), _WINDOWS_PER_BATCH):
        range_starts = np.maximum(texts.bounds[:-1], batch_start)
        range_ends = np.minimum(
            texts.bounds[1:] - window + 1, batch_start + _WINDOWS_PER_BATCH
        )
        starts = concat_ranges(range_starts, np.maximum(range_ends - range_starts, 0))
        if len(starts):
            yield starts


def _find_minimizers(data: np.ndarray, kgram_len: int, n_candidates: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of `n_candidates` k-grams."""
    hashes, covered = data.astype(np.uint32), 1
    while covered < kgram_len:
        step = min(covered, kgram_len - covered)
        mixed = hashes[:-step] * np.uint32(0x9E3779B1)
        hashes = (mixed ^ (mixed >> 15)) + hashes[step:]
        covered = covered + step
    min_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return min_keys & 0x7FFFFFFF


def _encode_positions(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    positions = np.empty(len(start), _POSITION_DTYPE)
    positions["doc_id"], positions["start"] = doc_id.view(np.uint64) ^ _SIGN_BIT, start
    return positions.view(np.uint8).reshape(-1, _POSITION_DTYPE.itemsize)


def _places(run: SortedRun) -> tuple[np.ndarray, np.ndarray]:
    positions = (
        run.strings[:, -_POSITION_DTYPE.itemsize :].copy().view(_POSITION_DTYPE).ravel()
    )
    return (positions["doc_id"] ^ _SIGN_BIT).view(np.int64), positions["start"].astype(
        np.int64
    )


def _deduplicate_run(run: SortedRun) -> SortedRun:
    """Drop keys that repeat both content and position, since they aren't later occurrences."""
    is_distinct = run.lcps < run.strings.shape[1]
    return (
        run
        if is_distinct.all()
        else SortedRun(run.strings[is_distinct], run.lcps[is_distinct])
    )


def _remove_spans(text: pa.Array, spans: pa.ListArray) -> ComputedColumns:
    """Merge each text's spans and remove them. `kept` is null if nothing is removed."""
    texts = TextBuffer.of(text)
    packed = spans.flatten().to_numpy()
    row = parent_row_indices(list_sizes(spans))
    starts = packed >> 32
    ends = np.minimum(packed & 0xFFFFFFFF, np.diff(texts.bounds)[row])
    in_bounds = starts < ends
    starts, ends = merge_spans(
        (row << 32 | starts)[in_bounds], (row << 32 | ends)[in_bounds]
    )
    offsets = np.searchsorted(starts >> 32, np.arange(len(texts) + 1))
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF

    kept = [None] * len(texts)
    for i in np.flatnonzero(np.diff(offsets)):
        span_slice, text_bytes = slice(offsets[i], offsets[i + 1]), texts[i]
        kept_ranges = zip(
            [0, *ends[span_slice].tolist()],
            [*starts[span_slice].tolist(), len(text_bytes)],
        )
        kept[i] = b"".join(text_bytes[start:end] for start, end in kept_ranges)
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {"removed": to_list_array(removed, offsets), "kept": kept}
