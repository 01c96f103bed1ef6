"""A distributed merge sort of byte strings that exploits longest common prefixes (LCPs).

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Tasks sort
runs of bounded size, range-partition them at sampled splitters and emit front-coded chunks, which
store each string as its LCP with the previous string plus the remaining suffix. Spark shuffles the
chunks. Each reducer merges them with an LCP-aware loser tree, which avoids comparing known prefixes
again and produces the output's LCP array as a by-product.

Strings are fixed-width rows of a `uint8` matrix. Equal strings go to the same range, so callers
append each string's input position to prevent repeated content from causing partition skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import sizes_to_offsets, run_starts
from fleetledger.llm.steps import StepStore
from fleetledger.llm.tasks import (
    ComputedColumns,
    ddl_to_arrow_schema,
    share,
    iter_slices,
)

StringExtractor = Callable[..., Iterable[np.ndarray]]

MAX_WIDTH = 255
_SAMPLES_PER_RANGE = 64
_CHUNK_SCHEMA = "target bigint, piece binary"
_EXHAUSTED = (-1, b"")


@dataclass(frozen=True)
class SortPlan:
    """Partitioning settings for a sort. They do not affect the output order.

    A task holds about `run_rows` strings at a time. A run is split into at most `fan_out` chunks.
    If there are more ranges than that, multiple shuffle rounds are used to keep chunks large.
    """

    run_rows: int = 160_000
    fan_out: int = 512

    def strides(self, n_ranges: int) -> list[int]:
        """Return the ranges per chunk for each shuffle round. All rounds use the same fan-out."""
        n_rounds = next(n for n in count(1) if max(self.fan_out, 2) ** n >= n_ranges)
        n_chunks = next(n for n in count(1) if n**n_rounds >= n_ranges)
        return [n_chunks**power for power in reversed(range(n_rounds))]


@dataclass(frozen=True)
class SortedRun:
    """Sorted strings and the LCP length of each with its predecessor."""

    strings: np.ndarray
    lcps: np.ndarray

    @staticmethod
    def sort(strings: np.ndarray) -> SortedRun:
        ordered = strings[np.argsort(_as_byte_strings(strings), kind="stable")]
        return SortedRun(
            ordered, np.append(0, _common_prefix_lengths(ordered[:-1], ordered[1:]))
        )

    def front_code(self, start: int, end: int) -> bytes:
        """Encode rows `start` to `end` as a compressed chunk of row count, LCPs and suffixes."""
        strings = self.strings[start:end]
        lcps = self.lcps[start:end].astype(np.uint8)
        lcps[0] = 0
        suffixes = strings[np.arange(strings.shape[1], dtype=np.uint8) >= lcps[:, None]]
        return zstandard.compress(
            len(lcps).to_bytes(4) + lcps.tobytes() + suffixes.tobytes(), 1
        )


def sort_strings(
    df: DataFrame,
    extract_strings: StringExtractor,
    width: int,
    process_run: Callable[[SortedRun], ComputedColumns],
    schema: str,
    steps: StepStore,
    plan: SortPlan = SortPlan(),
) -> DataFrame:
    """Sort the strings extracted from `df` and return the output of `process_run` for each range.

    `extract_strings` converts column slices to string matrices. The first LCP of a range is relative
    to the last string of the previous range, so together the ranges form the global LCP array.
    """
    if width > MAX_WIDTH:
        raise ValueError(f"strings of {width} bytes are wider than {MAX_WIDTH}")
    spark = df.sparkSession
    arrow_schema = ddl_to_arrow_schema(schema)
    splitters = _sample_splitters(df, extract_strings, width, plan, steps)
    splitters_bc = share(
        spark, splitters, f"a splitter for every {plan.run_rows} strings"
    )

    def partition_run(run: SortedRun, sender_id: int, stride: int) -> pa.RecordBatch:
        """Emit one chunk per block of `stride` ranges, spreading senders over the block's targets."""
        block_ids = (
            np.searchsorted(
                _as_byte_strings(splitters_bc.value), _as_byte_strings(run.strings)
            )
            // stride
        )
        starts = np.flatnonzero(run_starts(block_ids))
        chunks = [
            run.front_code(*bounds) for bounds in pairwise([*starts, len(block_ids)])
        ]
        targets = block_ids[starts] * stride + sender_id % stride
        return pa.record_batch({"target": targets, "piece": chunks})

    def shuffle_chunks(chunks_df: DataFrame) -> DataFrame:
        partitioned_df = chunks_df.repartitionById(
            len(splitters) + 1, F.col("target").cast("int")
        )
        return partitioned_df.sortWithinPartitions("target")

    def make_sort_task(stride: int) -> Callable:
        def sort_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(TaskContext.get().partitionId())
            for unsorted in _rebatch_strings(batches, extract_strings, plan.run_rows):
                yield partition_run(
                    SortedRun.sort(unsorted), rng.integers(stride), stride
                )

        return sort_partition

    def make_merge_task(stride: int) -> Callable:
        return lambda batches: (
            partition_run(run, i, stride)
            for i, run in _merge_runs_by_target(batches, width)
        )

    def merge_and_process(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for target, run in _merge_runs_by_target(batches, width):
            if target:
                run.lcps[0] = _common_prefix_lengths(
                    splitters_bc.value[target - 1], run.strings[:1]
                )[0]
            yield pa.record_batch(process_run(run), arrow_schema)

    first_stride, *remaining_strides = plan.strides(len(splitters) + 1)
    if remaining_strides:
        # With multiple rounds, routing depends on a string's run, so runs must be deterministic on retry.
        df = df.sortWithinPartitions(*df.columns)
    chunks_df = shuffle_chunks(
        df.mapInArrow(make_sort_task(first_stride), _CHUNK_SCHEMA)
    )
    for stride in remaining_strides:
        chunks_df = shuffle_chunks(
            chunks_df.mapInArrow(make_merge_task(stride), _CHUNK_SCHEMA)
        )
    return chunks_df.mapInArrow(merge_and_process, schema)


def merge(chunks: Sequence[bytes], width: int) -> SortedRun:
    """Merge front-coded runs with an LCP loser tree.

    Each node stores the loser of its last comparison and its LCP with the winner. Along the path of
    the last emitted string, all LCPs are relative to that string, as is its successor's. The string
    with the longer LCP sorts first. Bytes are compared only on a tie, starting at the LCP offset.
    """
    n_leaves = 1 << (len(chunks) - 1).bit_length()
    readers = [_decode_chunk(chunk, width) for chunk in chunks]
    readers += [iter(())] * (n_leaves - len(chunks))
    heads = [next(reader, _EXHAUSTED)[1] for reader in readers]
    depths = range(1, n_leaves.bit_length())
    paths = [
        [(n_leaves + leaf) >> depth for depth in depths] for leaf in range(n_leaves)
    ]

    winners = [0] * n_leaves + list(range(n_leaves))
    losers = [0] * n_leaves
    loser_lcps = [0] * n_leaves
    for node in range(n_leaves - 1, 0, -1):
        node_winner = winners[2 * node]
        node_loser = winners[2 * node + 1]
        lcp = (
            _find_first_mismatch(heads[node_winner], heads[node_loser], 0)
            if heads[node_loser]
            else -1
        )
        if 0 <= lcp < width and heads[node_loser][lcp] < heads[node_winner][lcp]:
            node_winner, node_loser = node_loser, node_winner
        winners[node], losers[node], loser_lcps[node] = node_winner, node_loser, lcp

    strings, lcps = bytearray(), bytearray()
    winner, winner_lcp = winners[1], 0
    while winner_lcp >= 0:
        strings += heads[winner]
        lcps.append(winner_lcp)
        winner_lcp, heads[winner] = next(readers[winner], _EXHAUSTED)
        for node in paths[winner]:
            lcp = loser_lcps[node]
            if lcp < winner_lcp:
                continue
            candidate = losers[node]
            if lcp > winner_lcp:
                losers[node], loser_lcps[node] = winner, winner_lcp
                winner, winner_lcp = candidate, lcp
            elif 0 <= lcp < width:
                winner_key = heads[winner]
                candidate_key = heads[candidate]
                if winner_key[lcp] == candidate_key[lcp]:
                    loser_lcps[node] = lcp = _find_first_mismatch(
                        winner_key, candidate_key, lcp + 1
                    )
                if lcp < width and candidate_key[lcp] < winner_key[lcp]:
                    losers[node], winner = winner, candidate
    matrix = np.frombuffer(strings, np.uint8).reshape(-1, width)
    return SortedRun(matrix, np.frombuffer(lcps, np.uint8).astype(np.int64))


def _find_first_mismatch(left: bytes, right: bytes, pos: int) -> int:
    """Return the index of the first mismatch at or after `pos`, or the string length if none."""
    width = len(left)
    while pos < width and left[pos] == right[pos]:
        pos += 1
        while (
            pos & 15 == 0
            and pos + 16 <= width
            and left[pos : pos + 16] == right[pos : pos + 16]
        ):
            pos += 16
    return pos


def _decode_chunk(chunk: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    data = zstandard.decompress(chunk)
    lcps = data[4 : 4 + int.from_bytes(data[:4])]
    offsets = (
        sizes_to_offsets(width - np.frombuffer(lcps, np.uint8)) + 4 + len(lcps)
    ).tolist()
    string = b""
    for lcp, start, end in zip(lcps, offsets, offsets[1:]):
        string = string[:lcp] + data[start:end]
        yield lcp, string


def _merge_runs_by_target(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, SortedRun]]:
    """Yield each target and its merged run. Input chunks must be sorted by target."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for target, group in groupby(rows, itemgetter(0)):
        yield target, merge([chunk for _, chunk in group], width)


def _iter_string_matrices(
    batches: Iterator[pa.RecordBatch], extract_strings: StringExtractor
) -> Iterator[np.ndarray]:
    for batch in batches:
        for column_slices in iter_slices(batch.columns):
            yield from extract_strings(*column_slices)


def _rebatch_strings(
    batches: Iterator[pa.RecordBatch], extract_strings: StringExtractor, size: int
) -> Iterator[np.ndarray]:
    """Yield the task's strings in matrices of about `size` rows."""
    buffer, n_buffered = [], 0
    for matrix in _iter_string_matrices(batches, extract_strings):
        buffer.append(matrix)
        n_buffered += len(matrix)
        if n_buffered >= size:
            combined = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield combined
    if n_buffered:
        yield np.concatenate(buffer)


def _sample_splitters(
    df: DataFrame,
    extract_strings: StringExtractor,
    width: int,
    plan: SortPlan,
    steps: StepStore,
) -> np.ndarray:
    """Sample sorted range boundaries from the input, about `run_rows` strings apart."""
    sample_fraction = min(1.0, _SAMPLES_PER_RANGE / plan.run_rows)
    interval = min(_SAMPLES_PER_RANGE, plan.run_rows)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for matrix in _iter_string_matrices(batches, extract_strings):
            sampled = matrix[rng.random(len(matrix)) < sample_fraction]
            yield pa.record_batch(
                {"string": pa.array(map(bytes, sampled), pa.binary())}
            )

    sample_df = (
        steps.hold(df.mapInArrow(sample_partition, "string binary"))
        .distinct()
        .orderBy("string")
    )
    indexed_df = sample_df.withColumn("place", F.monotonically_increasing_id())
    splitters = (
        indexed_df.filter(F.col("place") % interval == interval - 1)
        .select("string")
        .toArrow()
    )
    splitter_bytes = b"".join(sorted(set(splitters["string"].to_pylist())))
    return np.frombuffer(splitter_bytes, np.uint8).reshape(-1, width)


def _as_byte_strings(strings: np.ndarray) -> np.ndarray:
    return strings.view(f"S{strings.shape[1]}").ravel()


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left != right
    first_mismatch = differs.argmax(axis=1)
    return np.where(
        differs[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        differs.shape[1],
    )
