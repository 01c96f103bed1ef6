"""Pack tokenised examples into training sequences under three capacity constraints.

Each sequence has a limit on tokens, segments and loss tokens. This is a vector bin packing
problem, solved with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin
Packing" (2011): pick the segment whose demand vector best aligns with the remaining capacity.
Each task packs its own partition using a bounded pool, so tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import sizes_to_offsets, list_sizes
from fleetledger.llm.tasks import (
    ComputedColumns,
    ddl_to_arrow_schema,
    release_memory,
    share,
    iter_slices,
)
from fleetledger.llm.tokens import Encoder, default_tokenizer_path
from fleetledger.llm.words import TextBuffer
from fleetledger.operators.joins import skew_safe_join

_SEGMENT_FIELDS_DDL = "example_id: bigint, start: bigint, length: bigint, example_tokens: bigint, offset: bigint"
_SEQUENCE_SCHEMA = (
    "n_tokens bigint, n_loss_tokens bigint, input_ids binary, loss_mask binary, "
    f"pieces array<struct<{_SEGMENT_FIELDS_DDL}>>"
)
_TEXT_BYTES_PER_BATCH = 2 << 20
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits and options for splitting examples.

    An example that exceeds a limit on its own is always split. If `fill_from` is set, examples are
    also split to fill gaps of at least that many tokens when no whole segment fits. `pool` is the
    number of candidate segments the heuristic chooses from.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    fill_from: int | None = None
    pool: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.segments, self.loss_tokens, self.pool) < 1
            or self.fill_from == 0
        ):
            raise ValueError("every limit must be positive")


class Segment(NamedTuple):
    """A slice of an example's token ids beginning at `start`, with its loss mask."""

    example_id: int | None
    start: int
    example_tokens: int
    ids: np.ndarray
    loss: np.ndarray

    @property
    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.loss)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Segment, Segment]:
        """Split into the longest prefix within both limits and the rest; either may be empty."""
        split = min(max_tokens, len(self.ids))
        if split > max_loss_tokens:
            split = int(
                np.searchsorted(np.cumsum(self.loss[:split]), max_loss_tokens, "right")
            )
        head = self._replace(ids=self.ids[:split], loss=self.loss[:split])
        return head, self._replace(
            start=self.start + split, ids=self.ids[split:], loss=self.loss[split:]
        )


def build_document_examples(docs: DataFrame) -> DataFrame:
    """Convert each (`doc_id`, `text`) row to an example with loss on every token."""
    part = F.struct(F.col("text").alias("text"), F.lit(True).alias("trained"))
    return docs.select(
        F.col("doc_id").alias("example_id"), F.array(part).alias("parts")
    )


def build_chat_examples(turns: DataFrame, turns_per_example: int = 256) -> DataFrame:
    """Group (`conv_id`, `turn`, `role`, `text`) rows into examples with loss on assistant text.

    A long conversation is chunked by turn number into several examples that share its id. Exact
    duplicate turns are dropped, and a turn with a null `conv_id` or `turn` becomes its own example.
    If different turns share a number, all but one also become their own examples, so no example
    exceeds `turns_per_example` turns.
    """
    join_keys = ["conv_id", "turn"]
    hashed_turns = turns.select(
        *join_keys, "role", "text", F.xxhash64("role", "text").alias("wording")
    )
    hash_bounds = F.min("wording").alias("chosen"), F.max("wording").alias("last")
    conflicts = (
        hashed_turns.groupBy(*join_keys).agg(*hash_bounds).filter("chosen < last")
    )
    is_standalone = "conv_id IS NULL OR turn IS NULL OR wording != chosen"
    section = F.expr(
        f"IF({is_standalone}, xxhash64(turn, wording), turn DIV {turns_per_example})"
    )
    parts = F.expr(
        """flatten(transform(array_sort(collect_list(struct(turn, role, text))), said -> array(
            struct(concat('\\n', coalesce(said.role, 'unknown'), ':\\n') AS text, false AS trained),
            struct(said.text AS text, said.role <=> 'assistant' AS trained)
        ))) AS parts"""
    )
    deduplicated = skew_safe_join(hashed_turns.distinct(), conflicts, join_keys, "left")
    by_example = deduplicated.groupBy(
        F.col("conv_id").alias("example_id"), section.alias("section")
    )
    return by_example.agg(parts).drop("section")


def pack(
    examples: DataFrame,
    limits: PackingLimits = PackingLimits(),
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise and pack examples, returning one row per sequence.

    Input rows have `example_id` and `parts`, an array of (`text`, `trained`) structs. An example is
    encoded as the token ids of its parts followed by `end_id`, which inherits the last part's loss
    flag. `input_ids` holds little-endian 32-bit ids, and `loss_mask` has one byte per token. Both
    are padded to the token limit unless their length is a power of two. `pieces` records each
    segment's source range and its offset in the sequence. Rows are self-contained, so a task retry
    can't mix up sequences.

    Null text and null parts are treated as empty; an empty example contains only `end_id`. Null ids
    are preserved and duplicate rows are packed separately. Other columns are ignored, and empty
    input produces empty output.
    """
    encoder = Encoder(tokenizer_path or default_tokenizer_path())
    shared_encoder = share(examples.sparkSession, encoder, "the tokenizer")
    arrow_schema = ddl_to_arrow_schema(_SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            example
            for batch in batches
            for batch_slice in iter_slices(batch.columns, _TEXT_BYTES_PER_BATCH)
            for example in _tokenize_examples(
                shared_encoder.value, end_id, *batch_slice
            )
        )
        sequences = bin_pack_examples(tokenized, limits)
        while chunk := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.record_batch(
                _serialize_sequences(chunk, limits.tokens, end_id), arrow_schema
            )
        release_memory()

    flattened = examples.selectExpr(
        "array_join(parts.text, '') AS text",
        "transform(parts, part -> coalesce(octet_length(part.text), 0)) AS part_bytes",
        "transform(parts, part -> part.trained IS TRUE) AS trained",
        "CAST(example_id AS bigint) AS example_id",
    )
    sequences = flattened.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def bin_pack_examples(
    examples: Iterable[Segment], limits: PackingLimits
) -> Iterator[list[Segment]]:
    """Yield the segments of each sequence. A pool's last sequence carries over to the next pool."""
    pool: list[Segment] = []
    for remainder in examples:
        while len(remainder.ids):
            segment, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if len(segment.ids) == limits.tokens:
                yield [segment]
            else:
                # Copy so that a pooled segment doesn't keep its whole batch in memory.
                pool.append(
                    segment._replace(ids=segment.ids.copy(), loss=segment.loss.copy())
                )
            if len(pool) >= limits.pool + limits.segments:
                *completed, pool = _pack_by_dot_product(pool, limits)
                yield from completed
    yield from _pack_by_dot_product(pool, limits)


def _pack_by_dot_product(
    pool: list[Segment], limits: PackingLimits
) -> Iterator[list[Segment]]:
    """Greedily fill one sequence at a time, giving scarcer resources a higher weight."""
    if not pool:
        return
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demands = np.array([segment.needs for segment in pool], np.float64).T.copy()
    weights = demands.mean(axis=1) / capacity.astype(np.float64) ** 3
    pending = np.ones(len(pool), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            best = ((weights * remaining) @ demands * fits).argmax()
            if fits[best]:
                segment, pending[best] = pool[best], False
            elif (
                limits.fill_from and min(remaining[0], remaining[2]) >= limits.fill_from
            ):
                best = (demands[0] * pending).argmax()
                segment, pool[best] = pool[best].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best] = pool[best].needs
            else:
                break
            sequence.append(segment)
            remaining -= segment.needs
        yield sequence


def _tokenize_examples(
    encoder: Encoder,
    end_id: int,
    text: pa.Array,
    part_bytes: pa.ListArray,
    trained: pa.ListArray,
    example_ids: pa.Array,
) -> Iterator[Segment]:
    parts = TextBuffer(
        TextBuffer.of(text).data, sizes_to_offsets(part_bytes.flatten().to_numpy())
    )
    ids, offsets = encoder.encode(parts)
    part_loss = np.asarray(trained.flatten())
    n_parts = list_sizes(trained)
    last_part = np.cumsum(n_parts)
    ends = offsets[last_part]
    end_token_loss = np.append(False, part_loss)[last_part] & (n_parts > 0)
    ids = np.insert(ids, ends, end_id)
    loss_mask = np.insert(np.repeat(part_loss, np.diff(offsets)), ends, end_token_loss)
    stops = (ends + np.arange(len(ends)) + 1).tolist()
    for example_id, start, stop in zip(example_ids.to_pylist(), [0, *stops], stops):
        yield Segment(
            example_id, 0, stop - start, ids[start:stop], loss_mask[start:stop]
        )


def _serialize_sequences(
    sequences: list[list[Segment]], max_length: int, pad_id: int
) -> ComputedColumns:
    rows = []
    for segments in sequences:
        ids = np.full(max_length, pad_id, "<u4")
        mask = np.zeros(max_length, bool)
        placements, size = [], 0
        for segment in segments:
            offset, size = size, size + len(segment.ids)
            ids[offset:size], mask[offset:size] = segment.ids, segment.loss
            placements.append(
                (
                    segment.example_id,
                    segment.start,
                    len(segment.ids),
                    segment.example_tokens,
                    offset,
                )
            )
        end = size if size.bit_count() == 1 else max_length
        rows.append(
            (
                size,
                np.count_nonzero(mask),
                ids[:end].tobytes(),
                mask[:end].tobytes(),
                placements,
            )
        )
    return dict(
        zip(
            ["n_tokens", "n_loss_tokens", "input_ids", "loss_mask", "pieces"],
            zip(*rows),
        )
    )
