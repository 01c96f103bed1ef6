"""Detect and remove benchmark text from training documents.

Documents are scanned against a suffix automaton of the benchmark items within each partition,
without a shuffle. A benchmark too large for one automaton is split into shards. An extra pass then
prefilters the documents with a Bloom filter, and all shards but the first scan only the candidates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import merge_spans
from fleetledger.llm.automaton import SuffixAutomaton
from fleetledger.llm.sieve import WindowBloomFilter
from fleetledger.llm.tasks import (
    MAX_BROADCAST_BYTES,
    ComputedColumns,
    share,
    with_computed_columns,
)
from fleetledger.llm.words import TextBuffer, Vocabulary, WordSpans, tokenize_words
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.rows import first_per_key, union_by_name
from fleetledger.sources.files import unique_name
from fleetledger.sources.scratch import Scratch, materialize

_HITS_SCHEMA = (
    "hit_spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"
)
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, {_HITS_SCHEMA}, contaminated boolean, clean_text string"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for matching benchmark text and removing it from a document.

    A word is a hit if it is part of a sequence that matches `window` consecutive words of an item,
    or an entire shorter item. A document is contaminated if at least `coverage_percent` of its
    words are hits. All hit spans (maximal runs of hits) are removed from a contaminated document;
    otherwise, only spans longer than `span_words` are removed.
    """

    window: int = 13
    span_words: int = 12
    coverage_percent: int = 5


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids`, `contaminated` and `clean_text` to each row.

    `docs` requires a `text` column; `benchmark` requires `item_id` and `text`. Text is tokenized
    with `tokenize_words`, and spans are half-open ranges of word indices. `item_ids` are distinct
    and sorted as strings. `shard_bytes` sets the approximate size of the item text per automaton
    and does not affect the result.

    Null text has no words and stays null. Items without words match nothing; items with a null ID
    still match but are omitted from `item_ids`. Rows are evaluated independently, so duplicates are
    preserved. Existing columns with the same names as the output columns are overwritten. An empty
    benchmark produces no hits.
    """
    shards = _BenchmarkShards(benchmark, thresholds.window, shard_bytes)
    if shards.count == 1:
        result_df = _scan_against_shard(docs, shards.matcher(0), thresholds)
    else:
        digest_col = unique_name("digest")
        prior_hits_col = unique_name("earlier")
        hits_df = _scan_remaining_shards(docs, shards, thresholds).toDF(
            digest_col, prior_hits_col
        )
        joined_df = skew_safe_join(
            docs.withColumn(digest_col, _text_digest()), hits_df, [digest_col], "left"
        )
        result_df = _scan_against_shard(
            joined_df, shards.matcher(0), thresholds, prior_hits_col
        ).drop(digest_col, prior_hits_col)
    return result_df.withColumn("clean_text", F.coalesce("clean_text", "text"))


class _BenchmarkShards:
    """A benchmark hash-partitioned into `count` shards, collected to the driver one at a time."""

    def __init__(self, benchmark: DataFrame, window: int, shard_bytes: int):
        self._spark = benchmark.sparkSession
        self._window = window
        self._items = benchmark.select(F.col("item_id").cast("string"), "text")
        self._bytes = self._items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = self._bytes // shard_bytes + 1

    def matcher(self, shard_id: int) -> Broadcast[ItemMatcher]:
        ids, texts = self._fetch(shard_id).to_pydict().values()
        return share(
            self._spark, ItemMatcher(ids, texts, self._window), "a benchmark shard"
        )

    def sieve(self, shard_ids: range) -> Broadcast[WindowBloomFilter]:
        bloom_filter = WindowBloomFilter(
            self._window, min(self._bytes, MAX_BROADCAST_BYTES // 2)
        )
        for shard_id in shard_ids:
            bloom_filter.add(self._fetch(shard_id)["text"].combine_chunks())
        return share(self._spark, bloom_filter, "the benchmark's sieve")

    def _fetch(self, shard_id: int) -> pa.Table:
        assigned_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(self.count))
        return self._items.where(assigned_shard == shard_id).distinct().toArrow()


def _text_digest() -> Column:
    return F.sha2("text", 256)


def _scan_against_shard(
    df: DataFrame,
    matcher: Broadcast[ItemMatcher],
    thresholds: ContaminationThresholds,
    prior_hits_col: str | None = None,
) -> DataFrame:
    """Evaluate each row against one shard, merging in other shards' hits from `prior_hits_col`."""

    def evaluate_batch(texts: pa.Array, prior_hits: pa.Array) -> ComputedColumns:
        return _evaluate_contamination(texts, prior_hits, matcher.value, thresholds)

    null_hits = F.lit(None).cast(f"array<struct<{_HITS_SCHEMA}>>")
    return with_computed_columns(
        df, _RESULT_SCHEMA, evaluate_batch, "text", prior_hits_col or null_hits
    )


def _scan_remaining_shards(
    docs: DataFrame, shards: _BenchmarkShards, thresholds: ContaminationThresholds
) -> DataFrame:
    """Scan against all shards except the first and return per-shard hits grouped by text digest."""
    remaining_shard_ids = range(1, shards.count)
    bloom_filter = shards.sieve(remaining_shard_ids)

    def flag_candidates(texts: pa.Array) -> ComputedColumns:
        return {"suspect": bloom_filter.value.suspects(texts)}

    filtered_df = with_computed_columns(
        docs.select("text"), "suspect boolean", flag_candidates, "text"
    ).where("suspect")
    with Scratch(docs.sparkSession) as scratch:
        hashed_df = filtered_df.select("text", _text_digest().alias("digest"))
        candidates_df = scratch.hold(first_per_key(hashed_df, ["digest"], ["digest"]))
        hit_dfs = []
        bloom_filter.destroy()
        for matcher in map(shards.matcher, remaining_shard_ids):
            matched_df = _scan_against_shard(candidates_df, matcher, thresholds).where(
                "n_hit > 0"
            )
            hit_dfs.append(
                scratch.hold(matched_df.select("digest", "hit_spans", "item_ids"))
            )
            matcher.destroy()
        hits_agg = F.collect_list(F.struct("hit_spans", "item_ids")).alias("hits")
        return materialize(
            union_by_name(hit_dfs).groupBy("digest").agg(hits_agg), "benchmark-hits"
        )


class ItemMatcher:
    """Match benchmark items using a suffix automaton whose accepting states mark window ends."""

    def __init__(
        self, ids: Sequence[str | None], texts: Sequence[str | None], window: int
    ):
        self._vocabulary = Vocabulary(texts)
        encoded_items = self._vocabulary.spell(texts)
        self._automaton = automaton = SuffixAutomaton(encoded_items)
        self._width: dict[int, int] = {}
        self._items: dict[int, set[str | None]] = defaultdict(set)
        self._shortest = np.full(len(self._vocabulary), window)

        max_lengths = np.array(automaton.longest)
        is_window_state = (max_lengths >= window) & (
            max_lengths[automaton.link] < window
        )
        nearest_window_state = automaton.nearest(
            np.flatnonzero(is_window_state).tolist()
        )
        for item_id, tokens in zip(ids, encoded_items):
            width = min(window, len(tokens))
            self._shortest[tokens] = np.minimum(self._shortest[tokens], width)
            for state, match_length in automaton.stream(tokens):
                if match_length >= width:
                    accepting_state = (
                        nearest_window_state[state] if width == window else state
                    )
                    self._width[accepting_state] = width
                    self._items[accepting_state].add(item_id)
        self._mark = automaton.nearest(self._width)
        bigrams = {
            left << 32 | right
            for tokens in encoded_items
            for left, right in zip(tokens, tokens[1:])
        }
        self._pairs = pd.Index(sorted(bigrams), dtype=np.int64)

    def hits(
        self, words: WordSpans
    ) -> dict[int, tuple[list[tuple[int, int]], set[str | None]]]:
        """Map each matching text's row index to its matched windows' word spans and item IDs."""
        spans = defaultdict(list)
        matched_states = defaultdict(set)
        token_ids = self._vocabulary.numbers(words)
        for row, start, stop in self._stretches(words, token_ids):
            steps = self._automaton.stream(token_ids[start:stop].tolist())
            for end, (state, match_length) in enumerate(
                steps, start - int(words.bounds[row]) + 1
            ):
                while state := self._mark[state]:
                    if self._width[state] <= match_length:
                        spans[row].append((end - self._width[state], end))
                        matched_states[row].add(state)
                    state = self._automaton.link[state]
        return {
            row: (
                spans[row],
                set().union(*(self._items[state] for state in matched_states[row])),
            )
            for row in spans
        }

    def _stretches(
        self, words: WordSpans, token_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return `(row, start, end)` for each candidate run of words long enough to hold a window.

        The automaton restarts at any bigram absent from the items, so splitting there loses no
        matches and lets most clean text bypass the Python loop.
        """
        vocab_positions = np.flatnonzero(token_ids >= 0)
        if not len(vocab_positions):
            return iter(())
        tokens = token_ids[vocab_positions]
        rows = words.texts_of(vocab_positions)
        continues_run = (np.diff(vocab_positions) == 1) & (rows[1:] == rows[:-1])
        continues_run &= self._pairs.get_indexer(tokens[:-1] << 32 | tokens[1:]) >= 0
        run_starts = np.flatnonzero(np.append(True, ~continues_run))
        run_lengths = np.diff(run_starts, append=len(vocab_positions))
        is_long_enough = run_lengths >= np.minimum.reduceat(
            self._shortest[tokens], run_starts
        )
        run_starts = run_starts[is_long_enough]
        run_lengths = run_lengths[is_long_enough]
        return zip(
            rows[run_starts].tolist(),
            vocab_positions[run_starts].tolist(),
            (vocab_positions[run_starts] + run_lengths).tolist(),
        )


def _evaluate_contamination(
    texts: pa.Array,
    prior_hits: pa.Array,
    matcher: ItemMatcher,
    thresholds: ContaminationThresholds,
) -> ComputedColumns:
    """Merge this shard's hits with `prior_hits` and compute the result columns.

    `clean_text` is null if no text is removed.
    """
    text_buffer = TextBuffer.of(texts)
    words = tokenize_words(texts)
    hits = matcher.hits(words)
    for row, row_hits in enumerate(prior_hits.to_pylist()):
        for shard_hits in row_hits or ():
            spans, item_ids = hits.setdefault(row, ([], set()))
            spans.extend(
                (span["start"], span["end"]) for span in shard_hits["hit_spans"]
            )
            item_ids.update(shard_hits["item_ids"])

    word_counts = words.counts
    result = {
        "n_words": word_counts,
        "n_hit": [0] * len(texts),
        "hit_spans": [[]] * len(texts),
        "item_ids": [[]] * len(texts),
        "contaminated": [False] * len(texts),
        "clean_text": [None] * len(texts),
    }
    for row, (spans, item_ids) in hits.items():
        starts, ends = merge_spans(*np.array(spans).T)
        n_hit = int((ends - starts).sum())
        contaminated = 100 * n_hit >= thresholds.coverage_percent * int(
            word_counts[row]
        )
        result["n_hit"][row], result["contaminated"][row] = n_hit, contaminated
        result["hit_spans"][row] = list(zip(starts.tolist(), ends.tolist()))
        result["item_ids"][row] = sorted(item_ids - {None})

        remove_mask = (ends - starts > thresholds.span_words) | contaminated
        if remove_mask.any():
            word_offset = words.bounds[row]
            segment_starts = [
                text_buffer.bounds[row],
                *words.ends[word_offset + ends[remove_mask] - 1],
            ]
            segment_ends = [
                *words.starts[word_offset + starts[remove_mask]],
                text_buffer.bounds[row + 1],
            ]
            clean_bytes = b"".join(
                text_buffer.data[start:end]
                for start, end in zip(segment_starts, segment_ends)
            )
            result["clean_text"][row] = clean_bytes.decode(errors="replace")
    return result
