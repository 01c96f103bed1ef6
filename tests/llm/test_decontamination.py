"""Test the suffix automaton and benchmark decontamination against brute-force search."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from fleetledger.llm.automaton import SuffixAutomaton
from fleetledger.llm.decontamination import ContaminationThresholds, decontaminate
from fleetledger.llm.queries import benchmark_overlap
from fleetledger.llm.sieve import WindowBloomFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    plain_words,
    prose,
    sample_rows,
)
from tests.support import create_df, rows_of

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def brute_force_contamination(docs, items, window_size):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window[tuple(words[start : start + window_size])].add(item_id)
    sizes = set(map(len, item_ids_by_window))
    for doc_id, text in docs:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@examples(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd", max_size=20))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        match_length for _, match_length in automaton.stream(text.encode())
    ] == expected
    assert len(automaton.link) <= 2 * sum(map(len, items)) + 1


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, medium_dir):
    docs = sample_rows(medium_dir, "documents", "doc_id", "text")
    items = sample_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force_contamination(docs, items, 13)
    ]
    assert any(row[-1] for row in expected)
    assert rows_of(benchmark_overlap(spark, medium_dir)) == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_matches_short_nested_and_edge_case_items_for_any_shard_count(
    spark, shard_bytes
):
    rng = random.Random(1)

    def make_text(num_words):
        return rng.choice([" ", "-", "_ "]).join(
            rng.choices(["a", "B", "c", "é", "É"], k=num_words)
        )

    items = [(item_id, make_text(rng.randint(2, 12))) for item_id in range(5, 30)]
    items += [
        (1, None),
        (2, "!?"),
        (None, "one"),
        (3, "ab cd " * 4),
        (3, "😀"),
        items[0],
    ]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(make_text(rng.randint(0, 60)) for _ in range(150))]
        )
    )
    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    result_df = decontaminate(
        create_docs_df(spark, docs),
        benchmark_df,
        ContaminationThresholds(window=5),
        shard_bytes,
    )
    actual = rows_of(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == list(brute_force_contamination(docs, items, 5))


def test_removes_long_spans_always_and_short_spans_only_if_contaminated(spark):
    long_item = " ".join(f"w{i}" for i in range(13))
    filler = prose(random.Random(2), 400)
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, long_item), (2, "short item")])
    texts = [
        f"{filler} ({long_item.upper()}) or short item.",
        "A short, item!",
        filler,
        None,
    ]
    result_df = decontaminate(create_docs_df(spark, texts), benchmark_df)
    assert rows_of(result_df, "doc_id", "contaminated", "clean_text") == [
        (0, False, f"{filler} () or short item."),
        (1, True, "A !"),
        (2, False, filler),
        (3, False, None),
    ]


def test_no_hits_across_document_boundaries_or_with_empty_benchmark(spark):
    docs_df = create_docs_df(spark, ["first half", "second half"])
    for items in ([(1, "half second")], []):
        assert rows_of(
            decontaminate(docs_df, create_df(spark, ITEM_SCHEMA, items)), "n_hit"
        ) == [(0,), (0,)]


def test_scans_corpus_twice_regardless_of_shard_count(spark):
    rng = random.Random(7)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(item_id, prose(rng, 20)) for item_id in range(20)]
    docs_df = create_docs_df(
        spark, [f"{prose(rng, 50)} {text}" for _, text in items] + [prose(rng, 50)]
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    result_df = decontaminate(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, shard_bytes=700
    )
    assert rows_of(result_df, "doc_id", "n_hit") == [
        *((doc_id, 20) for doc_id in range(20)),
        (20, 0),
    ]
    assert rows_read.value == 2 * 21


@pytest.mark.parametrize("n_bytes", [1, 100, 20_000])
def test_bloom_filter_has_no_false_negatives_and_rejects_clean_text_when_large(n_bytes):
    rng = random.Random(8)
    bloom_filter = WindowBloomFilter(13, n_bytes)
    items = [prose(rng, num_words) for num_words in range(4, 40)] + ["solitary"]
    for batch in (items[:10], [], [None, "", "?!"], items[10:]):
        bloom_filter.add(pa.array(batch, pa.string()))
    windows = [" ".join(item.split()[-13:]) for item in items]
    assert bloom_filter.suspects(
        pa.array([f"{prose(rng, 9)}, {window}." for window in windows])
    ).all()
    if n_bytes == 20_000:
        assert not bloom_filter.suspects(
            pa.array(EDGE_CASE_TEXTS + [prose(rng, 99) for _ in range(50)])
        ).any()
