"""Check the string sort against `sorted` and substring deduplication against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetledger.llm.queries import repeated_passages
from fleetledger.llm.repeats import remove_duplicate_substrings
from fleetledger.llm.string_sort import SortedRun, SortPlan, merge
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, edited, prose, sample_rows
from tests.support import rows_of


def brute_force_remove_repeats(rows, window):
    """Return the removed spans and retained bytes for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                duplicate_mask[offset : offset + window] = b"\x01" * window
            seen.add(data[offset : offset + window])
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask)
        ], retained
    return result


def outcome(result):
    return {
        row.doc_id: (list(map(tuple, row.removed)), row.kept)
        for row in result.collect()
    }


STRINGS = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 17]), max_size=5
).map(lambda parts: b"".join(parts).ljust(40, b"\x00")[:40])


@examples(deadline=None, database=None)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=12), min_size=1, max_size=9))
def test_merged_runs_are_sorted_with_correct_lcp_array(runs):
    matrices = [np.frombuffer(b"".join(run), np.uint8).reshape(-1, 40) for run in runs]
    merged = merge(
        [SortedRun.sort(matrix).front_code(0, len(matrix)) for matrix in matrices], 40
    )
    expected = sorted(string for run in runs for string in run)
    assert list(map(bytes, merged.strings)) == expected
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b""] + expected, expected)
    ]
    assert merged.lcps.tolist() == expected_lcps


def test_sample_document_deduplication_matches_brute_force(spark, small_dir):
    rows = sample_rows(small_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert rows_of(repeated_passages(spark, small_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (spans, retained) in brute_force_remove_repeats(rows, 100).items()
    ]


@pytest.mark.parametrize(
    ("window", "plan"),
    [
        (100, SortPlan()),
        (100, SortPlan(run_rows=70, fan_out=4)),
        (128, SortPlan(run_rows=300)),
        (11, SortPlan(run_rows=500, fan_out=8)),
        (1, SortPlan(run_rows=5000)),
    ],
)
def test_deduplication_is_exact_regardless_of_sort_partitioning(spark, window, plan):
    rng = random.Random(window)
    base, line = prose(rng, 150), prose(rng, 16)
    texts = [edited(rng, base, rng.randint(0, 8)) for _ in range(30)]
    texts += [
        f"{prose(rng, rng.randint(0, 9))} {line} {prose(rng, 9)}" for _ in range(40)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=600)) for _ in range(5)]
    texts += [
        base[offset : offset + size] for offset in (0, 7) for size in range(85, 105, 3)
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    result = remove_duplicate_substrings(
        create_docs_df(spark, rows).repartition(5), window, plan
    )
    assert outcome(result) == brute_force_remove_repeats(rows, window)


def test_strides_balance_fan_out_across_shuffles():
    strides = [SortPlan().strides(n) for n in (1, 512, 513, 12_000_000)]
    assert strides == [[1], [1], [23, 1], [229**2, 229, 1]]


def test_handles_edge_case_texts_and_column_name_collisions(spark):
    docs = create_docs_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"spans": F.lit(1), "kept": F.lit("x")}
    )
    assert outcome(remove_duplicate_substrings(docs)) == brute_force_remove_repeats(
        enumerate(EDGE_CASE_TEXTS), 100
    )


def test_duplicate_rows_and_null_ids_do_not_count_as_earlier_occurrences(spark):
    text = prose(random.Random(1), 40)
    rows = [(1, text), (1, text), (None, text), (2, text), (2, "ab")]
    text_bytes = text.encode()
    result = remove_duplicate_substrings(create_docs_df(spark, rows))
    expected = [
        (1, text_bytes),
        (1, text_bytes),
        (2, b""),
        (2, b""),
        (None, text_bytes),
    ]
    assert rows_of(result, "doc_id", "kept") == expected
