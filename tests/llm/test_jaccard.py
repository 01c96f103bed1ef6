"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import jaccard
from fleetledger.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from fleetledger.llm.partenum import PartEnum, ShingleSets
from fleetledger.llm.queries import jaccard_groups
from fleetledger.llm.steps import BROADCAST_ROWS_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    edited,
    prose,
    sample_rows,
    words,
)
from tests.support import rows_of


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_clusters(rows, width=5, percent=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            low, high = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicate_corpus(seed):
    """Generate borderline near-duplicates, chains of edits, and texts sharing a long passage."""
    rng = random.Random(seed)
    texts = []
    for num_words in (3, 6, 9, 14, 36, 68, 130, 400):
        base = prose(rng, num_words)
        texts += [
            edited(rng, base, rng.randint(0, num_words // 30 + 1)) for _ in range(25)
        ]
        for _ in range(8):
            base = edited(rng, base, num_words // 60 + 1)
            texts.append(base)
    passage = prose(rng, 60)
    texts += [f"{passage} {prose(rng, rng.randint(5, 30))}" for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_sets_at_threshold_share_minimum_number_of_signatures(percent):
    rng = random.Random(percent)
    scheme = PartEnum(percent)
    for union_size in [*range(1, 70), 127, 128, 129, 160, 161, 1000] * 4:
        tokens = [f"w{rng.getrandbits(60)}" for _ in range(union_size)]
        hamming_distance = union_size * (100 - percent) // 100
        num_right_only = rng.choice(
            [0, hamming_distance, rng.randint(0, hamming_distance)]
        )
        pair = [
            " ".join(tokens[num_right_only:]),
            " ".join(tokens[: union_size - hamming_distance + num_right_only]),
        ]
        shingle_sets = ShingleSets.of_texts(pa.array(pair), 1)
        signatures, set_indices = scheme.signatures(shingle_sets)
        shared_signatures = np.intersect1d(
            signatures[set_indices == 0], signatures[set_indices == 1]
        )
        assert (
            len(shared_signatures) >= scheme.least_common(shingle_sets.sizes).max() >= 1
        )


def test_groups_match_brute_force_on_sample_data(spark, small_dir):
    expected = brute_force_clusters(
        sample_rows(small_dir, "documents", "doc_id", "text")
    )
    assert rows_of(jaccard_groups(spark, small_dir)) == expected


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 90)])
def test_groups_match_brute_force_near_threshold(spark, width, percent):
    rows = make_near_duplicate_corpus(percent)
    groups_df = near_duplicate_groups(
        create_docs_df(spark, rows).repartition(3), width, percent
    )
    assert rows_of(groups_df) == brute_force_clusters(rows, width, percent)


def test_groups_match_brute_force_above_broadcast_and_task_limits(
    spark, settings, monkeypatch
):
    settings({BROADCAST_ROWS_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(jaccard, "_LINKS_PER_TASK", 20)
    rows = make_near_duplicate_corpus(3)[130:230]
    assert rows_of(
        near_duplicate_groups(create_docs_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    rng, pair_counts = random.Random(4), []
    original_verified = jaccard._SimilaritySelfJoin._verified

    def count_and_verify(join, pairs_df, shingle_sets):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df, shingle_sets)

    monkeypatch.setattr(jaccard._SimilaritySelfJoin, "_verified", count_and_verify)
    # Each variant is a near-duplicate of the original, which comes last, but rarely of another variant.
    base = prose(rng, 200)
    texts = [edited(rng, base, 3) for _ in range(1500)] + [base]
    groups_df = near_duplicate_groups(create_docs_df(spark, texts))
    assert Counter(row.component_id for row in groups_df.collect()) == {0: 1501}
    assert sum(pair_counts) < 10 * len(texts)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    tokens = [f"w{i}" for i in range(9)]
    texts = [
        " ".join(tokens),
        "\n".join(tokens[:8]).upper(),
        " ".join(tokens[:7]),
        "é a",
        "É a",
        "é  A",
    ]
    groups_df = near_duplicate_groups(create_docs_df(spark, texts))
    assert rows_of(groups_df) == [
        (0, 5, 0),
        (1, 4, 0),
        (2, 3, 2),
        (3, 1, 3),
        (4, 1, 4),
        (5, 1, 3),
    ]


def test_handles_edge_case_texts_null_ids_duplicate_rows_and_column_collisions(spark):
    long_text = " ".join(words(random.Random(5), 30))
    rows = list(enumerate(EDGE_CASE_TEXTS))
    extra_rows = [
        (None, "one"),
        (20, long_text),
        (21, long_text),
        (21, long_text),
        (22, long_text),
        (22, "short"),
    ]
    docs_df = create_docs_df(spark, rows + extra_rows).withColumns(
        {"node": F.lit(1), "row": F.lit("x")}
    )
    assert rows_of(near_duplicate_groups(docs_df)) == [
        *brute_force_clusters(rows),
        *[
            (20, 26, 20),
            (21, 26, 20),
            (21, 26, 20),
            (22, 1, 20),
            (22, 26, 20),
            (None, 1, None),
        ],
    ]
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df.filter("doc_id = 20")))
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in rows_of(deduplicated_df, "doc_id")] == [
        *range(8),
        20,
        None,
    ]
