"""Test license detection against reference SQL and brute-force search."""

import random

import pytest

from fleetledger.llm.licenses import (
    LICENSE_FAMILIES,
    NOTICES,
    LicenseNotice,
    scan_licenses,
)
from fleetledger.llm.queries import license_labels
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, plain_words
from tests.support import assert_matches_reference_sql, rows_of


def collect_license_matches(spark, texts, notices=NOTICES):
    result_df = scan_licenses(create_docs_df(spark, texts), notices)
    return [matches for _, matches in rows_of(result_df, "doc_id", "licenses")]


def test_sample_data_has_expected_match_positions_and_specific_labels(
    spark, medium_dir
):
    result_df = license_labels(spark, medium_dir)
    assert_matches_reference_sql(
        result_df.drop("labels", "score"), medium_dir, "license_family_places"
    )
    expected_labels = {
        "",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
        "reserved",
    }
    assert set(rows_of(result_df, "labels", "score")) == {
        (labels, float(bool(labels))) for labels in expected_labels
    }


def test_finds_all_phrase_occurrences_without_crossing_document_boundaries(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "general",
        "Public",
        "license",
        "all rights",
        "reserved",
        "é",
    ]
    texts = EDGE_CASE_TEXTS + [
        "_".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)
    ]
    phrases = [
        (notice.label, plain_words(notice.wording)) for notice in LICENSE_FAMILIES
    ]
    assert collect_license_matches(spark, texts, LICENSE_FAMILIES) == [
        [
            (label, start, start + len(phrase), 1.0)
            for start in range(len(words))
            for label, phrase in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        for words in map(plain_words, texts)
    ]


def test_each_notice_matches_its_own_text(spark):
    matches_per_doc = collect_license_matches(
        spark, [f"Some text. {notice.wording}. More." for notice in NOTICES]
    )
    for notice, matches in zip(NOTICES, matches_per_doc):
        assert (notice.label, 1.0) in [(match.label, match.score) for match in matches]


def test_key_phrases_are_required_but_offsets_may_vary(spark):
    texts = [
        "Apache License 2.0",
        "Licensed under the Apache License in its Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "The Apache License is one thing, and the web called 2.0 another",
        "Licensed under the Apache helicopter License, Version 2.0",
    ]
    (partial_match,), (full_match,), *other_matches = collect_license_matches(
        spark, texts
    )
    assert (partial_match[:3], full_match[:3]) == (
        ("apache-2.0", 0, 4),
        ("apache-2.0", 3, 10),
    )
    assert 0 < partial_match.score < full_match.score == 1
    assert other_matches == [[], [], []]


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="braces"):
        collect_license_matches(spark, ["text"], [LicenseNotice("vague", "some words")])
