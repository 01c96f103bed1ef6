"""Test language identification on held-out documents, and n-gram counts against a reference."""

import random
import zlib
from collections import Counter

import pytest

from fleetledger.llm import language
from fleetledger.llm.language import NgramHasher, identify, train
from fleetledger.llm.queries import language_predictions
from tests.llm.corpus import create_docs_df, prose, sample_rows
from tests.support import create_df, rows_of

LABELLED_SCHEMA = {"text": "string", "lang": "string"}


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = dict(sample_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    columns = {"doc_id": "bigint"} | LABELLED_SCHEMA
    rows = [
        (
            (doc_id, "zzz", "leak")
            if zlib.crc32(str(doc_id).encode()) % 4 == 2
            else (doc_id, "abc", "en")
        )
        for doc_id in range(40)
    ]
    create_df(spark, columns, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(rows_of(language_predictions(spark, str(tmp_path)), "lang_pred")) == {
        ("en",)
    }


def test_sparse_counts_match_reference_regardless_of_chunk_size(monkeypatch):
    hasher = NgramHasher(longest=3, bits=30)
    texts = ["Abab, ÄB!", "", "b" * 50, "12 ab"]

    def collect_counts():
        counts = Counter()
        for block in hasher.sparse_counts(texts):
            for row, bucket, n in zip(*block):
                counts[row, bucket] += n * (bucket != 0)
        return +counts

    unchunked_counts = collect_counts()
    normalized = "  abab  äb   "
    ngram_counts = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    expected = sorted(n for ngram, n in ngram_counts.items() if ngram.strip())
    assert sorted(n for (row, _), n in unchunked_counts.items() if row == 0) == expected
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert collect_counts() == unchunked_counts


def test_handles_non_alphabetic_unknown_script_tied_and_long_texts(spark):
    rows = [("aaa", "one"), ("bbb", "two"), (None, "three"), ("ccc", None)]
    model = train(create_df(spark, LABELLED_SCHEMA, rows))
    assert model.languages == ["one", "two"]
    texts = [
        None,
        "",
        "12 ?! 😀",
        "漢字",
        "aaa bbb",
        "aaa " * 100_000 + "bbb " * 100_001,
    ]
    assert rows_of(
        identify(create_docs_df(spark, texts), model), "doc_id", "lang_pred", "score"
    ) == [
        *[(doc_id, "und", 0) for doc_id in range(3)],
        (3, "one", 0),
        (4, "one", pytest.approx(0.42, abs=0.08)),
        (5, "two", pytest.approx(0.8, abs=0.2)),
    ]


def test_unknown_script_scores_low_when_noise_saturates_hash_buckets(spark):
    rng = random.Random(1)
    noise = "".join(map(chr, rng.choices(range(0x4E00, 0x9FA0), k=100_000)))
    rows = [(text, "one") for text in [noise, *[prose(rng, 10_000)] * 40]]
    model = train(create_df(spark, LABELLED_SCHEMA, rows), NgramHasher(bits=16))
    assert (model.log_probabilities < 0).mean() > 0.98
    texts = [prose(rng, 30), "Совсем другой язык, которого никто не учил"]
    (_, known_score), (_, unknown_score) = rows_of(
        identify(create_docs_df(spark, texts), model), "doc_id", "score"
    )
    assert known_score > 0.9 and unknown_score < 0.2


def test_model_without_training_data_predicts_undetermined(spark):
    model = train(create_df(spark, LABELLED_SCHEMA, []))
    assert rows_of(
        identify(create_docs_df(spark, ["word"]), model), "lang_pred", "score"
    ) == [("und", 0)]
