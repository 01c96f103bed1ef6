"""Check token IDs against the reference tokenizer and packing by reassembling the examples."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetledger.llm import tokens as token_module
from fleetledger.llm.packing import (
    PackingLimits,
    Segment,
    bin_pack_examples,
    build_chat_examples,
    build_document_examples,
    pack,
)
from fleetledger.llm.queries import packed_conversations, packed_documents
from fleetledger.llm.tokens import Encoder, default_tokenizer_path
from fleetledger.llm.words import TextBuffer
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, prose, sample_rows
from tests.support import create_df

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def load_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_encoder(default_tokenizer_path())


def unpack_sequences(sequences):
    """Reassemble each example's (token ID, loss flag) pairs from its segment offsets."""
    parts_by_example = defaultdict(list)
    for row in sequences:
        tokens = list(zip(np.frombuffer(row.input_ids, "<u4").tolist(), row.loss_mask))
        for segment in row.pieces:
            parts_by_example[segment.example_id].append(
                (segment.start, tokens[segment.offset :][: segment.length])
            )
    return {
        example_id: [t for _, part in sorted(parts) for t in part]
        for example_id, parts in parts_by_example.items()
    }


def make_pieces(shapes):
    for example_id, (size, n_loss_tokens) in enumerate(shapes):
        yield Segment(
            example_id, 0, size, np.arange(size), np.arange(size) < n_loss_tokens
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    path = str(Path(default_tokenizer_path()).with_name(name))
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000'.,!1é漢😀\x00",
        "s",
        "ll",
        "It",
    ]
    fragments += ["<|endoftext|>", "à", "’", " the"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(4000)
    ]
    encoder = Encoder(path)
    expected = list(map(load_encoder(path), texts))
    for _ in ("unseen", "remembered"):
        ids, bounds = encoder.encode(TextBuffer.of(pa.array(texts)))
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@pytest.mark.parametrize("hashes_clash", [False, True])
def test_encoder_handles_cache_eviction_and_hash_collisions(
    monkeypatch, encode, hashes_clash
):
    monkeypatch.setattr(token_module, "_REMEMBERED_WORDS", 50)
    if hashes_clash:
        monkeypatch.setattr(
            TextBuffer, "hashes", lambda texts: np.diff(texts.bounds).astype(np.uint64)
        )
    rng = random.Random(3)
    encoder = Encoder(default_tokenizer_path())
    for size in [0, 1, 200, 0, 30, 200, 200]:
        text = prose(rng, size)
        assert encoder.encode(TextBuffer.of(pa.array([text])))[0].tolist() == encode(
            text
        )


def test_sample_documents_pack_losslessly_with_high_utilization(
    spark, medium_dir, encode
):
    texts = sample_rows(medium_dir, "documents", "doc_id", "text")
    ids_by_doc = {doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts}
    segments = packed_documents(spark, medium_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for segment in sorted(segments):
        token_ids = ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_lengths[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start :][: segment.length]
        )
        doc_lengths[segment.doc_id] += segment.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) == 1024
    assert sequence_lengths.total() > 0.995 * 1024 * len(sequence_lengths)


def test_edge_case_texts_round_trip_through_packing(spark, encode):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    limits = PackingLimits(tokens=100, segments=3, loss_tokens=90, pool=4)
    sequences = pack(
        build_document_examples(create_docs_df(spark, rows)), limits, end_id=7
    ).collect()
    assert unpack_sequences(sequences) == {
        doc_id: [(t, 1) for t in [*encode(text), 7]] for doc_id, text in rows
    }
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        assert len(row.loss_mask) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 100
        )


def test_only_assistant_tokens_contribute_to_loss(spark, encode):
    # Synthetic conversation turns.
    turns = [
        (1, 1, "assistant", "Four."),
        (1, 0, "user", "Two and two?"),
        (2, 0, None, None),
    ]
    examples = build_chat_examples(create_df(spark, TURN_SCHEMA, turns + turns[:1]))
    prompt = [*encode("\nuser:\n"), *encode("Two and two?"), *encode("\nassistant:\n")]
    assert unpack_sequences(pack(examples).collect()) == {
        1: [(token, 0) for token in prompt]
        + [(token, 1) for token in [*encode("Four."), 0]],
        2: [(token, 0) for token in [*encode("\nunknown:\n"), 0]],
    }


def test_duplicate_turn_numbers_and_null_conversation_ids_form_separate_examples(spark):
    # Synthetic conversation turns.
    turns = [(1, i % 2, "user", f"text {i}") for i in range(100)]
    turns += [(None, i, "user", "Hello") for i in range(100)]
    examples = build_chat_examples(create_df(spark, TURN_SCHEMA, turns)).collect()
    assert Counter(len(example.parts) // 2 for example in examples) == {2: 1, 1: 198}


def test_sample_conversations_respect_token_segment_and_loss_limits(spark, medium_dir):
    rows = packed_conversations(spark, medium_dir).collect()
    assert all(
        r.n_tokens <= 1024 and r.n_segments <= 8 and r.n_loss_tokens <= 768
        for r in rows
    )
    n_tokens, n_loss_tokens = (
        sum(row[name] for row in rows) for name in ("n_tokens", "n_loss_tokens")
    )
    assert 0 < len(rows) < 1.1 * max(n_tokens / 1024, n_loss_tokens / 768)


@pytest.mark.parametrize("fill_from", [None, 1, 10])
def test_bin_packing_respects_limits_and_preserves_tokens(fill_from):
    rng = random.Random(2)
    shapes = [
        (n := rng.choice([1, rng.randint(1, 150)]), rng.randint(0, n))
        for _ in range(2000)
    ]
    sequences = list(
        bin_pack_examples(
            make_pieces(shapes), PackingLimits(64, 4, 40, fill_from, pool=100)
        )
    )
    for sequence in sequences:
        assert (
            np.sum([segment.needs for segment in sequence], axis=0) <= (64, 4, 40)
        ).all()
    tokens = sorted(
        (s.example_id, t) for sequence in sequences for s in sequence for t in s.ids
    )
    assert tokens == [
        (i, token) for i, (n, _) in enumerate(shapes) for token in range(n)
    ]


def test_bin_packing_balances_loss_tokens_across_sequences():
    sequences = list(
        bin_pack_examples(
            make_pieces([(50, 45)] * 20 + [(50, 5)] * 20), PackingLimits(100, 8, 50)
        )
    )
    assert len(sequences) == 20
