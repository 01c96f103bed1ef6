"""Test detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from functools import wraps

import pyarrow.compute as pc
import pytest

from fleetledger.llm.deobfuscation import Rewrite, normalise, standard_transducers
from fleetledger.llm.pii import find_spans, redact
from fleetledger.llm.queries import personal_data
from tests.llm.corpus import create_docs_df, sample_rows
from tests.support import sort_rows, rows_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(AT)example.org"),
    ("email", "ann dot lee at mail dot example dot org"),
    ("email", "ann.lee at example.org"),
    ("email", "ann @ example.org"),
    ("email", "ann AT example.org"),
    ("email", "ann @ example . org"),
    ("email", "ann at example . org"),
    ("email", "&#97;nn&#x40;example&#0046;or&#103;"),
    ("email", "ann&commat;example&period;org"),
    ("email", "ann&#8203;&#xFF20;example.org"),
    ("email", "ann%40example%2Eorg"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "ann@\N{CYRILLIC SMALL LETTER IE}xample.org"),
    ("email", "ann\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one " + "double one " * 5 + "one one"),
    ("card", "４１１１\N{EN DASH}١١١١ 𝟏𝟏𝟏𝟏 1111"),
    ("phone", "plus one, five five five, 010, triple four seven"),
    ("phone", "plus one five five five oh one oh double four"),
    ("phone", "+vier neun drei null fünf fünf fünf null eins"),
]


def is_valid(kind, match):
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def make_fuzz_texts(count):
    rng = random.Random(1)
    fragments = [
        *"a_.@-+ ()é😀\n1",
        "25",
        "256",
        "007",
        "1.2",
        ".3.4",
        "b@c.d",
        "4111111111111111",
    ]
    fragments += [
        "+1555",
        "0100 ",
        " dot ",
        " at ",
        "[at]",
        "two ",
        "plus ",
        "\N{NO-BREAK SPACE}",
    ]
    fragments += ["&#64;", "&commat;", "&#10;", "&#1;", "%40", " AT ", " . org", "oh "]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(count)]


def test_unobfuscated_spans_match_reference_patterns():
    for text in make_fuzz_texts(8000):
        spans = find_spans(text, standard_transducers())
        assert [
            span[:3] for span in spans if not span.disguised
        ] == reference_pii_spans(text)
        assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_redact_does_not_skip_texts_with_pii(spark):
    texts = make_fuzz_texts(3000)
    actual = rows_of(redact(create_docs_df(spark, texts)), "doc_id", "pii_spans")
    assert [spans for _, spans in actual] == [
        find_spans(t, standard_transducers()) for t in texts
    ]


def test_sample_document_spans_match_reference(spark, medium_dir):
    expected = []
    for doc_id, text in sample_rows(medium_dir, "documents", "doc_id", "text"):
        spans = reference_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert rows_of(personal_data(spark, medium_dir)) == expected


def test_obfuscated_pii_is_redacted_at_source_offsets(spark):
    prefix = "😀 a\N{ZERO WIDTH SPACE}b (dot) six six: "
    redacted_df = redact(
        create_docs_df(spark, [f"{prefix}{text}; é" for _, text in OBFUSCATED_PII])
    )
    assert rows_of(redacted_df, "doc_id", "pii_spans", "redacted_text") == [
        (
            doc_id,
            [(kind, len(prefix), len(prefix + text), True)],
            f"{prefix}[{kind.upper()}]; é",
        )
        for doc_id, (kind, text) in enumerate(OBFUSCATED_PII)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org for more.",
        "We met at noon. Then one or two left.",
        "She worked at the dot com firm.",
        "Version 1.2.3 of 2025, and 999.1.1.1",
        "un 4111111111111112",
        "SHOP AT EXAMPLE.ORG, or LOOK AT example.org",
        "we met at noon . oh , oh , it rained",
        "They aim at growth . Net sales fell.",
        "Fish &amp; chips &#8212; 50%40 &#x110000;",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert find_spans(text, standard_transducers()) == []


def test_spans_map_to_source_after_deletions_and_expansions():
    normalised = normalise("--aXb--c", [Rewrite("-+", ""), Rewrite("x", "123")])
    assert normalised.text == "a123bc"
    source_spans = [(2, 3), (3, 4), (3, 4), (3, 4), (4, 5), (7, 8)]
    assert [normalised.source_span(i, i + 1) for i in range(6)] == source_spans


def test_overlapping_spans_are_merged_and_long_runs_take_linear_time(spark):
    long_runs = [
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1.1.1",
        "one " * 50_000,
        "+1" + " " * 300_000,
    ]
    redacted_df = redact(
        create_docs_df(spark, ["x 10.0.0.1@host.example y", None, *long_runs])
    )
    redacted_texts = [
        text for _, text in rows_of(redacted_df, "doc_id", "redacted_text")
    ]
    assert redacted_texts == ["x [EMAIL] y", None, *long_runs]


def test_transducers_run_only_on_lines_with_matching_obfuscation(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    def count_calls(transducer):
        @wraps(transducer)
        def wrapper(text):
            calls.add(1)
            return transducer(text)

        return wrapper

    transducers = [count_calls(transducer) for transducer in standard_transducers()]
    monkeypatch.setattr("fleetledger.llm.pii.standard_transducers", lambda: transducers)
    prose = "We took a walk at 5.\nKeine große Sache\n"
    redacted_df = redact(
        create_docs_df(spark, [prose + "ann@example.org", prose + "ann[at]example.org"])
    )
    assert rows_of(redacted_df, "redacted_text") == [(prose + "[EMAIL]",)] * 2
    assert calls.value == 2


def test_transducer_prefilters_have_no_false_negatives():
    rng = random.Random(2)
    fragments = [
        *" .-,1aé\n",
        "sİx ",
        "ſix",
        "DREİ",
        "FÜNF ",
        "double ",
        "un",
        " AT ",
        " at ",
        " DOT ",
    ]
    fragments += [
        "[poİnt]",
        "(pun\N{KELVIN SIGN}t)",
        "{ ÄT }",
        "&perİod;",
        "%2E",
        "PLUS",
        " . org",
    ]
    fragments += ["a.b", " @ ", "\N{SOFT HYPHEN}", "\N{CYRILLIC SMALL LETTER A}"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(20_000)
    ]
    for transducer in standard_transducers():
        for text, matches_prefilter in zip(
            texts, pc.match_substring_regex(texts, transducer.cue).to_pylist()
        ):
            output, alignment = transducer(text)
            assert matches_prefilter or (output, alignment.sources) == (text, [])


def test_redact_handles_edge_case_rows_and_nested_obfuscation(spark):
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "\n\n", "\n\n"),
        (None, "ann&#91;at&#93;example&#91;d\N{SOFT HYPHEN}ot&#93;org", "[EMAIL]"),
        (4, "pl\N{ZERO WIDTH SPACE}us ｏｎｅ five 55 010 047", "[PHONE]"),
        (5, "ok\n\nplus one five 55 010 047\n", "ok\n\n[PHONE]\n"),
        (5, "ok\n\nplus one five 55 010 047\n", "ok\n\n[PHONE]\n"),
        (5, "&#10.0.0.1;", "&#[IP];"),
        (6, "%40.0.0.1", "%[IP]"),
        (7, "&#xD800;&#0; ann%40example.org", "&#xD800;&#0; [EMAIL]"),
    ]
    docs = spark.createDataFrame(
        [case[:2] for case in cases], "doc_id bigint, text string"
    )
    assert rows_of(redact(docs), "doc_id", "text", "redacted_text") == sort_rows(cases)
