"""Check metrics against reference counts, policies against labels and ablations against reruns."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import product

from fleetledger.llm.__main__ import main
from fleetledger.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    compute_rule_ablations,
    apply_policy,
    bits,
    evaluate_rules,
    write_ledger,
)
from fleetledger.llm.queries import quality_verdicts
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, prose, sample_rows
from tests.support import create_df, rows_of

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "é\n",
        "é\n",
        " ",
        "\r\n",
        "#",
        "\N{NO-BREAK SPACE}",
        "\x00",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)
    ]
    actual = rows_of(
        evaluate_rules(create_docs_df(spark, texts)), "doc_id", *BASE_METRICS
    )
    assert actual == [
        (doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_sample_metrics_match_reference_and_verdicts_match_labels(spark, medium_dir):
    rows = {row.doc_id: row for row in quality_verdicts(spark, medium_dir).collect()}
    for doc_id, text in sample_rows(medium_dir, "documents", "doc_id", "text"):
        row = rows[doc_id]
        assert tuple(row[name] for name in BASE_METRICS) == reference_metrics(text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = sample_rows(medium_dir, "labels", "doc_id", "quality")
    matches = [
        rows[doc_id].kept == bool(label)
        for doc_id, label in labels
        if not rows[doc_id].base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)


def test_policies_are_applied_to_a_stored_ledger(spark, tmp_path):
    words = prose(random.Random(2), 60)
    texts = [
        f"{words}.",
        words,
        "- " + words.replace(" ", " x\n- ", 5),
        f"{words.upper()}.",
        "Hi.",
    ]
    ledger = write_ledger(create_docs_df(spark, texts), str(tmp_path / "ledger"))
    assert "text" not in ledger.columns
    assert rows_of(
        apply_policy(ledger), "doc_id", "kept", "policy_version", "failed_rules"
    ) == [
        (0, True, 2, []),
        (1, True, 2, ["no_sentences"]),
        (2, False, 2, ["no_sentences", "bullet_lines"]),
        (3, False, 2, ["shouting"]),
        (4, False, 2, ["too_short", "one_word_dominates"]),
    ]
    assert apply_policy(ledger, BASE_POLICY).filter("kept").count() == 4


def test_ablations_match_rerunning_policy_without_each_rule(spark):
    rng, policy = random.Random(3), CURRENT_POLICY
    masks = [bits(*rng.sample(list(RULES), rng.randint(0, 3))) for _ in range(500)]

    def count_passing(policy):
        return sum(
            not mask & policy.fatal
            and (mask & policy.minor).bit_count() <= policy.tolerated
            for mask in masks
        )

    expected = []
    for rule, bit in sorted((rule, bits(rule)) for rule in RULES):
        ablated_policy = replace(
            policy, fatal=policy.fatal & ~bit, minor=policy.minor & ~bit
        )
        gain = count_passing(ablated_policy) - count_passing(policy)
        n_failing = sum(bool(mask & bit) for mask in masks)
        expected.append(
            (policy.version, rule, count_passing(policy), n_failing, gain, 7 * gain)
        )
    ledger = create_df(
        spark, {"failures": "bigint", "n_words": "bigint"}, [(m, 7) for m in masks]
    )
    assert rows_of(compute_rule_ablations(ledger)) == expected


def test_ablation_report_runs_from_cli(spark, small_dir, tmp_path):
    main(["quality_ablations", "--inputs", small_dir, "--output", f"{tmp_path}/report"])
    report = spark.read.parquet(f"{tmp_path}/report")
    assert rows_of(report, "policy_version", "rule") == sorted(product((1, 2), RULES))
