"""Quality rules, with results persisted in a ledger so policy changes don't rescan the text.

The ledger stores each document's metrics and a bitmask of the rules it fails. A policy is a pair
of masks over those bits, so applying a policy, comparing two, or running rule ablations only needs
bitwise operations on the ledger. Several rules are adapted from Rae et al., "Scaling Language
Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_row_indices,
    row_sums,
    run_starts,
    window_hashes,
)
from fleetledger.llm.tasks import ComputedColumns, with_computed_columns
from fleetledger.llm.words import WHITE_SPACE, TextBuffer, WordSpans
from fleetledger.sources.scratch import write_and_read

MEASUREMENTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of eight that occur more than once, the first time included",
    "n_bytes": "bytes of UTF-8",
    "n_lines": "lines with a word",
    "dup_line_bytes": "bytes in the lines of n_dup_lines",
    "top_word_count": "occurrences of the commonest word",
    "n_letter_words": "words with a letter or a character beyond ASCII",
    "n_upper": "characters of A-Z",
    "n_lower": "characters of a-z",
    "n_digits": "characters of 0-9",
    "n_exclamations": "exclamation marks",
    "n_stops": "characters of .?!",
    "n_bullet_lines": "lines that start with a dash, star or bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Failure condition per rule. Append only: stored ledgers use a rule's position as its bit index.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "repeated_line_text": "100 * dup_line_bytes > 30 * n_bytes",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "n_symbols >= 5 AND 10 * n_symbols > n_words",
    "one_word_dominates": "100 * top_word_count > 35 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letter_words": "100 * n_letter_words < 60 * n_words",
    "shouting": "n_upper > n_lower AND 4 * n_upper > word_chars",
    "exclamations": "5 * n_exclamations > n_words",
    "digits": "100 * n_digits > 40 * word_chars",
    "no_sentences": "n_stops = 0",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

_REPEAT_NGRAM_SIZE = 8
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def bits(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no `fatal` rules and at most `tolerated` of the `minor` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_minor = F.bit_count(failures.bitwiseAND(self.minor))
        return (failures.bitwiseAND(self.fatal) == 0) & (n_minor <= self.tolerated)


BASE_POLICY = Policy(1, fatal=bits("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal
    | bits("repeated_line_text", "symbols", "one_word_dominates", "odd_word_length")
    | bits("few_letter_words", "shouting"),
    minor=bits("repeated_lines", "exclamations", "digits", "no_sentences")
    | bits("bullet_lines", "ellipsis_lines"),
    tolerated=1,
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the `MEASUREMENTS` of each row's full `text` and a `failures` bitmask of failed `RULES`.

    Null text is treated as empty, so all its metrics are 0 and it fails `too_short`. Words and
    lines are compared by 64-bit hash. Duplicate rows are preserved, and existing columns with the
    output names are overwritten.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    failure_bits = (
        F.expr(f"IF({condition}, {bits(rule)}L, 0L)")
        for rule, condition in RULES.items()
    )
    metrics_df = with_computed_columns(docs, schema, _compute_text_metrics, "text")
    return metrics_df.withColumn(
        "failures", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write `doc_id`, the metrics and `failures` to a new Parquet directory and read it back."""
    return write_and_read(
        evaluate_rules(docs).select("doc_id", *MEASUREMENTS, "failures"), path
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `kept`, `policy_version` and the names of all `failed_rules` to a ledger."""
    failures = F.col("failures")
    failed_rules = (
        F.when(failures.bitwiseAND(bits(rule)) != 0, rule) for rule in RULES
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (CURRENT_POLICY,)
) -> DataFrame:
    """Count, per policy and rule, failing documents and those recovered by disabling only that rule.

    The ledger is pre-aggregated to one row per failure bitmask. An empty ledger produces no rows.
    """
    failures = F.col("failures")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(bits(rule)) != 0).alias("fails"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~bits(rule))).alias("kept_without"),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        ledger.groupBy("failures")
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(IF(kept, docs, 0)) AS n_kept"),
            F.expr("sum(IF(fails, docs, 0)) AS n_failing"),
            F.expr("sum(IF(kept_without AND NOT kept, docs, 0)) AS n_regained"),
            F.expr("sum(IF(kept_without AND NOT kept, words, 0)) AS words_regained"),
        )
    )


def _compute_text_metrics(text: pa.Array) -> ComputedColumns:
    texts = TextBuffer.of(text)
    words = texts.split(WHITE_SPACE)
    n_bytes = np.diff(texts.bounds)
    row_idx = parent_row_indices(words.counts)
    # Salt each word hash with its row index so that hashes only match within the same text.
    hashes = words.hashes() + mix64(np.arange(len(texts)) + 1)[row_idx]
    is_letter = texts.flags(string.ascii_letters.encode() + _UTF8_CONTINUATION_BYTES)
    return {
        "n_words": words.counts,
        "word_chars": n_bytes - texts.count(WHITE_SPACE + _UTF8_CONTINUATION_BYTES),
        "n_symbols": texts.count(b"#*$%&|<>"),
        "n_repeat_words": row_sums(
            _flag_repeated_ngram_words(hashes, row_idx), words.bounds
        ),
        "n_bytes": n_bytes,
        "top_word_count": _max_frequency_per_text(hashes, row_idx, len(texts)),
        "n_letter_words": row_sums(
            np.logical_or.reduceat(is_letter, words.starts), words.bounds
        ),
        "n_upper": texts.count(string.ascii_uppercase.encode()),
        "n_lower": texts.count(string.ascii_lowercase.encode()),
        "n_digits": texts.count(string.digits.encode()),
        "n_exclamations": texts.count(b"!"),
        "n_stops": texts.count(b".?!"),
        **_compute_line_metrics(texts, words),
    }


def _flag_repeated_ngram_words(hashes: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    ngrams = window_hashes(hashes, _REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(row_idx[: len(ngrams)] == row_idx[_REPEAT_NGRAM_SIZE - 1 :])
    sorted_ngrams = np.sort(ngrams[starts])
    duplicates = sorted_ngrams[~run_starts(sorted_ngrams)]
    coverage_deltas = np.zeros(len(hashes) + 1, np.int64)
    if len(duplicates):
        nearest = duplicates.take(
            np.searchsorted(duplicates, ngrams[starts]), mode="clip"
        )
        starts = starts[nearest == ngrams[starts]]
        coverage_deltas[starts] += 1
        coverage_deltas[starts + _REPEAT_NGRAM_SIZE] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0


def _max_frequency_per_text(
    hashes: np.ndarray, row_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(run_starts(hashes[order]))
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_counts,
        row_idx[order[group_starts]],
        np.diff(group_starts, append=len(order)),
    )
    return max_counts


def _compute_line_metrics(texts: TextBuffer, words: WordSpans) -> ComputedColumns:
    lines = texts.split(b"\n")
    first_word, end_word = (
        np.searchsorted(words.starts, offsets) for offsets in (lines.starts, lines.ends)
    )
    has_words = first_word < end_word
    bounds = sizes_to_offsets(row_sums(has_words, lines.bounds))
    keys = lines.hashes()[has_words] ^ mix64(
        mix64(parent_row_indices(np.diff(bounds)) + 1)
    )
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False

    trimmed_spans = list(
        zip(
            words.starts[first_word[has_words]].tolist(),
            words.ends[end_word[has_words] - 1].tolist(),
        )
    )
    bullets = (b"-", b"*", "•".encode())
    ellipses = (b"...", "…".encode())
    has_bullet = np.array(
        [texts.data.startswith(bullets, *span) for span in trimmed_spans], bool
    )
    has_ellipsis = np.array(
        [texts.data.endswith(ellipses, *span) for span in trimmed_spans], bool
    )
    return {
        "n_lines": np.diff(bounds),
        "n_dup_lines": row_sums(is_duplicate, bounds),
        "dup_line_bytes": row_sums(
            is_duplicate * (lines.ends - lines.starts)[has_words], bounds
        ),
        "n_bullet_lines": row_sums(has_bullet, bounds),
        "n_ellipsis_lines": row_sums(has_ellipsis, bounds),
    }
