"""Allow or block pages by URL, using an arbitrarily large rule list.

Each rule is indexed by one literal token that all matching URLs must contain, choosing the least
frequent one in the input URLs. A URL's tokens are used to look up a few candidate rules, and only
their regular expressions are evaluated. The index is broadcast, so pages are never shuffled.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tasks import (
    ComputedColumns,
    map_slices,
    share,
    with_computed_columns,
)
from fleetledger.llm.words import TextBuffer, Vocabulary, tokenize_words

ALLOW, BLOCK = "allow", "block"

_TOKEN_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_HOST_OR_SUBDOMAIN_PATTERN = r"\A(?:[^/?#]*\.)?"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VERDICT_SCHEMA = "rule string, pattern string, verdict string"


@dataclass(frozen=True)
class Rule:
    """A regex matched against a URL's address (the part after `://`, with the host lowercased).

    Every matching address contains all the tokens in `literals`. If several rules match, the one
    with the lowest `rank` takes precedence.
    """

    name: str
    verdict: str
    expression: str
    literals: str
    is_site: bool

    @property
    def rank(self) -> tuple:
        """Precedence key: site rules (longest first, block on ties), then patterns (allow first)."""
        if self.is_site:
            return 0, -len(self.name), self.verdict != BLOCK, self.name
        return 1, self.verdict != ALLOW, -len(self.name), self.name


def site_rule(verdict: str, host: str, path: str = "") -> Rule:
    """Build a rule matching `host` and its subdomains, with `path` as a case-sensitive path prefix."""
    host = host.translate(_ASCII_LOWERCASE_TABLE)
    regex = rf"{_HOST_OR_SUBDOMAIN_PATTERN}{re.escape(host)}(?![^/?#]){re.escape(path)}"
    return Rule(
        host + path, verdict, regex, _extract_literal_tokens(f" {host} {path}*"), True
    )


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Build a rule matching `pattern` anywhere in the address, ignoring ASCII case.

    `*` matches any text and `^` matches a token boundary. A leading `||` anchors the pattern to the
    start of the host or one of its parent domains. A leading `host:` matches anywhere in the host.
    """
    prefix, body = re.fullmatch(r"(\|\||host:|)(.*)", pattern, re.DOTALL).groups()
    boundary = rf"(?:(?<!{_TOKEN_CHAR_PATTERN})|(?!{_TOKEN_CHAR_PATTERN}))"
    wildcard = r"[^/?#]*?" if prefix == "host:" else ".*?"
    first, *rest = (
        boundary.join(map(re.escape, part.split("^"))) for part in body.split("*")
    )
    start = (
        _HOST_OR_SUBDOMAIN_PATTERN + first
        if prefix == "||"
        else rf"\A(?>{wildcard}{first})"
    )
    # A part's earliest match leaves the most room for the rest, so no backtracking is needed.
    regex = "(?ais)" + start + "".join(f"(?>{wildcard}{part})" for part in rest)
    literals = _extract_literal_tokens(f"{' ' if prefix == '||' else '*'}{body}*")
    return Rule(pattern, verdict, regex, literals, False)


def _extract_literal_tokens(pattern: str) -> str:
    """Return the tokens not adjacent to a `*`, which must appear as whole tokens in any match."""
    return " ".join(
        t
        for t in re.findall(rf"(?:{_TOKEN_CHAR_PATTERN}|\*)+", pattern)
        if "*" not in t
    )


# Hostname keywords and URL patterns that indicate pages with no useful training text.
BLOCKED_HOST_WORDS = """
    ads adserver adult bets betting casino escort malware phishing pills poker porn spam tracker
    viagra warez xxx
""".split()
BLOCKED_URL_PATTERNS = (
    "/cart/ /checkout/ /wp-admin/ /wp-login.php .apk^ .exe^ /banner/*/click^".split()
)
BLOCKLIST_RULES = [
    *(pattern_rule(BLOCK, f"host:^{word}^") for word in BLOCKED_HOST_WORDS),
    *(pattern_rule(BLOCK, part) for part in BLOCKED_URL_PATTERNS),
]


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or "" if absent."""
    return F.translate(
        _extract_url_part(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Apply the rules to each row's `url`, adding `host`, `path`, `verdict`, `rule` and `pattern`.

    The deciding rule's name goes in `rule` for a site rule or `pattern` for a pattern rule. If no
    rule matches, both are null and the verdict is `default`. A null URL, or one without `://`, has
    an empty host and path. Duplicate rows are preserved, and columns with these names are replaced.
    """
    spark, rules = pages.sparkSession, sorted(set(rules), key=lambda rule: rule.rank)
    address = F.concat(
        extract_host("url"), _extract_url_part("url", "(?s)://[^/?#]*(.*)")
    ).alias("address")
    vocabulary = Vocabulary([rule.literals for rule in rules])
    token_counts = _token_counts(pages.select(address), vocabulary)
    index_bc = share(
        spark, RuleIndex(rules, vocabulary, token_counts), "the URL rule index"
    )

    def match_rules(addresses: pa.Array) -> ComputedColumns:
        matched_rules = index_bc.value.first_fits(addresses)
        return {
            "rule": [
                rule.name if rule and rule.is_site else None for rule in matched_rules
            ],
            "pattern": [
                rule.name if rule and not rule.is_site else None
                for rule in matched_rules
            ],
            "verdict": [rule.verdict if rule else default for rule in matched_rules],
        }

    url_cols = {
        "host": extract_host("url"),
        "path": _extract_url_part("url", "://[^/?#]*([^?#]*)"),
    }
    return with_computed_columns(
        pages.withColumns(url_cols), _VERDICT_SCHEMA, match_rules, address
    )


class RuleIndex:
    """An inverted index of ranked rules by rarest token. Rules with no tokens are tested on every URL."""

    def __init__(
        self, rules: Sequence[Rule], vocabulary: Vocabulary, token_counts: np.ndarray
    ):
        self._rules, self._vocabulary = rules, vocabulary
        self._filed: dict[int, list[int]] = defaultdict(list)
        self._unfiled: list[int] = []
        self._compiled: dict[int, re.Pattern] = {}
        for rule_idx, tokens in enumerate(
            vocabulary.spell([rule.literals for rule in rules])
        ):
            if tokens:
                rarest_token = min(
                    tokens,
                    key=lambda token: (token_counts[token], len(self._filed[token])),
                )
                self._filed[rarest_token].append(rule_idx)
            else:
                self._unfiled.append(rule_idx)

    def candidates(self, addresses: pa.Array) -> list[list[int]]:
        """Return the sorted indices of the candidate rules for each address."""
        words = tokenize_words(addresses)
        token_ids = self._vocabulary.numbers(words)
        in_vocab_idx = np.flatnonzero(token_ids >= 0)
        candidate_lists = [list(self._unfiled) for _ in range(len(addresses))]
        for packed_pair in np.unique(
            words.texts_of(in_vocab_idx) << 32 | token_ids[in_vocab_idx]
        ).tolist():
            candidate_lists[packed_pair >> 32] += self._filed[packed_pair & 0xFFFFFFFF]
        return [sorted(rule_indices) for rule_indices in candidate_lists]

    def first_fits(self, addresses: pa.Array) -> list[Rule | None]:
        return [
            next(
                (
                    self._rules[rule_idx]
                    for rule_idx in rule_indices
                    if self._fits(rule_idx, address)
                ),
                None,
            )
            for address, rule_indices in zip(
                TextBuffer.of(addresses).decoded(), self.candidates(addresses)
            )
        ]

    def _fits(self, rule_idx: int, address: str) -> bool:
        if rule_idx not in self._compiled:
            self._compiled[rule_idx] = re.compile(self._rules[rule_idx].expression)
        return self._compiled[rule_idx].match(address) is not None


def _token_counts(addresses_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the occurrences of each rule token across all addresses."""
    vocabulary_bc = share(
        addresses_df.sparkSession, vocabulary, "the URL rules' vocabulary"
    )

    def count_tokens(addresses: pa.Array) -> ComputedColumns:
        token_ids = vocabulary_bc.value.numbers(tokenize_words(addresses))
        return dict(
            zip(
                ["token", "n"], np.unique(token_ids[token_ids >= 0], return_counts=True)
            )
        )

    totals_df = (
        map_slices(addresses_df, "token bigint, n bigint", count_tokens)
        .groupBy("token")
        .sum("n")
    )
    tokens, totals = totals_df.toArrow().columns
    counts = np.zeros(len(vocabulary), np.int64)
    counts[tokens.to_numpy()] = totals.to_numpy()
    return counts
