"""Check URL rules against SQL and the token index against a linear scan. All URLs are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetledger.llm.queries import SITE_RULES, url_verdicts
from fleetledger.llm.urls import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    RuleIndex,
    judge_urls,
    pattern_rule,
    site_rule,
)
from fleetledger.llm.words import Vocabulary
from tests.support import assert_matches_reference_sql, create_df, rows_of


def collect_url_verdicts(spark, urls, rules, *columns):
    pages = create_df(
        spark, {"page_id": "bigint", "url": "string"}, list(enumerate(urls))
    )
    return [row[1:] for row in rows_of(judge_urls(pages, rules), "page_id", *columns)]


def test_site_rule_verdicts_match_reference_sql(spark, medium_dir):
    verdicts = url_verdicts(spark, medium_dir).drop("pattern")
    site_verdicts = verdicts.withColumn(
        "verdict", F.expr("IF(rule IS NULL, NULL, verdict)")
    )
    assert_matches_reference_sql(site_verdicts, medium_dir, "site_rule_matches")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://casino.example.com/en/": ("casino.example.com", "/en/", None, BLOCK),
        "http://example.com/casino": ("example.com", "/casino", None, ALLOW),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://É.org/a://b.net/\n": ("É.org", "/a://b.net/\n", None, ALLOW),
        "://net/" + "a" * 100_000: ("net", "/" + "a" * 100_000, "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = collect_url_verdicts(
        spark, cases, SITE_RULES + BLOCKLIST_RULES, "host", "path", "rule", "verdict"
    )
    assert actual == list(cases.values())


def test_patterns_support_anchors_separators_wildcards_and_exceptions(spark):
    block_patterns = ["||ads.example^", "/img/*.gif^", "rack"]
    rules = [
        *(pattern_rule(BLOCK, pattern) for pattern in block_patterns),
        pattern_rule(ALLOW, "^ok=1^"),
    ]
    cases = {
        "x://cdn.ads.example/": "||ads.example^",
        "x://roads.example/": None,
        "x://ads.examples/": None,
        "x://a/IMG/b/c.GIF?d": "/img/*.gif^",
        "x://a/img/c.gift": None,
        "x://a/tracking": "rack",
        "x://a/tracking?ok=1": "^ok=1^",
    }
    assert collect_url_verdicts(spark, cases, rules, "pattern") == [
        (name,) for name in cases.values()
    ]
    assert set(collect_url_verdicts(spark, cases, [], "verdict")) == {(ALLOW,)}


def test_rule_index_matches_linear_scan(spark):
    rng = random.Random(1)
    fragments = ["ab", "b", "é", "1", ".", "/", "-", "?"]

    def random_text(size, extra_fragments=()):
        return "".join(rng.choices([*fragments, *extra_fragments], k=size))

    rules = [
        site_rule(BLOCK, rng.choice(fragments[:4]), "/" + random_text(3))
        for _ in range(50)
    ]
    rules += [
        pattern_rule(
            rng.choice([ALLOW, BLOCK]),
            rng.choice(["", "||", "host:"]) + random_text(7, "^*"),
        )
        for _ in range(300)
    ]
    ranked = sorted(rules, key=lambda rule: rule.rank)
    addresses = [random_text(14) for _ in range(2000)]
    compiled = [(rule.name, re.compile(rule.expression)) for rule in ranked]
    expected = [
        next((name for name, regex in compiled if regex.match(address)), None)
        for address in addresses
    ]
    assert len(set(expected)) > 30
    actual = collect_url_verdicts(
        spark, [f"x://{address}" for address in addresses], rules, "rule", "pattern"
    )
    assert [rule or pattern for rule, pattern in actual] == expected


def test_frequent_token_returns_no_candidate_rules():
    rules = [site_rule(BLOCK, f"site{i}.com") for i in range(1000)]
    vocabulary = Vocabulary([rule.literals for rule in rules])
    counts = np.zeros(len(vocabulary))
    counts[vocabulary.spell(["com"])[0]] = 9
    index = RuleIndex(rules, vocabulary, counts)
    assert index.candidates(pa.array(["other.com/", "www.site7.com/site9"])) == [
        [],
        [7, 9],
    ]
