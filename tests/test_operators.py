"""Compare distributed operators with brute-force results on multi-partition data."""

import random
from collections import Counter
from itertools import pairwise
from math import ceil

import pytest
from pyspark.sql import functions as F

from fleetledger.analytics.fleet import fleet_assignment
from fleetledger.operators.graph import connected_components, resolve_roots
from fleetledger.operators.history import compact_history
from fleetledger.operators.joins import lookup, skew_safe_join
from fleetledger.operators.periods import find_overlapping_pairs
from fleetledger.operators.ranking import running_counts, quantile_rank, values_at_ranks
from fleetledger.operators.rows import first_per_key
from fleetledger.operators.sketches import frequent_values
from fleetledger.schema import LEAD
from tests.support import get_final_plan, create_df, sort_rows, rows_of

EDGE_SCHEMA = {"node": "bigint", "parent": "bigint"}


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Simulate large inputs: disable auto-broadcast and coalescing, and lower skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4kb",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4kb",
        }
    )


@pytest.fixture
def hot_leads(spark):
    license_expr = "IF(id % 3 = 0, '0', string(id % 997)) AS license"
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS lead_id", license_expr
    )


def test_lookup_uses_skew_join_for_hot_key(spark, hot_leads):
    clients = spark.range(1000).selectExpr("id", "string(id) AS license")
    joined = lookup(hot_leads, clients, "license", "client")
    per_license = joined.groupBy("license", "client_id").agg(
        F.max("lead_id"), F.count("*").alias("n")
    )
    assert "skew=true" in get_final_plan(per_license)
    assert (
        sum(row.n for row in per_license.collect() if str(row.client_id) == row.license)
        == 60_000
    )


def test_first_per_key_deduplicates_before_shuffle(hot_leads):
    plan = get_final_plan(first_per_key(hot_leads, ["license"], ["lead_id"]))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_skew_safe_join_matches_null_keys(spark):
    left = create_df(spark, {"key": "int", "a": "int"}, [(None, 1), (1, 2), (2, 3)])
    right = create_df(spark, {"key": "int", "b": "int"}, [(None, 4), (1, 5)])
    joined = skew_safe_join(left, right, ["key"], "left")
    assert rows_of(joined) == [(1, 2, 5), (2, 3, None), (None, 1, 4)]


def test_overlap_join_avoids_all_pairs_comparison_of_short_periods(spark):
    def build_periods(ids, duration):
        start = "TIMESTAMP_NTZ '1969-12-31 12:00:00' + id * INTERVAL 1 SECOND"
        return ids.selectExpr(
            "'P1' plate", "id", f"{start} start", f"{start} + {duration} end"
        )

    short_periods = build_periods(spark.range(200_000), "INTERVAL 1 SECOND")
    long_period = build_periods(spark.range(-1, 0), "INTERVAL 3650 DAYS")
    pairs = find_overlapping_pairs(
        short_periods.union(long_period), ["plate"], "start", "end", "id"
    )
    assert rows_of(pairs.groupBy("earlier.id").count()) == [(-1, 200_000)]


def test_values_at_ranks_are_exact(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.randrange(-5, 5) for _ in range(500)],
        "wide": [rng.randrange(-(10 ** rng.randrange(18)), 10**9) for _ in range(999)],
        "close": [2**60 + rng.randrange(50) for _ in range(100)],
        "single": [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percentiles = (1, 50, 95, 100)
    result = values_at_ranks(
        create_df(spark, {"key": "string", "value": "bigint"}, rows),
        ["key"],
        "value",
        {f"p{pct}": quantile_rank(pct, 100) for pct in percentiles},
    )
    assert rows_of(result) == sort_rows(
        (
            key,
            *(sorted(values)[ceil(len(values) * pct / 100) - 1] for pct in percentiles),
        )
        for key, values in groups.items()
    )


def test_running_counts_accumulate_across_partitions(spark, scratch):
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "hot", "cold", None]), n) for n in range(2000)]
    expected, even_counts = [], Counter()
    for key, n in rows:
        even_counts[key] += n % 2 == 0
        expected.append((key, n, even_counts[key]))
    df = create_df(spark, {"key": "string", "n": "int"}, rng.sample(rows, len(rows)))
    result = running_counts(df, ["key"], ["n"], {"evens": F.col("n") % 2 == 0}, scratch)
    assert rows_of(result) == sort_rows(expected)


def test_resolve_roots_handles_long_chains(spark, scratch):
    edges = create_df(spark, EDGE_SCHEMA, [(n + 3, n) for n in range(300)])
    result = resolve_roots(edges, [], F.col("parent") < 3, scratch)
    assert rows_of(result, *EDGE_SCHEMA) == [(n + 3, n % 3) for n in range(300)]


def test_connected_components_on_path_star_and_random_graphs(spark, scratch):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((1500, n) for n in range(1000, 2000)),
        *((rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)),
    ]
    component = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        component[src] |= component[dst]
        component.update(dict.fromkeys(component[dst], component[src]))
    expected = [
        (node, min(members))
        for node, members in component.items()
        if node != min(members)
    ]
    assert rows_of(
        connected_components(create_df(spark, EDGE_SCHEMA, edges), scratch)
    ) == sorted(expected)


def test_frequent_values_stay_within_error_bounds_when_sketch_is_full(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rng = random.Random(4)
    values = (
        ["hot"] * 3000 + [""] * 500 + ["near"] * 370 + [str(n) for n in range(6130)]
    )
    rows = rng.sample([(value,) for value in values + [None] * 5000], 15_000)
    result = frequent_values(
        create_df(spark, {"text": "string"}, rows), ["text"], one_in=20
    )
    estimates = {row.key_value: row.estimated_rows for row in result.collect()}
    assert set(estimates) == {"hot", ""}
    assert all(
        0 <= values.count(value) - n < len(values) / 80
        for value, n in estimates.items()
    )


def test_compact_history_is_idempotent(awkward_inputs):
    history = awkward_inputs.history(LEAD)
    compacted = compact_history(history, ["status_id"])
    assert (
        compacted.count()
        < compacted.agg(F.sum("versions")).first()[0]
        == history.count()
    )
    assert (
        compact_history(compacted.drop("versions"), ["status_id"]).count()
        == compacted.count()
    )
