"""Compare approximate aggregations with exact results."""

from collections import defaultdict

import pytest

from fleetledger.analytics import estimates
from tests.support import sql, run_reference_sql

pytestmark = pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


def test_dwell_quantiles(spark, data_dir):
    dwell_times = defaultdict(list)
    for transition in run_reference_sql(data_dir, "transitions"):
        month = transition["change_ts"].date().replace(day=1)
        dwell_times[transition["from_status_id"], month].append(
            transition["dwell_seconds"]
        )
    result = estimates.approx_dwell_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.transitions for row in result} == {
        k: len(v) for k, v in dwell_times.items()
    }
    for status, month, n, *quantiles in result:
        group = dwell_times[status, month]
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in group
            assert sum(dwell <= estimate for dwell in group) >= (probability - 0.01) * n
            assert sum(dwell < estimate for dwell in group) <= (probability + 0.01) * n


def test_heavy_keys(spark, data_dir):
    result = estimates.approx_heavy_keys(spark, data_dir).collect()
    for column in ("license", "plate"):
        query = f"SELECT {column}, count(*) FROM lead_history WHERE {column} IS NOT NULL GROUP BY 1"
        exact_counts = dict(sql(data_dir, query).fetchall())
        total = sum(exact_counts.values())
        approx_counts = {
            row.key_value: row.estimated_rows
            for row in result
            if row.key_name == column
        }
        assert {value for value, n in exact_counts.items() if n >= total / 1000} <= set(
            approx_counts
        )
        for value, estimate in approx_counts.items():
            assert (
                abs(estimate - exact_counts[value])
                <= total / 2000
                <= exact_counts[value]
            )
