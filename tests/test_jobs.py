"""Test the built-in jobs on empty inputs and check that each is documented."""

import re
from pathlib import Path

import pytest

from fleetledger.definitions import list_statement_names
from fleetledger.jobs import discover_jobs, get_job_description

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_statement_names()]

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_catalog_lists_every_job_with_its_description():
    catalog = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    documented_jobs = re.findall(
        r"^\| `(\w+)` \| .+ \| (.+) \|$", catalog, re.MULTILINE
    )
    assert dict(documented_jobs) == {
        name: get_job_description(job) for name, job in JOBS.items()
    }
