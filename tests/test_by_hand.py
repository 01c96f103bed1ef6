"""Test reports and checks on small synthetic inputs against hand-computed results."""

from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest

from fleetledger.dates import RETENTION_START
from fleetledger.jobs import discover_jobs
from fleetledger.plans.retention import erase_inactive_pii
from fleetledger.schema import CLIENT, LEAD, LOST, WON
from tests import awkward
from tests.support import at, rows_of

JOBS = discover_jobs()


def day(text):
    return at(f"2025-{text}")


def history(key, changes_by_date):
    """Yield contiguous SCD2 versions, applying each load date's changes to the previous state."""
    values = {"id": key}
    for valid_from, valid_to in pairwise([*map(day, changes_by_date), None]):
        values = values | changes_by_date[f"{valid_from:%m-%d}"]
        period = {
            "valid_from": valid_from,
            "valid_to": valid_to,
            "is_current": valid_to is None,
        }
        yield {
            "created_at": valid_from,
            "updated_at": valid_from,
            "load_date": valid_from,
        } | period | values


def rental(start, end, **overrides):
    return {
        "plate": "P",
        "model": "M",
        "rental_start": day(start),
        "rental_end": day(end),
    } | overrides


CARS = list(history(7, {"01-01": {"plate": "P"}}))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, tables, *columns, **options):
        data_dir = awkward.write(
            {table: list(rows) for table, rows in tables.items()}, tmp_path
        )
        return rows_of(JOBS[name](spark, data_dir, **options), *columns)

    return run_job


def test_repair_fixes_validity_gap_and_duplicate_current_version(run):
    first, second, third = history(1, {"01-01": {}, "01-05": {}, "01-09": {}})
    invalid = [
        first | {"valid_to": day("01-03")},
        second | {"valid_to": None, "is_current": True},
    ]
    columns = ("valid_from", "valid_to", "is_current", "repaired")
    assert run("history_repair", {"lead_history": [*invalid, third]}, *columns) == [
        (day("01-01"), day("01-05"), False, True),
        (day("01-05"), day("01-09"), False, True),
        (day("01-09"), None, True, False),
    ]


def test_drift_counts_exclude_reverted_changes(run):
    colors = {
        1: ["red", "blue"],
        2: [None, "red"],
        3: ["red", "blue", "red"],
        4: [None, ""],
    }
    cars = [
        {
            "record_no": 10 * run_no + key,
            "run_ts": day(f"09-0{run_no}"),
            "id": key,
            "color": color,
        }
        for key, color_history in colors.items()
        for run_no, color in enumerate(color_history, 1)
    ]
    drift = run("staging_drift", {"car_snapshots": cars})
    assert [row for row in drift if row[3]] == [("car", "color", 4, 2, 1)]


def test_rescheduled_rental_marks_only_vacated_days_stale(run):
    changes = {"07-01": rental("08-10", "08-13"), "08-05": rental("08-12", "08-15")}
    tables = {"lead_history": history(1, changes), "car_history": CARS}
    assert run("stale_fleet_usage", tables) == [
        (date(2025, 8, n), 7, 1, 0) for n in (10, 11)
    ]


def test_open_deals_bridge_reconciles_weekly_and_fills_empty_weeks(run):
    won = {
        "01-06": {"budget": Decimal(100)},
        "01-20": {"budget": Decimal(130), "status_id": WON},
    }
    reopened = {
        "01-12": {"budget": Decimal(50), "status_id": LOST},
        "01-21": {"status_id": None},
    }
    tables = {"lead_history": [*history(1, won), *history(2, reopened)]}
    assert run("open_deals_bridge", tables) == [
        (date(2025, 1, 6), 0, 100, 0, 0, 0, 0, 100, 1),
        (date(2025, 1, 13), 100, 0, 0, 0, 0, 0, 100, 1),
        (date(2025, 1, 20), 100, 0, 50, 30, 130, 0, 50, 1),
    ]


def test_active_lead_exempts_client_and_related_leads_from_erasure(run):
    clients = [
        *history(1, {"01-01": {"license": "OLD"}, "02-01": {"license": "NEW"}}),
        *history(2, {"01-01": {"license": "GONE"}}),
        *history(3, {"01-01": {"license": ""}}),
    ]
    leads = [
        *history(10, {"01-01": {"license": "NEW", "rental_end": RETENTION_START}}),
        *history(11, {"01-01": {"license": "OLD"}}),
        *history(12, {"01-01": {"license": "GONE"}}),
        *history(13, {"05-01": {"license": ""}}),
    ]
    tables = {"client_history": clients, "lead_history": leads}
    assert run("client_data_retention", tables, "id", "erased", "license") == [
        *[(1, False, "NEW"), (1, False, "OLD"), (2, True, None), (3, True, None)],
        *[(10, False, "NEW"), (11, False, "OLD"), (12, True, None), (13, False, "")],
    ]


def test_pii_erasure_is_idempotent(awkward_inputs, tmp_path):
    histories = [awkward_inputs.history(entity) for entity in (CLIENT, LEAD)]
    once = erase_inactive_pii(*histories, f"{tmp_path}/once", day("08-20"))
    twice = erase_inactive_pii(*once, f"{tmp_path}/twice", day("08-20"))
    assert list(map(rows_of, twice)) == list(map(rows_of, once))


def test_reports_ignore_data_after_as_of_date(run):
    def make_won_lead(key, won_on):
        opened = {"status_id": 1, "license": f"L{key}"}
        return history(key, {"01-01": opened, won_on: {"status_id": WON}})

    baseline_rows = [row for key in range(40) for row in make_won_lead(key, "01-02")]
    tables = {"lead_history": [*baseline_rows, *make_won_lead(99, "03-01")]}
    assert run("stalled_leads", tables, "lead_id") == []
    assert run("stalled_leads", tables, "lead_id", as_of=day("02-01")) == [(99,)]
    assert ("L99",) not in run("client_segments", tables, "license", as_of=day("02-01"))


@pytest.mark.parametrize(
    ("name", "levels"),
    [
        ("scan_records", ["endpoint", "run_ts"]),
        ("fleet_calendar", ["month"]),
        ("leads_as_of", ["as_of"]),
    ],
)
def test_stored_reports_have_expected_partition_layout(spark, small_dir, name, levels):
    files = JOBS[name](spark, small_dir).inputFiles()
    partitions = {Path(file).parts[-1 - len(levels) : -1] for file in files}
    assert len(partitions) > 1
    assert all(
        [part.partition("=")[0] for part in parts] == levels for parts in partitions
    )
