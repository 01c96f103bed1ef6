import json
import random
from datetime import date

import pytest

from fleetledger.analytics.funnel import status_spells
from fleetledger.plans.refresh import load_pending_extracts, refresh
from fleetledger.plans.staging import KeepPolicy
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, CLIENT, LEAD
from fleetledger.sources.inputs import Inputs
from tests import awkward
from tests.pages import DAY_1, DAY_2, page, record
from tests.support import rows_of

TWO_DAY_RENTAL = {"rental_start": 3600, "rental_end": 2 * 86400}
NEXT_DAY_RUN = {"run_ts": DAY_2, "extract_id": 2}
LANDED_RESPONSES = [
    page(CAR, record(CAR, 1, plate="P1"), record(CAR, 2, plate="P2")),
    page(CLIENT, record(CLIENT, 5, license="L5")),
    page(
        LEAD,
        record(LEAD, 10, status_id=1, plate="P1", license="L5", **TWO_DAY_RENTAL),
        record(LEAD, 11, status_id=1, plate="P2"),
    ),
    page(CAR, record(CAR, 1, plate="P2"), **NEXT_DAY_RUN),
    page(
        LEAD,
        record(LEAD, 10, status_id=2, plate="P1", license="L5", **TWO_DAY_RENTAL),
        **NEXT_DAY_RUN
    ),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(
        spark,
        awkward.write(
            {"crm_responses": LANDED_RESPONSES}, tmp_path_factory.mktemp("landed")
        ),
    )


@pytest.fixture(scope="module")
def loaded(spark, inputs, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    load_pending_extracts(warehouse, inputs, KeepPolicy.LATEST)
    return warehouse


def test_updates_propagate_to_history_and_fact_tables(loaded):
    assert rows_of(
        loaded.history(CAR).read(), "id", "plate", "valid_from", "valid_to"
    ) == [
        (1, "P1", DAY_1, DAY_2),
        (1, "P2", DAY_2, None),
        (2, "P2", DAY_1, None),
    ]
    assert rows_of(loaded.fact_status_change.read()) == [
        (10, DAY_2, 1, 2, 86400, DAY_2)
    ]
    assert rows_of(
        loaded.fact_fleet_usage.read(), "usage_date", "car_id", "load_date"
    ) == [
        (date(1970, 1, 1), 1, DAY_1),
        (date(1970, 1, 2), 1, DAY_1),
    ]


def test_plate_change_unlinks_one_lead_and_makes_another_ambiguous(loaded):
    assert rows_of(
        loaded.fact_rentals.read(), "lead_id", "car_id", "client_id", "load_date"
    ) == [
        (10, None, 5, DAY_2),
        (11, 2, None, DAY_1),
    ]
    quarantined_df = loaded.quarantine(loaded.fact_rentals).read()
    assert rows_of(quarantined_df, "run_ts", "reason") == [(DAY_2, "ambiguous_plate")]


def test_rows_written_are_reported_per_table_and_run(loaded):
    report_rows = loaded.load_report.read().collect()
    rows_written = {
        (row.run_ts, row.table_name): row.rows_written for row in report_rows
    }
    assert len(rows_written) == 2 * 13
    assert [
        rows_written[DAY_2, name] for name in ("stg_cars", "car_history", "dim_client")
    ] == [1, 2, 0]


def test_refresh_rejects_out_of_order_run(loaded, inputs):
    with pytest.raises(ValueError, match="has reached"):
        refresh(loaded, inputs.responses(), inputs.status_responses(), DAY_1)


def test_reports_read_directly_from_warehouse(spark, loaded):
    intervals_df = status_spells(spark, loaded.root)
    assert rows_of(intervals_df, "lead_id", "status_id") == [(10, 1), (10, 2), (11, 1)]
