"""Test that streaming results are correct regardless of micro-batch boundaries and restarts."""

from functools import partial

import pytest
from fleetledger.schema import CAR, CLIENT, LEAD
from fleetledger.streaming import entities, facts
from fleetledger.streaming.landing import LandingZone, process_available_files
from tests.pages import DAY_1, DAY_2, DAY_3
from tests.support import create_df, rows_of


def get_streaming_jobs(inputs):
    cars_df = inputs.current(CAR)
    clients_df = inputs.current(CLIENT)
    leads_df = inputs.snapshots(LEAD)
    rentals_job = partial(
        facts.follow_rentals,
        cars=cars_df,
        clients=clients_df,
        statuses=inputs.statuses(),
    )
    dimension_job = partial(entities.follow_dimension, history=inputs.history(CLIENT))
    return {
        "stream_incremental_load": (leads_df, entities.follow_staging),
        "stream_decode_leads": (inputs.responses(), entities.follow_lead_pages),
        "stream_cars_history": (inputs.snapshots(CAR), entities.follow_history),
        "stream_dim_client": (inputs.snapshots(CLIENT), dimension_job),
        "stream_status_changes": (leads_df, facts.follow_status_changes),
        "stream_fleet_usage": (
            leads_df,
            partial(facts.follow_fleet_usage, cars=cars_df),
        ),
        "stream_fact_rentals": (leads_df, rentals_job),
        "stream_lead_activity": (leads_df, facts.follow_activity),
    }


def test_restart_processes_only_new_files(spark, warehouse, tmp_path):
    schema = {"id": "bigint"}
    landing = LandingZone(str(tmp_path / "landing"), files_per_batch=1)
    table = warehouse.table("things", schema)
    batches = []
    for new_keys in ([1, 2], [], [3]):
        for key in new_keys:
            create_df(spark, schema, [(key,)]).write.mode("append").parquet(
                landing.path
            )
        process_available_files(
            table, landing, schema, lambda batch: batches.append(rows_of(batch.rows))
        )
    assert batches == [[(1,)], [(2,)], [(3,)]]


def test_late_arriving_run_splits_one_version_and_backdates_another(
    spark, warehouse, tmp_path
):
    landing = LandingZone(str(tmp_path / "landing"))

    def ingest_snapshots(*snapshots):
        rows = [
            dict(zip(("record_no", "run_ts", "id", "color"), row, strict=True))
            for row in snapshots
        ]
        create_df(spark, CAR.snapshot_columns, rows).write.mode("append").parquet(
            landing.path
        )
        history_df = entities.follow_history(warehouse, landing).read()
        return rows_of(history_df, "id", "valid_from", "valid_to", "color")

    on_time_snapshots = [
        (1, DAY_1, 1, "red"),
        (2, DAY_1, 2, "red"),
        (3, DAY_3, 1, "red"),
        (4, DAY_3, 2, "blue"),
    ]
    assert len(ingest_snapshots(*on_time_snapshots)) == 3
    assert ingest_snapshots((5, DAY_2, 1, "blue"), (6, DAY_2, 2, "blue")) == [
        (1, DAY_1, DAY_2, "red"),
        (1, DAY_2, DAY_3, "blue"),
        (1, DAY_3, None, "red"),
        (2, DAY_1, DAY_2, "red"),
        (2, DAY_2, None, "blue"),
    ]


def test_fleet_usage_reflects_plate_reassignment(spark, warehouse, tmp_path):
    landing = LandingZone(str(tmp_path / "landing"))

    def ingest_rental(record_no, rental_start, rental_end, car_id):
        lead = {
            "record_no": record_no,
            "id": 1,
            "updated_at": rental_start,
            "plate": "P",
        }
        lead |= {"rental_start": rental_start, "rental_end": rental_end}
        create_df(spark, LEAD.snapshot_columns, [lead]).write.mode("append").parquet(
            landing.path
        )
        cars_df = create_df(spark, CAR.columns, [{"id": car_id, "plate": "P"}])
        return rows_of(facts.follow_fleet_usage(warehouse, landing, cars_df).read())

    assert ingest_rental(1, DAY_1, DAY_2, 7) == [
        (DAY_1.date(), 7, 1),
        (DAY_2.date(), 7, 1),
    ]
    assert ingest_rental(2, DAY_2, DAY_3, 8) == [
        (DAY_2.date(), 8, 1),
        (DAY_3.date(), 8, 1),
    ]
