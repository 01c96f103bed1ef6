"""Check that single-pass merges match a sequential replay and that loads are idempotent."""

import json
from collections import Counter
from datetime import date

import pytest

from fleetledger.plans.dictionary import refresh_dictionary
from fleetledger.plans.histories import merge_snapshots
from fleetledger.plans.loads import (
    insert_new,
    upsert,
    upsert_runs,
    quarantine_null_keys,
)
from fleetledger.plans.resume import JobInterrupted, stop_before
from fleetledger.plans.staging import load_staging
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import (
    CAR,
    ENTITIES,
    LEAD,
    LOAD_COLUMNS,
    RESPONSE_SCHEMA,
    STATUS_RESPONSE_SCHEMA,
    TIME,
)
from tests.awkward import EPOCH
from tests.pages import DAY_1, DAY_2, DAY_3, page, record, response
from tests.support import create_df, sort_rows, rows_of

TABLE_SCHEMA = {"code": "string", "value": "string"}
RECORD_SCHEMA = TABLE_SCHEMA | {"run_ts": TIME, "place": "int"}


@pytest.fixture
def table(warehouse):
    return warehouse.table("things", TABLE_SCHEMA | LOAD_COLUMNS, "code")


def first_records_by_run(snapshots):
    """Yield the first record for each non-null id in each run, in run order."""
    seen = set()
    for row in sorted(snapshots, key=lambda row: (row["run_ts"], row["record_no"])):
        if row["id"] is not None and (row["id"], row["run_ts"]) not in seen:
            seen.add((row["id"], row["run_ts"]))
            yield row


def test_insert_keeps_existing_rows_and_first_record_per_new_key(
    spark, warehouse, table
):
    insert_new(
        table, create_df(spark, RECORD_SCHEMA, [("1", None, DAY_1, 1)]), ["place"]
    )
    batch = [
        ("1", "b", DAY_2, 1),
        ("2", "d", DAY_2, 3),
        ("2", "c", DAY_2, 2),
        (None, "e", DAY_2, 4),
    ]
    quarantine = warehouse.quarantine(table)
    for inserted in (1, 0):
        records = quarantine_null_keys(
            table, quarantine, create_df(spark, RECORD_SCHEMA, batch * 2)
        )
        assert insert_new(table, records, ["place"]) == inserted
        assert rows_of(table.read()) == [("1", None, DAY_1), ("2", "c", DAY_2)]
        assert rows_of(quarantine.read(), "run_ts", "reason") == [(DAY_2, "null_code")]


def test_upsert_updates_load_date_only_for_changed_rows(spark, table):
    upsert(
        table,
        create_df(
            spark, TABLE_SCHEMA, [("1", None), ("2", "x"), ("3", "x"), ("4", None)]
        ),
        DAY_1,
    )
    batch = create_df(
        spark, TABLE_SCHEMA, [("1", ""), ("2", None), ("4", None), ("5", "x")]
    )
    assert [upsert(table, batch, DAY_2), upsert(table, batch, DAY_3)] == [3, 0]
    assert rows_of(table.read()) == [
        ("1", "", DAY_2),
        ("2", None, DAY_2),
        ("3", "x", DAY_1),
        ("4", None, DAY_1),
        ("5", "x", DAY_2),
    ]


def test_change_reverted_within_backlog_updates_load_date(spark, table):
    upsert(table, create_df(spark, TABLE_SCHEMA, [("1", "a"), ("2", "a")]), DAY_1)
    backlog = [
        ("1", "b", DAY_2, 1),
        ("1", "a", DAY_3, 1),
        ("2", "a", DAY_2, 2),
        ("2", "a", DAY_3, 2),
    ]
    upsert_runs(table, create_df(spark, RECORD_SCHEMA, backlog), ["place"])
    assert rows_of(table.read()) == [("1", "a", DAY_3), ("2", "a", DAY_1)]


def test_upsert_runs_matches_sequential_replay(
    warehouse, awkward_tables, awkward_inputs
):
    compare_columns = ["status_id", "plate"]
    expected = {}
    for row in first_records_by_run(awkward_tables["lead_snapshots"]):
        existing = expected.get(row["id"])
        if existing is None or any(
            existing[name] != row[name] for name in compare_columns
        ):
            expected[row["id"]] = row

    table = warehouse.staging(LEAD)
    records = awkward_inputs.snapshots(LEAD).filter("id IS NOT NULL")
    upsert_runs(table, records, ["record_no"], compare_columns)
    assert upsert_runs(table, records, ["record_no"], compare_columns) == 0
    assert rows_of(table.read()) == sort_rows(
        [row[name] for name in (*LEAD.columns, "run_ts")] for row in expected.values()
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_merge_snapshots_matches_sequential_replay(
    warehouse, awkward_tables, awkward_inputs, entity
):
    def normalize_attributes(row):
        null_sentinels = ("", -1, date(1900, 1, 1), EPOCH)
        return [
            None if row[name] in null_sentinels else row[name]
            for name in entity.attributes
        ]

    history = [dict(row) for row in awkward_tables[f"{entity.name}_history"]]
    stale_count = 0
    snapshots = awkward_tables[f"{entity.name}_snapshots"]
    for row in first_records_by_run(snapshots):
        versions = [version for version in history if version["id"] == row["id"]]
        current_versions = sorted(
            (v for v in versions if v["is_current"]), key=lambda v: v["valid_from"]
        )
        if any(version["valid_from"] >= row["run_ts"] for version in versions):
            stale_count += 1
        elif not current_versions or normalize_attributes(
            current_versions[-1]
        ) != normalize_attributes(row):
            for version in current_versions:
                version.update(valid_to=row["run_ts"], is_current=False)
            version_timestamps = {
                "valid_from": row["run_ts"],
                "load_date": row["run_ts"],
                "valid_to": None,
            }
            history.append(row | version_timestamps | {"is_current": True})
    expected = sort_rows(
        [row[name] for name in entity.history_columns] for row in history
    )

    table = warehouse.history(entity)
    table.start_from(awkward_inputs.path(table.name))
    merge_snapshots(warehouse, entity, awkward_inputs.snapshots(entity))
    assert rows_of(table.read()) == expected
    null_id_count = len({row["record_no"] for row in snapshots if row["id"] is None})
    reasons = Counter(
        row.reason for row in warehouse.quarantine(table).read().collect()
    )
    assert reasons == Counter(run_too_old=stale_count, null_id=null_id_count)

    assert merge_snapshots(warehouse, entity, awkward_inputs.snapshots(entity)) == 0
    assert table.version == 2
    assert warehouse.quarantine(table).read().count() == stale_count + null_id_count


def test_staging_load_writes_quarantine_snapshots_and_report_idempotently(
    spark, warehouse
):
    raw_responses = [
        page(
            CAR, record(CAR, 1, year="old"), record(CAR, 1, color="red"), record(CAR, 1)
        ),
        response(CAR, '{"_embedded":', page=2),
        page(CAR, record(CAR, 2), extract_id=2),
        response(CAR, "", extract_id=2, page=2, http_status=502),
        page(
            CAR,
            record(CAR, 1, color="blue"),
            record(CAR, 3),
            extract_id=3,
            run_ts=DAY_2,
        ),
    ]
    table = warehouse.staging(CAR)
    for inserted in (2, 0):
        assert load_staging(
            warehouse, CAR, create_df(spark, RESPONSE_SCHEMA, raw_responses)
        ) == ("stg_cars", inserted, 5)
        assert rows_of(table.read(), "id", "color", "load_date") == [
            (1, "red", DAY_1),
            (3, None, DAY_2),
        ]
        assert rows_of(warehouse.quarantine(table).read(), "reason") == [
            ("failed_extract",),
            ("invalid_json",),
            ("unreadable_year",),
        ]
        assert len(warehouse.snapshots(CAR).folders()) == 2
        assert warehouse.snapshots(CAR).read().count() == 4
        report_rows = rows_of(warehouse.load_report.read())
        assert report_rows == [(DAY_1, "stg_cars", 1, 3), (DAY_2, "stg_cars", 1, 2)]


def test_status_staging_is_truncated_only_after_dictionary_is_written(spark, warehouse):
    def build_status_response(run_ts, name):
        statuses = [{"id": 1, "name": name}, {"id": 2}, {"id": 2, "name": "twin"}, {}]
        payload = {"_embedded": {"pipelines": [{"_embedded": {"statuses": statuses}}]}}
        return run_ts, 200, json.dumps(payload)

    responses = create_df(
        spark,
        STATUS_RESPONSE_SCHEMA,
        [
            build_status_response(DAY_1, "a"),
            build_status_response(DAY_2, "b"),
            (DAY_3, 503, ""),
        ],
    )
    failing_warehouse = Warehouse(
        spark, warehouse.root, stop_before(warehouse.status_dict)
    )
    with pytest.raises(JobInterrupted):
        refresh_dictionary(failing_warehouse, responses)
    assert warehouse.status_staging.read().count() == 4

    assert [
        refresh_dictionary(warehouse, responses).rows_written for _ in range(2)
    ] == [2, 0]
    assert warehouse.status_staging.read().count() == 0
    assert rows_of(warehouse.status_dict.read(), "status_name", "load_date") == [
        ("b", DAY_2)
    ]
    rejects = warehouse.quarantine(warehouse.status_dict).read().collect()
    assert Counter(row.reason for row in rejects) == Counter(
        repeated_status_id=4, null_status_id=2, http_error=1
    )


def test_large_dictionary_is_written_and_read_in_multiple_partitions(
    spark, settings, warehouse
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    statuses = [{"id": key, "name": "a"} for key in [*range(300), *range(100)]]
    payload = {"_embedded": {"pipelines": [{"_embedded": {"statuses": statuses}}]}}
    refresh_dictionary(
        warehouse,
        create_df(spark, STATUS_RESPONSE_SCHEMA, [(DAY_1, 200, json.dumps(payload))]),
    )

    dictionary_df = warehouse.status_dict.read()
    rejected_df = warehouse.quarantine(warehouse.status_dict).read()
    assert rows_of(dictionary_df, "status_id") == [(key,) for key in range(100, 300)]
    for df in (dictionary_df, rejected_df):
        assert len(df.inputFiles()) > 1 and df.rdd.getNumPartitions() > 1
