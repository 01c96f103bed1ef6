"""Tests for staging JSON files. All records and malformed files are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from fleetledger.cli import main
from fleetledger.plans.staging import load_record_files
from fleetledger.schema import LEAD
from fleetledger.sources.snapshots import SnapshotStore
from tests.pages import DAY_1, DAY_2
from tests.support import at, create_df, rows_of


def test_json_arrays_and_json_lines_load_in_order_and_idempotently(
    spark, warehouse, tmp_path
):
    files = {
        "leads-10.json": '[{"id": 1, "name": "from a later file"}, {"id": 3, "name": ""}]',
        "leads-2.json": """
            [{"id": 1, "name": "first", "budget": 123456789012345.678901,
              "created_at": "2025-03-09T02:30:00.000001"},
             {"id": 1, "name": "second"}, {"id": null}]""",
        "leads-3.json": '{"id": 2, "name": "Ю"}\n\n{"id": 2, "name": "second"}\n',
        "leads-4.json": "[]",
    }
    (tmp_path / "files").mkdir()
    for name, text in files.items():
        (tmp_path / "files" / name).write_text(text, "utf-8")
    store = SnapshotStore(spark, str(tmp_path / "own"), LEAD.snapshot_columns)
    store.write(
        create_df(
            spark, LEAD.snapshot_columns, [{"run_ts": DAY_2, "id": n} for n in (1, 4)]
        )
    )

    for run_ts, paths in [(DAY_1, [f"{tmp_path}/files"])] * 2 + [
        (DAY_2, store.folders())
    ]:
        main(
            [
                "stage",
                "leads",
                *paths,
                "--warehouse",
                warehouse.root,
                "--run",
                str(run_ts),
            ]
        )
    table = warehouse.staging(LEAD)
    assert rows_of(table.read(), "id", "name", "budget", "created_at", "load_date") == [
        (
            1,
            "first",
            Decimal("123456789012345.678901"),
            at("2025-03-09 02:30:00.000001"),
            DAY_1,
        ),
        (2, "Ю", None, None, DAY_1),
        (3, "", None, None, DAY_1),
        (4, None, None, None, DAY_2),
    ]
    assert rows_of(warehouse.quarantine(table).read(), "reason") == [("null_id",)]
    report_rows = rows_of(warehouse.load_report.read())
    assert report_rows == [(DAY_1, "stg_leads", 3, 7), (DAY_2, "stg_leads", 1, 2)]


@pytest.mark.parametrize(
    "text",
    [
        '[{"id": 1}, {"id"',
        '[{"id": 1}] []',
        '{"id": 1}\n{"id": 2} x',
        "[5]",
        '{"id": "x"}',
    ],
)
def test_malformed_file_fails_load_and_stages_nothing(warehouse, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(PySparkException, match="broken.json"):
        load_record_files(warehouse, LEAD, [str(tmp_path / "broken.json")], DAY_1)
    assert warehouse.staging(LEAD).version == 0
