import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from fleetledger.schema import TIME
from fleetledger.sources.snapshots import (
    SnapshotStore,
    read_array_files,
    write_array_files,
)
from tests.support import at, create_df, rows_of

SNAPSHOT_SCHEMA = {
    "record_no": "bigint",
    "run_ts": TIME,
    "text": "string",
    "born": "date",
}
MONDAY = at("2025-09-01 04:13:47.806819")
TUESDAY = at("2025-09-02")


def test_snapshots_are_written_as_json_lines_with_iso_timestamps(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), SNAPSHOT_SCHEMA)
    store.write(create_df(spark, SNAPSHOT_SCHEMA, [(1, MONDAY, "Аренда 🚗", None)]))
    (folder,) = store.folders()
    assert "".join(file.read_text("utf-8") for file in Path(folder).glob("*.json")) == (
        '{"record_no":1,"run_ts":"2025-09-01T04:13:47.806819","text":"Аренда 🚗","born":null}\n'
    )


def test_rewriting_a_run_overwrites_only_that_run(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), SNAPSHOT_SCHEMA)
    store.write(
        create_df(
            spark, SNAPSHOT_SCHEMA, [(1, MONDAY, "a", None), (2, TUESDAY, "b", None)]
        )
    )
    store.write(create_df(spark, SNAPSHOT_SCHEMA, [(3, TUESDAY, "c", None)]))
    assert len(store.folders()) == 2
    assert rows_of(store.read(), "record_no") == [(1,), (3,)]


def test_large_run_is_split_into_multiple_array_files(spark, tmp_path):
    records = [
        (n, MONDAY if n else TUESDAY, "0123", date(1900, 1, 1)) for n in range(101)
    ]
    write_array_files(
        create_df(spark, SNAPSHOT_SCHEMA, records),
        str(tmp_path / "out"),
        rows_per_file=20,
    )
    file_contents = [
        file.read_text("utf-8") for file in (tmp_path / "out").glob("part-*")
    ]
    arrays = [json.loads(text) for text in file_contents]
    assert len(arrays) == 6 and max(map(len, arrays)) < 40
    assert all(len({record["run_ts"] for record in array}) == 1 for array in arrays)
    assert (
        rows_of(read_array_files(spark, str(tmp_path / "out"), SNAPSHOT_SCHEMA))
        == records
    )


def test_reads_array_files_from_external_writers(spark, tmp_path):
    (tmp_path / "none.json").write_text("[]")
    (tmp_path / "one.json").write_text(
        json.dumps([{"run_ts": "2025-03-09T02:30:00"}], indent=2)
    )
    assert rows_of(
        read_array_files(spark, str(tmp_path), SNAPSHOT_SCHEMA), "run_ts"
    ) == [(at("2025-03-09 02:30"),)]


# The file contents are intentionally malformed.
@pytest.mark.parametrize(
    "content", ['[{"record_no": 1}, {"rec', '[{"born": "soon"}]', "<html>"]
)
def test_malformed_array_file_fails_read(spark, tmp_path, content):
    (tmp_path / "bad.json").write_text(content)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_array_files(spark, str(tmp_path), SNAPSHOT_SCHEMA).collect()
