import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetledger.sources import scratch as scratch_module
from fleetledger.sources.scratch import Scratch, get_shared_root
from fleetledger.sources.table import Table
from tests.support import get_final_plan, create_df, rows_of

TABLE_SCHEMA = {"id": "bigint", "value": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "things"), TABLE_SCHEMA, ["id"], max_folders=3)


def things(table, *rows):
    return create_df(table.spark, TABLE_SCHEMA, rows)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.version == 0
    assert table.read().dtypes == list(TABLE_SCHEMA.items())
    assert table.read().collect() == []


def test_upsert_overwrites_by_key_including_null_keys(table):
    table.append(things(table, (1, "a"), (2, "b"), (None, "c")))
    table.put(things(table, (1, "d"), (3, "e")))
    table.put(things(table, (1, None), (None, "f")))
    assert rows_of(table.read()) == [(1, None), (2, "b"), (3, "e"), (None, "f")]


def test_deleted_key_can_be_reinserted(table):
    table.put(things(table, (1, "a"), (2, "gone")), remove=F.col("value") == "gone")
    table.put(things(table, (1, "gone")), remove=F.col("value") == "gone")
    assert rows_of(table.read()) == []
    table.append(things(table, (1, "back")))
    assert rows_of(table.read()) == [(1, "back")]


def test_upsert_writes_only_incoming_rows(table):
    table.append(things(table, *((n, "a") for n in range(50))))
    files_before = set(table.read().inputFiles())
    assert table.put(things(table, (7, "b"))) == 1
    assert files_before < set(table.read().inputFiles())


def test_upserts_are_compacted_without_affecting_existing_readers(table):
    table.append(things(table, (0, "first")))
    snapshot_df = table.read()
    for step in range(4):
        table.put(things(table, (step % 2, str(step))))
    assert rows_of(table.read()) == [(0, "2"), (1, "3")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(table.unused_folders()) == 5
    assert rows_of(snapshot_df) == [(0, "first")]


def get_input_folders(df):
    return {file.partition("/rows-")[2].partition("/")[0] for file in df.inputFiles()}


def test_small_batches_are_compacted_without_rewriting_closed_base_rows(
    spark, tmp_path
):
    schema = TABLE_SCHEMA | {"is_current": "boolean"}
    table = Table(
        spark, str(tmp_path / "history"), schema, ["id"], mutable="is_current"
    )
    base_df = spark.range(-50_000, 1).selectExpr(
        "id", "md5(string(id)) value", "id = 0 is_current"
    )
    table.append(base_df)
    base_folders = get_input_folders(table.read())
    for step in range(100):
        batch_df = spark.range(step, step + 2, 1, 1).withColumn("value", F.lit("new"))
        assert table.put(batch_df.withColumn("is_current", F.col("id") > step)) == 2

    assert (
        base_folders < get_input_folders(table.read())
        and len(get_input_folders(table.read())) <= 2 * 16
    )
    assert table.read().count() == 50_101
    assert rows_of(table.read(since=1), "id") == [(n,) for n in range(101)]
    current_df = table.read().filter("is_current")
    assert rows_of(current_df) == [(100, "new", True)]
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_final_plan(current_df)
    )
    assert partition_filters and all(
        "is_current" in expr and "NOT" not in expr for expr in partition_filters
    )


def test_closed_row_lookup_does_not_scan_current_rows(spark, tmp_path):
    schema = TABLE_SCHEMA | {"is_current": "boolean"}
    table = Table(
        spark, str(tmp_path / "history"), schema, ["id"], mutable="is_current"
    )
    table.append(create_df(spark, schema, [(1, "a", True), (2, "b", True)]))
    table.put(create_df(spark, schema, [(1, "a", False), (2, "c", True)]))
    closed_df = table.read_matching(spark.range(3)).filter("NOT is_current")
    assert rows_of(closed_df) == [(1, "a", False)]
    assert get_final_plan(closed_df).count("FileScan") == 1


def test_appends_are_compacted_without_affecting_incremental_reads(table):
    for step in range(12):
        previous_version = table.version
        table.append(things(table, (step, "a")))
        assert rows_of(table.read(previous_version)) == [(step, "a")]
    assert len(get_input_folders(table.read())) <= 3
    assert rows_of(table.read(), "id") == [(step,) for step in range(12)]


def test_failed_overwrite_preserves_previous_version(table):
    table.replace(things(table, (1, "a")), {"run": "1"})
    failing_df = table.spark.range(8).withColumn(
        "value", F.expr("IF(id = 7, raise_error('no'), 'b')")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, {"run": "2"})
    assert rows_of(table.read()) == [(1, "a")]
    assert table.mark("run") == "1"


def test_empty_write_creates_version_only_if_commit_metadata_changes(table):
    table.append(things(table, (1, "a")), {"run": "1"})
    table.put(things(table), {"run": "1"})
    assert table.version == 1
    table.put(things(table), {"run": "2"})
    assert (table.version, table.mark("run")) == (2, "2")


def test_incomplete_manifest_is_ignored(table):
    manifest_dir = Path(table.root, "_versions")
    manifest_dir.mkdir(parents=True)
    # The manifest is intentionally truncated to simulate a crash during a commit.
    (manifest_dir / ".draft-1").write_text('{"base": [')
    assert table.version == 0
    for step in range(11):
        table.append(things(table, (step, "a")))
    assert (table.version, table.read().count()) == (11, 11)


def test_concurrent_write_conflict_fails_second_commit(table):
    def commit_concurrent_write(_):
        table.append(things(table, (1, "quick")))

    slow_writer = Table(
        table.spark,
        table.root,
        TABLE_SCHEMA,
        ["id"],
        before_commit=commit_concurrent_write,
    )
    with pytest.raises(FileExistsError):
        slow_writer.append(things(table, (1, "slow")))
    assert rows_of(table.read()) == [(1, "quick")]


def test_bootstrap_is_idempotent_and_does_not_modify_source_files(table, tmp_path):
    source_dir = tmp_path / "source data"
    things(table, (1, "a"), (2, "b")).write.parquet(str(source_dir))
    original_contents = {file: file.read_bytes() for file in source_dir.iterdir()}
    table.start_from(str(source_dir))
    table.put(things(table, (1, "c")))
    table.compact()
    table.start_from(str(source_dir))
    assert rows_of(table.read()) == [(1, "c"), (2, "b")]
    assert {
        file: file.read_bytes() for file in source_dir.iterdir()
    } == original_contents


def test_scratch_files_use_shared_root_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = Path(
            scratch.hold(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and get_shared_root(spark).removeprefix("file:") in str(
            file
        )
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch_module, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(spark)
