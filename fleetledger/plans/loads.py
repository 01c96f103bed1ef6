"""Idempotent load strategies for warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.times import timestamp_lit
from fleetledger.operators.merge import (
    find_new_rows,
    find_changed_rows,
    get_latest_changes,
)
from fleetledger.operators.rows import first_per_key, collect_run_times
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, CLIENT, LEAD
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.table import Watermarks, Table

_RUN_WATERMARK = "run"


def run_watermark(run_ts: datetime) -> Watermarks:
    """Return the watermark that a table commits with its rows to record a completed run."""
    return {_RUN_WATERMARK: run_ts.isoformat()}


def get_last_run(table: Table) -> datetime | None:
    """Return the timestamp of the table's last completed run, if any."""
    watermark = table.mark(_RUN_WATERMARK)
    return datetime.fromisoformat(watermark) if watermark else None


def filter_by_runs(df: DataFrame, *runs: datetime) -> DataFrame:
    return df.filter(F.col("run_ts").isin([timestamp_lit(run_ts) for run_ts in runs]))


def attributes(table: Table) -> list[str]:
    """Return the table's non-key columns, excluding `load_date`."""
    return [name for name in table.columns if name not in (*table.key, "load_date")]


def to_quarantine_entries(
    df: DataFrame, reason: Column | str, *columns: str
) -> DataFrame:
    """Convert rows to quarantine entries, serializing `columns` (default: all) as JSON."""
    record = F.to_json(F.struct(*(columns or df.columns)))
    return df.select("run_ts", F.lit(reason).alias("reason"), record.alias("record"))


def write_to_quarantine(
    quarantine: Table, rejects: DataFrame, min_run_ts: datetime | None = None
) -> int:
    """Append the rejects that are not already in the quarantine table.

    The duplicate check skips entries before `min_run_ts`, which is computed from `rejects` if omitted.
    """
    run_filter = F.col("run_ts").isNull()
    if quarantine.version and (
        min_run_ts := min_run_ts or rejects.agg(F.min("run_ts")).first()[0]
    ):
        run_filter |= F.col("run_ts") >= timestamp_lit(min_run_ts)
    return quarantine.append(rejects.subtract(quarantine.read().filter(run_filter)))


def quarantine_null_keys(
    table: Table, quarantine: Table, records: DataFrame
) -> DataFrame:
    """Quarantine records with a null in any key column and return the remaining records."""
    has_null_key = F.expr(" OR ".join(f"`{name}` IS NULL" for name in table.key))
    write_to_quarantine(
        quarantine,
        to_quarantine_entries(
            records.filter(has_null_key), f"null_{'_or_'.join(table.key)}"
        ),
    )
    return records.filter(~has_null_key)


def insert_new(
    table: Table,
    records: DataFrame,
    order: Sequence[str],
    marks: Watermarks | None = None,
) -> int:
    """Insert the first record by `order` for each new key, using `run_ts` as its `load_date`."""
    new_rows = find_new_rows(table.read_matching(records), records, table.key, order)
    return table.append(new_rows.withColumnRenamed("run_ts", "load_date"), marks)


def upsert(
    table: Table,
    updates: DataFrame,
    run_ts: datetime,
    existing: DataFrame | None = None,
    marks: Watermarks | None = None,
) -> int:
    """Insert new keys and update changed rows, setting `load_date` to `run_ts` on both.

    `updates` must have one row per key. Unchanged rows keep their `load_date`, and nothing is
    deleted. If the updates affect a small subset of the table, pass that subset as `existing`.
    """
    existing = table.read() if existing is None else existing
    changed = find_changed_rows(existing, updates, table.key, attributes(table))
    with_load_date = changed.withColumn("load_date", timestamp_lit(run_ts))
    return table.put(with_load_date, {**(marks or {}), **run_watermark(run_ts)})


def upsert_runs(
    table: Table,
    records: DataFrame,
    order: Sequence[str],
    compared: Sequence[str] | None = None,
    marks: Watermarks | None = None,
) -> int:
    """Upsert any number of runs in a single write, as if applied sequentially by `run_ts`.

    Each run is deduplicated to the first record per key by `order`. The entire row is overwritten
    if any of the `compared` columns (default: all attributes) has changed.
    """
    deduplicated = first_per_key(records, [*table.key, "run_ts"], order)
    updates = deduplicated.withColumnRenamed("run_ts", "load_date")
    existing = table.read_matching(records)
    return table.put(
        get_latest_changes(existing, updates, table.key, compared or attributes(table)),
        marks,
    )


def replace_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a transient table with each run's car records and return its final contents."""
    snapshots = Inputs(spark, data_dir).snapshots(CAR)
    table = Warehouse.empty(spark).table("stg_car_records", CAR.snapshot_columns)
    for run_ts in collect_run_times(snapshots):
        table.replace(filter_by_runs(snapshots, run_ts), run_watermark(run_ts))
    return table.read()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clients run by run into an insert-only table that keeps the first record per id."""
    warehouse = Warehouse.empty(spark)
    table = warehouse.staging(CLIENT)
    snapshots = Inputs(spark, data_dir).snapshots(CLIENT)
    records = quarantine_null_keys(table, warehouse.quarantine(table), snapshots)
    for run_ts in collect_run_times(records):
        insert_new(
            table, filter_by_runs(records, run_ts), ["record_no"], run_watermark(run_ts)
        )
    return table.read()


def upsert_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest lead values, updating `load_date` only for rows that changed.

    The backlog of earlier runs is loaded in one pass, followed by the latest run.
    """
    warehouse = Warehouse.empty(spark)
    table = warehouse.staging(LEAD)
    snapshots = Inputs(spark, data_dir).snapshots(LEAD)
    records = quarantine_null_keys(table, warehouse.quarantine(table), snapshots)
    for latest_run in collect_run_times(records)[-1:]:
        upsert_runs(
            table,
            records.filter(F.col("run_ts") < timestamp_lit(latest_run)),
            ["record_no"],
        )
        upsert_runs(table, filter_by_runs(records, latest_run), ["record_no"])
    return table.read()
