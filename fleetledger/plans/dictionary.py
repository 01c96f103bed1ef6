"""Incremental sync of the status dictionary from the CRM."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.crm.statuses import find_rejected_responses, parse_status_rows
from fleetledger.functions.times import timestamp_lit
from fleetledger.plans.loads import (
    to_quarantine_entries,
    attributes,
    get_last_run,
    filter_by_runs,
    write_to_quarantine,
    upsert,
)
from fleetledger.plans.report import Written
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import STATUS_SCHEMA
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch


def refresh_dictionary(
    warehouse: Warehouse, status_responses: DataFrame, until: datetime | None = None
) -> Written:
    """Apply responses newer than the dictionary's last run in order, up to and including `until`.

    Each response overwrites the staging table and is upserted from there; staging is cleared only
    after the upsert succeeds. Invalid responses and statuses with null or duplicate ids are
    quarantined. Statuses deleted from the CRM are retained because old leads still reference them.
    """
    dictionary = warehouse.status_dict
    staging = warehouse.status_staging
    pending = status_responses
    if last_run_ts := get_last_run(dictionary):
        pending = pending.filter(F.col("run_ts") > timestamp_lit(last_run_ts))
    if until:
        pending = pending.filter(F.col("run_ts") <= timestamp_lit(until))

    rows_written = 0
    with Scratch(warehouse.spark) as scratch:
        statuses, run_times = scratch.hold_and_measure(
            parse_status_rows(pending), F.collect_set("run_ts")
        )
        response_rejects = to_quarantine_entries(
            find_rejected_responses(pending), F.col("problem"), "http_status"
        )
        rejects = response_rejects.union(_build_status_rejects(statuses))
        write_to_quarantine(warehouse.quarantine(dictionary), rejects, last_run_ts)
        for run_ts in sorted(map(datetime.fromisoformat, run_times)):
            staging.replace(filter_by_runs(statuses, run_ts))
            unique_statuses = _filter_unique_statuses(
                staging.read(), attributes(dictionary)
            )
            rows_written += upsert(dictionary, unique_statuses, run_ts)
            staging.clear()
    return Written(dictionary.name, rows_written)


def _build_status_rejects(statuses: DataFrame) -> DataFrame:
    """Build quarantine entries for statuses whose id is null or duplicated within a response."""
    id_count = F.count("*").over(Window.partitionBy("run_ts", "status_id"))
    invalid = statuses.withColumn("n", id_count).filter("status_id IS NULL OR n > 1")
    reason = F.when(F.col("status_id").isNull(), "null_status_id").otherwise(
        "repeated_status_id"
    )
    return to_quarantine_entries(invalid, reason, *STATUS_SCHEMA)


def _filter_unique_statuses(staged: DataFrame, columns: list[str]) -> DataFrame:
    """Return the staged statuses whose id is non-null and unique."""
    by_id = staged.filter("status_id IS NOT NULL").groupBy("status_id")
    aggregated = by_id.agg(
        F.count("*").alias("n"), *(F.min(name).alias(name) for name in columns)
    )
    return aggregated.filter("n = 1")


def dict_status_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored status dictionary after applying all landed status responses."""
    warehouse = Warehouse.empty(spark)
    inputs = Inputs(spark, data_dir)
    warehouse.status_dict.start_from(inputs.path("status_dict"))
    refresh_dictionary(warehouse, inputs.status_responses())
    return warehouse.status_dict.read()
