"""Resumable multi-table refresh from snapshots."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger.dates import CATCH_UP
from fleetledger.operators.versions import current_versions
from fleetledger.plans.facts import fleet_usage
from fleetledger.plans.histories import merge_snapshots
from fleetledger.plans.loads import get_last_run, run_watermark, upsert
from fleetledger.plans.report import Written
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, LEAD, Entity
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.table import Table

log = logging.getLogger(__name__)


class JobInterrupted(Exception):
    """Raised to interrupt a job before it commits a write."""


def refresh_fleet_usage(
    warehouse: Warehouse, inputs: Inputs, run_ts: datetime
) -> list[Written]:
    """Merge car and lead snapshots into history, then refresh the car dimension and fleet usage.

    Each table commits its run watermark atomically with its rows, so it is either marked complete
    or unchanged. On restart, the job loads and returns results for only the remaining tables.
    """

    def merge_entity(entity: Entity) -> int:
        return merge_snapshots(
            warehouse, entity, inputs.snapshots(entity), run_watermark(run_ts)
        )

    car_history = warehouse.history(CAR)
    lead_history = warehouse.history(LEAD)
    dimension = warehouse.dimension(CAR)
    fact = warehouse.fact_fleet_usage

    def compute_usage() -> DataFrame:
        return fleet_usage(current_versions(lead_history.read()), dimension.read())

    steps: list[tuple[Table, Callable[[], int]]] = [
        (car_history, lambda: merge_entity(CAR)),
        (lead_history, lambda: merge_entity(LEAD)),
        (
            dimension,
            lambda: upsert(dimension, current_versions(car_history.read()), run_ts),
        ),
        (fact, lambda: upsert(fact, compute_usage(), run_ts)),
    ]
    return [
        Written(table.name, load())
        for table, load in steps
        if get_last_run(table) != run_ts
    ]


def stop_before(table: Table) -> Callable[[Table], None]:
    """Return a `before_commit` hook that interrupts the job, leaving this table's files uncommitted."""

    def hook(committing_table: Table) -> None:
        if committing_table.root == table.root:
            raise JobInterrupted(f"stopped while writing {table.name}")

    return hook


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by interrupting the refresh before lead history commits, then restarting.

    Returns the fleet-usage fact, which matches that of an uninterrupted run.
    """
    warehouse = Warehouse.empty(spark)
    inputs = Inputs(spark, data_dir)
    for table in (warehouse.history(CAR), warehouse.history(LEAD)):
        table.start_from(inputs.path(table.name))
    failing_warehouse = replace(
        warehouse, before_commit=stop_before(warehouse.history(LEAD))
    )
    try:
        refresh_fleet_usage(failing_warehouse, inputs, CATCH_UP)
    except JobInterrupted as exc:
        log.info("%s; starting again", exc)
    refresh_fleet_usage(warehouse, inputs, CATCH_UP)
    return warehouse.fact_fleet_usage.read()
