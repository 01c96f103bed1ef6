"""SCD Type 1 car, client and status dimensions. `load_date` records when each row last changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.dates import PERIOD_CLOSE, PREVIOUS_PERIOD_CLOSE
from fleetledger.functions.times import timestamp_lit
from fleetledger.plans.closes import build_run_cutoffs
from fleetledger.plans.loads import upsert
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, CLIENT, Entity
from fleetledger.sources.inputs import Inputs


def _build_dimension_over_two_runs(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    history = Inputs(spark, data_dir).history(entity)
    table = Warehouse.empty(spark).dimension(entity)
    for cutoff in build_run_cutoffs():
        upsert(table, cutoff.sees(history), cutoff.run_ts)
    return table.read()


def dim_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the car dimension at the previous period close, then upsert at the current close."""
    return _build_dimension_over_two_runs(spark, data_dir, CAR)


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension at the previous period close, then upsert at the current close."""
    return _build_dimension_over_two_runs(spark, data_dir, CLIENT)


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dictionary, including archived statuses, at the previous and current closes."""
    statuses = Inputs(spark, data_dir).statuses()
    table = Warehouse.empty(spark).dim_status
    upsert(
        table,
        statuses.filter(F.col("load_date") < timestamp_lit(PREVIOUS_PERIOD_CLOSE)),
        PREVIOUS_PERIOD_CLOSE,
    )
    upsert(table, statuses, PERIOD_CLOSE)
    return table.read()
