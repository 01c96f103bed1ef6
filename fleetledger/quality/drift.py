"""Drift checks for the load strategies: updates ignored by staging, and stale fleet-usage rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.compare import null_sentinel, null_filled_struct
from fleetledger.operators.rows import union_by_name
from fleetledger.plans.facts import fact_fleet_usage_upsert, fleet_usage
from fleetledger.schema import CAR, ENTITIES, LEAD, Columns
from fleetledger.sources.inputs import Inputs


def count_ignored_edits(snapshots: DataFrame, columns: Columns) -> DataFrame:
    """Count, per column, the ids whose first record differs from the one in their latest run.

    `filled_in` counts the subset whose value was missing in the first record.
    """
    attributes = null_filled_struct(columns)
    first_and_latest = (
        snapshots.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min_by(attributes, F.struct("run_ts", "record_no")).alias("staged"),
            F.max_by(attributes, F.struct("run_ts", F.bitwise_not("record_no"))).alias(
                "latest"
            ),
        )
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col("staged")[name] != F.col("latest")[name]).alias("differs"),
            (F.col("staged")[name] == null_sentinel(dtype)).alias("was_missing"),
        )
        for name, dtype in columns.items()
    )
    return (
        first_and_latest.select(F.inline(F.array(*comparisons)))
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS ids"),
            F.expr("count_if(differs) AS outdated"),
            F.expr("count_if(differs AND was_missing) AS filled_in"),
        )
    )


def find_usage_mismatches(
    stored_usage: DataFrame, leads: DataFrame, cars: DataFrame
) -> DataFrame:
    """Return the car-days where the stored fleet-usage fact doesn't match the current leads."""
    key = ("usage_date", "car_id")
    counts = [
        stored_usage.selectExpr(*key, "rentals_cnt AS stored", "0L AS actual"),
        fleet_usage(leads, cars).selectExpr(
            *key, "0L AS stored", "rentals_cnt AS actual"
        ),
    ]
    return (
        union_by_name(counts)
        .groupBy(*key)
        .agg(
            F.sum("stored").alias("stored_rentals"),
            F.sum("actual").alias("actual_rentals"),
        )
        .filter("stored_rentals != actual_rentals")
    )


def staging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between insert-only staging and the CRM, per entity and column."""
    inputs = Inputs(spark, data_dir)
    drifts = {
        e.name: count_ignored_edits(inputs.snapshots(e), e.attributes) for e in ENTITIES
    }
    return union_by_name(
        drift.select(F.lit(name).alias("entity"), "*") for name, drift in drifts.items()
    )


def stale_fleet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report car-days the upserted fleet-usage fact still shows as rented after a rental changed."""
    inputs = Inputs(spark, data_dir)
    stored_usage = fact_fleet_usage_upsert(spark, data_dir)
    return find_usage_mismatches(
        stored_usage, inputs.current(LEAD), inputs.current(CAR)
    )
