"""Data quality checks on the flattened snapshot records that feed the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.functions.compare import null_sentinel
from fleetledger.operators.merge import find_primary_key_violations
from fleetledger.operators.rows import (
    deduplicate_records,
    scalar_aggregate,
    union_by_name,
)
from fleetledger.operators.versions import current_versions
from fleetledger.schema import CAR, CLIENT, ENTITIES, LEAD, Columns
from fleetledger.sources.inputs import Inputs


def audit_runs(snapshots: DataFrame) -> DataFrame:
    """Count delivered rows, distinct records and insert-only staging outcomes per run."""
    record_counts = snapshots.groupBy("run_ts", "record_no").agg(
        F.count("*").alias("delivered"),
        F.lit(1).alias("extracted"),
        F.max(F.col("id").isNull().cast("int")).alias("rejected"),
    )
    first_seen = (
        snapshots.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("run_ts").alias("run_ts"), F.lit(1).alias("inserted"))
    )
    count_cols = ("delivered", "extracted", "rejected", "inserted")
    return (
        union_by_name([record_counts, first_seen])
        .groupBy("run_ts")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn("skipped", F.expr("extracted - rejected - inserted"))
    )


def find_null_or_duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Return ids that are null or duplicated within a run, ignoring redeliveries of a record."""
    records = snapshots.select("run_ts", "id", "record_no").distinct()
    return find_primary_key_violations(records, ["run_ts", "id"]).selectExpr(
        "run_ts", "string(id) key_value", "n"
    )


def find_duplicate_lookup_keys(history: DataFrame, key: str) -> DataFrame:
    """Return the non-empty lookup key values shared by multiple current ids."""
    current_records = current_versions(history).filter(F.col(key) != "")
    return find_primary_key_violations(current_records, [key]).withColumnRenamed(
        key, "key_value"
    )


def profile_columns(snapshots: DataFrame, columns: Columns) -> DataFrame:
    """Compute null, sentinel and distinct counts, fill rate and its change, per run and column."""
    column_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("value"),
                (F.col(name) == null_sentinel(dtype)).alias("is_filler"),
            )
            for name, dtype in columns.items()
        )
    )
    previous_fill_rate = F.lag("fill_rate").over(
        Window.partitionBy("column_name").orderBy("run_ts")
    )
    return (
        deduplicate_records(snapshots)
        .select("run_ts", F.inline(column_structs))
        .groupBy("run_ts", "column_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if("is_filler").alias("filler_values"),
            F.count_distinct("value").alias("distinct_values"),
        )
        .withColumn(
            "fill_rate", F.expr("(records - null_values - filler_values) / records")
        )
        .withColumn("fill_rate_change", F.col("fill_rate") - previous_fill_rate)
    )


def find_missing_from_recent_runs(
    history: DataFrame, snapshots: DataFrame, min_missed: int = 2
) -> DataFrame:
    """Return current versions whose id is absent from at least the last `min_missed` runs."""
    run_timestamps = scalar_aggregate(snapshots, F.collect_set("run_ts"))
    last_seen = snapshots.groupBy("id").agg(F.max("run_ts").alias("last_seen"))
    missed_runs = F.filter(
        "runs", lambda run_ts: run_ts > F.greatest("last_seen", "valid_from")
    )
    return (
        current_versions(history)
        .join(last_seen, "id", "left")
        .withColumn("runs", run_timestamps)
        .withColumn("runs_missed", F.array_size(missed_runs).cast("bigint"))
        .filter(F.col("runs_missed") >= min_missed)
        .drop("runs")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's record counts by outcome, to reconcile extracts with staging.

    One row per entity and run; `extracted` is the sum of `rejected`, `inserted` and `skipped`.
    """
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        audit_runs(inputs.snapshots(entity)).select(
            F.lit(entity.name).alias("entity"), "*"
        )
        for entity in ENTITIES
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate ids within a run, and duplicate current plates and licenses.

    One row per rule, run and value, with the number `n` of records or ids that share it.
    """
    inputs = Inputs(spark, data_dir)
    violations = {
        f"{entity.name}_id": find_null_or_duplicate_ids(inputs.snapshots(entity))
        for entity in ENTITIES
    }
    violations["car_plate"] = find_duplicate_lookup_keys(inputs.history(CAR), "plate")
    violations["client_license"] = find_duplicate_lookup_keys(
        inputs.history(CLIENT), "license"
    )
    return union_by_name(
        df.select(F.lit(rule).alias("rule"), "*") for rule, df in violations.items()
    )


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lead column's fill rate per run; a sudden drop indicates a broken CRM field.

    One row per run and column.
    """
    return profile_columns(Inputs(spark, data_dir).snapshots(LEAD), LEAD.attributes)


def vanished_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current cars absent from at least the last two runs, which may have been deleted.

    One row per car. Loads never close the version of an absent record, so only this check
    detects them.
    """
    inputs = Inputs(spark, data_dir)
    missing_cars = find_missing_from_recent_runs(
        inputs.history(CAR), inputs.snapshots(CAR)
    )
    return missing_cars.selectExpr(
        "id AS car_id", "plate", "model", "last_seen", "runs_missed"
    )
