"""Reports that use mergeable sketches instead of sorting or shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.functions.times import truncate_to_date, truncate_to_month
from fleetledger.operators.sketches import frequent_values
from fleetledger.operators.versions import status_changes
from fleetledger.schema import LEAD
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize

# A HyperLogLog sketch of 2^13 registers takes at most 8 KB and has a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13


def daily_renter_sketches(leads: DataFrame) -> DataFrame:
    """Count leads with a license and build an HLL sketch of renters per model and booking date."""
    return (
        leads.filter("license != ''")
        .groupBy("model", truncate_to_date("created_at").alias("booking_date"))
        .agg(
            F.count("*").alias("leads"),
            F.hll_sketch_agg("license", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_rolling_distinct_renters(
    sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute exact lead counts and approximate distinct renters over a trailing date window."""
    date_window = Window.partitionBy("model").orderBy(F.unix_date("booking_date"))
    rolling_window = date_window.rangeBetween(1 - window_days, 0)
    return sketches.select(
        "model",
        "booking_date",
        F.sum("leads").over(rolling_window).alias("leads"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "renters"
        ),
    )


def estimate_dwell_quantiles(changes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate dwell quantiles per source status and month, within 1 / `accuracy` rank error."""
    quantiles = F.percentile_approx("dwell_seconds", [0.5, 0.9, 0.99], accuracy)
    return changes.groupBy(
        "from_status_id", truncate_to_month("change_ts").alias("month_start")
    ).agg(
        F.count("*").alias("transitions"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )


def approx_distinct_renters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct renters per model over the 30 days ending on each booking date.

    One row per model and date. Daily sketches are materialized and can be merged for other periods.
    """
    sketches = daily_renter_sketches(Inputs(spark, data_dir).current(LEAD))
    return estimate_rolling_distinct_renters(
        materialize(sketches, "daily-renter-sketches")
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dwell times before a status change in a single pass.

    One row per source status and month, with `p50`, `p90` and `p99` in seconds.
    """
    return estimate_dwell_quantiles(
        status_changes(Inputs(spark, data_dir).history(LEAD))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licenses and plates in at least 0.1% of lead versions, such as corporate accounts."""
    return frequent_values(
        Inputs(spark, data_dir).history(LEAD), ["license", "plate"], 1000
    )
