"""Integrity and freshness checks on SCD Type 2 history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_date,
    date_sequence,
    floor_seconds_between,
)
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.ranking import quantile_rank, values_at_ranks
from fleetledger.operators.rows import union_by_name
from fleetledger.operators.versions import version_window
from fleetledger.schema import ENTITIES, LEAD
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize

_PROBLEM_CONDITIONS = {
    "gap": "valid_to < next_from",
    "overlap": "next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)",
    "empty_period": "valid_to <= valid_from",
    "flag_mismatch": "is_current = (valid_to IS NOT NULL)",
    "stale_current": "is_current AND next_from IS NOT NULL",
    "no_current": "next_from IS NULL AND NOT any_current",
}


def find_history_violations(history: DataFrame) -> DataFrame:
    """Return one row per version and `problem` with its validity period or current flag."""
    window = version_window()
    versions = history.withColumns(
        {
            "next_from": F.lead("valid_from").over(window),
            "any_current": F.max("is_current").over(window),
        }
    )
    checks = F.array(
        *(
            F.when(F.expr(condition), name)
            for name, condition in _PROBLEM_CONDITIONS.items()
        )
    )
    check_results = versions.select(
        "id", "valid_from", F.explode(checks).alias("problem")
    )
    return check_results.filter("problem IS NOT NULL")


def compute_daily_delays(
    lead_history: DataFrame, late_seconds: int = 2 * SECONDS_PER_DAY
) -> DataFrame:
    """Compute daily latency in seconds from CRM update to version, including days with no load."""
    delays = lead_history.select(
        truncate_to_date("valid_from").alias("load_day"),
        floor_seconds_between("updated_at", "valid_from").alias("delay"),
    )
    counts = delays.groupBy("load_day").agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("delay") > late_seconds).alias("late_versions"),
    )
    ranks = {
        "median_delay": quantile_rank(1, 2),
        "p95_delay": quantile_rank(95, 100),
        "max_delay": quantile_rank(1, 1),
    }
    quantiles = values_at_ranks(delays, ["load_day"], "delay", ranks)
    daily_stats = materialize(
        skew_safe_join(counts, quantiles, ["load_day"]), "load-delays"
    )
    date_spine = daily_stats.agg(
        F.explode(date_sequence(F.min("load_day"), F.max("load_day"))).alias("load_day")
    )
    return date_spine.join(daily_stats, "load_day", "left").fillna(
        0, ["versions", "late_versions"]
    )


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report versions whose validity period or current flag violates SCD Type 2 rules.

    One row per entity, version and problem; the result is empty for a valid history.
    """
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        find_history_violations(inputs.history(entity)).select(
            F.lit(entity.name).alias("entity"), "*"
        )
        for entity in ENTITIES
    )


def load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily warehouse freshness, in seconds from a CRM update to its loaded version.

    One row per date, with zero counts on dates when no load ran.
    """
    return compute_daily_delays(Inputs(spark, data_dir).history(LEAD))
