"""Data quality checks on current leads: invalid rental periods and failed key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.functions.text import latin_code, one_edit_patterns
from fleetledger.functions.times import SECONDS_PER_DAY, exact_seconds_between
from fleetledger.functions.values import sum_money
from fleetledger.operators.joins import force_sort_merge_join, skew_safe_join
from fleetledger.operators.rows import computed_once, first_per_key, union_by_name
from fleetledger.schema import CAR, CLIENT, LEAD
from fleetledger.sources.inputs import Inputs


def find_invalid_periods(leads: DataFrame, max_days: int = 365) -> DataFrame:
    """Return leads whose rental period is missing a date, reversed, empty or over `max_days`."""
    start = F.col("rental_start")
    end = F.col("rental_end")
    problem = (
        F.when(start.isNull() & end.isNull(), "no_dates")
        .when(start.isNull(), "no_start")
        .when(end.isNull(), "no_end")
        .when(end < start, "reversed")
        .when(end == start, "empty")
        .when(
            exact_seconds_between(start, end) > max_days * SECONDS_PER_DAY, "too_long"
        )
    )
    check_results = leads.select(
        F.col("id").alias("lead_id"),
        problem.alias("problem"),
        "status_id",
        "plate",
        start,
        end,
    )
    return check_results.filter("problem IS NOT NULL")


def _get_historical_key_values(history: DataFrame, lookup: str, key: str) -> DataFrame:
    """Return each version's key value and whether it is the current version of its id."""
    current_from = F.max(F.when(F.col("is_current"), F.col("valid_from")))
    is_current = F.col("valid_from") == current_from.over(Window.partitionBy("id"))
    return history.select(
        F.lit(lookup).alias("lookup"),
        F.col(key).alias("key_value"),
        is_current.alias("holds_now"),
    )


def find_failed_lookups(
    leads: DataFrame,
    car_history: DataFrame,
    client_history: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """Return each unresolved plate, license and status id with its reason, lead count and budget.

    Both sides are aggregated to one row per key before the join, so frequent keys cause no skew.
    """
    lead_keys = (
        leads.selectExpr(
            "budget", "plate car", "license client", "string(status_id) status"
        )
        .unpivot("budget", ["car", "client", "status"], "lookup", "text")
        .groupBy("lookup", F.coalesce("text", F.lit("")).alias("key_value"))
        .agg(F.count("*").alias("leads"), sum_money("budget").alias("budget"))
    )
    dimension_keys = union_by_name(
        [
            _get_historical_key_values(car_history, "car", "plate"),
            _get_historical_key_values(client_history, "client", "license"),
            statuses.selectExpr(
                "'status' lookup", "string(status_id) key_value", "true holds_now"
            ),
        ]
    )
    match_counts = dimension_keys.groupBy("lookup", "key_value").agg(
        F.count_if("holds_now").alias("holders")
    )
    reason = (
        F.when(F.col("key_value") == "", "blank")
        .when(F.col("holders") > 1, "ambiguous")
        .when(F.col("holders") == 0, "outdated")
        .when(F.col("holders").isNull(), "unknown")
    )
    return (
        lead_keys.join(match_counts, ["lookup", "key_value"], "left")
        .select("lookup", "key_value", reason.alias("reason"), "leads", "budget")
        .filter("reason IS NOT NULL")
    )


def suggest_cars(leads: DataFrame, cars: DataFrame) -> DataFrame:
    """Fuzzy-match each lead plate with no exact match to the nearest cars within one edit.

    Normalised plates are joined using their one-edit patterns as blocking keys, which keeps the
    candidate set small without missing any match within one edit.
    """
    unmatched_plates = (
        leads.filter("plate IS NOT NULL")
        .groupBy("plate")
        .agg(F.count("*").alias("leads"))
        .join(cars.select("plate").distinct(), "plate", "left_anti")
    )
    normalised_plates = computed_once(
        unmatched_plates, "normalised", latin_code("plate")
    ).filter("normalised IS NOT NULL")
    car_patterns = (
        computed_once(cars, "car_plate", latin_code("plate"))
        .groupBy("car_plate")
        .agg(F.count("*").alias("cars"), F.min("id").alias("car_id"))
        .withColumn("pattern", F.explode(one_edit_patterns("car_plate")))
    )
    candidates = (
        normalised_plates.select("normalised")
        .distinct()
        .withColumn("pattern", F.explode(one_edit_patterns("normalised")))
        .join(force_sort_merge_join(car_patterns), "pattern")
        .drop("pattern")
        .repartition("normalised")
        .distinct()
        .groupBy("normalised", F.expr("int(normalised != car_plate) AS distance"))
        .agg(F.sum("cars").alias("candidates"), F.min("car_id").alias("car_id"))
    )
    best_matches = first_per_key(candidates, ["normalised"], ["distance"])
    return skew_safe_join(
        normalised_plates, best_matches, ["normalised"], "left"
    ).selectExpr(
        "plate",
        "normalised",
        "leads",
        "distance",
        "coalesce(candidates, 0) AS candidates",
        "IF(candidates = 1, car_id, NULL) AS car_id",
    )


def rental_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current leads whose rental dates need fixing before fleet usage can be trusted.

    One row per lead, with the first `problem` that applies.
    """
    return find_invalid_periods(Inputs(spark, data_dir).current(LEAD))


def lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plates, licenses and statuses unresolved in the rentals fact, and their impact.

    One row per lookup and value: `blank`, `ambiguous`, `outdated` or `unknown`.
    """
    inputs = Inputs(spark, data_dir)
    cars = inputs.history(CAR)
    clients = inputs.history(CLIENT)
    return find_failed_lookups(inputs.current(LEAD), cars, clients, inputs.statuses())


def plate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely car for each mistyped plate.

    One row per unmatched plate; `car_id` is set only if a single car is nearest, within one edit.
    """
    inputs = Inputs(spark, data_dir)
    return suggest_cars(inputs.current(LEAD), inputs.current(CAR))
