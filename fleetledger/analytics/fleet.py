"""Reports on fleet utilization and scheduling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.analytics.leads import get_rentals_with_date_range, live_rentals
from fleetledger.functions.times import (
    truncate_to_date,
    month_sequence,
    start_of_day,
    truncate_to_month,
    floor_seconds_between,
)
from fleetledger.operators.graph import resolve_roots
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.periods import (
    daily_peaks,
    merge_periods,
    add_date_span,
    explode_days,
    find_overlapping_pairs,
    total_by_span,
)
from fleetledger.operators.ranking import running_counts
from fleetledger.operators.rows import scalar_aggregate
from fleetledger.operators.versions import current_versions
from fleetledger.schema import CAR, LEAD
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch, materialize


def explode_rental_days(leads: DataFrame) -> DataFrame:
    """Explode each lead into one row per rental date, with the seconds occupied on that date."""
    days = explode_days(
        add_date_span(leads, "rental_start", "rental_end"), "usage_date"
    )
    usage_start = F.greatest("rental_start", start_of_day("usage_date"))
    usage_end = F.least("rental_end", start_of_day(F.date_add("usage_date", 1)))
    return days.select(
        F.col("id").alias("lead_id"),
        "usage_date",
        "plate",
        (F.datediff("usage_date", "first_day") + 1).alias("day_no"),
        floor_seconds_between(usage_start, usage_end).alias("occupied_seconds"),
    )


def build_calendar_spans(lead_history: DataFrame, car_history: DataFrame) -> DataFrame:
    """Build date spans of constant `rentals_cnt` for each current car, including idle spans.

    Each car's calendar runs from `in_fleet_since` through the latest lead load date.
    """
    rentals = get_rentals_with_date_range(current_versions(lead_history)).filter(
        "plate != ''"
    )
    is_first = (
        F.row_number().over(Window.partitionBy("plate").orderBy("first_day")) == 1
    )
    idle_before = "IF(is_first, 0L, NULL), date(NULL), date_sub(first_day, 1)"
    spans = (
        total_by_span(rentals, ["plate"], "rentals")
        .withColumn("is_first", is_first)
        .selectExpr(
            "plate",
            f"stack(2, rentals, first_day, last_day, {idle_before}) AS (rentals, since, through)",
        )
        .filter("rentals IS NOT NULL")
    )
    first_load_date = truncate_to_date(
        F.min("valid_from").over(Window.partitionBy("id"))
    )
    cars = current_versions(car_history.withColumn("in_fleet_since", first_load_date))
    last_load_date = scalar_aggregate(
        lead_history, truncate_to_date(F.max("valid_from"))
    )
    clipped_spans = skew_safe_join(cars, spans, ["plate"], "left").select(
        F.col("id").alias("car_id"),
        "model",
        "in_fleet_since",
        F.greatest("since", "in_fleet_since").alias("first_day"),
        F.least("through", last_load_date).alias("last_day"),
        F.coalesce("rentals", F.lit(0)).alias("rentals_cnt"),
    )
    return clipped_spans.filter("first_day <= last_day")


def explode_calendar_spans(spans: DataFrame) -> DataFrame:
    """Explode `build_calendar_spans` output to one row per car and date, with its idle streak."""
    return explode_days(spans, "usage_date").selectExpr(
        "car_id",
        "usage_date",
        "rentals_cnt",
        "rentals_cnt > 0 AS is_rented",
        "IF(rentals_cnt > 0, 0, datediff(usage_date, first_day) + 1) AS idle_streak",
    )


def compute_monthly_utilization(spans: DataFrame) -> DataFrame:
    """Compute the share of car-days rented per month and model from `build_calendar_spans`."""
    start_date = F.greatest("first_day", "month_start")
    num_days = (
        F.datediff(F.least("last_day", F.last_day("month_start")), start_date) + 1
    )
    is_first_span_in_month = start_date == F.greatest("in_fleet_since", "month_start")
    return (
        spans.withColumn(
            "month_start", F.explode(month_sequence("first_day", "last_day"))
        )
        .groupBy("month_start", "model")
        .agg(
            F.count_if(is_first_span_in_month).alias("cars"),
            F.sum(num_days).alias("available_days"),
            F.sum(F.when(F.col("rentals_cnt") > 0, num_days).otherwise(0)).alias(
                "rented_days"
            ),
        )
        .withColumn("utilization", F.col("rented_days") / F.col("available_days"))
    )


def find_overlapping_rentals(rentals: DataFrame) -> DataFrame:
    """Return each pair of rentals with the same plate and overlapping periods."""
    bookings = rentals.select("plate", "id", "license", "rental_start", "rental_end")
    with_plate = materialize(bookings.filter("plate != ''"), "plate-claims")
    return find_overlapping_pairs(
        with_plate, ["plate"], "rental_start", "rental_end", "id"
    ).selectExpr(
        "least(earlier.id, later.id) AS lead_id_a",
        "greatest(earlier.id, later.id) AS lead_id_b",
        "plate",
        "later.rental_start AS overlap_start",
        "least(earlier.rental_end, later.rental_end) AS overlap_end",
        "(nullif(earlier.license, '') = later.license) IS TRUE AS same_license",
    )


def find_idle_gaps(rentals: DataFrame) -> DataFrame:
    """Find the gaps between each plate's busy periods, with the previous and next lead ids."""
    # Invert the id so that max() picks the latest end and breaks ties by the lowest id.
    with_boundaries = rentals.filter("plate != ''").selectExpr(
        "plate",
        "rental_start",
        "rental_end",
        "struct(rental_start, id) AS opener",
        "struct(rental_end, ~id AS inverted_id) AS closer",
    )
    aggs = {"opener": "min", "closer": "max"}
    busy_periods = merge_periods(
        with_boundaries, ["plate"], "rental_start", "rental_end", aggs
    )
    next_rental = F.lead("opener").over(
        Window.partitionBy("plate").orderBy("rental_start")
    )
    gaps = busy_periods.withColumn("next", next_rental).filter("next IS NOT NULL")
    return gaps.select(
        "plate",
        F.col("rental_end").alias("idle_from"),
        F.col("next.rental_start").alias("idle_to"),
        floor_seconds_between("rental_end", "next.rental_start").alias("idle_seconds"),
        F.bitwise_not("closer.inverted_id").alias("previous_lead_id"),
        F.col("next.id").alias("next_lead_id"),
    )


def assign_cars(rentals: DataFrame) -> DataFrame:
    """Assign each model's rentals to the minimum number of cars and materialize the result.

    This is interval partitioning with a FIFO queue of available cars. With k cars, positions 1 to k
    hold the initial cars, the model's j-th return is enqueued at position k + j, and its i-th
    departure dequeues position i. Setting k to the peak number of concurrent rentals guarantees
    that position is filled in time. Each rental forms an edge from its enqueue position to its
    dequeue position, and the root of that chain identifies its car.
    """
    events = rentals.filter("model != ''").selectExpr(
        "id AS lead_id",
        "model",
        "stack(2, rental_start, true, rental_end, false) AS (time, departs)",
    )
    counts = {"departures": F.col("departs"), "returns": ~F.col("departs")}
    with Scratch(rentals.sparkSession) as scratch:
        ranked = running_counts(
            events, ["model"], ["time", "departs", "lead_id"], counts, scratch
        )
        numbered_rentals = scratch.hold(
            ranked.groupBy("lead_id", "model").agg(
                F.expr("min(time) AS rental_start"),
                F.expr("max(time) AS rental_end"),
                F.expr("min(departures) AS departure_no"),
                F.expr("max(returns) AS return_no"),
                F.expr("max(departures - returns) AS running"),
            )
        )
        fleet_sizes = numbered_rentals.groupBy("model").agg(
            F.max("running").alias("cars_needed")
        )
        edges = skew_safe_join(numbered_rentals, fleet_sizes, ["model"]).selectExpr(
            "model",
            "cars_needed",
            "cars_needed + return_no AS node",
            "departure_no AS parent",
        )
        roots = resolve_roots(
            edges, ["model"], F.expr("parent <= cars_needed"), scratch
        )
        slots = roots.withColumn("return_no", F.expr("node - cars_needed"))
        assignments = numbered_rentals.join(slots, ["model", "return_no"]).selectExpr(
            "lead_id",
            "model",
            "rental_start",
            "rental_end",
            "cars_needed",
            "parent AS slot",
        )
        return materialize(assignments, "fleet-assignment")


def _load_live_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_rentals(Inputs(spark, data_dir).current(LEAD))


def _load_calendar_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return build_calendar_spans(inputs.history(LEAD), inputs.history(CAR))


def expand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rentals at day boundaries for use in daily reports.

    One row per current lead and rental date, regardless of status.
    """
    return explode_rental_days(Inputs(spark, data_dir).current(LEAD))


def fleet_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily occupancy and consecutive idle days for every current car.

    One row per car and date, materialized and partitioned by month.
    """
    days = explode_calendar_spans(_load_calendar_spans(spark, data_dir))
    with_month = days.withColumn("month", truncate_to_month("usage_date"))
    return materialize(with_month, "fleet-calendar", "month").drop("month")


def fleet_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilization as rented days divided by days in the fleet.

    One row per month and model. Each car-day counts once, even if rentals overlap on it.
    """
    return compute_monthly_utilization(_load_calendar_spans(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clashes for the rental desk to resolve: two live leads that want one plate at once.

    One row per pair of leads, with the overlap and whether the renter is the same.
    """
    return find_overlapping_rentals(_load_live_rentals(spark, data_dir))


def car_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report idle periods when a car was available for cleaning, service or another rental.

    One row per plate and gap between two busy periods.
    """
    return find_idle_gaps(_load_live_rentals(spark, data_dir))


def peak_concurrent_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak number of concurrent rentals for each model.

    One row per model and date, with the time the peak was first reached.
    """
    peaks = daily_peaks(
        _load_live_rentals(spark, data_dir), ["model"], "rental_start", "rental_end"
    )
    return peaks.withColumnRenamed("day", "usage_date")


def fleet_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rentals to the smallest possible fleet, treating cars of a model as interchangeable.

    One row per live rental, with its car (`slot`) among the model's `cars_needed`.
    """
    return assign_cars(_load_live_rentals(spark, data_dir))
