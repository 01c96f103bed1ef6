"""Reports on pricing and rental revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.analytics.leads import get_rentals_with_date_range, live_rentals, won
from fleetledger.dates import PERIOD_CLOSE
from fleetledger.functions.text import null_if_empty
from fleetledger.functions.times import (
    month_sequence,
    exact_seconds_between,
    timestamp_lit,
    last_instant_before,
    start_of_day,
    truncate_to_month,
)
from fleetledger.functions.values import money_or_zero, quoted_rate, sum_money
from fleetledger.operators.joins import lookup, lookup_as_of
from fleetledger.operators.periods import merge_periods, total_by_day
from fleetledger.operators.versions import loaded_before, version_window
from fleetledger.schema import CAR, LEAD, MONEY
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize


def allocate_daily_revenue(leads: DataFrame) -> DataFrame:
    """Allocate won budgets across their rental dates and aggregate by date and model.

    Each date gets an equal share, truncated to whole cents. The remainder goes to the last date, so
    total revenue matches the budgets exactly.
    """
    won_rentals = get_rentals_with_date_range(won(leads)).filter("budget IS NOT NULL")
    num_days_sql = "(datediff(last_day, first_day) + 1)"
    remainder = F.expr(f"budget % ({num_days_sql} * 0.01BD)")
    shares = won_rentals.withColumn("rest", remainder).withColumn(
        "share", F.expr(f"(budget - rest) / {num_days_sql}").cast(MONEY)
    )
    earlier_days_sql = "first_day, date_sub(last_day, 1), share"
    last_day_sql = "last_day, last_day, share + rest"
    spans = shares.selectExpr(
        "model",
        f"stack(2, {earlier_days_sql}, {last_day_sql}) AS (first_day, last_day, earned)",
    ).filter("first_day <= last_day")
    return total_by_day(
        spans, ["model"], "usage_date", "rentals", {"revenue": F.col("earned")}
    )


def build_lead_cube(leads: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build a cube of lead counts, exact distinct renters and budget by month, model and status."""
    per_renter = leads.groupBy(
        truncate_to_month("created_at").alias("month_start"),
        "model",
        "status_id",
        null_if_empty("license").alias("renter"),
    ).agg(F.count("*").alias("leads"), F.sum("budget").alias("budget"))
    dimensions = ("month_start", "model", "status_name")
    return (
        per_renter.join(
            statuses.select("status_id", "status_name"), "status_id", "left"
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("leads").alias("leads"),
            F.count_distinct("renter").alias("renters"),
            sum_money("budget").alias("budget"),
        )
        .select("rollup_level", *dimensions, "leads", "renters", "budget")
    )


def rank_cars_by_revenue(
    leads: DataFrame, cars: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` cars by won revenue for each model and rental start month."""
    per_plate = (
        won(leads)
        .filter("rental_start IS NOT NULL AND budget IS NOT NULL")
        .groupBy(truncate_to_month("rental_start").alias("month_start"), "plate")
        .agg(F.count("*").alias("rentals"), F.sum("budget").alias("revenue"))
    )
    rank_window = Window.partitionBy("month_start", "model").orderBy(
        F.desc("revenue"), "car_id"
    )
    return (
        lookup(per_plate, cars, "plate", "car", ["model"])
        .filter("car_matches = 1")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("month_start", "model", "place", "car_id", "rentals", "revenue")
    )


def compute_monthly_weighted_rates(
    car_history: DataFrame, as_of: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Compute each car's time-weighted average list price per month, up to `as_of`."""
    valid_to = F.coalesce(
        F.lead("valid_from").over(version_window()), timestamp_lit(as_of)
    )
    monthly_versions = (
        loaded_before(car_history, as_of)
        .withColumn("stood_until", valid_to)
        .filter("dailyrate >= 0")
        .withColumn(
            "month_start",
            F.explode(month_sequence("valid_from", last_instant_before("stood_until"))),
        )
    )
    seconds = exact_seconds_between(
        F.greatest("valid_from", start_of_day("month_start")),
        F.least("stood_until", start_of_day(F.add_months("month_start", 1))),
    ).cast("double")
    return monthly_versions.groupBy(F.col("id").alias("car_id"), "month_start").agg(
        (F.sum(F.col("dailyrate").cast("double") * seconds) / F.sum(seconds)).alias(
            "avg_rate"
        ),
        F.min("dailyrate").alias("min_rate"),
        F.max("dailyrate").alias("max_rate"),
        F.max_by("dailyrate", "valid_from").alias("closing_rate"),
    )


def compute_discounts(leads: DataFrame, car_history: DataFrame) -> DataFrame:
    """Compare each lead's quoted daily rate with its car's list price as of lead creation."""
    quotes = leads.select(
        F.col("id").alias("lead_id"),
        "plate",
        "created_at",
        quoted_rate("dailyrate").alias("quoted_rate"),
    )
    joined = lookup_as_of(
        quotes, car_history, "plate", "created_at", {"price": "dailyrate"}
    )
    rates = joined.selectExpr(
        "lead_id", "quoted_rate", "IF(held_by_rows = 1, price, NULL) list_rate"
    )
    return rates.withColumn("discount", F.col("list_rate") - F.col("quoted_rate"))


def merge_contiguous_rentals(rentals: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping rentals with the same renter and plate into one chain."""
    periods = rentals.filter("license != '' AND plate != ''").selectExpr(
        "*", "struct(rental_start, id) AS opener", "1L AS leads"
    )
    aggs = {"opener": "min", "leads": "sum", "budget": "sum"}
    return merge_periods(
        periods, ["license", "plate"], "rental_start", "rental_end", aggs
    ).select(
        F.col("opener.id").alias("first_lead_id"),
        "license",
        "plate",
        F.col("rental_start").alias("chain_start"),
        F.col("rental_end").alias("chain_end"),
        "leads",
        money_or_zero("budget").alias("budget"),
    )


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by the date it is earned rather than the deal date.

    One row per date and model; total revenue exactly matches the total of the won budgets.
    """
    return allocate_daily_revenue(Inputs(spark, data_dir).current(LEAD))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize dashboard totals for every grouping set of month, model and status.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for month, 2 for model, 1 for status.
    """
    inputs = Inputs(spark, data_dir)
    return materialize(
        build_lead_cube(inputs.current(LEAD), inputs.statuses()), "revenue-cube"
    )


def top_cars_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cars by won budget within each model and month.

    One row for each of the top three cars; ties are broken by the lowest car id.
    """
    inputs = Inputs(spark, data_dir)
    return rank_cars_by_revenue(inputs.current(LEAD), inputs.current(CAR))


def car_rate_monthly(
    spark: SparkSession, data_dir: str, *, as_of: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Report the time-weighted average, minimum, maximum and closing list prices.

    One row per car and month in which it had a price.
    """
    return compute_monthly_weighted_rates(Inputs(spark, data_dir).history(CAR), as_of)


def rate_vs_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounts by comparing the manually entered daily rate with the list price at booking.

    One row per current lead; an unparseable rate or a missing or ambiguous car match yields null.
    """
    inputs = Inputs(spark, data_dir)
    return compute_discounts(inputs.current(LEAD), inputs.history(CAR))


def rental_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rentals with their extensions, which the CRM records as separate leads.

    One row per continuous rental period for a license and plate, identified by its first lead id.
    """
    return merge_contiguous_rentals(live_rentals(Inputs(spark, data_dir).current(LEAD)))
