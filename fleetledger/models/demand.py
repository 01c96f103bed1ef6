"""Forecast rental demand per car model and date.

Near-term dates are already partly booked, so the forecast is a weighted sum of bookings on hand,
some of which will be cancelled, and the car model's recent demand level, which estimates bookings
still to come. Both coefficients vary by forecast horizon and are fitted on weekly snapshots of
historical bookings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.analytics.leads import get_rentals_with_date_range
from fleetledger.analytics.timeline import get_booking_validity_ranges
from fleetledger.dates import FORECAST_START
from fleetledger.functions.times import truncate_to_date, timestamp_lit
from fleetledger.models.common import ModelResult, report_metrics
from fleetledger.operators.periods import total_by_day
from fleetledger.operators.versions import current_versions, loaded_before
from fleetledger.schema import LEAD
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch, new_output_path, write_and_read

_LEVEL_DAYS = 28
_FORECAST_KEY = ["model", "weeks_ago", "usage_date"]


def _daily_counts(
    bookings: DataFrame, key_cols: list[str], first_day: Column, last_day: Column
) -> DataFrame:
    bounds = {
        "first_day": F.greatest("first_day", first_day),
        "last_day": F.least("last_day", last_day),
    }
    clipped = bookings.withColumns(bounds).filter("first_day <= last_day")
    return total_by_day(clipped, key_cols, "usage_date", "rentals")


def _build_forecast_features(
    known_history: DataFrame, start: Column, days: int, scratch: Scratch
) -> DataFrame:
    """Build point-in-time features per car model, origin (`weeks_ago`) and horizon (days `ahead`).

    The features are the rentals `booked` for the date and the recent daily demand `level`. The
    target, `outcome`, is the actual rental count for past dates. Covers every weekly origin since
    the first load and the first rental.
    """
    origin = F.date_sub(start, F.col("weeks_ago") * 7)

    def weeks_since(day: Column) -> Column:
        return F.datediff(start, day) / 7

    # Assign each booking to the past snapshots in which it was visible and within the horizon,
    # and to the current snapshot, which supplies the actuals for those forecasts.
    min_weeks_ago = F.ceil(
        weeks_since(F.least("last_view", "last_day", F.date_sub(start, 7)))
    ).cast("int")
    earliest_origin = F.greatest("first_view", F.date_sub("first_day", days - 1))
    max_weeks_ago = F.floor(weeks_since(earliest_origin)).cast("int")
    past_weeks = F.when(
        min_weeks_ago <= max_weeks_ago, F.sequence(min_weeks_ago, max_weeks_ago)
    ).otherwise(F.array())
    current_week = F.when(F.col("last_view").isNull(), F.array(F.lit(0))).otherwise(
        F.array()
    )
    snapshots = get_booking_validity_ranges(known_history).withColumn(
        "weeks_ago", F.explode(F.concat(current_week, past_weeks))
    )
    first_load = F.lit(
        known_history.agg(truncate_to_date(F.min("valid_from"))).first()[0]
    ).cast("date")
    window_start = F.when(
        F.col("weeks_ago") == 0, F.date_sub(first_load, _LEVEL_DAYS)
    ).otherwise(origin)
    counts, first_usage_date = scratch.hold_and_measure(
        _daily_counts(
            snapshots,
            ["model", "weeks_ago"],
            window_start,
            F.date_add(origin, days - 1),
        ),
        F.min("usage_date"),
    )
    first_usage_date = F.lit(first_usage_date).cast("date")

    actuals = (
        counts.filter("weeks_ago = 0")
        .filter(F.col("usage_date") < start)
        .drop("weeks_ago")
    )
    age_weeks = F.floor(weeks_since(F.date_add("usage_date", 1))).cast("int")
    trailing_totals = (
        actuals.withColumn(
            "weeks_ago",
            F.explode(F.sequence(age_weeks - _LEVEL_DAYS // 7 + 1, age_weeks)),
        )
        .groupBy("model", "weeks_ago")
        .agg(F.sum("rentals").alias("recent"))
    )
    n_weeks = F.floor(
        weeks_since(F.greatest(first_load, F.date_add(first_usage_date, 1)))
    ).cast("int")
    observed_days = F.least(
        F.lit(_LEVEL_DAYS), F.greatest(F.datediff(origin, first_usage_date), F.lit(1))
    )
    return (
        known_history.filter("model != ''")
        .select("model")
        .distinct()
        .withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.greatest(n_weeks, F.lit(0))))
        )
        .join(trailing_totals, ["model", "weeks_ago"], "left")
        .withColumn("ahead", F.explode(F.lit(list(range(days)))))
        .withColumn("usage_date", F.date_add(origin, "ahead"))
        .join(counts.withColumnRenamed("rentals", "booked"), _FORECAST_KEY, "left")
        .join(actuals, ["model", "usage_date"], "left")
        .fillna(0, ["recent", "booked", "rentals"])
        .withColumn("level", F.col("recent") / observed_days)
        .withColumn("outcome", F.when(F.col("usage_date") < start, F.col("rentals")))
        .select("model", "weeks_ago", "ahead", "booked", "level", "outcome")
    )


def _fit_pickup_coefficients(features: DataFrame, half_life: float) -> DataFrame:
    """Fit `outcome = booked * (1 + gain) + level * pickup` per horizon by weighted least squares.

    Weights combine time decay with inverse variance, taking the level as the variance of a count.
    Adding 1 to the diagonal (ridge regularization) keeps the system nonsingular and makes the
    forecast default to the booked count when there is no signal.
    """
    weight = f"pow(0.5, weeks_ago / {half_life:f}) / (1 + level)"

    def moment(left: str, right: str) -> Column:
        return F.expr(f"coalesce(sum(double({left}) * ({right}) * {weight}), 0)")

    booked_square = moment("booked", "booked") + 1
    level_square = moment("level", "level") + 1
    booked_residual, level_residual = (
        moment(name, "outcome - booked") for name in ("booked", "level")
    )
    cross_term = moment("booked", "level")
    determinant = booked_square * level_square - cross_term * cross_term
    return (
        features.filter("outcome IS NOT NULL")
        .groupBy("ahead")
        .agg(
            (
                (booked_residual * level_square - level_residual * cross_term)
                / determinant
            ).alias("gain"),
            (
                (level_residual * booked_square - booked_residual * cross_term)
                / determinant
            ).alias("pickup"),
        )
    )


def forecast_demand(
    lead_history: DataFrame,
    output_dir: str,
    start: datetime = FORECAST_START,
    days: int = 14,
    half_life: float = 8,
) -> ModelResult:
    """Forecast `days` dates from data loaded before `start` (midnight) and join the actuals.

    Trains on all earlier weeks, with weights halving every `half_life` weeks. Writes the forecast
    and error metrics, including a naive baseline of actuals lagged by `days`, to `output_dir`,
    which must be a new directory.
    """
    start_date = truncate_to_date(timestamp_lit(start))
    known_history = loaded_before(lead_history, start).drop("valid_to", "is_current")
    rentals = get_rentals_with_date_range(current_versions(lead_history))
    with Scratch(lead_history.sparkSession) as scratch:
        features = scratch.hold(
            _build_forecast_features(known_history, start_date, days, scratch)
        )
        actuals = scratch.hold(
            _daily_counts(
                rentals,
                ["model"],
                F.date_sub(start_date, days),
                F.date_add(start_date, days - 1),
            )
        )
        baseline = actuals.selectExpr(
            "model", f"usage_date + {days:d} usage_date", "rentals earlier"
        )
        forecast = (
            features.filter("weeks_ago = 0")
            .join(_fit_pickup_coefficients(features, half_life), "ahead", "left")
            .withColumn("usage_date", F.date_add(start_date, "ahead"))
            .join(actuals, ["model", "usage_date"], "left")
            .join(baseline, ["model", "usage_date"], "left")
            .fillna(0, ["gain", "pickup", "rentals", "earlier"])
            .selectExpr(
                "model",
                "usage_date",
                "rentals AS actual",
                "greatest(booked * (1 + gain) + level * pickup, 0) AS forecast",
                "earlier",
            )
        )
        forecast = write_and_read(forecast, f"{output_dir}/forecast")
    metrics = forecast.agg(
        F.expr("sum(actual) AS rentals"),
        F.expr("sum(abs(forecast - actual)) AS absolute_error"),
        F.expr("sum(abs(earlier - actual)) AS absolute_error_of_repeating"),
    )
    return ModelResult(forecast.drop("earlier"), report_metrics(metrics, output_dir))


def fleet_demand_forecast(
    spark: SparkSession, data_dir: str, *, as_of: datetime = FORECAST_START
) -> DataFrame:
    """Return two weeks of forecast and actual daily rentals per car model."""
    history = Inputs(spark, data_dir).history(LEAD)
    return forecast_demand(
        history, new_output_path(spark, "fleet-demand-forecast"), as_of
    ).rows
