"""Estimate the typical price of a rental.

The model is a rate card: a base price per started day, multiplied by one factor each for car model,
rental length and renter account. Factors are fitted sequentially to the median residual, which is
robust to outliers such as budgets that are 100 times too large. The rate card includes every factor
level, with stronger shrinkage for levels that have fewer rentals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.dates import TRAINING_END
from fleetledger.functions.text import trim_and_lower, normalize_alphanumeric
from fleetledger.functions.times import (
    SECONDS_PER_DAY,
    exact_seconds_between,
    timestamp_lit,
)
from fleetledger.models.common import ModelResult, report_metrics
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.rows import scalar_aggregate, union_by_name
from fleetledger.schema import LEAD
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch, new_output_path, write_and_read

# Factors are fitted in this order.
_BASE = "base"
_FACTORS = (_BASE, "car_model", "length_band", "account")

# The variance of the median of n normal samples is this constant * IQR^2 / n.
_MEDIAN_VARIANCE = 0.86


def priceable_rentals(leads: DataFrame) -> DataFrame:
    """Return leads with a valid rental period, with their days (rounded up) and factor levels."""
    days = F.ceil(
        exact_seconds_between("rental_start", "rental_end").cast("double")
        / SECONDS_PER_DAY
    )
    return leads.filter("rental_end > rental_start").select(
        F.col("id").alias("lead_id"),
        "created_at",
        "budget",
        days.alias("days"),
        trim_and_lower("model").alias("car_model"),
        F.floor(F.log2(days + 1)).cast("string").alias("length_band"),
        normalize_alphanumeric("license").alias("account"),
    )


def _add_factor_effect(
    rentals: DataFrame, rate_card: DataFrame, factor: str
) -> DataFrame:
    """Add the factor's effect to `log_price`, using 0 for levels missing from the rate card."""
    effects = rate_card.filter(F.col("factor") == factor).selectExpr(
        f"level AS {factor}", "effect"
    )
    if factor == _BASE:
        with_effect = rentals.withColumn(
            "effect", scalar_aggregate(effects, F.max("effect"))
        )
    else:
        with_effect = skew_safe_join(rentals, effects, [factor], "left")
    return with_effect.withColumn(
        "log_price", F.expr("log_price + coalesce(effect, 0)")
    ).drop("effect")


def _shrink_effects(level_stats: DataFrame) -> DataFrame:
    """Compute each level's `effect` as its median times `n / (n + k)`, given `n` rentals.

    `k` is the ratio of per-rental noise variance to true between-level variance, both estimated
    from levels with at least three rentals. A factor with little explanatory power shrinks to near 0.
    """
    within_var = F.expr("try_divide(sum(rentals * noise), sum(rentals))")
    between_var = F.expr(
        "try_divide(sum(rentals * median * median - noise), sum(rentals))"
    )
    ratio = F.coalesce(
        F.try_divide(within_var, F.greatest(between_var, within_var / 1000)), F.lit(1)
    )
    k = scalar_aggregate(level_stats.filter("rentals >= 3"), ratio)
    effect = F.col("median") * F.col("rentals") / (F.col("rentals") + k)
    return level_stats.select("factor", "level", effect.alias("effect"), "rentals")


def fit_rate_card(rentals: DataFrame, path: str) -> DataFrame:
    """Fit the rate card on rentals with a positive budget, save it and return the saved copy."""
    rentals = rentals.filter("budget > 0").withColumn("log_price", F.log("days"))
    quartiles = F.expr(
        "percentile_approx(ln(budget) - log_price, array(0.25, 0.5, 0.75), 1000)"
    )
    with Scratch(rentals.sparkSession) as scratch:
        factor_effects = []
        for factor in _FACTORS:
            level = F.lit("all") if factor == _BASE else F.col(factor)
            level_stats = scratch.hold(
                rentals.groupBy(
                    F.lit(factor).alias("factor"), level.alias("level")
                ).agg(
                    quartiles[1].alias("median"),
                    (_MEDIAN_VARIANCE * (quartiles[2] - quartiles[0]) ** 2).alias(
                        "noise"
                    ),
                    F.count("*").alias("rentals"),
                )
            )
            raw_effects = level_stats.selectExpr(
                "factor", "level", "median AS effect", "rentals"
            )
            factor_effects.append(
                raw_effects
                if factor == _BASE
                else scratch.hold(_shrink_effects(level_stats))
            )
            rentals = _add_factor_effect(rentals, factor_effects[-1], factor)
        return write_and_read(union_by_name(factor_effects), path)


def predict_budgets(rentals: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Predict each rental's price from the rate card, ignoring its own budget and daily rate."""
    rentals = rentals.withColumn("log_price", F.log("days"))
    for factor in _FACTORS:
        rentals = _add_factor_effect(rentals, rate_card, factor)
    return rentals.selectExpr("lead_id", "budget", "exp(log_price) AS predicted_budget")


def price_new_leads(
    leads: DataFrame, output_dir: str, cutoff: datetime = TRAINING_END
) -> ModelResult:
    """Train on leads created before `cutoff` and predict prices for later leads.

    Writes the rate card, predictions and error metrics, including a median-budget baseline, to
    `output_dir`, which must be a new directory.
    """
    is_train = F.col("created_at") < timestamp_lit(cutoff)
    with Scratch(leads.sparkSession) as scratch:
        rentals = scratch.hold(priceable_rentals(leads))
        rate_card = fit_rate_card(rentals.filter(is_train), f"{output_dir}/model")
        predictions = write_and_read(
            predict_budgets(rentals.filter(~is_train), rate_card),
            f"{output_dir}/prices",
        )

        train_df = rentals.filter(is_train).filter("budget > 0")
        median_budget = scalar_aggregate(
            train_df, F.expr("percentile_approx(double(budget), 0.5)")
        )
        eval_df = predictions.filter("budget > 0").withColumn("usual", median_budget)
        metrics = eval_df.agg(
            F.expr("count(*) AS leads"),
            F.expr(
                "percentile_approx(abs(predicted_budget / budget - 1), 0.5) AS median_error"
            ),
            F.expr(
                "percentile_approx(abs(usual / budget - 1), 0.5) AS median_error_of_flat_guess"
            ),
        )
        return ModelResult(predictions, report_metrics(metrics, output_dir))


def rental_budget_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = TRAINING_END
) -> DataFrame:
    """Predict the price of each recent rental, for imputing or validating its budget.

    Returns one row per current lead that has a rental period and was created after the training
    period.
    """
    leads = Inputs(spark, data_dir).current(LEAD)
    return price_new_leads(
        leads, new_output_path(spark, "rental-budget-model"), as_of
    ).rows
