"""Lead filters and aggregations shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.values import sum_money
from fleetledger.operators.periods import add_date_span
from fleetledger.schema import LOST, WON


def live_rentals(leads: DataFrame) -> DataFrame:
    """Return leads that have a positive rental duration and are not lost."""
    return leads.filter("rental_end > rental_start").filter(
        ~F.col("status_id").eqNullSafe(LOST)
    )


def get_rentals_with_date_range(leads: DataFrame) -> DataFrame:
    """Return live rentals with the `first_day` and `last_day` of each rental period."""
    return add_date_span(live_rentals(leads), "rental_start", "rental_end")


def won(leads: DataFrame) -> DataFrame:
    return leads.filter(F.col("status_id") == WON)


def filter_won_leads_with_license(leads: DataFrame) -> DataFrame:
    """Return won leads with a non-empty license, whose exact value identifies the renter."""
    return won(leads).filter("license != ''")


def renters(leads: DataFrame) -> DataFrame:
    """Return the latest booking time, rental count and total spend for each renter."""
    return (
        filter_won_leads_with_license(leads)
        .groupBy("license")
        .agg(
            F.max("created_at").alias("last_booked"),
            F.count("*").alias("rentals"),
            sum_money("budget").alias("spend"),
        )
    )
