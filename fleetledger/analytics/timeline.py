"""Point-in-time and change-tracking reports built from the history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.analytics.leads import get_rentals_with_date_range
from fleetledger.functions.compare import exact_comparison_struct
from fleetledger.functions.times import (
    truncate_to_date,
    month_sequence,
    last_instant_before,
    start_of_day,
    truncate_to_month,
    format_timestamp,
)
from fleetledger.operators.joins import lookup_as_of
from fleetledger.operators.periods import total_by_day
from fleetledger.operators.rows import (
    deduplicate_records,
    first_per_key,
    scalar_aggregate,
    union_by_name,
)
from fleetledger.operators.versions import version_window
from fleetledger.schema import CAR, CLIENT, LEAD, TIME, Columns
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize


def get_month_start_versions(history: DataFrame) -> DataFrame:
    """Return the version of each id that was valid at each month start (`as_of`).

    Covers the month after the first load through the month after the last load.
    """
    next_month = F.add_months(truncate_to_month("valid_from"), 1)
    month_bounds = F.struct(
        F.min(next_month).alias("first"), F.max(next_month).alias("last")
    )
    first_month = F.greatest(
        F.add_months(truncate_to_month(last_instant_before("valid_from")), 1),
        "_months.first",
    )
    last_month = F.least(
        truncate_to_month(last_instant_before("valid_to")), "_months.last"
    )
    monthly_versions = (
        history.withColumn("_months", scalar_aggregate(history, month_bounds))
        .withColumns({"_first": first_month, "_last": last_month})
        .select(
            *history.columns,
            F.explode(month_sequence("_first", "_last")).alias("as_of"),
        )
    )
    latest = first_per_key(monthly_versions, ["as_of", "id"], [F.desc("valid_from")])
    return latest.withColumn("as_of", start_of_day("as_of"))


def join_dimensions_as_of(
    leads: DataFrame, car_history: DataFrame, client_history: DataFrame
) -> DataFrame:
    """Join each lead to its car by plate and its client by license, as of the rental start."""
    lead_keys = leads.selectExpr(
        "id AS lead_id",
        "coalesce(rental_start, created_at) AS as_of",
        "plate",
        "license",
    )
    car_columns = {"car_id": "id", "car_dailyrate": "dailyrate"}
    client_columns = {"client_id": "id", "client_name": "client_name"}
    with_car = lookup_as_of(
        lead_keys, car_history, "plate", "as_of", car_columns
    ).selectExpr(
        "lead_id", "as_of", "license", "held_by_ids AS car_matches", *car_columns
    )
    return lookup_as_of(
        with_car, client_history, "license", "as_of", client_columns
    ).selectExpr(
        "lead_id",
        "as_of",
        "car_matches",
        *car_columns,
        "held_by_ids AS client_matches",
        *client_columns,
    )


def extract_field_changes(history: DataFrame, columns: Columns) -> DataFrame:
    """Return one row per version and changed column, with the old and new values as strings.

    Each version is compared with the previous one using exact, null-safe equality.
    """

    def build_change_struct(name: str, data_type: str) -> Column:
        old = F.col(f"_old.{name}")
        new = F.col(f"_new.{name}")
        old_text, new_text = (
            format_timestamp(v) if data_type == TIME else v.cast("string")
            for v in (old, new)
        )
        change = F.struct(
            F.lit(name).alias("column_name"),
            old_text.alias("old_value"),
            new_text.alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), change)

    changes = F.array(
        *(build_change_struct(name, data_type) for name, data_type in columns.items())
    )
    # Build the struct after the shuffle and drop its source columns to avoid carrying values twice.
    states = history.repartition("id").select(
        "id", "valid_from", exact_comparison_struct(columns).alias("_new")
    )
    return (
        states.withColumn("_old", F.lag("_new").over(version_window()))
        .filter("_old IS NOT NULL")
        .select("id", F.col("valid_from").alias("change_ts"), F.inline(changes))
        .filter("column_name IS NOT NULL")
    )


def build_event_time_states(
    lead_history: DataFrame, lead_snapshots: DataFrame
) -> DataFrame:
    """Return lead states by `updated_at`, with first/last seen times and observation counts."""
    state_exprs = (
        "id AS lead_id",
        "updated_at AS effective_from",
        "status_id",
        "budget",
    )
    # History rows win ties because their record number is null and nulls sort first.
    earliest_expr = "struct(seen, record_no, status_id, budget)"
    history_rows = lead_history.selectExpr(
        *state_exprs, "valid_from AS seen", "bigint(NULL) AS record_no"
    )
    snapshot_rows = deduplicate_records(
        lead_snapshots.filter("id IS NOT NULL")
    ).selectExpr(*state_exprs, "run_ts AS seen", "record_no")

    def to_states(observations: DataFrame) -> DataFrame:
        summary_exprs = (
            f"{earliest_expr} AS earliest",
            "seen AS last_seen",
            "1L AS sightings",
        )
        return observations.selectExpr("lead_id", "effective_from", *summary_exprs)

    def aggregate_states(states: DataFrame) -> DataFrame:
        return states.groupBy("lead_id", "effective_from").agg(
            F.min("earliest").alias("earliest"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )

    # Pre-aggregate repeated snapshot records so history needs only one shuffle, by lead.
    by_lead = union_by_name(
        [to_states(history_rows), aggregate_states(to_states(snapshot_rows))]
    ).repartition("lead_id")
    states = aggregate_states(by_lead).withColumn("first_seen", F.col("earliest.seen"))
    newest_first = Window.partitionBy("lead_id").orderBy(F.desc("effective_from"))
    return states.select(
        "lead_id",
        "effective_from",
        F.lag("effective_from").over(newest_first).alias("effective_to"),
        "earliest.status_id",
        "earliest.budget",
        "first_seen",
        "last_seen",
        "sightings",
        (F.min("first_seen").over(newest_first) < F.col("first_seen")).alias(
            "out_of_order"
        ),
    )


def get_booking_validity_ranges(lead_history: DataFrame) -> DataFrame:
    """Return booking versions with the dates on which each was its lead's latest as of 00:00.

    The range is `first_view` to `last_view` inclusive. `last_view` is null for the latest version.
    """
    superseded_at = F.lead("valid_from").over(version_window())
    validity_columns = {
        "first_view": F.date_add(
            truncate_to_date(last_instant_before("valid_from")), 1
        ),
        "last_view": truncate_to_date(last_instant_before(superseded_at)),
    }
    return get_rentals_with_date_range(lead_history.withColumns(validity_columns))


def count_bookings_by_lead_time(
    lead_history: DataFrame, days_ahead: Sequence[int] = (0, 1, 7, 14, 28)
) -> DataFrame:
    """Count the bookings known `days_ahead` days in advance, per rental date and model.

    For each lead time, a version contributes to one contiguous date range, so the ranges are
    aggregated before being exploded into days.
    """
    last_load_date = scalar_aggregate(
        lead_history, truncate_to_date(F.max("valid_from"))
    )
    bookings = get_booking_validity_ranges(lead_history).withColumn(
        "days_ahead", F.explode(F.lit(list(days_ahead)))
    )
    ranges = bookings.select(
        "model",
        "days_ahead",
        F.greatest("first_day", F.date_add("first_view", "days_ahead")).alias(
            "first_day"
        ),
        F.least(
            "last_day",
            F.date_add(F.coalesce("last_view", last_load_date), "days_ahead"),
        ).alias("last_day"),
    ).filter("first_day <= last_day")
    return total_by_day(ranges, ["model", "days_ahead"], "usage_date", "bookings")


def leads_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot leads at the start of each month for reproducible month-end reporting.

    Returns one row per month start and lead, materialized with one partition per month.
    """
    versions = get_month_start_versions(Inputs(spark, data_dir).history(LEAD))
    report_columns = (
        "status_id",
        "plate",
        "license",
        "rental_start",
        "rental_end",
        "budget",
    )
    report = versions.selectExpr(
        "as_of", "id AS lead_id", "valid_from", *report_columns
    )
    return materialize(report, "leads-as-of", "as_of")


def fact_rentals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rentals to cars and clients with point-in-time joins on plate and license.

    Returns one row per current lead, with match counts. Ids are set only for unique matches.
    """
    inputs = Inputs(spark, data_dir)
    return join_dimensions_as_of(
        inputs.current(LEAD), inputs.history(CAR), inputs.history(CLIENT)
    )


def lead_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of lead changes, with old and new values, for resolving disputes.

    Returns one row per lead, version and changed column. `updated_at` is excluded because it
    changes with every edit.
    """
    tracked_columns = {
        name: data_type
        for name, data_type in LEAD.attributes.items()
        if name != "updated_at"
    }
    changes = extract_field_changes(
        Inputs(spark, data_dir).history(LEAD), tracked_columns
    )
    return changes.withColumnRenamed("id", "lead_id")


def event_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild lead history in event-time order, regardless of load order.

    Returns one row per lead and `updated_at`. `out_of_order` flags states that arrived after a
    newer one.
    """
    inputs = Inputs(spark, data_dir)
    return build_event_time_states(inputs.history(LEAD), inputs.snapshots(LEAD))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings on hand 28, 14, 7, 1 and 0 days before each rental date.

    Returns one row per date, model and lead time, counting only data loaded by that point.
    """
    return count_bookings_by_lead_time(Inputs(spark, data_dir).history(LEAD))
