"""Operators for querying SCD Type 2 history.

A load writes at most one version per id, so windows over one id's versions are bounded by the
number of loads, not by the size of the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetledger.functions.times import timestamp_lit, rounded_seconds_between
from fleetledger.operators.rows import first_per_key


def version_window() -> WindowSpec:
    """Return a window over each id's versions, oldest first."""
    return Window.partitionBy("id").orderBy("valid_from")


def valid_at(timestamp: Column) -> Column:
    """Return whether `timestamp` falls within the version's `[valid_from, valid_to)` period."""
    return (F.col("valid_from") <= timestamp) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    )


def latest_versions(history: DataFrame) -> DataFrame:
    """Return the version with the latest `valid_from` for each id."""
    return first_per_key(history, ["id"], [F.desc("valid_from")])


def current_versions(history: DataFrame) -> DataFrame:
    """Return each id's current version, if any, taking the latest if several are flagged."""
    return latest_versions(history.filter("is_current"))


def versions_at(history: DataFrame, moment: datetime) -> DataFrame:
    """Return a snapshot of the table as of `moment`, taking the latest of overlapping versions."""
    return latest_versions(history.filter(valid_at(timestamp_lit(moment))))


def loaded_before(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the versions whose `valid_from` is before `moment`."""
    return history.filter(F.col("valid_from") < timestamp_lit(moment))


def status_changes(lead_history: DataFrame) -> DataFrame:
    """Return one row per transition from a non-null status, including transitions to null.

    `dwell_seconds` is measured from the previous version, even if that version didn't change the
    status; use `spells` for total time in status. `from_model` is the previous version's car model.
    """
    window = version_window()
    lag_cols = {
        "from_status_id": F.lag("status_id").over(window),
        "from_model": F.lag("model").over(window),
        "previous_from": F.lag("valid_from").over(window),
    }
    transitions = lead_history.withColumns(lag_cols).select(
        F.col("id").alias("lead_id"),
        F.col("valid_from").alias("change_ts"),
        "from_status_id",
        F.col("status_id").alias("to_status_id"),
        rounded_seconds_between("previous_from", "valid_from").alias("dwell_seconds"),
        "from_model",
    )
    return transitions.filter(
        "from_status_id IS NOT NULL AND NOT from_status_id <=> to_status_id"
    )


def spells(lead_history: DataFrame) -> DataFrame:
    """Return one row per continuous period a lead spent in a status, treating null as a status."""
    window = version_window()
    row_number = F.row_number().over(window)
    spell_starts = lead_history.select(
        "id",
        "valid_from",
        "status_id",
        row_number.alias("place"),
        F.count("*").over(Window.partitionBy("id")).alias("places"),
        F.lag("status_id").over(window).alias("previous_status_id"),
    ).filter("place = 1 OR NOT status_id <=> previous_status_id")

    left_at = F.lead("valid_from").over(window)
    next_start_row = F.coalesce(F.lead("place").over(window), F.col("places") + 1)
    return spell_starts.select(
        F.col("id").alias("lead_id"),
        row_number.alias("spell_no"),
        "status_id",
        F.col("valid_from").alias("entered_at"),
        left_at.alias("left_at"),
        F.lead("status_id").over(window).alias("next_status_id"),
        rounded_seconds_between("valid_from", left_at).alias("seconds_in_status"),
        (next_start_row - F.col("place")).alias("versions"),
    )
