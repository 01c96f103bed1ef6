"""Time period operators that scale linearly regardless of period length or overlap.

Periods are first reduced to change points by a map-side aggregation. A window over an entire key
then processes about one row per calendar date, so a skewed key with a third of all periods is no
slower than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.times import (
    truncate_to_date,
    date_sequence,
    epoch_microseconds,
    last_day_before,
    start_of_day,
)
from fleetledger.operators.joins import force_sort_merge_join, skew_safe_join
from fleetledger.operators.rows import scalar_aggregate


def add_date_span(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Add `first_day` and `last_day`, dropping rows whose period covers no dates."""
    nonempty_periods = df.filter(F.col(end_col) > F.col(start_col))
    bounds = {
        "first_day": truncate_to_date(start_col),
        "last_day": last_day_before(end_col),
    }
    return nonempty_periods.withColumns(bounds).filter("first_day <= last_day")


def explode_days(spans: DataFrame, day_col: str) -> DataFrame:
    """Explode each span into one row per date from `first_day` to `last_day`, inclusive."""
    return spans.withColumn(day_col, F.explode(date_sequence("first_day", "last_day")))


def total_by_span(
    spans: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count and sum overlapping date spans without exploding them into days.

    Input and output spans run from `first_day` to `last_day` inclusive; a null `last_day` is
    open-ended. Each output row is a maximal span over which a key's totals are constant, starting
    from the key's first date. Gaps have a count of 0. Values in `sums` must not be null.
    """
    measures = {count_col: F.lit(1), **(sums or {})}
    boundaries = spans.select(
        *key_cols,
        *(measure.alias(name) for name, measure in measures.items()),
        F.expr("stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, sign)"),
    ).filter("day IS NOT NULL")
    deltas = (
        boundaries.groupBy(*key_cols, "day")
        .agg(
            *(
                F.expr(f"sum(IF(sign > 0, `{name}`, -`{name}`)) `{name}`")
                for name in measures
            )
        )
        .filter(" OR ".join(f"`{name}` != 0" for name in measures))
    )
    running_window = Window.partitionBy(*key_cols).orderBy("day")
    return deltas.select(
        *key_cols,
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(running_window), 1).alias("last_day"),
        *(F.sum(name).over(running_window).alias(name) for name in measures),
    )


def total_by_day(
    spans: DataFrame,
    key_cols: Sequence[str],
    day_col: str,
    count_col: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Explode `total_by_span` to one row per key and covered date. Spans must not be open-ended."""
    covered = total_by_span(spans, key_cols, count_col, sums).filter(
        F.col(count_col) > 0
    )
    return explode_days(covered, day_col).select(
        day_col, *key_cols, count_col, *(sums or {})
    )


def merge_periods(
    periods: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    agg_funcs: Mapping[str, str],
) -> DataFrame:
    """Merge each key's overlapping, nested and adjacent periods (gaps and islands).

    `agg_funcs` maps additional columns to `min`, `max` or `sum`. Periods are merged in stages: by
    start time, then by start date, then across the key. This shrinks a skewed key before a single
    task has to process all of it.
    """
    agg_exprs = [
        F.expr(f"{func}(`{name}`) `{name}`")
        for name, func in {end_col: "max", **agg_funcs}.items()
    ]

    def merge_within(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start_col)
        max_previous_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("_breaks", F.col(start_col) > max_previous_end)
            .withColumn("_island", F.count_if("_breaks").over(window))
            .groupBy(*partition_cols, "_island")
            .agg(F.min(start_col).alias(start_col), *agg_exprs)
        )

    by_start = periods.groupBy(*key_cols, start_col).agg(*agg_exprs)
    by_day = merge_within(
        by_start.withColumn("_day", truncate_to_date(start_col)), [*key_cols, "_day"]
    )
    return merge_within(by_day, key_cols).drop("_island")


def daily_peaks(
    periods: DataFrame, key_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the maximum concurrency (`peak`) per key and `day`, and its first time (`peak_at`).

    Periods are half-open. A sweep line processes each date independently, starting from 0. A second
    sweep over the daily summaries adds each date's opening count and fills in the dates on which
    no period starts or ends.
    """
    deltas = (
        periods.selectExpr(
            *key_cols, f"stack(2, `{start_col}`, 1, `{end_col}`, -1) AS (time, step)"
        )
        .groupBy(*key_cols, "time")
        .agg(F.sum("step").alias("step"))
        .withColumn("first_day", truncate_to_date("time"))
    )
    intraday_window = Window.partitionBy(*key_cols, "first_day").orderBy("time")
    summaries = (
        deltas.withColumn("fall", -F.sum("step").over(intraday_window))
        .groupBy(*key_cols, "first_day")
        .agg(
            F.sum("step").alias("net"),
            F.min("time").alias("first_step"),
            F.min(F.struct("fall", "time")).alias("highest"),
        )
    )
    running_window = Window.partitionBy(*key_cols).orderBy("first_day")
    daily_counts = summaries.withColumns(
        {
            "closing": F.sum("net").over(running_window),
            "last_day": F.coalesce(
                F.date_sub(F.lead("first_day").over(running_window), 1), "first_day"
            ),
        }
    )

    opening_count = F.col("closing") - F.col("net")
    max_increase = -F.col("highest.fall")
    day_start = start_of_day("day")
    has_no_events = F.col("day") > F.col("first_day")
    peaks_at_start = (F.col("first_step") > day_start) & (max_increase <= 0)
    peak = (
        F.when(has_no_events, F.col("closing"))
        .when(peaks_at_start, opening_count)
        .otherwise(opening_count + max_increase)
    )
    peak_at = F.when(has_no_events | peaks_at_start, day_start).otherwise(
        F.col("highest.time")
    )
    days = explode_days(daily_counts, "day")
    return days.select(
        *key_cols, "day", peak.alias("peak"), peak_at.alias("peak_at")
    ).filter("peak > 0")


def find_overlapping_pairs(
    periods: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    id_col: str,
) -> DataFrame:
    """Return each key's unique pairs of overlapping periods as structs `earlier` and `later`.

    Periods are half-open, and the later one of a pair starts inside the earlier one. This is a
    binned range join: each period is assigned to the few cells it intersects on a time grid sized
    to its duration, and each start time is matched to one cell on every grid in use. Most periods
    that share a cell overlap, so cost scales with the number of pairs regardless of period length.
    """
    first_micros = epoch_microseconds(start_col)
    last_micros = epoch_microseconds(end_col) - 1
    # Cells are 2^_grid microseconds wide (..., 2 minutes, 38 hours, 4 years, ...).
    # Each period uses the grid on which its duration is between 1/16 of a cell and 64 cells.
    grid = F.greatest(
        F.floor((F.log2(last_micros - first_micros + 1) - 3) / 10) * 10 + 7, F.lit(0)
    ).cast("int")
    period = F.struct(*(name for name in periods.columns if name not in key_cols))
    indexed = periods.select(
        *key_cols,
        period.alias("period"),
        first_micros.alias("first"),
        last_micros.alias("last"),
        grid.alias("_grid"),
    )
    covered_cells = indexed.selectExpr(
        *key_cols,
        "period AS earlier",
        "_grid",
        "explode(sequence(first >> _grid, last >> _grid)) _cell",
    )
    start_cells = (
        indexed.withColumn("grids", scalar_aggregate(indexed, F.collect_set("_grid")))
        .withColumn("_grid", F.explode("grids"))
        .selectExpr(*key_cols, "period AS later", "_grid", "first >> _grid AS _cell")
    )
    overlap_condition = F.expr(
        f"(earlier.`{start_col}`, earlier.`{id_col}`) < (later.`{start_col}`, later.`{id_col}`)"
        f" AND later.`{start_col}` < earlier.`{end_col}`"
    )
    join_keys = [*key_cols, "_grid", "_cell"]
    pairs = skew_safe_join(
        covered_cells,
        force_sort_merge_join(start_cells),
        join_keys,
        also=overlap_condition,
    )
    return pairs.drop("_grid", "_cell")
