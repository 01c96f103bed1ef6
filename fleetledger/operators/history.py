"""Operators for merging snapshots into SCD Type 2 history, and for rebuilding and compacting it."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.compare import exact_comparison_struct, null_filled_struct
from fleetledger.operators.rows import first_per_key, union_by_name
from fleetledger.operators.versions import current_versions, version_window
from fleetledger.schema import Columns


class HistoryMerge(NamedTuple):
    """Merge result: closed and new rows to write (`versions`) and late records (`too_old`)."""

    versions: DataFrame
    too_old: DataFrame


def deduplicate_per_run(snapshots: DataFrame) -> DataFrame:
    """Keep the first record ingested for each id and run, dropping records with a null id."""
    return first_per_key(
        snapshots.filter("id IS NOT NULL"), ["id", "run_ts"], ["record_no"]
    )


def merge_history(
    history: DataFrame, records: DataFrame, tracked_cols: Columns
) -> HistoryMerge:
    """Merge any number of runs into a history in one pass, as if applied in `run_ts` order.

    `records` must have one row per id and `run_ts`. A record is applied only if its run is after
    the id's latest version. If its null-filled tracked columns differ from the previous version's,
    it closes that version and opens a new one at the same time. Ids missing from a run stay open.

    `history` only needs to contain the ids in `records`. Closed versions, which make up most of it,
    are read for just two narrow columns and are never rewritten.
    """
    latest_starts = history.groupBy("id").agg(
        F.max("valid_from").alias("newest_version")
    )
    late_records = records.join(latest_starts, "id").filter("run_ts <= newest_version")

    incoming = records.selectExpr(
        "id",
        *tracked_cols,
        "run_ts AS valid_from",
        "run_ts AS load_date",
        "true AS _offered",
    )
    closed = history.filter("NOT is_current").select("id", "valid_from", "is_current")
    existing = union_by_name([history.filter("is_current"), closed]).withColumn(
        "_offered", F.lit(False)
    )
    high_watermark = F.max(F.expr("IF(_offered, NULL, valid_from)")).over(
        Window.partitionBy("id")
    )
    timeline = (
        union_by_name([existing, incoming])
        .withColumn("_reached", high_watermark)
        .filter("IF(_offered, _reached IS NULL OR valid_from > _reached, is_current)")
        .drop("_reached")
    )

    state = null_filled_struct(tracked_cols)
    window = version_window()
    changes = timeline.withColumn(
        "_same", state.eqNullSafe(F.lag(state).over(window))
    ).filter("NOT (_offered AND _same)")
    descending_window = Window.partitionBy("id").orderBy(F.desc("valid_from"))
    later_versions_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_valid_from = F.min(F.when(F.col("_offered"), F.col("valid_from"))).over(
        later_versions_window
    )
    versions = (
        changes.withColumn("valid_to", next_valid_from)
        .filter("_offered OR valid_to IS NOT NULL")
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop("_offered")
    )
    return HistoryMerge(versions, late_records)


def preview_merge(
    history: DataFrame, records: DataFrame, tracked_cols: Columns
) -> DataFrame:
    """Return the records (one per id) that a merge would insert as new versions.

    Each row includes the change type, the changed columns and the start of the version it closes.
    """
    state = null_filled_struct(tracked_cols)
    current = current_versions(history).select(
        "id", F.col("valid_from").alias("closes_valid_from"), state.alias("_old")
    )
    changed_cols = (
        F.when(F.col("_new")[name] != F.col("_old")[name], name)
        for name in sorted(tracked_cols)
    )
    has_current = F.col("_old").isNotNull()
    return (
        records.withColumn("_new", state)
        .join(current, "id", "left")
        .filter("NOT _new <=> _old")
        .withColumn("kind", F.when(has_current, "changed").otherwise("new"))
        .withColumn(
            "changed_columns", F.when(has_current, F.concat_ws(",", *changed_cols))
        )
        .drop("_old", "_new")
    )


def build_history_from_observations(
    observations: DataFrame, tracked_cols: Columns
) -> DataFrame:
    """Build a gapless history from unordered observations, one per id and `valid_from`."""
    state = null_filled_struct(tracked_cols)
    window = version_window()
    return (
        observations.withColumn("_same", state.eqNullSafe(F.lag(state).over(window)))
        .filter("NOT _same")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop("_same")
    )


def compact_history(history: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Merge contiguous versions that have identical values in `compare_cols`.

    A merged row takes `valid_from` and `load_date` from its first version and all other columns
    from its last; `versions` is the number merged. Versions with a gap or overlap are not merged.
    """
    state = exact_comparison_struct(compare_cols)
    window = version_window()
    merges_with_next = (F.col("valid_to") == F.lead("valid_from").over(window)) & (
        state == F.lead(state).over(window)
    )
    flagged = history.withColumns(
        {
            "_ends": ~merges_with_next.eqNullSafe(True),
            "_place": F.row_number().over(window),
        }
    ).withColumn("_begins", F.lag("_ends", 1, True).over(window))

    group_start = F.when(
        F.col("_begins"), F.struct("valid_from", "load_date", "_place")
    )
    merged = flagged.withColumn(
        "_first", F.last(group_start, ignorenulls=True).over(window)
    )
    return (
        merged.filter("_ends")
        .withColumns(
            {
                "valid_from": F.col("_first.valid_from"),
                "load_date": F.col("_first.load_date"),
                "versions": F.expr("bigint(_place - _first._place + 1)"),
            }
        )
        .select(*history.columns, "versions")
    )


def compute_period_corrections(history: DataFrame) -> DataFrame:
    """Return corrected `valid_to` and `is_current` values for versions where either is wrong.

    Each version should end when the id's next one starts. Only the last should be open and current.
    """
    periods = history.withColumn("_end", F.lead("valid_from").over(version_window()))
    invalid = periods.filter("NOT valid_to <=> _end OR is_current != (_end IS NULL)")
    return invalid.selectExpr(
        "id", "valid_from", "_end AS valid_to", "_end IS NULL AS is_current"
    )


def apply_corrections(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the output of `compute_period_corrections`, flagging updated versions as `repaired`."""
    fixes = corrections.selectExpr(
        "id", "valid_from", "struct(valid_to, is_current) AS _fix"
    )
    period = F.expr("coalesce(_fix, struct(valid_to, is_current))")
    return (
        history.join(fixes, ["id", "valid_from"], "left")
        .withColumns(
            {"valid_to": period["valid_to"], "is_current": period["is_current"]}
        )
        .select(*history.columns, F.col("_fix").isNotNull().alias("repaired"))
    )
