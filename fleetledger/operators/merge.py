"""Change detection for merging a batch into a keyed table.

Each operator returns only the rows to write, so write cost scales with the size of the change
rather than the size of the table. Merges are idempotent: reapplying a batch yields no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.columns import ColumnOrName
from fleetledger.functions.compare import exact_comparison_struct
from fleetledger.operators.rows import first_per_key, union_by_name


def _filter_against_stored(
    df: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    stored_value: Column,
    skip_condition: Column,
) -> DataFrame:
    """Anti-join against `stored` on the key and `skip_condition`.

    The condition can reference `stored_value` as the column `_held`.
    """
    stored_values = stored.select(
        *(F.col(name).alias(f"_key_{name}") for name in key_cols),
        stored_value.alias("_held"),
    )
    keys_match = F.expr(" AND ".join(f"`{name}` = `_key_{name}`" for name in key_cols))
    return df.join(stored_values, keys_match & skip_condition, "left_anti")


def find_new_rows(
    stored: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first row, sorted by `order_by`, for each key not already in `stored`."""
    combined = union_by_name(
        [batch, stored.select(*key_cols, F.lit(True).alias("_stored"))]
    )
    first_rows = first_per_key(combined, key_cols, [F.desc("_stored"), *order_by])
    return first_rows.filter("_stored IS NULL").drop("_stored")


def find_changed_rows(
    stored: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return rows that are new or differ in `compare_cols`. `batch` must have one row per key."""
    state = exact_comparison_struct(compare_cols)
    return _filter_against_stored(
        batch, stored, key_cols, state, state == F.col("_held")
    )


def get_latest_changes(
    stored: DataFrame,
    records: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compute the net changes from upserting several runs in sequence, in a single pass.

    `records` must have one row per key and `load_date`. Returns each key's latest record that
    differs from its predecessor; the earliest record is compared with the stored row.
    """
    state = exact_comparison_struct(compare_cols)
    has_changed = (
        F.lag(state).over(Window.partitionBy(*key_cols).orderBy("load_date")) != state
    )
    changes = records.withColumn("_moved", has_changed).filter("_moved IS NOT FALSE")
    latest = first_per_key(changes, key_cols, [F.desc("load_date")])

    stored_value = F.struct(state.alias("state"), "load_date")
    load_date_unchanged = F.expr("_moved IS NULL OR load_date = _held.load_date")
    is_unchanged = (state == F.col("_held.state")) & load_date_unchanged
    return _filter_against_stored(
        latest, stored, key_cols, stored_value, is_unchanged
    ).drop("_moved")


def find_higher_ranked_rows(
    stored: DataFrame, batch: DataFrame, key_cols: Sequence[str], rank: Column
) -> DataFrame:
    """Return each key's row with the highest `rank`, unless the stored row ranks at least as high.

    The merge result is independent of the order in which batches arrive.
    """
    top_ranked = first_per_key(batch, key_cols, [rank.desc()])
    return _filter_against_stored(
        top_ranked, stored, key_cols, rank, rank <= F.col("_held")
    )


def find_primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row count as `n`."""
    has_null_key = " OR ".join(f"`{name}` IS NULL" for name in key_cols)
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("n"))
        .filter(f"n > 1 OR {has_null_key}")
    )
