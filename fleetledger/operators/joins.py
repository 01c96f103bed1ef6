"""Joins on business keys that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.rows import first_per_key
from fleetledger.operators.versions import valid_at


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. An input just grouped by the join key, such as a lookup
    table, silently disables this. A null-safe comparison is partitioned differently, which forces
    separate shuffles for the join. Spark may still broadcast a side that is small at runtime.

    Null keys match each other; filter them from one side to prevent this. `also` is an additional
    join condition. The result keeps the key columns of `left`.
    """
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    if also is not None:
        condition &= also
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def force_sort_merge_join(exploded_df: DataFrame) -> DataFrame:
    """Hint that the next join on this DataFrame should be a sort-merge join.

    Spark estimates size from the row count before an explode, so its broadcast check is unreliable.
    """
    return exploded_df.hint("merge")


def _left_join_on_nonempty_key(
    df: DataFrame, lookup_df: DataFrame, key_col: str, also: Column | None = None
) -> DataFrame:
    """Left join on non-empty keys, salting null and empty keys by partition id to avoid skew."""
    nonempty_salt = F.when(F.col(key_col) != "", -1)
    left = df.withColumn("_spread", nonempty_salt.otherwise(F.spark_partition_id()))
    right = lookup_df.withColumn("_spread", nonempty_salt)
    return skew_safe_join(left, right, [key_col, "_spread"], "left", also).drop(
        "_spread"
    )


def holders(
    dimension: DataFrame, key_col: str, role: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a dimension to one row per non-empty key, with its row count in `<role>_matches`.

    `<role>_id` and `value_cols` are populated only when exactly one row has the key.
    """
    match_count = F.count("*")
    aliases = {"id": f"{role}_id"} | {name: name for name in value_cols}
    return (
        dimension.filter(F.col(key_col) != "")
        .groupBy(key_col)
        .agg(
            match_count.alias(f"{role}_matches"),
            *(
                F.when(match_count == 1, F.min(name)).alias(alias)
                for name, alias in aliases.items()
            ),
        )
    )


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    key_col: str,
    role: str,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join the output of `holders` to `df`; the added columns are null for unmatched keys.

    The dimension is first aggregated to one row per key, so duplicate keys never cause fan-out.
    """
    return _left_join_on_nonempty_key(
        df, holders(dimension, key_col, role, value_cols), key_col
    )


def build_key_timeline(
    history: DataFrame, key_col: str, value_cols: Mapping[str, str]
) -> DataFrame:
    """Build each non-empty key's ownership timeline as non-overlapping `[since, until)` periods.

    `held_by_rows` and `held_by_ids` count the versions and distinct ids valid in each period. If
    exactly one id has the key, `value_cols` maps output names to columns of its latest valid
    version.

    Periods start at load times, so the number of periods per key is bounded by the number of loads.
    """
    versions = history.filter(F.col(key_col) != "").filter(
        "valid_to IS NULL OR valid_to > valid_from"
    )
    boundaries = versions.selectExpr(
        key_col, "id", "stack(2, valid_from, 1, valid_to, -1) AS (since, step)"
    ).filter("since IS NOT NULL")

    active_versions = F.sum("step").over(
        Window.partitionBy(key_col, "id").orderBy("since")
    )
    id_count_delta = F.signum(active_versions) - F.signum(
        active_versions - F.col("step")
    )
    changes = (
        boundaries.repartition(key_col, "id")
        .groupBy(key_col, "id", "since")
        .agg(F.sum("step").alias("step"))
        .withColumn("holds", id_count_delta.cast("bigint"))
        .groupBy(key_col, "since")
        .agg(
            F.sum("step").alias("step"),
            F.sum("holds").alias("holds"),
            F.bit_xor(F.when(F.col("holds") != 0, F.col("id"))).alias("toggled"),
        )
    )

    # Each id is XORed once when it gains the key and again when it loses it, so when only one id
    # is active, the running XOR equals that id.
    running_window = Window.partitionBy(key_col).orderBy("since")
    id_count = F.sum("holds").over(running_window)
    periods = changes.select(
        key_col,
        "since",
        F.lead("since").over(running_window).alias("until"),
        F.sum("step").over(running_window).alias("held_by_rows"),
        id_count.alias("held_by_ids"),
        F.when(id_count == 1, F.bit_xor("toggled").over(running_window)).alias("id"),
    ).filter("held_by_ids > 0")

    version_values = versions.select(
        key_col,
        "id",
        "valid_from",
        "valid_to",
        *(F.col(name).alias(alias) for alias, name in value_cols.items()),
    )
    enriched = skew_safe_join(
        periods, version_values, [key_col, "id"], "left", valid_at(F.col("since"))
    )
    latest = first_per_key(enriched, [key_col, "since"], [F.desc("valid_from")])
    return latest.drop("id", "valid_from", "valid_to")


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    key_col: str,
    time_col: str,
    value_cols: Mapping[str, str],
) -> DataFrame:
    """Join each row to its key's ownership period as of `time_col`; see `build_key_timeline`.

    Each row matches at most one period, so the left join neither drops nor duplicates rows, and
    avoids pairing them with every version that shares their key.
    """
    in_period = F.expr(
        f"since <= `{time_col}` AND (until IS NULL OR `{time_col}` < until)"
    )
    joined = _left_join_on_nonempty_key(
        df, build_key_timeline(history, key_col, value_cols), key_col, in_period
    )
    return joined.drop("since", "until").fillna(0, ["held_by_rows", "held_by_ids"])
