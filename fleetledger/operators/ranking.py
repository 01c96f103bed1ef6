"""Exact ranks and quantiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.joins import skew_safe_join
from fleetledger.sources.scratch import Scratch

Rank = Callable[[Column], Column]
"""A function that maps a group's size to a 1-based target rank."""


def quantile_rank(numerator: int, denominator: int) -> Rank:
    """Return a function computing `ceil(n * numerator / denominator)` in integer arithmetic."""
    return lambda n: F.call_function(
        "div", n * numerator + (denominator - 1), F.lit(denominator)
    )


def log_bucket(value: Column) -> Column:
    """Map numbers of unknown range to ordered logarithmic buckets about 1% wide."""
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * 100)


def values_at_ranks(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    bucket_col: str | None = None,
) -> DataFrame:
    """Return one row per key with the exact values at the named ranks, by ascending `value_col`.

    Duplicate values are counted before the shuffle. Per-bucket counts identify the buckets that
    contain the target ranks, and only those are sorted. Uses `log_bucket` unless `bucket_col` names
    a column that increases monotonically with the value. Values must not be null.
    """
    bucketed = df.withColumn(
        "_band", F.col(bucket_col) if bucket_col else log_bucket(F.col(value_col))
    )
    counts = bucketed.groupBy(*key_cols, "_band", value_col).agg(
        F.count("*").alias("_copies")
    )
    key_window = Window.partitionBy(*key_cols)
    buckets = (
        counts.groupBy(*key_cols, "_band")
        .agg(F.sum("_copies").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")
        )
        .withColumn("_total", F.sum("_size").over(key_window))
    )
    local_ranks = {
        name: rank(F.col("_total")) - F.col("_below") for name, rank in ranks.items()
    }
    in_bucket = F.array(
        *(local_rank.between(1, F.col("_size")) for local_rank in local_ranks.values())
    )
    candidates = skew_safe_join(
        counts, buckets.filter(F.array_contains(in_bucket, True)), [*key_cols, "_band"]
    )

    cumulative_count = F.sum("_copies").over(
        Window.partitionBy(*key_cols, "_band").orderBy(value_col)
    )
    first_rank = F.col("_through") - F.col("_copies") + 1
    last_rank = F.col("_through")
    agg_exprs = (
        F.min(
            F.when(local_rank.between(first_rank, last_rank), F.col(value_col))
        ).alias(name)
        for name, local_rank in local_ranks.items()
    )
    return (
        candidates.withColumn("_through", cumulative_count)
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )


def running_counts(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    conditions: Mapping[str, Column],
    scratch: Scratch,
) -> DataFrame:
    """Add a running count per key for each named condition, including the current row.

    Rows are range-partitioned by the sort order, so partitions are balanced regardless of key skew.
    Each partition computes local counts and adds the totals of the preceding partitions. The
    partitions are materialized first because their bounds are sampled and must not change on a
    task retry. `order_by` must uniquely identify each row within a key.
    """
    partitioned = scratch.hold(
        df.repartitionByRange(*key_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in conditions)
    )
    offsets = (
        partitioned.groupBy(*key_cols, "_slice")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .select(*key_cols, "_slice", preceding_totals.alias("_before"))
    )
    local_window = Window.partitionBy(*key_cols, "_slice").orderBy(*order_by)
    counts = {
        name: F.count_if(condition).over(local_window)
        + F.coalesce(f"_before.{name}", F.lit(0))
        for name, condition in conditions.items()
    }
    with_counts = skew_safe_join(
        partitioned, offsets, [*key_cols, "_slice"]
    ).withColumns(counts)
    return with_counts.drop("_slice", "_before")
