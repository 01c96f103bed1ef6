"""DataFrame helpers for deduplication, unions and scalar aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.columns import ColumnOrName


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`.

    Spark also applies the rank filter before the shuffle, so each task emits at most one row per
    key regardless of the number of duplicates, and unused columns are still pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_records(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshot records by `record_no`, which is stable across redeliveries."""
    return first_per_key(snapshots, ["record_no"], ["run_ts"])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Wrapping the expression in a generator stops the optimizer from inlining it into later filters.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def scalar_aggregate(rows: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in another DataFrame."""
    return rows.agg(agg_expr).scalar()


def collect_run_times(rows: DataFrame) -> list[datetime]:
    """Collect the sorted distinct run timestamps. There is one a day, regardless of data volume."""
    return sorted(row.run_ts for row in rows.select("run_ts").distinct().collect())
