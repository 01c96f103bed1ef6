"""Helpers for creating DataFrames and conforming them to a table schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.schema import Columns, to_ddl


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the given columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in columns.items())
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def create_report_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from a job's report rows without starting Python workers."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{to_ddl(dict.fromkeys(columns, 'string'))}>>"
    )
    return conform_to_schema(spark.range(0, 1, 1, 1).select(F.inline(parsed)), columns)
