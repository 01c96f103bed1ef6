"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from fleetledger.definitions import build_query
from fleetledger.schema import MONEY, TIME

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(38, 6),
}

at = datetime.fromisoformat


def arrow_table(columns, rows):
    """Build an Arrow table from tuples in column order or dicts (missing columns are null)."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(records, schema)


def create_df(spark, columns, rows):
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(arrow_table(columns, rows), schema)


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def rows_of(result, *names):
    """Collect a DataFrame as sorted tuples, optionally selecting only the named columns."""
    return sort_rows((result.select(*names) if names else result).collect())


def sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection.sql(query)


def run_reference_sql(data_dir, name):
    """Run the named reference query and return its rows as dicts."""
    result = sql(data_dir, build_query(name))
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def assert_matches_reference_sql(result, data_dir, name):
    """Assert that `result` has the same columns and rows as the named reference query."""
    expected = sql(data_dir, build_query(name))
    assert result.columns == expected.columns
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(expected.fetchall())
    ]
    assert rows_of(result) == approx_rows


def get_executed_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def get_final_plan(result):
    """Run the query and return its final physical plan, omitting all (sub)query initial plans."""
    result.collect()
    plan_lines, skip_depth = [], None
    for line in get_executed_plan(result).splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if "== Initial Plan" in line and (skip_depth is None or depth <= skip_depth):
            skip_depth = depth
        elif skip_depth is None or depth <= skip_depth:
            skip_depth = None
            plan_lines.append(line)
    return "\n".join(plan_lines)
