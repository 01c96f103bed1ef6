"""Comparison expressions for change detection.

Dimensions and facts use exact, null-safe equality. History treats null and its sentinel value as
equal, because the CRM sends either one for a missing value and switching between them is not an
edit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.schema import MONEY, TIME, Columns

# Sentinels for missing values, by column type.
_NULL_SENTINELS = {
    "string": "''",
    "int": "-1",
    "bigint": "-1",
    MONEY: "-1",
    "date": "DATE '1900-01-01'",
    TIME: "TIMESTAMP_NTZ '1970-01-01 00:00:00'",
}


def null_sentinel(data_type: str) -> Column:
    """Return the sentinel value that represents null for the given type."""
    return F.expr(_NULL_SENTINELS[data_type])


def exact_comparison_struct(column_names: Iterable[str]) -> Column:
    """Pack the columns into a struct for exact, null-safe comparison."""
    fields = ", ".join(f"`{name}`" for name in column_names)
    return F.expr(f"struct({fields})")


def null_filled_struct(columns: Columns) -> Column:
    """Pack the columns into a struct, replacing nulls with sentinels so the two compare equal."""
    fields = ", ".join(
        f"coalesce(`{name}`, {_NULL_SENTINELS[data_type]}) AS `{name}`"
        for name, data_type in columns.items()
    )
    return F.expr(f"struct({fields})")
