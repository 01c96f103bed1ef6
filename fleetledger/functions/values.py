"""Parse loosely typed CRM strings into typed values, and aggregate monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions.columns import ColumnOrName, as_column
from fleetledger.functions.times import truncate_to_date, from_epoch
from fleetledger.schema import MONEY, TIME

_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"
_QUOTED_RATE_PATTERN = r"(?i)\A([0-9]{1,12}(?:\.[0-9]{1,6})?)(?:/day)?\z"


def is_number(text: ColumnOrName) -> Column:
    """Check whether the text is a decimal number with optional sign, fraction and exponent."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def try_parse_as(text: Column, data_type: str) -> Column:
    """Parse the text as the SQL type `data_type`, returning null if invalid or out of range.

    Integer types truncate any fraction. Timestamps and dates are parsed from epoch seconds.
    """
    if data_type in ("string", "boolean"):
        return text.try_cast(data_type)
    if data_type == TIME:
        return from_epoch(try_parse_as(text, "bigint"))
    if data_type == "date":
        return truncate_to_date(try_parse_as(text, TIME))
    number = F.when(is_number(text), text)
    if data_type in ("int", "bigint"):
        number = number.try_cast("decimal(38,18)")
    return number.try_cast(data_type)


def quoted_rate(text: ColumnOrName) -> Column:
    """Parse a free-text daily rate (`2 500`, `2500,00`, `2500/day`) as money; null if invalid."""
    normalized = F.translate(text, ", \N{NO-BREAK SPACE}", ".")
    return F.nullif(
        F.regexp_extract(normalized, _QUOTED_RATE_PATTERN, 1), F.lit("")
    ).cast(MONEY)


def money_or_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(as_column(amount).cast(MONEY), F.lit(0).cast(MONEY))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))
