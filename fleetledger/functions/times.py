"""Date and time arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `date_format`, `timestampdiff` and `timestamp_seconds` all convert through the session
time zone and shift times that fall into a daylight-saving gap. These expressions avoid that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions.columns import ColumnOrName, as_column
from fleetledger.schema import TIME

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of a SQL timestamp.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def timestamp_lit(moment: datetime) -> Column:
    """Return the datetime as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(truncate_to_date(timestamp), "month")


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp at 00:00 on the given date."""
    return as_column(day).cast(TIME)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return start_of_day(truncate_to_date(timestamp)) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def last_instant_before(end: ColumnOrName) -> Column:
    """Return the last microsecond of a half-open interval ending at `end`."""
    return as_column(end) - F.expr("INTERVAL 1 MICROSECOND")


def last_day_before(end: ColumnOrName) -> Column:
    """Return the last date a rental occupies, which is the previous day if it ends at 00:00."""
    return truncate_to_date(as_column(end) - F.expr("INTERVAL 1 SECOND"))


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from `start` to `end` inclusive, or null if the range is reversed."""
    return F.when(as_column(start) <= as_column(end), F.sequence(start, end))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    start = truncate_to_date(start)
    end = truncate_to_date(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the first day of each month from `start`'s through `end`'s, or null if reversed."""
    month_diff = calendar_months_between(start, end)
    offsets = F.when(month_diff >= 0, F.sequence(F.lit(0), month_diff))
    return F.transform(
        offsets, lambda offset: F.add_months(truncate_to_month(start), offset)
    )


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def floor_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return F.floor(exact_seconds_between(start, end)).cast("bigint")


def rounded_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded half up."""
    return F.floor(exact_seconds_between(start, end) + F.expr("0.5BD")).cast("bigint")


def epoch_microseconds(timestamp: ColumnOrName) -> Column:
    return (exact_seconds_between(timestamp_lit(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def from_epoch(seconds: Column) -> Column:
    """Convert whole epoch seconds to a UTC TIMESTAMP_NTZ, or null outside the years 1 to 9999."""
    valid_seconds = F.when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    return timestamp_lit(EPOCH) + valid_seconds * F.expr("INTERVAL 1 SECOND")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format the timestamp like `2025-08-01 09:30:00`, dropping fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
