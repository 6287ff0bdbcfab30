"""Column expressions for local timestamps (``timestamp_ntz``).

Spark formats and truncates ``timestamp_ntz`` values via the session time zone, which shifts times
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    date_format,
    date_part,
    expr,
    format_string,
    isnotnull,
    lit,
    make_dt_interval,
    minute,
    second,
    to_date,
    trunc,
    when,
)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"timestamp_ntz '{value.isoformat()}'")


def to_epoch_micros(column: str) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01, with no time zone adjustment."""
    return expr(f"({column} - timestamp_ntz '1970-01-01') div interval 1 microsecond")


def month_start(column: str) -> Column:
    return trunc(to_date(column), "month")


def truncate_to_minute(column: str) -> Column:
    """Truncate a timestamp to the minute."""
    return col(column) - make_dt_interval(secs=date_part(lit("second"), column))


def format_time(column: str) -> Column:
    """Format a timestamp as a 24-hour time of day, e.g. ``13:05:09``."""
    time_str = format_string(
        "%02d:%02d:%02d", F.hour(column), minute(column), second(column)
    )
    return when(isnotnull(column), time_str)


def format_datetime_12h(column: str) -> Column:
    """Format a timestamp as a date and 12-hour time, e.g. ``07/04/24 01:05:09 PM``."""
    hour = F.hour(column)
    time_str = format_string(
        " %02d:%02d:%02d ", (hour + 11) % 12 + 1, minute(column), second(column)
    )
    am_pm = when(hour < 12, "AM").otherwise("PM")
    return concat(date_format(to_date(column), "MM/dd/yy"), time_str, am_pm)


def epoch_ms_to_local_time(epoch_ms: str, time_zone: str) -> Column:
    """Convert Unix epoch milliseconds to a local timestamp in ``time_zone``."""
    utc = timestamp_ntz_literal(date(1970, 1, 1)) + expr(
        "interval 1 millisecond"
    ) * col(epoch_ms)
    return convert_timezone(lit("UTC"), lit(time_zone), utc)
