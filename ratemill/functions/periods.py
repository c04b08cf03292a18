"""Calendar arithmetic for monthly and yearly series."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    expr,
    hour,
    lit,
    rpad,
    timestamp_add,
    translate,
    trunc,
)

from ratemill.codes import FIRST_YEAR, LAST_YEAR


def is_plausible_year(year: Column) -> Column:
    """Check whether a year is within the valid range for analysis."""
    return year.between(FIRST_YEAR, LAST_YEAR)


def months_since_start(year: Column, month: Column) -> Column:
    """Return the number of months since January of `FIRST_YEAR`, so consecutive months differ by one."""
    return (year - FIRST_YEAR) * 12 + month - 1


def month_number(date: Column) -> Column:
    """Return the month index (`months_since_start`) of a date or timestamp."""
    return months_since_start(F.year(date), F.month(date))


def month_start(month_index: Column) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return add_months(expr(f"DATE '{FIRST_YEAR}-01-01'"), month_index)


def format_month_start(date: Column) -> Column:
    """Format the first day of a date's month as yyyy-MM-dd, the key format of the raw rate table."""
    return trunc(date, "month").cast("string")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to exact seconds since the Unix epoch.

    This and the next two functions avoid `timestampdiff`, `date_trunc` and `date_format`, which convert
    through the session time zone and therefore shift timestamps that fall in a daylight saving time gap.
    """
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(19,6)")


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ISO 8601 with microseconds, e.g. 2026-01-31T08:05:09.000000."""
    text = translate(timestamp.cast("string"), " ", "T")
    return concat(text.substr(1, 19), lit("."), rpad(text.substr(21, 6), 6, "0"))


def value_at_offset(value: Column, window: WindowSpec, offset: int) -> Column:
    """Return the value exactly `offset` periods away in a window ordered by an integer period.

    Unlike `lag`, this returns null if the target period is missing instead of using another period's value.
    """
    return F.max(value).over(window.rangeBetween(offset, offset))
