"""Date expressions that return UTC results regardless of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    month,
    quarter,
    substring_index,
    unix_seconds,
    year,
)

from playledger.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
_SUNDAY, _SATURDAY = 1, 7


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date, including dates before 1970."""
    return date_from_unix_date(
        floor(as_column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(unix_seconds(timestamp))


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def year_month(day: ColumnOrName) -> Column:
    """Format a date as its year and month, e.g. `2020-09`."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date as its quarter, e.g. `Q3`."""
    return concat(lit("Q"), quarter(day).cast("string"))


def decade_label(day: ColumnOrName) -> Column:
    """Format a date as its decade, e.g. `1980s`."""
    return concat((floor(year(day) / 10) * 10).cast("string"), lit("s"))


def is_weekend(day: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null dates."""
    return coalesce(dayofweek(day).isin(_SUNDAY, _SATURDAY), lit(False))
