"""Arithmetic that treats NaN, infinity, overflow and division by zero as missing values.

Each expression returns the same result with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, nanvl, try_divide

from playledger.functions import ColumnOrName, as_column

UNITS_PER_MILLION = 1_000_000


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite.

    Spark orders NaN above infinity, so one comparison covers both.
    """
    return F.abs(column) < float("inf")


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN would satisfy predicates such as `>= 0`."""
    return nanvl(column, lit(None))


def millions_to_units(column: str, exact: bool = False) -> Column:
    """Convert millions to BIGINT units, returning null for NaN, infinity or overflow.

    The floating-point product is truncated, so 2.01 becomes 2,009,999. With `exact`, decimal
    arithmetic is used and the result is 2,010,000.
    """
    if exact:
        units_sql = f"try_cast({column} AS DECIMAL(19, 6)) * {UNITS_PER_MILLION}"
        return expr(f"try_cast({units_sql} AS BIGINT)")
    units_sql = f"{column} * {UNITS_PER_MILLION}D"
    return expr(f"if(abs({units_sql}) < {2**63}D, bigint({units_sql}), NULL)")


def percentage(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `value` as an unrounded percentage of `total`, or null if `total` is zero."""
    return try_divide(as_column(value) * 100.0, total)


def clamp(column: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the inclusive range from `lower` to `upper`."""
    return least(greatest(column, lit(lower)), lit(upper))
