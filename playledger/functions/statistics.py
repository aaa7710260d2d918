"""Aggregate and window expressions that remain correct for very large or degenerate groups."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    expr,
    min_by,
    negative,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from playledger.functions import ColumnOrName
from playledger.functions.numbers import percentage


def ceil_mean(column: str) -> Column:
    """Return the mean of non-negative integers, rounded up.

    Sums as decimals because `avg` uses doubles, which lose integer precision above 2^53.
    """
    count = f"count({column})"
    return expr(
        f"(sum(CAST({column} AS DECIMAL(20, 0))) + {count} - 1) div nullif({count}, 0)"
    )


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether a group contains at least two distinct values.

    Variance is unreliable here: rounding error can make it nonzero for a constant group.
    """
    return F.min(column) < F.max(column)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of two non-null columns.

    Returns null instead of raising an error if either column is constant.
    """
    denominator = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), denominator),
    )


def argmax_label(label: ColumnOrName, measure: ColumnOrName) -> Column:
    """Return the label of the row with the largest measure, breaking ties by lowest label."""
    return min_by(label, struct(negative(measure), label))


def share_of_total(measure: ColumnOrName, *keys: str) -> Column:
    """Return each row's percentage of the total per `keys`. Intended for pre-aggregated rows."""
    return percentage(measure, F.sum(measure).over(Window.partitionBy(*keys)))
