"""Exact ranking operators: first and last row per key, top N, n-tiles, medians and ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, max_by, min_by, struct

from playledger.functions import ColumnOrName
from playledger.operators.joins import lookup_join
from playledger.operators.windows import (
    RangePartitionedWindow,
    group_total,
    add_row_numbers,
    preceding_sum,
)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key in ascending order, nulls first, plus any extra aggregates.

    Implemented as an aggregation, so it keeps one row per key before the shuffle and supports
    streaming DataFrames.
    """
    first_row = min_by(_non_key_struct(df, keys), struct(*order_by))
    return _select_row_per_key(df, keys, first_row, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key in ascending order. See `first_per_key`."""
    return _select_row_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by)), ()
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so hot keys don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def with_ntile(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, output_col: str
) -> DataFrame:
    """Add a global SQL NTILE column with `n` buckets. Leading buckets each take one remainder row."""
    numbered, row_count = add_row_numbers(df, order_by, "_number")
    bucket_size, remainder = divmod(row_count, n)
    bucket_expr = (
        f"if(_number <= {remainder * (bucket_size + 1)},"
        f" (_number - 1) div {bucket_size + 1}, (_number - 1 - {remainder}) div {max(bucket_size, 1)}) + 1"
    )
    return numbered.withColumn(output_col, expr(bucket_expr).cast("int")).drop(
        "_number"
    )


def value_rank_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the rows `tied` at, `below` and `above` each distinct value in each group.

    Order statistics can be derived from these counts while sorting only the distinct values.
    """
    histogram = df.groupBy(*keys, column).agg(count("*").alias("tied"))
    return (
        RangePartitionedWindow.over(histogram, keys, [column])
        .with_columns(below=preceding_sum("tied"), group_size=group_total("tied"))
        .rows.withColumn("above", expr("group_size - below - tied"))
    )


def median_per_key(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a non-null column per key.

    For an even row count, the median is the mean of the two middle values.
    """
    return (
        value_rank_counts(df, keys, column)
        .where("2 * below <= group_size AND 2 * above <= group_size")
        .groupBy(*keys)
        .agg(avg(column).alias(output_col))
    )


def with_descending_rank(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a higher value. Scans `df` twice."""
    ranks = value_rank_counts(df, [], column).select(
        column, expr("above + 1").alias(output_col)
    )
    return lookup_join(df, ranks, [column])


def with_average_ranks(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add an ascending `<column>_rank` within each group, giving ties their average rank.

    The columns must share a data type and are all ranked in a single sort. Scans `df` twice.
    """
    unpivoted = df.unpivot(list(keys), list(columns), "_column", "_value")
    ranks = value_rank_counts(unpivoted, [*keys, "_column"], "_value")
    for column in columns:
        column_ranks = ranks.where(col("_column") == column).selectExpr(
            *keys, f"_value AS {column}", f"below + (tied + 1) / 2 AS {column}_rank"
        )
        df = lookup_join(df, column_ranks, [*keys, column])
    return df


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(row_selector.alias("_row"), *aggregates)
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated.selectExpr(*columns, *aggregated.columns[len(keys) + 1 :])
