"""DataFrame reshaping: column normalisation, pivots and date spines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, min_by, sequence, when

from playledger.functions.numbers import nan_to_null


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    renames = {name: name.lower() for name in df.columns if name != name.lower()}
    return df.withColumnsRenamed(renames) if renames else df


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, type_name in df.dtypes if type_name == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def collect_pivot_labels(df: DataFrame, pivot_col: str) -> list[str]:
    """Collect a column's sorted distinct values, up to `spark.sql.pivotMaxValues`; raise if more."""
    return [
        row[0] for row in collect_pivot_rows(df.select(pivot_col).distinct(), pivot_col)
    ]


def collect_pivot_rows(df: DataFrame, pivot_col: str) -> list[Row]:
    """Sort and collect a table with one row per label, enforcing the `collect_pivot_labels` limit."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.orderBy(pivot_col).take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"{pivot_col} has more than spark.sql.pivotMaxValues = {max_values} values"
        )
    return rows


def pivot_first(
    df: DataFrame,
    key: str,
    pivot_col: str,
    value_col: str,
    order_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key and one column per label, taking the first value by `order_col`.

    Unlike `pivot`, which aggregates twice, this requires only one shuffle.
    """
    if not labels:
        return df.select(key).distinct()
    label = col(pivot_col)
    sort_key = col(order_col)
    aggregates = [
        min_by(value_col, when(label == name, sort_key)).alias(name) for name in labels
    ]
    return df.groupBy(key).agg(*aggregates)


def date_spine(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Generate one row per day from the earliest to the latest date, or none if there are no dates."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(explode(sequence("first", "last")).alias(output_col))
