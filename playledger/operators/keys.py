"""Surrogate keys for dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id

from playledger.operators.windows import add_row_numbers


def surrogate_keys(rows: DataFrame, member: str, key: str) -> DataFrame:
    """Assign surrogate keys 1 to n to the distinct members in ascending order, nulls last.

    Keys are deterministic regardless of input partitioning or task retries.
    """
    keyed, _ = add_row_numbers(
        rows.select(member).distinct(), [asc_nulls_last(member)], key
    )
    return keyed.select(key, member)


def few_surrogate_keys(rows: DataFrame, member: str, key: str) -> DataFrame:
    """Assign the same keys as `surrogate_keys` in a single pass, for low-cardinality dimensions."""
    members = rows.select(member).distinct().coalesce(1)
    sorted_members = members.sortWithinPartitions(asc_nulls_last(member))
    return sorted_members.select((monotonically_increasing_id() + 1).alias(key), member)


def new_members(
    dimension: DataFrame, rows: DataFrame, member: str, key: str
) -> DataFrame:
    """Return members of `rows` missing from the dimension, with keys following its maximum key."""
    existing = dimension.select(col(member).alias("_known"))
    incoming = rows.select(member).distinct()
    missing = incoming.join(
        existing, col(member).eqNullSafe(col("_known")), "left_anti"
    )
    max_key = dimension.agg(F.max(key)).first()[0] or 0
    return surrogate_keys(missing, member, key).withColumn(key, col(key) + max_key)
