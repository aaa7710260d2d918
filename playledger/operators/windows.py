"""Window functions for groups too large for one task.

A standard window processes each group in a single task. Here rows are sorted into range partitions
of similar size, so a large group spans many of them. Each function is computed within a partition
and then combined with one partial aggregate from each of the group's other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from playledger.functions import ColumnOrName, as_column
from playledger.runtime import checkpoint

_GROUP = "_group"
_RANGE = "_range"
_POSITION = "_position"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


@dataclass(frozen=True)
class WindowAggregate:
    """A window function that can be computed per range partition and then merged."""

    value: Column
    summary: Column
    """Partial aggregate that reduces a partition to the single value other partitions need."""
    across: Callable[[Column, WindowSpec], Column]
    """The window function, applied both to a partition's values and to the partial aggregates."""
    combine: Callable[[Column, Column], Column]
    """Merges the partition-local result with the cross-partition result, which may be null."""


def preceding_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum over the preceding rows in the group, returning 0 for the first row."""
    return WindowAggregate(
        as_column(value),
        F.sum(value),
        lambda column, window: F.sum(column).over(_preceding_frame(window)),
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def group_total(value: ColumnOrName) -> WindowAggregate:
    """Sum over all rows in the group."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowAggregate(
        as_column(value),
        F.sum(value),
        lambda column, window: F.sum(column).over(window.rowsBetween(*frame)),
        lambda local, carry: coalesce(carry, local),
    )


def last_preceding_value(value: ColumnOrName) -> WindowAggregate:
    """Get the last non-null value from the preceding rows in the group."""
    return WindowAggregate(
        as_column(value),
        max_by(value, when(isnotnull(value), col(_POSITION))),
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


def next_value(value: ColumnOrName) -> WindowAggregate:
    """Get the value from the next row in the group. Wrap nullable values in a struct."""
    return WindowAggregate(
        as_column(value),
        min_by(value, _POSITION),
        lambda column, window: lead(column).over(window),
        coalesce,
    )


@dataclass(frozen=True)
class RangePartitionedWindow:
    """A range-partitioned equivalent of `Window.partitionBy(keys).orderBy(order_by)`."""

    _ranges: DataFrame
    _openers: DataFrame
    """The leading group of each partition after the first. Only these can span partitions."""

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> RangePartitionedWindow:
        """Eagerly sort `df`. Without keys, all rows form one group; null keys also form a group."""
        group_key = struct(*keys) if keys else lit(0)
        partitioned = checkpoint(
            _range_partition_and_sort(df, [*keys, *order_by]).withColumn(
                _GROUP, group_key
            )
        )
        return cls(
            partitioned,
            partitioned.where(f"{_RANGE} > 0 AND {_POSITION} = 0").select(_GROUP),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._ranges.drop(_GROUP, _RANGE, _POSITION)

    def where(self, condition: Column | str) -> RangePartitionedWindow:
        """Filter the rows for subsequent window functions without sorting again."""
        return RangePartitionedWindow(self._ranges.where(condition), self._openers)

    def with_columns(self, **aggregates: WindowAggregate) -> RangePartitionedWindow:
        """Add one column per window function."""
        local_window = Window.partitionBy(_RANGE, _GROUP).orderBy(_POSITION)
        columns = {
            name: agg.combine(
                agg.across(agg.value, local_window), col(f"_carried.{name}")
            )
            for name, agg in aggregates.items()
        }
        # Only a partition's first and last groups can extend beyond it, so the broadcast has at
        # most two rows per partition.
        joined = self._ranges.join(
            broadcast(self._carried(aggregates)), [_RANGE, _GROUP], "left"
        )
        return RangePartitionedWindow(
            joined.withColumns(columns).drop("_carried"), self._openers
        )

    def _carried(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Compute each partition's carry-over from the others, for groups that may span them."""
        group_window = Window.partitionBy(_GROUP).orderBy(_RANGE)
        carry_cols = [
            agg.across(col(name), group_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            self._ranges.join(broadcast(self._openers), _GROUP, "left_semi")
            .groupBy(_RANGE, _GROUP)
            .agg(*[agg.summary.alias(name) for name, agg in aggregates.items()])
            .select(_RANGE, _GROUP, struct(*carry_cols).alias("_carried"))
        )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers in the given order, and return the result and its row count.

    Only the partition sizes are collected to the driver.
    """
    partitioned = checkpoint(_range_partition_and_sort(df, order_by))
    sizes = dict(partitioned.groupBy(_RANGE).count().collect())
    last_partition = max(sizes, default=0)
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(last_partition)), initial=1
    )
    row_number = expr(f"array({', '.join(map(str, offsets))})[{_RANGE}] + {_POSITION}")
    return partitioned.withColumn(output_col, row_number).drop(_RANGE, _POSITION), sum(
        sizes.values()
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort `df`, adding each row's partition ID and position.

    Partition bounds are sampled, so callers must checkpoint the result. Using the source partition
    ID as the last partitioning key lets rows with equal sort keys be split across partitions.
    """
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {_RANGE}",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS {_POSITION}",
        )
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
