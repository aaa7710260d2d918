"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnull, struct, xxhash64

from playledger.functions import quoted
from playledger.operators.windows import RangePartitionedWindow, last_preceding_value

# Bloom filter size in 64-bit words. Each non-zero word is one row, so this also caps its row count.
_FILTER_WORDS = 1 << 22


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions. Splitting requires that both sides come directly from a shuffle that
    the next operator doesn't reuse, so an adjacent aggregation on the same keys prevents it.
    Adding the key hash as an extra join key forces a dedicated shuffle for the join. The hash
    comes first because it also sorts faster than strings.
    """
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def semi_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose join keys exist in `right`. Either side may be skewed."""
    return lookup_join(rows, right.select(*keys).distinct(), keys, "left_semi")


def approx_semi_join(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return rows whose key exists in `right`, plus false positives, without shuffling `rows`.

    Use this as a prefilter before an aggregation or sort that is followed by an exact join. Keys
    are broadcast as a bounded-size Bloom filter whose false positive rate grows with the key count.
    """
    return split_by_match(rows, right, key)[0]


def split_by_match(
    rows: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into `approx_semi_join` matches and non-matches. Equal keys stay together."""
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = expr(f"{hash_sql} & {_FILTER_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    keys = right.select(col(key).cast(rows.schema[key].dataType).alias(key))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    broadcast_filter = broadcast(bloom_filter)
    return rows.join(broadcast_filter, might_contain, "left_semi"), rows.join(
        broadcast_filter, might_contain, "left_anti"
    )


def semi_join_aggregated(
    aggregated: DataFrame, right: DataFrame, key: str
) -> DataFrame:
    """Like `semi_join`, but reuse the shuffle of an input already aggregated to a few rows per key.

    Uses an inner join because Spark may push a semi join below the aggregate, onto the skewed data.
    """
    return aggregated.join(right.select(key).distinct(), key).select(
        *map(quoted, aggregated.columns)
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, time: str, tie_breaker: str
) -> DataFrame:
    """Join each row to the latest history entry for its key at or before its timestamp.

    Timestamp ties are resolved by the highest `tie_breaker`. Both sides are unioned into a single
    timeline to avoid joining each row to its key's entire history.
    """
    entry = struct(*[name for name in history.columns if name not in (key, time)])
    entries = history.dropna(subset=[key, time]).select(
        key, time, entry.alias("_entry")
    )
    timeline = rows.unionByName(entries, allowMissingColumns=True)
    order_by = [time, isnull("_entry"), f"_entry.{tie_breaker}"]
    return (
        RangePartitionedWindow.over(timeline, [key], order_by)
        .with_columns(_latest=last_preceding_value("_entry"))
        .rows.where("_entry IS NULL")
        .select(*rows.columns, "_latest.*")
    )
