"""Hash sharding that enables data skipping for selective key lookups.

Rows are sorted by a hash of their key. A scan that filters on the hash can then use Parquet
statistics to skip non-matching files, row groups and pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

SHARD_COLUMN = "_shard"

_NUM_SHARDS = 4096


def with_shard(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `SHARD_COLUMN`, derived from the hash of each row's key."""
    return df.withColumn(SHARD_COLUMN, pmod(F.hash(*keys), lit(_NUM_SHARDS)))


def sort_by_shard(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `SHARD_COLUMN`, then range-partition and sort by it in preparation for writing."""
    return (
        with_shard(df, keys)
        .repartitionByRange(SHARD_COLUMN)
        .sortWithinPartitions(SHARD_COLUMN, *keys)
    )


def prune_shards(
    df: DataFrame, lookup_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a scan to the shards containing `lookup_keys`, plus any rows with a null shard."""
    shards = [
        str(row[0])
        for row in with_shard(lookup_keys, keys)
        .select(SHARD_COLUMN)
        .distinct()
        .collect()
    ]
    if 2 * len(shards) > _NUM_SHARDS:
        # A filter on more than half of the shards would not skip any data.
        return df
    return df.where(
        f"{SHARD_COLUMN} IN ({', '.join(shards or ['-1'])}) OR {SHARD_COLUMN} IS NULL"
    )
