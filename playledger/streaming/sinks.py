"""Exactly-once Parquet sinks that write each micro-batch incrementally."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from playledger.operators.ranking import last_per_key
from playledger.operators.shards import (
    SHARD_COLUMN,
    prune_shards,
    sort_by_shard,
    with_shard,
)
from playledger.runtime import cached, force_evaluation
from playledger.sources.versions import Version, VersionedFolders

_BATCH_ID_COLUMN = "_batch_id"


class AppendTable:
    """An append-only table that writes one version directory per micro-batch.

    When there are more than `compact_every` live versions, the newest are compacted into one,
    stopping at the first that is larger than all newer ones combined. This size-tiered compaction
    keeps reads to a few directories and rarely rewrites large versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.name = name
        self.compact_every = compact_every
        self._schema = StructType([*schema, StructField(_BATCH_ID_COLUMN, LongType())])
        self._folders = VersionedFolders(spark, root)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan().drop(_BATCH_ID_COLUMN)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping the replay of one committed just before a crash."""
        latest = self._folders.latest(self.name)
        if latest is None or _get_batch_id(latest) < batch_id:
            self._commit(df, "batch", batch_id)
        else:
            # A stateful query commits its state only when the batch is fully consumed.
            force_evaluation(df)
        live_versions = self._live_versions()
        if len(live_versions) > self.compact_every:
            self._fold(self._newest_alike(live_versions))

    def compact(self) -> None:
        """Compact all live versions into one. Call only between batches."""
        if live_versions := self._live_versions():
            self._fold(live_versions)

    def obsolete_folders(self) -> list[str]:
        """List the directories superseded by compaction, which no new reader opens."""
        live_versions = self._live_versions()
        older_paths = (
            self._folders.folders_before(self.name, live_versions[0])
            if live_versions
            else []
        )
        return sorted({*older_paths} - {version.path for version in live_versions})

    def _newest_alike(self, live_versions: list[Version]) -> list[Version]:
        total_size = 0
        for count, size in enumerate(map(self._folders.size, live_versions)):
            if count >= 2 and size > total_size:
                return live_versions[:count]
            total_size += size
        return live_versions

    def _fold(self, versions: list[Version]) -> None:
        df = self._folded(self._scan(versions))
        self._commit(
            df,
            f"folded.{_oldest_covered_version(versions[-1])}",
            _get_batch_id(versions[0]),
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _commit(self, df: DataFrame, kind: str, batch_id: int) -> None:
        with self._folders.transaction(f"{kind}.{batch_id}") as transaction:
            transaction.write(
                self.name, df.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
            )

    def _live_versions(self) -> list[Version]:
        """Return the versions not superseded by compaction, newest first."""
        return list(self._folders.history(self.name, _oldest_covered_version))

    def _scan(self, versions: list[Version] | None = None) -> DataFrame:
        paths = [version.path for version in versions or self._live_versions()]
        return self.spark.read.schema(self._schema).parquet(*paths)


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, into which each batch is upserted.

    Keys must be unique within a batch. Updates are resolved on read and during compaction. Files
    are sorted by a hash of the key, so a lookup reads only the shards that can contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        sharded_schema = StructType([*schema, StructField(SHARD_COLUMN, IntegerType())])
        super().__init__(spark, root, name, sharded_schema, compact_every)
        self.keys = list(keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch as `AppendTable` does, sorted by shard for efficient lookups."""
        super().write(
            with_shard(df, self.keys).sortWithinPartitions(SHARD_COLUMN), batch_id
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._scan())

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the latest stored rows for the keys in `df`, which must have few rows per key."""
        pruned_df = prune_shards(self._scan(), df, self.keys)
        return self._current(
            pruned_df.join(df.select(*self.keys), self.keys, "left_semi")
        )

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union `df` with the stored rows for its keys, apply `combine`, and upsert the result."""
        with cached(df, measured=True):
            self.write(combine(df.unionByName(self.lookup(df))), batch_id)

    def _current(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, [_BATCH_ID_COLUMN]).drop(
            _BATCH_ID_COLUMN, SHARD_COLUMN
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return sort_by_shard(self._current(df), self.keys)


def _get_batch_id(version: Version) -> int:
    return int(version.label.rpartition(".")[2])


def _oldest_covered_version(version: Version) -> int:
    """Return the oldest version number that `version` covers. A `compacted` version covers all."""
    kind, *numbers = version.label.split(".")
    return {"batch": version.number, "folded": int(numbers[0]), "compacted": 0}[kind]
