"""Immutable Parquet table versions that become visible only once a commit marker is written.

Overwriting plain Parquet deletes the old files first, so a failed write would lose the table.
Instead, every write goes to a new directory, and one empty marker file atomically commits all writes
in a transaction. Nothing is ever deleted or renamed. Each table supports one writer at a time.

    <root>/<table>/<number>-<label>-<token>/    one version of a table
    <root>/commits/<token>                      commit marker for the versions with that token

From version 100 on, versions are nested in bucket directories named after their lower bound.
Readers skip superseded buckets, so directory listings stay small as the history grows.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.files import HadoopFileSystem

_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<label>[\w.-]+)-(?P<token>[0-9a-f]{32})"
)
_VERSION_BUCKET_SIZES = (100**4, 100**3, 100**2, 100)


@dataclass(frozen=True)
class Version:
    """A single write to a table. The number increases with each commit; the writer sets the label."""

    number: int
    label: str
    path: str


class VersionedFolders:
    """Manages table versions under one root, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)

    def history(
        self,
        table: str,
        oldest_covered: Callable[[Version], int] = lambda version: version.number,
    ) -> Iterator[Version]:
        """Yield a table's committed versions, newest first.

        Each version supersedes earlier ones back to `oldest_covered(version)`; those are skipped.
        """
        superseded_from = float("inf")
        for version, token in self._writes(
            table, lambda number: number < superseded_from
        ):
            if self._files.exists(self._marker(token)):
                yield version
                superseded_from = oldest_covered(version)

    def latest(self, table: str) -> Version | None:
        """Return a table's latest committed version, or None if it has none."""
        return next(self.history(table), None)

    def folders_before(self, table: str, cutoff: Version) -> list[str]:
        """List version directories, committed or not, started before `cutoff` was committed."""
        writes = self._writes(table, lambda number: number <= cutoff.number)
        return [version.path for version, _ in writes if version != cutoff]

    def size(self, version: Version) -> int:
        """Return the size of a version in bytes."""
        return self._files.size(version.path)

    @contextmanager
    def transaction(self, label: str) -> Iterator["Transaction"]:
        """Commit everything written in the block, or nothing if the block raises."""
        token = uuid.uuid4().hex
        yield Transaction(self, label, token)
        self._files.create_empty(self._marker(token))

    def _writes(
        self, subdir: str, predicate: Callable[[int], bool]
    ) -> Iterator[tuple[Version, str]]:
        """Yield (version, token) pairs old enough to satisfy `predicate`, newest first."""
        folder = f"{self.root}/{subdir}"
        names = sorted(self._files.names(folder), reverse=True)
        for bucket in filter(str.isdecimal, names):
            if predicate(int(bucket)):
                yield from self._writes(f"{subdir}/{bucket}", predicate)
        for name in names:
            if (match := _VERSION_FOLDER_PATTERN.fullmatch(name)) and predicate(
                int(match["number"])
            ):
                number, label, token = match.groups()
                yield Version(int(number), label, f"{folder}/{name}"), token

    def _marker(self, token: str) -> str:
        return f"{self.root}/commits/{token}"


@dataclass(frozen=True)
class Transaction:
    """A group of writes that stay invisible to readers until they are committed together."""

    folders: VersionedFolders
    label: str
    token: str

    def write(self, table: str, df: DataFrame) -> Version:
        """Write the table's next version. Call at most once per table in a transaction."""
        latest = self.folders.latest(table)
        number = latest.number + 1 if latest else 1
        name = f"{number:010d}-{self.label}-{self.token}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"{self.label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        buckets = (
            f"{number - number % size:010d}"
            for size in _VERSION_BUCKET_SIZES
            if number >= size
        )
        version = Version(
            number, self.label, "/".join([self.folders.root, table, *buckets, name])
        )
        df.write.parquet(version.path)
        return version
