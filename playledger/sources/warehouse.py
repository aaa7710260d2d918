"""Bronze, silver and gold tables in the Spark catalog, replaced without exposing partial writes."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger.functions import quoted, sql_string
from playledger.runtime import scratch_folder
from playledger.sources.files import HadoopFileSystem
from playledger.sources.versions import Version, VersionedFolders

_scratch_owner: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


@dataclass(frozen=True)
class Table:
    """A warehouse table or view. Its layer is also stored in the `quality` table property."""

    layer: str
    name: str
    comment: str

    @property
    def folder(self) -> str:
        """The directory containing the table's versions, relative to the warehouse root."""
        return f"{self.layer}/{self.name}"


class Warehouse:
    """Parquet tables under `root`, registered in one database per layer: `<name>_<layer>`.

    The files are the source of truth for the current version, so a session with an empty catalog
    can open an existing warehouse. Every version is labelled with the `run_id` that wrote it.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "market"):
        self.spark = spark
        self.root = root
        self.name = name
        self.run_id = _new_id()
        self._folders = VersionedFolders(spark, root)
        self._registered: dict[Table, Version] = {}
        self._catalog_lock = Lock()

    @staticmethod
    def scratch(spark: SparkSession) -> ScratchWarehouse:
        """Create an empty temporary warehouse in the cluster's shared directory."""
        return ScratchWarehouse(spark)

    def for_run(self, run_id: str | None = None) -> Warehouse:
        """Return a shallow copy that writes under `run_id`, or under a new id if omitted."""
        warehouse = copy.copy(self)
        warehouse.run_id = run_id or _new_id()
        return warehouse

    def identifier(self, table: Table) -> str:
        """Return the table's database-qualified SQL identifier."""
        return f"{self._database(table)}.{quoted(table.name)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been published."""
        return self._folders.latest(table.folder) is not None

    def written_by_this_run(self, table: Table) -> bool:
        """Return whether the table's current version is labelled with this warehouse's run id."""
        latest = self._folders.latest(table.folder)
        return latest is not None and latest.label == self.run_id

    def attach(self, table: Table) -> None:
        """Ensure the table's catalog entry points to its current version."""
        latest = self._folders.latest(table.folder)
        if latest is None:
            raise LookupError(
                f"{table.layer}.{table.name} has not been published in {self.root}"
            )
        if self._registered.get(table) == latest:
            return
        folder_name = latest.path.rpartition("/")[2]
        if self._describe(table).get("Location", "").endswith(folder_name):
            # Already registered by another session, so reading needs no catalog write permission.
            self.spark.catalog.refreshTable(self.identifier(table))
            self._registered[table] = latest
        else:
            self._register(table, latest, self.spark.read.parquet(latest.path).schema)

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table's current version, unaffected by later replacements."""
        self.attach(table)
        return self.spark.table(self.identifier(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows. A failed write leaves it unchanged."""
        with self.publishing() as stage:
            stage(table, df)
        return self.spark.table(self.identifier(table))

    @contextmanager
    def publishing(self) -> Iterator[Callable[[Table, DataFrame], DataFrame]]:
        """Replace several tables in one transaction, or none if the block raises.

        Yields `stage(table, df)`, which writes an uncommitted version and reads it back, so the
        data can be validated or used downstream before it is visible to other readers.
        """
        staged_writes = []
        with self._folders.transaction(self.run_id) as transaction:

            def stage(table: Table, df: DataFrame) -> DataFrame:
                version = transaction.write(table.folder, df)
                staged_df = self.spark.read.schema(df.schema).parquet(version.path)
                staged_writes.append((table, version, staged_df.schema))
                return staged_df

            yield stage
        for staged_write in staged_writes:
            self._register(*staged_write)

    def obsolete_folders(self, table: Table) -> list[str]:
        """List directories of superseded versions and failed writes, which no new reader opens."""
        latest = self._folders.latest(table.folder)
        return self._folders.folders_before(table.folder, latest) if latest else []

    def create_view(self, view: Table, query: str, reads: Iterable[Table]) -> DataFrame:
        """Create or replace a persistent view over the published tables in `reads` and return it."""
        for table in reads:
            self.attach(table)
        self._create_database(view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier(view)}"
            f" COMMENT {sql_string(view.comment)} {_table_properties_sql(view)} AS {query}"
        )
        return self.spark.table(self.identifier(view))

    def _register(self, table: Table, version: Version, schema: StructType) -> None:
        """Point the catalog entry at a version. This is atomic unless the schema has changed."""
        name = self.identifier(table)
        catalog = self.spark.catalog
        with self._catalog_lock:
            self._create_database(table)
            metadata = self._describe(table)
            if metadata and metadata.get("Type") != "EXTERNAL":
                raise ValueError(f"{name} exists and is not a table of this warehouse")
            if metadata and self.spark.table(name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_string(version.path)}"
                )
            else:
                if metadata:
                    # Dropping an external table removes its catalog entry but keeps its files.
                    self.spark.sql(f"DROP TABLE {name}")
                catalog.createTable(
                    name, version.path, "parquet", schema, table.comment
                )
                self.spark.sql(f"ALTER TABLE {name} SET {_table_properties_sql(table)}")
            self._registered[table] = version

    def _describe(self, table: Table) -> dict[str, str]:
        """Return the table's catalog metadata, or an empty dict if it isn't registered."""
        name = self.identifier(table)
        if not self.spark.catalog.tableExists(name):
            return {}
        return dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        )

    def _database(self, table: Table) -> str:
        return quoted(f"{self.name}_{table.layer}")

    def _create_database(self, table: Table) -> None:
        if not any(
            registered.layer == table.layer for registered in list(self._registered)
        ):
            name = self._database(table)
            folder = f"{self._folders.root}/{table.layer}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string(folder)}"
            )


class ScratchWarehouse(Warehouse):
    """A temporary warehouse with a unique directory and name, cleaned up on close."""

    def __init__(self, spark: SparkSession):
        self._own_folder = scratch_folder(spark, "warehouse")
        self._own_name = f"scratch_{_new_id()}"
        super().__init__(spark, self._own_folder, self._own_name)
        if (exit_stack := _scratch_owner.get()) is not None:
            exit_stack.callback(self.close)

    def close(self) -> None:
        """Drop the warehouse's databases and files. Its DataFrames can't be read afterwards."""
        for database in self.spark.catalog.listDatabases(f"{self._own_name}_*"):
            self.spark.sql(f"DROP DATABASE {quoted(database.name)} CASCADE")
        HadoopFileSystem(self.spark, self._own_folder).delete(self._own_folder)
        self._registered.clear()


@contextmanager
def closing_scratch_warehouses() -> Iterator[None]:
    """On exit, close all scratch warehouses created by the block or its jobs."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scratch_owner.reset, _scratch_owner.set(exit_stack))
        yield


def _new_id() -> str:
    return uuid.uuid4().hex[:12]


def _table_properties_sql(table: Table) -> str:
    return f"TBLPROPERTIES ('quality' = {sql_string(table.layer)})"
