"""Discover the library's jobs and load the reference SQL that defines their expected output."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "reports", "audits", "matching", "changes", "models")


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. A job takes a SparkSession and the folder of raw tables."""
    modules = [import_module(f"playledger.{package}.jobs") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(job: Job, input_ctes: str | None = None) -> str | None:
    """Return a job's DuckDB reference query over the raw tables, or None if it has none.

    The query is in `sql/<job>.sql` in the job's package. Tests compare the results; no job runs it.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package).joinpath("sql", f"{job.__name__}.sql")
    return (
        prepend_shared_ctes(sql_file.read_text("utf-8"), input_ctes)
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(query: str, input_ctes: str | None = None) -> str:
    """Prepend the shared CTEs to a query; `input_ctes` overrides the layers' default inputs."""
    folder = resources.files("playledger") / "sql"
    delivery_ctes, default_input_ctes, layer_ctes = (
        (folder / f"{name}.sql").read_text("utf-8")
        for name in ("deliveries", "inputs", "layers")
    )
    return f"WITH {delivery_ctes}, {input_ctes or default_input_ctes}, {layer_ctes} SELECT * FROM (\n{query})"
