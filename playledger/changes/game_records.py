"""Upsert newly fetched API records into the stored catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from playledger.operators.joins import lookup_join
from playledger.operators.ranking import last_per_key
from playledger.plans import tables
from playledger.sources import api_pages
from playledger.sources.schemas import GAMES
from playledger.sources.warehouse import Warehouse

_VERSION_COLUMNS = ("fetched_at", *api_pages.ARRIVAL_ORDER)


def get_latest_records(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each game id, ignoring failed pages."""
    records = api_pages.explode_page_records(
        api_pages.parse_endpoint_pages(pages, "games"), "fetched_at"
    )
    return last_per_key(records.where("id IS NOT NULL"), ["id"], _VERSION_COLUMNS)


def upsert_fetched_records(
    warehouse: Warehouse, pages: DataFrame | None = None
) -> DataFrame:
    """Upsert `pages` and return the latest version of each record fetched since the last refresh.

    Records go to a separate table, so the catalog is not rewritten. Stale or duplicate pages have
    no effect.
    """
    if warehouse.exists(tables.APPLIED_RECORDS):
        existing = warehouse.read(tables.APPLIED_RECORDS)
    else:
        columns = [
            lit(None).cast(data_type).alias(name) for name, data_type in GAMES.items()
        ]
        existing = warehouse.spark.range(0).select(*columns).limit(0)
    if pages is None:
        return existing
    combined = get_latest_records(pages).unionByName(existing, allowMissingColumns=True)
    return warehouse.replace(
        tables.APPLIED_RECORDS, last_per_key(combined, ["id"], _VERSION_COLUMNS)
    )


def apply_records(games: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the catalog with fetched records upserted, each replacing all rows with its id."""
    unchanged = lookup_join(games, fetched.select("id"), ["id"], "left_anti")
    return unchanged.unionByName(fetched.select(*GAMES), allowMissingColumns=True)


def merge_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert the latest fetched records into the stored catalog, replacing matched rows in full.

    `change_type` is `inserted`, `updated`, `unchanged` (fetched but identical) or `kept`. Nothing
    is deleted. The `version` column tracks which fetch each record came from, so a late-arriving
    page can't overwrite newer data.
    """
    payload = struct(*[name for name in GAMES if name != "id"])
    fetched = get_latest_records(pages).select(
        "id", payload.alias("fetched"), struct(*_VERSION_COLUMNS).alias("version")
    )
    # The catalog has no `version` column before its first merge.
    stored = (
        warehouse.read(tables.GAME_RECORDS)
        .unionByName(fetched.select("version").limit(0), allowMissingColumns=True)
        .select("id", payload.alias("stored"), col("version").alias("stored_version"))
    )
    merged = (
        stored.join(fetched, "id", "full")
        .withColumn("fetched", expr("if(version < stored_version, NULL, fetched)"))
        .withColumn("final", coalesce("fetched", "stored"))
        .selectExpr(
            "id",
            "final.*",
            """CASE WHEN stored IS NULL THEN 'inserted'
                    WHEN fetched IS NULL THEN 'kept'
                    WHEN stored = fetched THEN 'unchanged'
                    ELSE 'updated' END AS change_type""",
            "greatest(version, stored_version) AS version",
        )
    )
    return warehouse.replace(tables.GAME_RECORDS, merged)
