"""Jobs that build one part of the warehouse from a folder of raw tables.

Each job writes its tables to the target warehouse, by default a new one in the cluster's shared
folder, and returns the stored rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, count, expr, size

from playledger.functions import quoted
from playledger.operators.expectations import RuleViolation
from playledger.plans import (
    bronze,
    catalog,
    facts,
    gold,
    lookups,
    refresh,
    silver,
    tables,
)
from playledger.plans.scorecard import publish_scorecard
from playledger.runtime import staged
from playledger.sources import api_pages
from playledger.sources.raw import RawTables
from playledger.sources.warehouse import Warehouse


def api_games_load(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Parse archived `games` responses into typed records, recording failed pages separately."""
    target = target or Warehouse.scratch(spark)
    return bronze.load_endpoint(target, RawTables(spark, folder).api_pages, "games")


def api_popularity_load(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Parse archived `popularity` responses into readings, recording failed pages separately."""
    target = target or Warehouse.scratch(spark)
    return bronze.load_endpoint(
        target, RawTables(spark, folder).api_pages, "popularity"
    )


def api_types_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest popularity types received from the catalog API, ordered by id."""
    return api_pages.latest_popularity_types(
        RawTables(spark, folder).api_pages
    ).orderBy("id")


def best_game_record(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the full catalog to the best record per title, with a candidate count."""
    candidate_count = count("*").alias("candidate_count")
    return catalog.select_best_records(
        RawTables(spark, folder).games.distinct(), candidate_count
    )


def popularity_pivot(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write readings pivoted to a row per game and a column per type; return non-null scores."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    pivoted = catalog.pivot_scores(catalog.score_readings(raw.readings, raw.types))
    stored = target.replace(tables.POPULARITY_SCORES, pivoted)
    # Without readings there are no score columns, and unpivot needs at least one.
    score_cols = list(map(quoted, stored.columns[1:])) or [expr("double(NULL) AS none")]
    return stored.unpivot("game_id", score_cols, "score_column", "score").where(
        "score IS NOT NULL"
    )


def silver_sales(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the valid million-selling listings in whole units and return them ordered by id."""
    target = target or Warehouse.scratch(spark)
    return silver.publish_sales(target, RawTables(spark, folder).sales).orderBy("id")


def catalog_lookup_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the million-selling titles into catalog requests of ten names, best sellers first."""
    return lookups.build_lookup_batches(
        silver.clean_sales(RawTables(spark, folder).sales)
    )


def bronze_metadata(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write each sold title's best record and scores; return core scores and a count of all scores."""
    stored = _publish_bronze_metadata(
        RawTables(spark, folder), target or Warehouse.scratch(spark)
    )
    score_cols = [quoted(name) for name in stored.columns if name.endswith("_score")]
    return stored.select(
        *[name for name in stored.columns if not name.endswith("_score")],
        *catalog.CORE_SCORES,
        size(array_compact(array(*score_cols))).alias("score_count"),
    )


def silver_metadata(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write cleaned metadata, failing on any invalid row, and return the columns that gold uses."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    stored = silver.publish_metadata(target, _publish_bronze_metadata(raw, target))
    return stored.select(
        "id",
        "name",
        "release_date",
        "rating",
        "rating_count",
        "game_id",
        *catalog.CORE_SCORES,
    )


def metadata_publish_gate(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Try to publish metadata for the sold titles, then the full catalog, and report both attempts.

    An attempt with an invalid row publishes nothing, so the last valid table remains available.
    """
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    scores = catalog.score_readings(raw.readings, raw.types)
    full_catalog = staged(
        catalog.with_all_scores(catalog.select_best_records(raw.games), scores)
    )
    batches = (
        catalog.match_by_name(full_catalog, silver.clean_sales(raw.sales)),
        full_catalog,
    )
    attempts = []
    for attempt_no, batch in enumerate(batches, start=1):
        try:
            input_count = stored_count = silver.publish_metadata(target, batch).count()
            invalid_count = 0
        except RuleViolation as violation:
            input_count, invalid_count = violation.checked_rows, violation.invalid_rows
            table_exists = target.exists(tables.SILVER_METADATA)
            stored_count = (
                target.read(tables.SILVER_METADATA).count() if table_exists else 0
            )
        attempts.append(
            f"({attempt_no}, {input_count}L, {invalid_count}L, {invalid_count == 0}, {stored_count}L)"
        )
    return spark.sql(
        f"VALUES {', '.join(attempts)}"
        " AS attempts(attempt_no, offered_rows, invalid_rows, published, stored_rows)"
    )


def dim_date(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the date dimension spanning the sold titles' release dates."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    titles = facts.catalog_titles(raw.games).withColumnRenamed("game_name", "name")
    sold_titles = catalog.match_by_name(titles, silver.clean_sales(raw.sales))
    return target.replace(tables.DIM_DATE, gold.dim_date(sold_titles))


def dim_platform(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the platform dimension, with each platform's category and manufacturer."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    return target.replace(
        tables.DIM_PLATFORM, gold.dim_platform(silver.clean_sales(raw.sales))
    )


def dim_genre(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the genre dimension."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    return target.replace(
        tables.DIM_GENRE, gold.dim_genre(silver.clean_sales(raw.sales))
    )


def dim_publisher(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the publisher dimension."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    return target.replace(
        tables.DIM_PUBLISHER, gold.dim_publisher(silver.clean_sales(raw.sales))
    )


def dim_game(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the game dimension, with a surrogate key for every million-selling title."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    return target.replace(tables.DIM_GAME, gold.dim_game(silver.clean_sales(raw.sales)))


def fact_game_stats(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the star schema and return the fact table joined to its dimension member names."""
    target = target or Warehouse.scratch(spark)
    refresh.refresh_gold_only(target, RawTables(spark, folder))
    links = {
        table: link
        for table, link in gold.DIMENSION_LINKS.items()
        if table != tables.DIM_DATE
    }
    key_cols = [link.key for link in links.values()]
    name_cols = [link.member for link in links.values()]
    other_cols = f"* EXCEPT ({', '.join(key_cols + name_cols)})"
    return gold.star_join(target, links).selectExpr(*key_cols, *name_cols, other_cols)


def game_performance(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish the star schema and scorecard view, and return each game's scores from 0 to 100."""
    target = target or Warehouse.scratch(spark)
    refresh.refresh_gold_only(target, RawTables(spark, folder))
    return publish_scorecard(target)


def refresh_after_stop(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Refresh up to silver, resume from persisted state, and return each table's row count."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    run_id = refresh.refresh_up_to_silver(target, raw)
    reopened = Warehouse(spark, target.root, target.name)
    refresh.refresh_from_tables(reopened, raw, run_id)
    return refresh.summarize_tables(reopened)


def _publish_bronze_metadata(raw: RawTables, target: Warehouse) -> DataFrame:
    silver.publish_sales(target, raw.sales)
    return bronze.publish_metadata(target, catalog.Catalog.of(raw))
