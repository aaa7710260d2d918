"""Incrementally merge sales revisions and fetched records into the stored star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playledger.changes.game_records import apply_records, upsert_fetched_records
from playledger.changes.revisions import merge_revisions
from playledger.operators.expectations import expect_all_or_fail
from playledger.operators.joins import semi_join, lookup_join, approx_semi_join
from playledger.operators.keys import new_members
from playledger.plans import bronze, gold, silver, tables
from playledger.plans.catalog import (
    Catalog,
    select_metadata_columns,
    best_records_for_sales,
)
from playledger.plans.scorecard import publish_scorecard
from playledger.runtime import run_concurrently, release_staged, staged
from playledger.sources.warehouse import Table, Warehouse


def merge_into_star(
    warehouse: Warehouse,
    revisions: DataFrame,
    source: Catalog,
    cleaning_config: silver.CleaningConfig = silver.CleaningConfig(),
    pages: DataFrame | None = None,
) -> DataFrame:
    """Merge revisions and fetched catalog pages into the warehouse and return the scorecard.

    `source` and `cleaning_config` must match the last refresh. Metadata and facts are rebuilt only
    for titles whose listings or best record changed. Dimensions are append-only, and members keep
    their keys even when no facts reference them. Changes are detected against stored silver and
    metadata, which are published together with gold, so the next run completes an interrupted or
    rejected merge.
    """
    bronze_sales = merge_revisions(warehouse, revisions)
    fetched = upsert_fetched_records(warehouse, pages)
    with warehouse.publishing() as stage:
        sales = silver.stage_sales(stage, bronze_sales, cleaning_config)
        changed_titles, best_records = _find_changed_titles(
            warehouse, sales, source.games, fetched
        )
        changed_sales = staged(semi_join(sales, changed_titles, "name"))
        metadata = staged(
            bronze.build_title_metadata(
                changed_sales, source._replace(games=best_records)
            )
        )
        silver_metadata = expect_all_or_fail(
            silver.clean_metadata(metadata), silver.METADATA_RULES
        )

        def replace_titles(table: Table, updates: DataFrame) -> tuple[Table, DataFrame]:
            unchanged = lookup_join(
                warehouse.read(table), changed_titles, ["name"], "left_anti"
            )
            return table, stage(
                table, updates.unionByName(unchanged, allowMissingColumns=True)
            )

        def stage_dimension(table: Table) -> tuple[Table, DataFrame]:
            return table, stage(
                table,
                _extend_dimension(warehouse, table, changed_sales, silver_metadata),
            )

        staged_tables = dict(
            run_concurrently(
                warehouse.spark,
                partial(replace_titles, tables.BRONZE_METADATA, metadata),
                partial(replace_titles, tables.SILVER_METADATA, silver_metadata),
                *(partial(stage_dimension, table) for table in gold.DIMENSION_LINKS),
            )
        )
        changed_games = semi_join(
            staged_tables[tables.DIM_GAME],
            changed_titles.toDF("game_name"),
            "game_name",
        )
        unchanged_facts = lookup_join(
            warehouse.read(tables.FACT), changed_games, ["game_key"], "left_anti"
        )
        rebuilt_facts = gold.fact_game_stats(
            changed_sales, silver_metadata, staged_tables
        )
        stage(tables.FACT, rebuilt_facts.unionByName(unchanged_facts))
    release_staged(changed_titles, best_records, changed_sales, metadata)
    return publish_scorecard(warehouse)


def _find_changed_titles(
    warehouse: Warehouse, sales: DataFrame, games: DataFrame, fetched: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the titles whose listings or best record changed, along with their best records.

    A fetched record can affect both its own title and the title it was previously the best record
    for. Only records for those titles and for revised titles are shuffled.
    """
    revised_ids = warehouse.read(tables.APPLIED_REVISIONS).selectExpr(
        "sales_rank AS id"
    )
    before, after = (
        semi_join(df.select(*silver.SALES_COLUMNS), revised_ids, "id")
        for df in (warehouse.read(tables.SILVER_SALES), sales)
    )
    revised_titles = staged(_find_changed_names(before, after))

    stored_metadata = warehouse.read(tables.BRONZE_METADATA)
    fetched_titles = (
        semi_join(stored_metadata, fetched, "id")
        .select("name")
        .union(fetched.select("name"))
    )
    candidate_titles = staged(
        semi_join(sales.select("name"), revised_titles.union(fetched_titles), "name")
    )
    candidate_records = approx_semi_join(games, candidate_titles, "name")
    best_records = best_records_for_sales(
        apply_records(candidate_records, fetched), candidate_titles
    )
    rematched_titles = _find_changed_names(
        semi_join(stored_metadata, candidate_titles, "name"),
        select_metadata_columns(best_records),
    )
    changed_titles = staged(revised_titles.union(rematched_titles).distinct())
    release_staged(revised_titles, candidate_titles)
    return changed_titles, best_records


def _find_changed_names(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the names of rows whose counts differ between the inputs, using `after`'s columns."""
    columns = after.columns
    signed_rows = after.withColumn("sign", lit(1)).union(
        before.select(*columns, lit(-1))
    )
    net_counts = signed_rows.groupBy(*columns).agg(F.sum("sign").alias("balance"))
    return net_counts.where("balance <> 0").select("name").distinct()


def _extend_dimension(
    warehouse: Warehouse, table: Table, sales: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the stored dimension plus any new members found in `sales` or `metadata`."""
    link = gold.DIMENSION_LINKS[table]
    dimension = warehouse.read(table)
    if table == tables.DIM_DATE:
        return gold.dim_date(
            metadata.select("release_date").union(dimension.select(link.member))
        )
    new_rows = new_members(
        dimension,
        sales.withColumnsRenamed(gold.MEMBER_COLUMN_RENAMES),
        link.member,
        link.key,
    )
    return dimension.unionByName(
        gold.with_platform_attributes(new_rows)
        if table == tables.DIM_PLATFORM
        else new_rows
    )
