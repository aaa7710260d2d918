"""Merge sales revisions into bronze, propagate them to gold, and track their history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playledger.operators.joins import lookup_join
from playledger.operators.keys import new_members
from playledger.operators.ranking import last_per_key
from playledger.operators.reshape import without_nan
from playledger.operators.windows import (
    RangePartitionedWindow,
    last_preceding_value,
    next_value,
    preceding_sum,
)
from playledger.plans import facts, gold, silver, tables
from playledger.runtime import checkpoint
from playledger.sources.schemas import REVISIONS, SALES, SALES_MEASURES
from playledger.sources.warehouse import Warehouse

NOT_WITHDRAWN = "withdrawn IS NOT TRUE"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each listing's latest revision. Null dates sort oldest; ties go to the highest id."""
    keyed_revisions = revisions.where("sales_rank IS NOT NULL")
    return last_per_key(keyed_revisions, ["sales_rank"], ["revised_at", "revision_id"])


def apply_revisions(sales: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Replace all rows of each revised listing with its revision, or delete them if withdrawn."""
    unchanged = lookup_join(
        sales, latest_revisions.select("sales_rank"), ["sales_rank"], "left_anti"
    )
    upserts = latest_revisions.where(NOT_WITHDRAWN).select(*SALES, "revision_id")
    return without_nan(upserts.unionByName(unchanged, allowMissingColumns=True))


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Merge revisions into bronze sales and return the stored table.

    The applied revisions, including withdrawals, are published with the table. This makes the merge
    idempotent and prevents a late-arriving revision from overwriting a newer one.
    """
    all_revisions = revisions.select(*REVISIONS)
    if warehouse.exists(tables.APPLIED_REVISIONS):
        all_revisions = all_revisions.unionByName(
            warehouse.read(tables.APPLIED_REVISIONS)
        )
    with warehouse.publishing() as stage:
        latest_revisions = stage(
            tables.APPLIED_REVISIONS, get_latest_revisions(all_revisions)
        )
        stage(
            tables.BRONZE_SALES,
            apply_revisions(warehouse.read(tables.BRONZE_SALES), latest_revisions),
        )
    return warehouse.read(tables.BRONZE_SALES)


def fact_changes(
    raw_sales: DataFrame, revisions: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the net `row_change` per fact row: positive for inserts, negative for deletes.

    Only revised listings are compared, and only changed rows are looked up in the catalog.
    """
    latest_revisions = checkpoint(get_latest_revisions(revisions))
    before = lookup_join(
        raw_sales, latest_revisions.select("sales_rank"), ["sales_rank"], "left_semi"
    )
    after = latest_revisions.where(NOT_WITHDRAWN)
    signed_rows = before.selectExpr(*SALES, "-1 AS sign").union(
        after.selectExpr(*SALES, "1 AS sign")
    )
    changes = (
        gold.listings(silver.clean_sales(signed_rows))
        .groupBy(*gold.MEMBER_COLUMN_RENAMES.values(), *SALES_MEASURES)
        .agg(F.sum("sign").alias("row_change"))
        .where("row_change <> 0")
    )
    return facts.filter_to_catalog(changes, games)


def extend_dim_game(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Add new million sellers from the revisions to the stored game dimension.

    Existing members keep their surrogate keys, so the stored fact table stays valid.
    """
    link = gold.DIMENSION_LINKS[tables.DIM_GAME]
    dimension = warehouse.read(tables.DIM_GAME)
    million_sellers = silver.clean_sales(revisions.where(NOT_WITHDRAWN))
    titles = million_sellers.withColumnsRenamed(gold.MEMBER_COLUMN_RENAMES)
    new_rows = new_members(dimension, titles, link.member, link.key)
    return warehouse.replace(tables.DIM_GAME, dimension.unionByName(new_rows))


def publisher_history(revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 publisher history for each listing.

    A period ends when the publisher changes or the listing is withdrawn. `valid_to` is exclusive,
    and null for the current period.
    """
    state = expr(
        f"struct({NOT_WITHDRAWN} AS listed, if(withdrawn, NULL, publisher) AS publisher)"
    )
    dedup_keys = ["sales_rank", "revised_at"]
    dated_revisions = revisions.dropna(subset=dedup_keys).select(
        *dedup_keys, "revision_id", state.alias("state")
    )
    deduplicated = last_per_key(dated_revisions, dedup_keys, ["revision_id"])
    return (
        RangePartitionedWindow.over(deduplicated, ["sales_rank"], ["revised_at"])
        .with_columns(previous=last_preceding_value("state"))
        .where("state IS DISTINCT FROM previous")
        .with_columns(
            earlier_periods=preceding_sum(expr("int(state.listed)")),
            valid_to=next_value("revised_at"),
        )
        .rows.where("state.listed")
        .selectExpr(
            "sales_rank",
            "int(earlier_periods + 1) AS version_no",
            "state.publisher",
            "revised_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
