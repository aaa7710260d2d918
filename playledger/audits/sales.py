"""Audits of the sales data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from playledger.functions.numbers import is_finite, millions_to_units
from playledger.plans import catalog, silver
from playledger.sources.schemas import REGIONS, SALES_MEASURES

# Maximum combined rounding error, in units, of five values each rounded to 0.01 million.
ROUNDING_TOLERANCE = 25_000


def row_loss_by_stage(raw_sales: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate row counts and sales (in millions) by the first stage that drops the row, if any."""
    titles = catalog.select_best_records(games).selectExpr(
        "name", "first_release_date IS NULL AS undated"
    )
    has_null_dimension = " OR ".join(f"{name} IS NULL" for name in silver.TEXT_COLUMNS)
    early_drop_reason = expr(f"""CASE WHEN failed_rules IS NULL THEN 'below_threshold'
                 WHEN failed_rules <> '' THEN 'failed_rule'
                 WHEN {has_null_dimension} THEN 'null_dimension' END""")
    # Already dropped rows need no join key, so they collapse into three groups before the shuffle.
    totals = (
        silver.validate_sales(raw_sales)
        .withColumn("lost_early", early_drop_reason)
        .groupBy("lost_early", expr("if(lost_early IS NULL, name, NULL) AS name"))
        .agg(
            count("*").alias("listings"),
            F.sum(when(is_finite("global_sales"), col("global_sales"))).alias(
                "millions"
            ),
        )
    )
    outcome = expr("""CASE WHEN lost_early IS NOT NULL THEN lost_early
                WHEN undated IS NULL THEN 'no_metadata'
                WHEN undated THEN 'undated'
                ELSE 'in_scorecard' END AS outcome""")
    return (
        totals.join(titles, "name", "left")
        .groupBy(outcome)
        .agg(
            F.sum("listings").alias("row_count"),
            expr("coalesce(sum(millions), 0D) AS sales_millions"),
        )
    )


def duplicate_listings(sales: DataFrame) -> DataFrame:
    """Find duplicate (title, platform) pairs in silver sales and report the overcounted units.

    A `version_count` of 1 means that the rows are exact duplicates.
    """
    return (
        sales.dropna(subset=["name", "platform"])
        .groupBy(*silver.SALES_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("name", "platform")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.min("id").alias("first_id"),
            expr("sum(global_sales * copies) AS total_sales"),
            expr("sum(global_sales * copies) - max(global_sales) AS excess_sales"),
        )
        .where("row_count > 1")
    )


def regional_total_mismatch(
    sales: DataFrame, tolerance: int = ROUNDING_TOLERANCE
) -> DataFrame:
    """Find silver rows whose regional total differs from global sales by more than `tolerance`."""
    regional_total = sum(col(name).cast("decimal(20,0)") for name in REGIONS)
    difference = col("global_sales") - regional_total
    return sales.where(F.abs(difference) > tolerance).select(
        "id",
        "name",
        "platform",
        regional_total.try_cast("bigint").alias("regional_sales"),
        "global_sales",
        difference.try_cast("bigint").alias("difference"),
    )


def truncation_loss(raw_sales: DataFrame) -> DataFrame:
    """Compare silver's truncated units with an exact decimal conversion, per sales column."""
    valid_sales = silver.validate_sales(raw_sales).where("failed_rules = ''")
    stored_units = millions_to_units("millions")
    exact_units = millions_to_units("millions", exact=True)
    return (
        valid_sales.unpivot([], list(SALES_MEASURES), "sales_column", "millions")
        .groupBy("sales_column", "millions")
        .count()
        .withColumns({"stored": stored_units, "exact": exact_units})
        .groupBy("sales_column")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(exact <> stored, count, 0)) AS affected_rows"),
            expr("sum(stored * count) AS stored_units"),
            expr("sum((exact - stored) * count) AS lost_units"),
        )
    )


def release_year_mismatch(facts: DataFrame) -> DataFrame:
    """Compare the year in the sales data with the catalog release year, per platform.

    Later years are mostly ports; earlier ones suggest a match to another game of the same name.
    """
    return (
        facts.withColumn("gap", expr("sales_year - year(release_date)"))
        .groupBy("platform_name")
        .agg(
            expr("count_if(gap IS NULL) AS undated_count"),
            expr("count_if(gap = 0) AS same_year_count"),
            expr("count_if(gap > 0) AS later_count"),
            expr("count_if(gap < 0) AS earlier_count"),
            expr("avg(abs(gap)) AS mean_gap_years"),
        )
    )
