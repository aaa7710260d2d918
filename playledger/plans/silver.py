"""Silver layer: cleaned sales and metadata, validated against named data quality rules."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, struct, when

from playledger.functions.dates import epoch_to_date
from playledger.functions.numbers import millions_to_units, nan_to_null
from playledger.operators import expectations
from playledger.operators.expectations import has_type, is_whole_number
from playledger.operators.reshape import lowercase_columns, without_nan
from playledger.plans import tables
from playledger.plans.catalog import CORE_SCORES
from playledger.sources.schemas import SALES, SALES_MEASURES
from playledger.sources.warehouse import Table, Warehouse

MIN_SALES_MILLIONS = 1.0

SALES_COLUMNS = ("id", *list(SALES)[1:])
TEXT_COLUMNS = ("name", "platform", "genre", "publisher")

# Sales rows that fail any rule are dropped. Rules run after sales are converted to units.
SALES_RULES = {
    "valid_id": f"id > 0 AND {is_whole_number('id')}",
    "valid_year": f"sales_year BETWEEN 1000 AND 9999 AND {is_whole_number('sales_year')}",
    **{f"valid_{column}": has_type(column, "string") for column in TEXT_COLUMNS},
    **{f"valid_{column}": f"{column} >= 0" for column in SALES_MEASURES},
}

VALID_YEAR_OR_NULL = f"if({SALES_RULES['valid_year']}, int(sales_year), NULL)"

MEASURES = ("rating", "rating_count", *CORE_SCORES)

# Any failing metadata row aborts the update. Rules run after missing measures are filled with zero.
METADATA_RULES = {
    "valid_id": SALES_RULES["valid_id"],
    "valid_name": "name IS NOT NULL",
    **{f"valid_{column}": f"{column} >= 0" for column in MEASURES},
}

# These scores arrive as very small fractions and are scaled up for readability.
SCORE_FACTORS = {"want_to_play_score": 10_000_000, "played_score": 10_000_000}

# Score columns excluded from silver.
DROPPED_SCORES = (
    "visits_score",
    "playing_score",
    "negative_reviews_score",
    "global_top_sellers_score",
    "34_score",
)


class CleaningConfig(NamedTuple):
    """Silver sales settings: the minimum sales in millions, and whether unit conversion is exact."""

    min_sales: float = MIN_SALES_MILLIONS
    exact_units: bool = False


def prepare_sales_candidates(
    chart: DataFrame, min_sales: float = MIN_SALES_MILLIONS, exact_units: bool = False
) -> DataFrame:
    """Return rows with at least `min_sales` million sales, in whole units, ready for validation.

    Column names are case-insensitive, and the source file headers `Rank` and `Year` are accepted.
    """
    return _convert_to_units(_filter_by_min_sales(chart, min_sales), exact_units)


def clean_sales(
    chart: DataFrame, min_sales: float = MIN_SALES_MILLIONS, exact_units: bool = False
) -> DataFrame:
    """Return the cleaned silver sales rows. Requires no shuffle and supports streaming input."""
    candidates = prepare_sales_candidates(chart, min_sales, exact_units)
    return expectations.expect_all_or_drop(candidates, SALES_RULES)


def validate_sales(chart: DataFrame) -> DataFrame:
    """Add a `failed_rules` column: '' for valid rows, null for rows below the sales threshold."""
    renamed = _standardize_column_names(chart)
    converted = _convert_to_units(
        renamed.withColumn("_input", struct("*")), exact=False
    )
    meets_threshold = _meets_sales_threshold("_input.global_sales", MIN_SALES_MILLIONS)
    failed_rules = when(meets_threshold, expectations.failed_rules(SALES_RULES))
    return converted.select("_input.*", failed_rules.alias("failed_rules"))


def quarantined_sales(chart: DataFrame) -> DataFrame:
    """Return the rows that fail the sales rules, still in millions so that they can be repaired."""
    return without_nan(validate_sales(chart).where("failed_rules <> ''"))


def publish_sales(
    warehouse: Warehouse, chart: DataFrame, cleaning: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Overwrite silver sales and record per-rule metrics in a single pass over the input."""
    with warehouse.publishing() as stage:
        stage_sales(stage, chart, cleaning)
    return warehouse.read(tables.SILVER_SALES)


def stage_sales(
    stage: Callable[[Table, DataFrame], DataFrame],
    chart: DataFrame,
    cleaning: CleaningConfig,
) -> DataFrame:
    """Stage silver sales and rule metrics within a larger publish, and return the staged sales."""
    observation = Observation()
    valid_sales = expectations.expect_all_or_drop(
        prepare_sales_candidates(chart, *cleaning), SALES_RULES, observation
    )
    staged_sales = stage(tables.SILVER_SALES, valid_sales)
    metrics = expectations.observed_metrics(
        chart.sparkSession, observation, SALES_RULES
    )
    stage(tables.SALES_RULE_METRICS, metrics)
    return staged_sales


def clean_metadata(metadata: DataFrame) -> DataFrame:
    """Prepare metadata for validation: convert dates, scale scores and zero-fill missing measures."""
    renamed = lowercase_columns(metadata).withColumnsRenamed(
        {
            "first_release_date": "release_date",
            "total_rating": "rating",
            "total_rating_count": "rating_count",
        }
    )
    conversions = {name: col(name) * factor for name, factor in SCORE_FACTORS.items()}
    conversions["rating_count"] = col("rating_count").cast("bigint")
    conversions["release_date"] = epoch_to_date(nan_to_null("release_date"))
    return renamed.drop(*DROPPED_SCORES).fillna(0, MEASURES).withColumns(conversions)


def publish_metadata(warehouse: Warehouse, metadata: DataFrame) -> DataFrame:
    """Overwrite silver metadata, or raise `RuleViolation` and leave the existing table unchanged."""
    with warehouse.publishing() as stage:
        staged_metadata = stage(tables.SILVER_METADATA, clean_metadata(metadata))
        expectations.expect_all_or_fail(staged_metadata, METADATA_RULES)
    return warehouse.read(tables.SILVER_METADATA)


def _standardize_column_names(chart: DataFrame) -> DataFrame:
    return lowercase_columns(chart).withColumnsRenamed(
        {"rank": "sales_rank", "year": "sales_year"}
    )


def _meets_sales_threshold(column: str, min_sales: float) -> Column:
    return expr(f"{column} >= {float(min_sales)}D AND NOT isnan({column})")


def _filter_by_min_sales(chart: DataFrame, min_sales: float) -> DataFrame:
    return _standardize_column_names(chart).where(
        _meets_sales_threshold("global_sales", min_sales)
    )


def _convert_to_units(chart: DataFrame, exact: bool) -> DataFrame:
    unit_cols = {name: millions_to_units(name, exact) for name in SALES_MEASURES}
    return chart.withColumns(unit_cols).withColumnRenamed("sales_rank", "id")
