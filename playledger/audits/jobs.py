"""Jobs that audit a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.audits import deliveries, records, sales, star
from playledger.operators.expectations import rule_metrics
from playledger.plans import silver, tables
from playledger.plans.catalog import Catalog
from playledger.plans.facts import dated_facts, scored_facts
from playledger.plans.refresh import refresh_gold_only
from playledger.sources import api_pages, csv_files, schemas
from playledger.sources.raw import RawTables
from playledger.sources.warehouse import Warehouse


def sales_rule_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the million sellers that pass and fail each sales rule."""
    return rule_metrics(
        silver.prepare_sales_candidates(RawTables(spark, raw_dir).sales),
        silver.SALES_RULES,
    )


def sales_quarantine(
    spark: SparkSession, raw_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Quarantine rows that fail the sales rules, with failure reasons, so they can be repaired."""
    raw = RawTables(spark, raw_dir)
    target = target or Warehouse.scratch(spark)
    return target.replace(tables.SALES_QUARANTINE, silver.quarantined_sales(raw.sales))


def sales_attrition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile raw sales with the scorecard by reporting the rows dropped at each stage."""
    raw = RawTables(spark, raw_dir)
    return sales.row_loss_by_stage(raw.sales, raw.games)


def duplicate_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find titles listed more than once on a platform, whose sales would be double-counted."""
    return sales.duplicate_listings(silver.clean_sales(RawTables(spark, raw_dir).sales))


def regional_total_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find listings whose regional sales don't add up to their global sales."""
    return sales.regional_total_mismatch(
        silver.clean_sales(RawTables(spark, raw_dir).sales)
    )


def unit_truncation_loss(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the units lost per sales column because the conversion from millions truncates."""
    return sales.truncation_loss(RawTables(spark, raw_dir).sales)


def release_year_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare sales and catalog release years to detect late ports and incorrect matches."""
    return sales.release_year_mismatch(dated_facts(RawTables(spark, raw_dir)))


def rating_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report how many catalog records for sold titles have a rating."""
    raw = RawTables(spark, raw_dir)
    return records.rating_coverage(raw.games, silver.clean_sales(raw.sales))


def sold_title_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List every catalog record for a sold title and why it was selected or rejected."""
    raw = RawTables(spark, raw_dir)
    return records.explain_record_selection(raw.games, silver.clean_sales(raw.sales))


def stale_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find the sold titles whose score in the warehouse differs from their latest reading."""
    raw = RawTables(spark, raw_dir)
    return records.stale_scores(Catalog.of(raw), silver.clean_sales(raw.sales))


def metadata_rule_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the catalog records that would fail a refresh if their title reached a million sales."""
    return records.rule_violations(Catalog.of(RawTables(spark, raw_dir)))


def popularity_type_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report usage per popularity type, including unknown and unused types."""
    raw = RawTables(spark, raw_dir)
    return records.type_usage(raw.readings, raw.types)


def sales_csv_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Infer column types for the archived CSV and report what prevents numeric inference."""
    return deliveries.csv_profile(RawTables(spark, raw_dir).csv_lines)


def sales_csv_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the archived CSV lines that a load would reject, with the rejection reason."""
    lines = csv_files.filter_data_lines(RawTables(spark, raw_dir).csv_lines)
    return csv_files.rejected_lines(csv_files.parse_lines(lines, schemas.SALES))


def api_failed_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the archived requests that timed out, were rejected or returned a malformed response."""
    pages = RawTables(spark, raw_dir).api_pages
    return api_pages.failed_pages(api_pages.parse_pages(pages, {"id": "bigint"}))


def api_fetch_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find catalog API batches that silently lost data, and the offset to resume each from."""
    return deliveries.fetch_completeness(RawTables(spark, raw_dir).api_pages)


def scorecard_anchors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report the raw values that scale to 0 and 100, and the top game, for each scorecard score."""
    return star.scorecard_anchors(scored_facts(RawTables(spark, raw_dir)))


def star_integrity_audit(
    spark: SparkSession, raw_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the star schema, then check the stored tables' keys and referential integrity."""
    target = target or Warehouse.scratch(spark)
    refresh_gold_only(target, RawTables(spark, raw_dir))
    return star.check_integrity(target)
