"""Pre-ingestion audits of raw CSV files and API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, element_at, expr, lower

from playledger.sources import api_pages, csv_files, schemas
from playledger.sources.api_pages import PAGE_SIZE
from playledger.sources.csv_inference import profile_fields


def csv_profile(
    archived_lines: DataFrame, field_count: int = len(schemas.SALES)
) -> DataFrame:
    """Profile each CSV field: name in the first header, inferred type and observed value types."""
    first_header = archived_lines.where("line_no = 1").orderBy("line_id").limit(1)
    header_fields = csv_files.split_fields(first_header, field_count)
    header_names = header_fields.select(array(*csv_files.field_names(field_count)))
    column_name = lower(element_at(header_names.scalar(), col("field_no"))).alias(
        "column_name"
    )
    profile = profile_fields(csv_files.filter_data_lines(archived_lines), field_count)
    return profile.select("field_no", column_name, *profile.columns[1:])


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Label each API batch `complete`, `capped` at the page size, or `incomplete` from an offset.

    Popularity batches are paginated until a page is empty; all others have a single page. If an
    offset has multiple successful responses, the first is used.
    """
    batch_keys = ["endpoint", "batch_id"]
    offset_stats = (
        api_pages.parse_pages(pages, {"id": "bigint"})
        .selectExpr(
            *batch_keys, "page_offset", "page_id", "array_size(records) AS records"
        )
        .groupBy(*batch_keys, "page_offset")
        .agg(
            count("*").alias("requests"),
            expr("count_if(records IS NULL) AS failures"),
            expr(
                "min_by(records, page_id) FILTER (WHERE records IS NOT NULL) AS records"
            ),
        )
    )
    # An offset is expected (`due`) if it is the first or follows a non-empty page. A batch ends at
    # its lowest expected offset that is empty or has no successful page, so no sort is needed.
    expects_next_page = (
        "endpoint = 'popularity' AND records > 0"
        f" AND page_offset >= 0 AND page_offset % {PAGE_SIZE} = 0"
    )
    candidate_offsets = offset_stats.selectExpr(
        *batch_keys,
        f"""stack(3, bigint(page_offset), false, requests, failures, records,
                     0L, true, 0L, 0L, NULL,
                     page_offset + {PAGE_SIZE}L, {expects_next_page}, 0L, 0L, NULL)
            AS (at, due, requests, failures, records)""",
    )
    return (
        candidate_offsets.groupBy(*batch_keys, "at")
        .agg(
            bool_or("due").alias("due"),
            *[F.sum(name).alias(name) for name in ("requests", "failures", "records")],
        )
        .groupBy(*batch_keys)
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("failures").alias("failed_count"),
            expr("coalesce(sum(records), 0) AS record_count"),
            expr("min(at) FILTER (WHERE due AND records IS NULL) AS first_missing"),
            expr("min(at) FILTER (WHERE due AND records = 0) AS first_empty"),
            expr(f"bool_or(at = 0 AND records >= {PAGE_SIZE}) AS starts_full"),
        )
        .withColumn(
            "resume_offset",
            expr("if(first_empty < first_missing, NULL, int(first_missing))"),
        )
        .selectExpr(
            "* EXCEPT (first_missing, first_empty, starts_full)",
            """CASE WHEN resume_offset IS NOT NULL THEN 'incomplete'
                    WHEN starts_full AND endpoint <> 'popularity' THEN 'capped'
                    ELSE 'complete' END AS outcome""",
        )
    )
