"""Input schemas, declared as ordered mappings of column name to Spark type."""

from collections.abc import Mapping

from playledger.functions import quoted

Schema = Mapping[str, str]

SALES = {
    "sales_rank": "bigint",
    "name": "string",
    "platform": "string",
    "sales_year": "double",
    "genre": "string",
    "publisher": "string",
    "na_sales": "double",
    "eu_sales": "double",
    "jp_sales": "double",
    "other_sales": "double",
    "global_sales": "double",
}

# Header of the sales chart CSV files. Fields are mapped by position, in the order of SALES.
CSV_HEADER = "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales"

REVISIONS = {
    "revision_id": "bigint",
    "revised_at": "timestamp",
    "withdrawn": "boolean",
    **SALES,
}

GAMES = {
    "id": "bigint",
    "name": "string",
    "first_release_date": "bigint",
    "total_rating": "double",
    "total_rating_count": "bigint",
}

READINGS = {
    "id": "bigint",
    "game_id": "bigint",
    "popularity_type": "bigint",
    "metric_value": "double",
    "calculated_at": "timestamp",
}

# Readings as returned by the catalog API: no timestamp, and `value` instead of `metric_value`.
API_READINGS = {
    "id": "bigint",
    "game_id": "bigint",
    "popularity_type": "bigint",
    "value": "double",
}

TYPES = {"id": "bigint", "name": "string", "popularity_source": "bigint"}

CSV_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

API_PAGES = {
    "page_id": "bigint",
    "endpoint": "string",
    "batch_id": "bigint",
    "page_offset": "int",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

# Maps each regional sales column to its display name in reports.
REGIONS = {
    "na_sales": "North America",
    "eu_sales": "Europe",
    "jp_sales": "Japan",
    "other_sales": "Other",
}

SALES_MEASURES = (*REGIONS, "global_sales")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in schema.items()
    )
