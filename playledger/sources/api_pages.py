"""Read and parse landed responses from the game catalog API.

A page is one request with its HTTP status and response body. It is valid if the status is 200 and
the entire body is a JSON array of objects. Invalid pages yield no records and never fail a load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, posexplode, when

from playledger.functions import pushdown_barrier
from playledger.operators.ranking import first_per_key
from playledger.sources import schemas

# Maximum number of records the API returns per request.
PAGE_SIZE = 500

RECORD_SCHEMAS = {
    "games": schemas.GAMES,
    "popularity": schemas.API_READINGS,
    "types": schemas.TYPES,
}

# Lineage columns that identify a record's source position and define its arrival order.
ARRIVAL_ORDER = ("page_id", "record_no")

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from JSON Lines files, one request per line. Fail on malformed lines."""
    return spark.read.json(path, schemas.to_ddl(schemas.API_PAGES), mode="FAILFAST")


def read_json_records(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read records from raw response bodies, one JSON array per file. Fail on malformed files."""
    return spark.read.json(
        path, schemas.to_ddl(schema), multiLine=True, mode="FAILFAST"
    )


def parse_pages(pages: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Replace `body` with a parsed `records` array, which is null for invalid pages.

    Spark's parser stops after the first JSON value. To force it to consume the entire body, the
    body is wrapped in an outer array and followed by a sentinel containing its checksum.
    The parser also skips unparseable values. That is acceptable for type mismatches but not for
    syntax errors, so only pages flagged as corrupt are revalidated with a strict parser.
    """
    checksum = "crc32(binary(body))"
    wrapped_body = expr(
        f"""'{{"items":[' || body || ',[{{"_end":' || {checksum} || '}}]]}}'"""
    )
    ddl = f"items array<array<struct<{schemas.to_ddl(schema)}, _end bigint>>>, flawed string"
    parsed = from_json(
        when(col("http_status") == 200, wrapped_body), ddl, _JSON_OPTIONS
    )
    return pages.withColumn("_frame", pushdown_barrier(parsed)).selectExpr(
        "* EXCEPT (body, _frame)",
        f"""if(get(get(_frame.items, 1), 0)._end = {checksum}
               AND NOT exists(get(_frame.items, 0), record -> record IS NULL)
               AND (_frame.flawed IS NULL OR try_parse_json(body) IS NOT NULL),
               get(_frame.items, 0), NULL) AS records""",
    )


def parse_endpoint_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """Filter pages to one endpoint and parse them with its record schema."""
    return parse_pages(
        pages.where(col("endpoint") == endpoint), RECORD_SCHEMAS[endpoint]
    )


def explode_page_records(parsed: DataFrame, *page_columns: str) -> DataFrame:
    """Explode valid pages into one row per record, with `page_id` and a 1-based `record_no`."""
    return (
        parsed.select(
            "page_id", *page_columns, posexplode("records").alias("at", "record")
        )
        .selectExpr("page_id", *page_columns, "at + 1 AS record_no", "record.*")
        .drop("_end")
        .withColumnRenamed("value", "metric_value")
    )


def failed_pages(parsed: DataFrame) -> DataFrame:
    """Return failed requests with the failure reason and the parameters needed to retry."""
    return parsed.where("records IS NULL").selectExpr(
        "page_id",
        "endpoint",
        "batch_id",
        "page_offset",
        "http_status",
        """CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status <> 200 THEN 'http_error'
                ELSE 'invalid_body' END AS failure""",
    )


def latest_popularity_types(pages: DataFrame) -> DataFrame:
    """Return the popularity types from the latest valid page, if any, deduplicated by id."""
    latest_page = parse_endpoint_pages(pages, "types").agg(
        expr("max(page_id) FILTER (WHERE records IS NOT NULL) AS page_id"),
        expr("max_by(records, page_id) FILTER (WHERE records IS NOT NULL) AS records"),
    )
    types = explode_page_records(latest_page).where("id IS NOT NULL")
    return first_per_key(types, ["id"], ["record_no"]).select(*schemas.TYPES)
