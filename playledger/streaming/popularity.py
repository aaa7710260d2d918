"""Streaming jobs for popularity readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from playledger.functions.dates import utc_day
from playledger.functions.numbers import is_finite
from playledger.operators.ranking import last_per_key
from playledger.reports.popularity import filter_valid_readings
from playledger.sources import api_pages
from playledger.streaming.runner import StreamJob
from playledger.streaming.sinks import AppendTable, UpsertTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the first micro-batch that contains it.

    `dropDuplicates` would shuffle all duplicates of a row to one task. Partial aggregation combines
    them before the shuffle; a row is new if it has been seen with only one batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def ingest(pages: DataFrame, folder: str) -> StreamJob:
    """Append readings from incoming popularity API pages, deduplicated across fetches."""
    records = api_pages.explode_page_records(
        api_pages.parse_endpoint_pages(pages, "popularity")
    )
    readings = deduplicate_stream(records.drop(*api_pages.ARRIVAL_ORDER))
    table = AppendTable(pages.sparkSession, folder, "readings", readings.schema)
    return StreamJob(readings, table.write, table.read, folder)


def daily_stats(readings: DataFrame, folder: str) -> StreamJob:
    """Maintain the count, mean and maximum per type and UTC day, including late readings."""
    deduplicated = deduplicate_stream(
        filter_valid_readings(readings).select(
            "id",
            "popularity_type",
            utc_day("calculated_at").alias("reading_day"),
            "metric_value",
        )
    )
    keys = ["popularity_type", "reading_day"]
    partial_stats = deduplicated.selectExpr(
        *keys,
        "1L AS reading_count",
        "metric_value AS value_sum",
        "metric_value AS max_value"
    )
    table = UpsertTable(
        readings.sparkSession, folder, "days", partial_stats.schema, keys
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("value_sum").alias("value_sum"),
            F.max("max_value").alias("max_value"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(aggregate(batch_df), batch_id, aggregate)

    def read_stats() -> DataFrame:
        mean_expr = "value_sum / reading_count AS mean_value"
        return table.read().selectExpr(*keys, "reading_count", mean_expr, "max_value")

    return StreamJob(partial_stats, write_batch, read_stats, folder)


def latest_scores(readings: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest value per game and type. A late reading never overwrites a newer one."""
    keys = ["game_id", "popularity_type"]
    valid_readings = (
        readings.dropna(subset=[*keys, "calculated_at"])
        .where(is_finite("metric_value"))
        .selectExpr(*keys, "id AS reading_id", "calculated_at", "metric_value")
    )
    latest = last_per_key(valid_readings, keys, ["calculated_at", "reading_id"])
    table = UpsertTable(readings.sparkSession, folder, "scores", latest.schema, keys)
    return StreamJob(latest, table.write, table.read, folder)
