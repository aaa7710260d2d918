"""Deduplicate catalog records and readings into one record and one set of scores per title."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, min_by, struct, when

from playledger.functions import ColumnOrName
from playledger.functions.text import score_label
from playledger.operators.joins import semi_join, semi_join_aggregated, approx_semi_join
from playledger.operators.ranking import first_per_key
from playledger.operators.reshape import (
    pivot_first,
    collect_pivot_labels,
    collect_pivot_rows,
)
from playledger.runtime import staged
from playledger.sources.api_pages import ARRIVAL_ORDER
from playledger.sources.raw import RawTables

# Scores included in the fact table. Their columns exist even if there are no readings of that type.
CORE_SCORES = ("want_to_play_score", "played_score", "total_reviews_score")

IS_RATED = "total_rating IS NOT NULL AND NOT isnan(total_rating)"
RATING_OR_ZERO = f"if({IS_RATED}, total_rating, 0D)"
HAS_VALUE = "metric_value IS NOT NULL AND NOT isnan(metric_value)"


class Catalog(NamedTuple):
    """The catalog API's datasets: games, popularity readings and popularity types."""

    games: DataFrame
    readings: DataFrame
    types: DataFrame

    @classmethod
    def of(cls, raw: RawTables) -> "Catalog":
        """Create a catalog from the typed raw tables."""
        return cls(raw.games, raw.readings, raw.types)


def record_priority_order(games: DataFrame) -> list[ColumnOrName]:
    """Return the deduplication order: rated first, then earliest release, then lowest ID."""
    is_unrated = expr(f"NOT ({IS_RATED})")
    return [
        is_unrated,
        isnull("first_release_date"),
        "first_release_date",
        _id_order(games),
    ]


def select_best_records(games: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the highest-priority record per name, plus any aggregates over that name's records."""
    named_games = games.where("name IS NOT NULL")
    return first_per_key(
        named_games, ["name"], record_priority_order(games), *aggregates
    )


def match_by_name(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Filter records already deduplicated by name to those with an exact name match in `sales`."""
    return semi_join_aggregated(records, sales, "name")


def best_records_for_sales(games: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the highest-priority record for each name in `sales`, staged to avoid recomputation."""
    return staged(match_by_name(select_best_records(games), sales))


def prefilter_readings(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop most readings for games not in `records` before any shuffle."""
    return approx_semi_join(readings, records.selectExpr("id AS game_id"), "game_id")


def match_by_id(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Return the readings whose `game_id` matches an `id` in `records`."""
    return semi_join(readings, records.selectExpr("id AS game_id"), "game_id")


def with_score_column(df: DataFrame, types: DataFrame) -> DataFrame:
    """Add `score_column` from each row's popularity type, using the type ID for unknown types."""
    type_labels = types.select(
        col("id").alias("popularity_type"), score_label("name").alias("_known")
    )
    label = expr("coalesce(_known, popularity_type || '_score')")
    joined = df.join(type_labels, "popularity_type", "left")
    return joined.withColumn("score_column", label).drop("_known")


def filter_readings_by_type(
    readings: DataFrame, types: DataFrame, *type_names: str
) -> DataFrame:
    """Keep readings whose type name exactly matches one of `type_names`, and add `type_name`."""
    return _filter_by_type_labels(
        readings, types.select("id", "name"), type_names, "type_name"
    )


def score_readings(readings: DataFrame, types: DataFrame) -> DataFrame:
    """Return the valid readings as `game_id`, `score_column`, `score` and `reading_order`."""
    return _select_valid_scores(
        with_score_column(readings.where("popularity_type IS NOT NULL"), types)
    )


def select_first_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate the output of `score_readings`, keeping the first row per game and score column."""
    return scores.groupBy("game_id", "score_column").agg(
        min_by("score", "reading_order").alias("score"),
        F.min("reading_order").alias("reading_order"),
    )


def pivot_scores(scores: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pivot to one row per game with its first score in each of `columns` (default: all present)."""
    columns = (
        collect_pivot_labels(scores, "score_column") if columns is None else columns
    )
    return pivot_first(
        scores, "game_id", "score_column", "score", "reading_order", columns
    )


def select_metadata_columns(records: DataFrame) -> DataFrame:
    """Select and rename the catalog columns used in the metadata table."""
    return records.selectExpr(
        "id",
        "name",
        "first_release_date",
        "nanvl(total_rating, NULL) AS rating",
        "total_rating_count AS rating_count",
    )


def join_scores(records: DataFrame, pivoted_scores: DataFrame) -> DataFrame:
    """Left join record metadata to its scores. Unmatched records have null scores and `game_id`."""
    return select_metadata_columns(records).join(
        pivoted_scores, expr("id = game_id"), "left"
    )


def with_all_scores(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Build metadata rows with the core scores and every other score column present in `scores`."""
    columns = sorted({*CORE_SCORES, *collect_pivot_labels(scores, "score_column")})
    return join_scores(records, pivot_scores(scores, columns))


def with_core_scores(
    records: DataFrame, readings: DataFrame, types: DataFrame
) -> DataFrame:
    """Build metadata rows with only the core scores, for jobs that don't write metadata tables."""
    type_labels = types.select("id", score_label("name"))
    scores = _select_valid_scores(
        _filter_by_type_labels(readings, type_labels, CORE_SCORES, "score_column")
    )
    return join_scores(records, pivot_scores(scores, CORE_SCORES))


def build_core_metadata(source: Catalog, sales: DataFrame) -> DataFrame:
    """Apply `with_core_scores` to the titles in `sales`, prefiltering readings to those titles."""
    records = best_records_for_sales(source.games, sales)
    return with_core_scores(
        records, prefilter_readings(source.readings, records), source.types
    )


def _filter_by_type_labels(
    readings: DataFrame,
    type_labels: DataFrame,
    allowed_labels: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Keep readings whose type has an allowed label, and add that label as `label_col`.

    `type_labels` holds (id, label) pairs. Filtering on the matching IDs enables predicate pushdown.
    """
    selected_types = (
        type_labels.toDF("id", label_col)
        .dropna()
        .where(col(label_col).isin(*allowed_labels))
    )
    labels_by_id = dict(collect_pivot_rows(selected_types, label_col))
    type_id = col("popularity_type")
    label = coalesce(
        *(when(type_id == key, name) for key, name in labels_by_id.items()), lit("")
    )
    return readings.where(type_id.isin(*labels_by_id)).withColumn(label_col, label)


def _select_valid_scores(labelled_readings: DataFrame) -> DataFrame:
    return labelled_readings.where(f"game_id IS NOT NULL AND {HAS_VALUE}").select(
        "game_id",
        "score_column",
        col("metric_value").alias("score"),
        _id_order(labelled_readings).alias("reading_order"),
    )


def _id_order(records: DataFrame) -> Column:
    """Return an ascending ID sort key, nulls last. Arrival order breaks ties for fetched records."""
    id_sort_key = expr(f"coalesce(id, {2**63 - 1})")
    return (
        struct(id_sort_key, *ARRIVAL_ORDER)
        if set(ARRIVAL_ORDER) <= set(records.columns)
        else id_sort_key
    )
