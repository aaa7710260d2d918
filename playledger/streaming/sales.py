"""Streaming jobs for sales listings and their revisions."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, when
from pyspark.sql.types import StructType

from playledger.changes.revisions import NOT_WITHDRAWN, get_latest_revisions
from playledger.functions.dates import epoch_to_date
from playledger.functions.numbers import millions_to_units
from playledger.operators.joins import lookup_join
from playledger.operators.shards import prune_shards, sort_by_shard
from playledger.plans import catalog, gold, silver
from playledger.runtime import cached, staged
from playledger.sources import csv_files, schemas
from playledger.streaming.runner import StreamJob
from playledger.streaming.sinks import AppendTable, UpsertTable


def silver_sales(lines: DataFrame, folder: str) -> StreamJob:
    """Parse incoming CSV lines and append valid million-selling listings to a silver table.

    Lines that are malformed or fail validation are quarantined; see `read_quarantined_lines`.
    """
    spark = lines.sparkSession
    parsed = csv_files.parse_lines(lines, schemas.SALES)
    silver_table = AppendTable(
        spark, folder, "silver_sales", _valid_sales(parsed).schema
    )
    quarantine_table = _quarantine_table(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            silver_table.write(_valid_sales(batch_df), batch_id)
            quarantine_table.write(_rejected_lines(batch_df), batch_id)

    return StreamJob(parsed, write_batch, silver_table.read, folder)


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines rejected by the `silver_sales` stream in `folder`, each with its reason."""
    return _quarantine_table(spark, folder).read()


def sales_by_genre(sales: DataFrame, games: DataFrame, folder: str) -> StreamJob:
    """Maintain the fact count and total units per genre as listings arrive.

    Each micro-batch is aggregated by title and genre, then matched against an index of catalog
    names that is built once per job start.
    """
    measures = ["fact_count", "total_sales"]
    listings = gold.listings(silver.clean_sales(sales)).selectExpr(
        "game_name AS name",
        "genre_name",
        "1L AS fact_count",
        "global_sales AS total_sales",
    )
    aggregate = partial(_sum_by_keys, keys=["genre_name"], measures=measures)
    schema = aggregate(listings).schema
    totals = UpsertTable(
        sales.sparkSession, folder, "genre_totals", schema, ["genre_name"]
    )
    get_name_index = cache(
        lambda: staged(sort_by_shard(games.select("name").distinct(), ["name"]))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _sum_by_keys(batch_df, ["name", "genre_name"], measures), measured=True
        ) as titles:
            candidate_names = prune_shards(get_name_index(), titles, ["name"])
            matched_names = lookup_join(
                candidate_names, titles.select("name"), ["name"], "left_semi"
            )
            totals.merge(
                aggregate(catalog.match_by_name(titles, matched_names)),
                batch_id,
                aggregate,
            )

    return StreamJob(listings, write_batch, totals.read, folder)


def late_metadata(sales: DataFrame, games: DataFrame, folder: str) -> StreamJob:
    """Maintain each title's sales totals with its top-priority catalog record, in any arrival order.

    A stream-stream join would keep every row in state indefinitely. Instead, both streams are
    unioned into one aggregation, whose state is two totals and one record per title.
    """
    cleaned_sales = silver.clean_sales(sales).select("name", "global_sales")
    record = struct(
        col("id").alias("game_id"),
        epoch_to_date("first_release_date").alias("release_date"),
        expr(catalog.RATING_OR_ZERO).alias("rating"),
    )
    game_metadata = games.select(
        "name",
        record.alias("record"),
        struct(*catalog.record_priority_order(games)).alias("order"),
    )
    titles = (
        cleaned_sales.unionByName(game_metadata, allowMissingColumns=True)
        .where("name IS NOT NULL")
        .groupBy("name")
        .agg(
            count("global_sales").alias("listing_count"),
            F.sum("global_sales").alias("total_sales"),
            min_by("record", "order").alias("record"),
        )
        .where("listing_count > 0")
        .select("name", "listing_count", "total_sales", "record.*")
    )
    table = UpsertTable(sales.sparkSession, folder, "titles", titles.schema, ["name"])
    return StreamJob(titles, table.write, table.read, folder)


def revised_publisher_totals(revisions: DataFrame, folder: str) -> StreamJob:
    """Maintain the count and units of active million sellers per publisher as revisions arrive.

    A state table holds the current revision of every listing. For each listing in a batch, the
    previous revision is subtracted from its publisher's totals and the latest one is added.
    """
    spark = revisions.sparkSession
    is_eligible = expr(
        f"{NOT_WITHDRAWN} AND global_sales >= {silver.MIN_SALES_MILLIONS}"
    )
    updates = revisions.select(
        "sales_rank",
        "revised_at",
        "revision_id",
        "publisher",
        when(is_eligible, millions_to_units("global_sales")).alias("units"),
    )

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.where("publisher IS NOT NULL AND units IS NOT NULL").selectExpr(
            "publisher", f"{sign}L AS listing_count", f"{sign} * units AS total_sales"
        )

    aggregate = partial(
        _sum_by_keys, keys=["publisher"], measures=["listing_count", "total_sales"]
    )
    state_table = UpsertTable(spark, folder, "in_force", updates.schema, ["sales_rank"])
    totals = UpsertTable(
        spark, folder, "totals", to_deltas(updates, 1).schema, ["publisher"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(get_latest_revisions(batch_df), measured=True) as incoming,
            cached(state_table.lookup(incoming)) as before,
        ):
            after = get_latest_revisions(incoming.unionByName(before))
            # Write totals first: after a crash between the writes, the replay still sees the old state.
            totals.merge(
                aggregate(to_deltas(after, 1).union(to_deltas(before, -1))),
                batch_id,
                aggregate,
            )
            state_table.write(after, batch_id)

    return StreamJob(
        updates, write_batch, lambda: totals.read().where("listing_count > 0"), folder
    )


def _valid_sales(parsed: DataFrame) -> DataFrame:
    return silver.clean_sales(csv_files.accepted_rows(parsed, schemas.SALES))


def _rejected_lines(parsed: DataFrame) -> DataFrame:
    return (
        silver.validate_sales(parsed)
        .selectExpr(
            "file_name", "line_text", "coalesce(reject_reason, failed_rules) AS reason"
        )
        .where("reason <> ''")
    )


def _quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    schema = StructType.fromDDL("file_name string, line_text string, reason string")
    return AppendTable(spark, folder, "set_aside", schema)


def _sum_by_keys(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])
