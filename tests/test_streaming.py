"""Tests that streams match the batch result regardless of arrival order, batching and crashes."""

import os
import random
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr

from playledger.functions.dates import epoch_to_date, utc_day
from playledger.functions.numbers import is_finite
from playledger.plans import catalog, facts, silver
from playledger.sources import api_pages
from playledger.sources.files import HadoopFileSystem
from playledger.sources.raw import RawTables
from playledger.sources.schemas import CSV_HEADER
from playledger.streaming import sales
from playledger.streaming.inbox import STREAMS, Inbox
from playledger.streaming.sinks import AppendTable, UpsertTable
from tests.awkward import write_edge_case_tables
from tests.support import assert_same_table, make_df, collect_sorted_tuples


def get_latest_records(df, keys, *order_cols):
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    )
    return df.dropna(subset=keys).withColumn("number", row_number).where("number = 1")


def genre_totals(raw):
    by_genre = facts.sales_facts(raw).groupBy("genre_name")
    return by_genre.agg(
        count("*").alias("fact_count"), F.sum("global_sales").alias("total_sales")
    )


def titles_with_records(raw):
    sales_by_name = (
        silver.clean_sales(raw.sales).where("name IS NOT NULL").groupBy("name")
    )
    metadata_df = catalog.select_best_records(raw.games).select(
        "name",
        col("id").alias("game_id"),
        epoch_to_date("first_release_date").alias("release_date"),
        col("total_rating").alias("rating"),
    )
    return sales_by_name.agg(
        count("*").alias("listing_count"), F.sum("global_sales").alias("total_sales")
    ).join(metadata_df.fillna(0), "name", "left")


def publisher_totals(raw):
    units = expr("bigint(global_sales * 1e6)")
    return (
        get_latest_records(raw.revisions, ["sales_rank"], "revised_at", "revision_id")
        .where("withdrawn IS NOT TRUE AND publisher IS NOT NULL")
        .where("global_sales BETWEEN 1 AND 9e12")
        .groupBy("publisher")
        .agg(count("*").alias("listing_count"), F.sum(units).alias("total_sales"))
    )


def distinct_readings(raw):
    records_df = api_pages.explode_page_records(
        api_pages.parse_endpoint_pages(raw.api_pages, "popularity")
    )
    return records_df.drop("page_id", "record_no").distinct()


def days(raw):
    return (
        raw.readings.distinct()
        .where(is_finite("metric_value") & (col("metric_value") >= 0))
        .groupBy("popularity_type", utc_day("calculated_at").alias("reading_day"))
        .agg(
            count("*").alias("reading_count"),
            avg("metric_value").alias("mean_value"),
            F.max("metric_value").alias("max_value"),
        )
        .dropna()
    )


def latest_readings(raw):
    keys = ["game_id", "popularity_type"]
    valid_df = raw.readings.dropna().where(is_finite("metric_value"))
    latest_df = get_latest_records(valid_df, keys, "calculated_at", "id")
    return latest_df.selectExpr(
        *keys, "id AS reading_id", "calculated_at", "metric_value"
    )


# Maps each stream to its source tables and the batch query that computes its expected result.
CASES = {
    "sales_by_genre": (["game_sales"], genre_totals),
    "late_metadata": (["game_sales", "game_records"], titles_with_records),
    "revised_publisher_totals": (["sales_revisions"], publisher_totals),
    "popularity_ingest": (["api_pages"], distinct_readings),
    "popularity_daily": (["popularity_records"], days),
    "latest_popularity": (["popularity_records"], latest_readings),
}


@pytest.fixture(scope="module")
def tables_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return an inbox whose streams read one file per micro-batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Inbox(session, str(tmp_path / "inbox"), batch_bytes=1)


def land_files(inbox, tables_folder, source, parts):
    """Split a table into three random parts and write each requested part as one inbox file."""
    table = pq.read_table(f"{tables_folder}/{source}.parquet")
    shuffled_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    for part in parts:
        df = inbox.spark.createDataFrame(
            table.take(shuffled_indices[part::3])
        ).coalesce(1)
        file_format = "json" if source == "api_pages" else "parquet"
        df.write.save(f"{inbox.folder}/{source}", file_format, "append")


def run_and_crash_before_commit(job):
    """Write one micro-batch, then fail the job before Spark commits it to the checkpoint."""

    def store_and_fail(batch_df, batch_id):
        job.store(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replace(job, store=store_and_fail).catch_up()


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_batch_result_after_crash(inbox, tables_folder, tmp_path, name):
    sources, batch_query = CASES[name]
    target = str(tmp_path / "target")
    if name == "sales_by_genre":
        land_files(inbox, tables_folder, "game_records", [0, 1, 2])
    for source in sources:
        land_files(inbox, tables_folder, source, [0])
    run_and_crash_before_commit(STREAMS[name](inbox, target))
    for source in sources:
        land_files(inbox, tables_folder, source, [1, 2])

    result = STREAMS[name](inbox, target).catch_up().toArrow()
    assert result.num_rows > 0
    assert_same_table(
        result, batch_query(RawTables(inbox.spark, tables_folder)).toArrow()
    )


def test_crash_between_totals_and_revisions_writes_does_not_retract_twice(
    inbox, tables_folder, tmp_path, monkeypatch
):
    def make_job():
        return STREAMS["revised_publisher_totals"](inbox, str(tmp_path / "target"))

    def write_only_totals(table, df, batch_id, original_write=UpsertTable.write):
        if table.name == "in_force" and batch_id == 1:
            raise RuntimeError("simulated crash")
        original_write(table, df, batch_id)

    land_files(inbox, tables_folder, "sales_revisions", [0, 1, 2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "write", write_only_totals)
        make_job().catch_up()
    expected = publisher_totals(RawTables(inbox.spark, tables_folder)).toArrow()
    assert_same_table(make_job().catch_up().toArrow(), expected)


def test_keeps_duplicate_lines_and_quarantines_invalid_lines_once(inbox, tmp_path):
    # Synthetic lines: two duplicates, one below the threshold, one invalid and one truncated.
    valid = "1,Alpha,Wii,2006,Sports,Acme,1,1,0,0,2.01"
    below_threshold = valid.replace("2.01", "0.5")
    invalid = valid.replace("2006", "6")
    lines = [CSV_HEADER, valid, valid, below_threshold, invalid, '2,"Cut']
    folder = tmp_path / "inbox" / "chart"
    target = str(tmp_path / "target")
    folder.mkdir(parents=True)
    (folder / "first.csv").write_text("\n".join(lines))
    run_and_crash_before_commit(STREAMS["silver_sales"](inbox, target))
    (folder / "years_late.csv").write_text("\n".join(lines))
    os.utime(folder / "years_late.csv", (1e9, 1e9))

    silver_df = STREAMS["silver_sales"](inbox, target).catch_up()
    assert (
        collect_sorted_tuples(silver_df.select("id", "global_sales"))
        == [(1, 2_009_999)] * 4
    )
    reasons = Counter(
        row.reason
        for row in sales.read_quarantined_lines(inbox.spark, target).collect()
    )
    assert reasons == {"valid_year": 2, "unclosed quote or too many fields": 2}


def test_append_table_compaction_preserves_duplicates(spark, tmp_path):
    df = spark.range(2, numPartitions=1)
    table = AppendTable(spark, str(tmp_path), "numbers", df.schema, compact_every=2)
    for batch_id in (0, 1, 2, 2, 3):
        table.write(df, batch_id)
    assert collect_sorted_tuples(table.read()) == [(0,)] * 4 + [(1,)] * 4
    assert len(table.obsolete_folders()) == 3


def test_upsert_table_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    def make_batch(*rows):
        return make_df(spark, "key int, value int", rows).coalesce(1)

    table = UpsertTable(
        spark, str(tmp_path), "values", make_batch().schema, ["key"], compact_every=2
    )
    assert table.read().isEmpty()
    for batch_id in range(3):
        table.write(make_batch((0, batch_id), (batch_id + 1, 9)), batch_id)
    assert len(table.read().inputFiles()) == 1 and len(table.obsolete_folders()) == 3
    table.write(make_batch((0, -1)), 2)
    table.write(make_batch((1, None)), 3)
    assert collect_sorted_tuples(table.read()) == [(0, 2), (1, None), (2, 9), (3, 9)]


def count_scanned_rows(df):
    """Execute a DataFrame and count the rows its Parquet scans read. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    metrics = [
        s.metrics().apply("numOutputRows") for s in scans if "parquet" in s.nodeName()
    ]
    return sum(metric.value() for metric in metrics)


def test_small_batches_after_backfill_have_bounded_io(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    backfill_df = session.range(500_000, numPartitions=1).selectExpr(
        "id AS key", "0L AS value"
    )
    table = UpsertTable(session, str(tmp_path), "values", backfill_df.schema, ["key"])
    table.write(backfill_df, 0)
    backfill_files = set(table.read().inputFiles())

    def make_batch(key):
        return session.range(key, key + 1, 1, 1).selectExpr("id AS key", "id AS value")

    for batch_id in range(1, 200):
        table.write(make_batch(batch_id), batch_id)
    exists_calls, exists = [], HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda *args: exists_calls.append(args) or exists(*args),
    )
    table.write(make_batch(200), 200)
    assert len(exists_calls) < 30

    files = set(table.read().inputFiles())
    assert (
        backfill_files < files
        and len(set(map(os.path.dirname, files))) <= table.compact_every
    )
    assert table.read().selectExpr("count(*)", "sum(value)").first() == (
        500_000,
        sum(range(201)),
    )
    assert collect_sorted_tuples(table.lookup(make_batch(7))) == [(7, 7)]
    assert 0 < count_scanned_rows(table.lookup(make_batch(7))) < 50_000
