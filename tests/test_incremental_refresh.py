"""Tests that revisions and fetched API records propagate through the warehouse to the scorecard."""

import json
from datetime import date

import pytest

from playledger.audits.star import check_integrity
from playledger.changes import star
from playledger.operators.expectations import RuleViolation
from playledger.plans import bronze, gold, refresh, tables
from playledger.plans.catalog import Catalog
from playledger.sources import schemas
from playledger.sources.raw import RawTables
from tests.support import make_df, listing, collect_sorted_tuples
from tests.test_changes import day, revision

DAY = 86_400
TITLES = ("Steady", "Renamed", "Outranked", "Unmatched", "Orphaned")
GAMES = [
    (1, "Steady", 5 * DAY, 50.0, 1),
    (2, "Renamed", 4 * DAY, 60.0, 1),
    (3, "Renamed", 6 * DAY, 61.0, 1),
    (4, "Outranked", 7 * DAY, 70.0, 1),
    (5, "Orphaned", 0, 80.0, 1),
]


def record(game_id, name, epoch_days, rating):
    return dict(zip(schemas.GAMES, (game_id, name, epoch_days * DAY, rating, 1)))


def page(page_number, *records):
    """Build an API page row with a fetch date of January `page_number`."""
    return (
        page_number,
        "games",
        page_number,
        0,
        day(page_number),
        200,
        json.dumps(records),
    )


def read_ratings(warehouse):
    return dict(
        collect_sorted_tuples(gold.star_join(warehouse).select("game_name", "rating"))
    )


def read_dimension_members(warehouse):
    return [set(warehouse.read(table).collect()) for table in gold.DIMENSION_LINKS]


@pytest.fixture
def source(spark, small_data):
    raw = RawTables(spark, small_data)
    return Catalog(
        make_df(spark, schemas.GAMES, GAMES), raw.readings.limit(0), raw.types
    )


@pytest.fixture
def merge(spark, warehouse, source):
    """Seed one listing per title and return a function that merges API pages and revisions."""
    listings = [
        listing(sales_rank=rank, name=name) for rank, name in enumerate(TITLES, 1)
    ]
    bronze.store_sales(warehouse, make_df(spark, schemas.SALES, listings))
    refresh.refresh_from_bronze(warehouse, source)

    def run_merge(*pages, revisions=()):
        pages_df = make_df(spark, schemas.API_PAGES, pages) if pages else None
        revisions_df = make_df(spark, schemas.REVISIONS, revisions)
        star.merge_into_star(warehouse, revisions_df, source, pages=pages_df)

    return run_merge


def test_out_of_order_pages_update_best_records_until_full_refresh(
    merge, warehouse, source
):
    initial_ratings = read_ratings(warehouse)
    initial_members = read_dimension_members(warehouse)
    newer_page = page(5, record(2, "Newcomer", 4, 62.0), record(5, None, 0, 80.0))
    older_page = page(
        1,
        record(2, "Renamed", 4, 10.0),
        record(6, "Outranked", 3, 71.0),
        record(7, "Unmatched", 20, 90.0),
    )
    expected = {"Steady": 50, "Renamed": 61, "Outranked": 71, "Unmatched": 90}
    merge(newer_page, newer_page)
    merge(older_page)
    assert read_ratings(warehouse) == expected
    merge(revisions=[revision(1, 9, name="Newcomer")])
    assert read_ratings(warehouse) == expected | {"Newcomer": 62}

    assert all(map(set.issubset, initial_members, read_dimension_members(warehouse)))
    dim_dates = collect_sorted_tuples(
        warehouse.read(tables.DIM_DATE).select("full_date")
    )
    assert set(dim_dates) == {
        (date(1970, 1, day_of_month),) for day_of_month in range(1, 22)
    }
    assert (
        check_integrity(warehouse).where("duplicate_keys + orphan_facts > 0").isEmpty()
    )

    refresh.refresh_from_bronze(warehouse, source)
    assert read_ratings(warehouse) == initial_ratings
    assert warehouse.read(tables.APPLIED_RECORDS).isEmpty()


def test_next_merge_recovers_from_rejected_or_interrupted_merge(
    merge, warehouse, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    initial_ratings = read_ratings(warehouse)
    initial_members = read_dimension_members(warehouse)
    with pytest.raises(RuleViolation):
        merge(page(1, record(1, "Steady", 5, -1.0), record(7, "Unmatched", 20, 90.0)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(gold, "fact_game_stats", raise_interrupt)
        merge(page(2, record(1, "Steady", 5, 51.0)))
    assert (read_ratings(warehouse), read_dimension_members(warehouse)) == (
        initial_ratings,
        initial_members,
    )

    merge()
    assert read_ratings(warehouse) == initial_ratings | {"Steady": 51, "Unmatched": 90}
