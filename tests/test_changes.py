"""Test merge idempotency, failure recovery and out-of-order input."""

from datetime import UTC, datetime

import pytest

from playledger.changes import game_records, revisions, star
from playledger.plans import bronze, gold, refresh, silver, tables
from playledger.plans.catalog import Catalog
from playledger.sources import csv_files, schemas
from playledger.sources.raw import RawTables
from tests.support import assert_same_table, make_df, listing, collect_sorted_tuples


def day(day_of_month):
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def revision(revision_id, rank, withdrawn=False, **overrides):
    """Build a revision row dated January 2024, using `revision_id` as the day of the month."""
    metadata = {
        "revision_id": revision_id,
        "revised_at": day(revision_id),
        "withdrawn": withdrawn,
    }
    return metadata | listing(sales_rank=rank, **overrides)


@pytest.fixture
def merge(spark, warehouse):
    """Seed bronze sales and provide a function that merges revisions into it.

    The function returns sorted (sales_rank, name, revision_id) tuples.
    """
    sales_rows = [listing(sales_rank=rank) for rank in (1, 1, 2, 3, None)]
    warehouse.replace(tables.BRONZE_SALES, make_df(spark, schemas.SALES, sales_rows))

    def run_merge(*rows):
        merged_df = revisions.merge_revisions(
            warehouse, make_df(spark, schemas.REVISIONS, rows)
        )
        return collect_sorted_tuples(
            merged_df.select("sales_rank", "name", "revision_id")
        )

    return run_merge


def test_merge_ignores_stale_and_replayed_revisions(merge):
    newer = [
        revision(5, 1, name="New"),
        revision(6, 2, withdrawn=True),
        revision(7, 4, name="Added"),
    ]
    expected = [
        (1, "New", 5),
        (3, "Alpha", None),
        (4, "Added", 7),
        (None, "Alpha", None),
    ]
    assert merge(*newer) == expected
    assert merge(revision(1, 1, name="Old"), revision(2, 2, name="Old")) == expected
    assert merge(*newer) == expected
    assert (2, "Back", 8) in merge(revision(8, 2, name="Back"))


def test_interrupted_merge_leaves_tables_unchanged(merge, warehouse, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(revisions, "apply_revisions", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        merge(revision(1, 1, withdrawn=True))
    assert warehouse.read(tables.BRONZE_SALES).count() == 5
    assert not warehouse.exists(tables.APPLIED_REVISIONS)


@pytest.mark.parametrize("typed", [True, False])
def test_full_reload_discards_earlier_revisions(
    spark, merge, warehouse, tmp_path, typed
):
    merge(revision(1, 1, withdrawn=True))
    if typed:
        bronze.store_sales(
            warehouse, make_df(spark, schemas.SALES, [listing(name="Fresh")])
        )
    else:
        line = "1,Fresh,Wii,2006,Sports,Acme,1,1,0,0,2"
        (tmp_path / "chart.csv").write_text(f"{schemas.CSV_HEADER}\n{line}")
        bronze.load_sales(warehouse, csv_files.read_lines(spark.read, str(tmp_path)))
    assert merge() == [(1, "Fresh", None)]


def test_star_merge_preserves_surrogate_keys_and_matches_full_refresh(
    spark, warehouse, small_data
):
    raw = RawTables(spark, small_data)
    refresh.refresh_from_tables(warehouse, raw)
    surrogate_key_dims = [
        table for table in gold.DIMENSION_LINKS if table != tables.DIM_DATE
    ]
    before = [set(warehouse.read(table).collect()) for table in surrogate_key_dims]

    # Apply half of the revisions to bronze only, simulating an interrupted merge.
    revisions.merge_revisions(warehouse, raw.revisions.where("revision_id % 2 = 0"))
    remaining_df = raw.revisions.where("revision_id % 2 <> 0")
    merged = star.merge_into_star(warehouse, remaining_df, Catalog.of(raw)).toArrow()
    after = [set(warehouse.read(table).collect()) for table in surrogate_key_dims]
    assert before != after and all(map(set.issubset, before, after))

    def snapshot_tables():
        facts_df = gold.star_join(warehouse).drop(
            *(gold.DIMENSION_LINKS[table].key for table in surrogate_key_dims)
        )
        dfs = [
            facts_df,
            *map(warehouse.read, (tables.DIM_DATE, tables.SILVER_METADATA)),
        ]
        return [df.toArrow().select(sorted(df.columns)) for df in dfs]

    incremental = snapshot_tables()
    assert_same_table(
        merged, refresh.refresh_from_bronze(warehouse, Catalog.of(raw)).toArrow()
    )
    for actual, expected in zip(incremental, snapshot_tables()):
        assert_same_table(actual, expected)


def test_extend_dim_game_is_idempotent_and_preserves_keys(spark, warehouse):
    sales_df = make_df(
        spark, schemas.SALES, [listing(name="Middle"), listing(name=None)]
    )
    warehouse.replace(tables.DIM_GAME, gold.dim_game(silver.clean_sales(sales_df)))
    rows = [
        revision(1, 5, name="Ahead"),
        revision(2, 6, name=None),
        revision(3, 7, name="Gone", withdrawn=True),
        revision(4, 8, name="Small", global_sales=0.5),
    ]
    for _ in range(2):
        dim_game_df = revisions.extend_dim_game(
            warehouse, make_df(spark, schemas.REVISIONS, rows)
        )
        assert collect_sorted_tuples(dim_game_df) == [
            (1, "Middle"),
            (2, None),
            (3, "Ahead"),
        ]


def test_reinsert_after_withdrawal_starts_new_validity_period(wide_spark):
    rows = [
        revision(1, 1),
        revision(2, 1),
        revision(3, 1, withdrawn=True),
        revision(4, 1, withdrawn=True, publisher="Bolt"),
        revision(5, 1),
        revision(6, 1, publisher=None),
        revision(7, 1, publisher=None, withdrawn=None),
    ]
    history_df = revisions.publisher_history(
        make_df(wide_spark, schemas.REVISIONS, rows)
    )
    periods = [
        tuple(row.values())
        for row in history_df.orderBy("version_no").toArrow().to_pylist()
    ]
    assert periods == [
        (1, 1, "Acme", day(1), day(3), False),
        (1, 2, "Acme", day(5), day(6), False),
        (1, 3, None, day(6), None, True),
    ]


def test_replayed_and_stale_pages_leave_catalog_unchanged(spark, warehouse):
    existing_rows = [(1, "Kept", 0, 50.0, 1), (2, "Rerated", 0, 50.0, 1)]
    warehouse.replace(tables.GAME_RECORDS, make_df(spark, schemas.GAMES, existing_rows))
    newer = (
        5,
        "games",
        1,
        0,
        day(5),
        200,
        '[{"id": 2, "total_rating": 60}, {"id": 3}, {}]',
    )
    older = (6, "games", 1, 0, day(1), 200, '[{"id": 2, "total_rating": 10}]')

    def merge_page(page):
        merged_df = game_records.merge_pages(
            warehouse, make_df(spark, schemas.API_PAGES, [page])
        )
        return collect_sorted_tuples(
            merged_df.select("id", "name", "total_rating", "change_type")
        )

    assert merge_page(newer) == [
        (1, "Kept", 50, "kept"),
        (2, None, 60, "updated"),
        (3, None, None, "inserted"),
    ]
    assert merge_page(newer)[1:] == [
        (2, None, 60, "unchanged"),
        (3, None, None, "unchanged"),
    ]
    assert merge_page(older)[1] == (2, None, 60, "kept")
