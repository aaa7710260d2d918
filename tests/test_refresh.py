"""End-to-end refresh tests on a small sales chart and catalog with hand-computed results."""

import json
from datetime import date

import pytest

from playledger.audits.star import check_integrity
from playledger.operators.expectations import RuleViolation
from playledger.plans import bronze, gold, refresh, silver, tables
from playledger.plans.catalog import Catalog
from playledger.reports import publishers
from playledger.reports.stored import run_star_report
from playledger.sources import schemas
from playledger.sources.raw import RawTables
from playledger.sources.schemas import CSV_HEADER
from playledger.sources.warehouse import Warehouse
from tests.support import (
    make_df,
    listing,
    collect_sorted_tuples,
    collect_tuples,
    write_raw_tables,
)

CHART = f"""{CSV_HEADER}
1,Alpha,Wii,2006,Sports,Acme,5,3,1,1,10
2,Alpha,PSV,2012,Sports,Acme,2,1,0.5,0.5,4
3,"Beta, ""II"\"",GB,1999,Puzzle,Bolt,1,0.5,0.5,0,2.01
4,Gamma,PC,2000,Puzzle,N/A,1,0.5,0,0.5,2
5,Dune,2600,1982,Action,Bolt,1.5,0,0,0,1.5
6,Omega,X360,2008,Action,Acme,1.25,0,0,0,1.25
7,Edge,GEN,1994,Action,Bolt,0.5,0.25,0.25,0,1
8,NoYear,DS,N/A,Action,Acme,1,0,0,0,1
9,Negative,DS,2005,Action,Acme,1.25,0,0,-0.25,1
0,ZeroId,DS,2005,Action,Acme,1,0,0,0,1
11,Small,DS,2005,Action,Acme,0.99,0,0,0,0.99
12,Unreadable,DS,soon,Action,Acme,1,0,0,0,1
"""

# Record 12 is selected for Alpha: 10 is unrated, 11 was released later and 13 loses the tie-break.
GAMES = [
    (10, "Alpha", 946425600),
    (11, "Alpha", 946857600, 70.0, 5),
    (13, "Alpha", 946684800, 60.0, 3),
    (12, "Alpha", 946684800, 80.0, 10),
    (20, 'Beta, "II"', 946598400, 100.0, 4),
    (30, "Gamma", 946771200, 50.0, 2),
    (40, "Dune", None, 40.0, 1),
    (50, "omega", 946684800, 90.0, 9),
    (60, "Edge", 946857600),
]
TYPES = [
    (1, "Visits", 1),
    (2, "Want to Play", 1),
    (3, "Played", 1),
    (4, "Total Reviews", 2),
]

# Reading 2 sorts after reading 1 for the same game and type, 5 has a null value, 8 and 11 have
# unknown types, and 10 and 12 belong to a game record that is dropped by deduplication.
READINGS = [
    (2, 12, 2, 0.75),
    (1, 12, 2, 0.5),
    (3, 12, 3, 0.25),
    (4, 20, 2, 0.125),
    (5, 20, 3),
    (6, 20, 3, 0.5),
    (7, 20, 4, 0.5),
    (8, 12, 34, 0.5),
    (9, 12, 1, 0.5),
    (10, 10, 2, 1.0),
    (11, 12, 41, 0.5),
    (12, 10, 77, 0.5),
]

RESPONSES = {
    "games": json.dumps([dict(zip(schemas.GAMES, row)) for row in GAMES]),
    "popularity": json.dumps(
        [dict(zip(schemas.API_READINGS, row)) for row in READINGS]
    ),
    "types": json.dumps([dict(zip(schemas.TYPES, row)) for row in TYPES]),
}

SCORECARD = [
    ('Beta, "II"', "Puzzle", "Bolt", "GB", 1999, 2.01, 11.2, 100.0, 25.0, 100.0, 88.8),
    ("Alpha", "Sports", "Acme", "PSV", 2000, 4.0, 33.3, 80.0, 100.0, 50.0, 46.7),
    ("Edge", "Action", "Bolt", "GEN", 2000, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("Alpha", "Sports", "Acme", "Wii", 2000, 10.0, 100.0, 80.0, 100.0, 50.0, -20.0),
]


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    """Write the sales CSV, plus the API responses as both page records and raw JSON bodies."""
    folder = tmp_path_factory.mktemp("delivery")
    (folder / "chart.csv").write_text(CHART)
    pages = [{"page_id": 9, "endpoint": "games", "batch_id": 4, "http_status": 429}]
    for page_id, (endpoint, body) in enumerate(RESPONSES.items()):
        pages.append(
            {"page_id": page_id, "endpoint": endpoint, "http_status": 200, "body": body}
        )
        (folder / endpoint).mkdir()
        (folder / endpoint / "0.json").write_text(body)
    (folder / "pages.json").write_text("\n".join(map(json.dumps, pages)))
    return folder


@pytest.fixture(scope="module")
def built(spark, files):
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_from_files(warehouse, f"{files}/chart.csv", f"{files}/pages.json")
    return warehouse


def test_scorecard_view_returns_expected_rows_in_order(spark, built):
    assert collect_tuples(spark.table(built.identifier(tables.SCORECARD))) == SCORECARD


def test_refresh_from_raw_responses_produces_same_scorecard(warehouse, files):
    scorecard_df = refresh.refresh_from_responses(
        warehouse, f"{files}/chart.csv", str(files)
    )
    assert collect_tuples(scorecard_df) == SCORECARD


def test_tables_have_expected_row_counts(built):
    assert {
        row.table_name: row.row_count
        for row in refresh.summarize_tables(built).collect()
    } == {
        "bronze_sales": 11,
        "silver_sales": 7,
        "bronze_metadata": 5,
        "silver_metadata": 5,
        "dim_date": 4,
        "dim_platform": 7,
        "dim_genre": 3,
        "dim_publisher": 3,
        "dim_game": 6,
        "fact_game_stats": 5,
        "game_performance": 4,
    }


def test_records_rejected_lines_failed_pages_and_rule_failures(built):
    rejected_df = built.read(tables.REJECTED_LINES).select("line_text")
    assert collect_tuples(rejected_df) == [(CHART.splitlines()[-1],)]
    assert collect_tuples(
        built.read(tables.FAILED_GAME_PAGES).select("page_id", "batch_id")
    ) == [(9, 4)]
    failed_rules_df = built.read(tables.SALES_RULE_METRICS).where("failed_rows > 0")
    assert collect_sorted_tuples(failed_rules_df) == [
        (rule, 9, 1) for rule in ("valid_id", "valid_other_sales", "valid_year")
    ]


def test_bronze_has_scores_of_selected_records_and_silver_drops_excluded_scores(built):
    def get_score_columns(table):
        return {name for name in built.read(table).columns if name.endswith("_score")}

    silver_scores = {
        "want_to_play_score",
        "played_score",
        "total_reviews_score",
        "41_score",
    }
    assert get_score_columns(tables.SILVER_METADATA) == silver_scores
    assert get_score_columns(tables.BRONZE_METADATA) == silver_scores | {
        "visits_score",
        "34_score",
    }


def test_date_dimension_handles_decade_and_weekend_boundaries(built):
    assert collect_sorted_tuples(built.read(tables.DIM_DATE))[:2] == [
        (
            19991231,
            date(1999, 12, 31),
            1999,
            "Q4",
            12,
            "Dec",
            "1999-12",
            6,
            False,
            "1990s",
        ),
        (20000101, date(2000, 1, 1), 2000, "Q1", 1, "Jan", "2000-01", 7, True, "2000s"),
    ]


def test_reports_on_published_star_schema(built):
    assert run_star_report(built, "top_decile_share").first()[0] == pytest.approx(
        1e9 / 18_509_999
    )
    assert collect_tuples(run_star_report(built, "sales_by_genre")) == [
        ("Sports", 14_000_000),
        ("Action", 2_500_000),
        ("Puzzle", 2_009_999),
    ]
    assert collect_tuples(run_star_report(built, "platform_averages"))[1:3] == [
        ("PSV", 4_000_000, 1),
        ("GB", 2_009_999, 1),
    ]
    regions = collect_tuples(run_star_report(built, "region_share"))
    assert regions[1] == ("Europe", 4_750_000, pytest.approx(475 / 18.5))
    assert run_star_report(built, "publisher_averages").isEmpty()
    averages_df = publishers.publisher_averages(gold.star_join(built), min_titles=3)
    assert collect_tuples(averages_df) == [("Bolt", 3, 1_503_333)]


def test_integrity_check_detects_corrupt_dimension(spark, built, warehouse):
    for table in tables.STAR:
        warehouse.replace(table, built.read(table))
    members = [(1, "Action"), (1, "Puzzle"), (9, None)]
    corrupt_df = make_df(spark, "genre_key bigint, genre_name string", members)
    warehouse.replace(tables.DIM_GENRE, corrupt_df)
    findings = {row[0]: row[1:] for row in collect_tuples(check_integrity(warehouse))}
    assert findings["dim_genre"] == (3, 1, 1, 1, 2, 0, 3)
    assert findings["dim_date"] == (4, 0, 1, 0, 4, 1, 0)


def test_crash_before_fact_write_preserves_star_schema_and_restart_resumes(
    spark, warehouse, tmp_path_factory, monkeypatch
):
    def make_raw_tables(*rows):
        folder = tmp_path_factory.mktemp("raw")
        return RawTables(
            spark, write_raw_tables(folder, game_sales=rows, game_records=GAMES)
        )

    def crash(*args):
        raise KeyboardInterrupt

    def reopen_warehouse():
        return Warehouse(spark, warehouse.root, warehouse.name)

    def get_fact_game_names():
        return collect_sorted_tuples(
            gold.star_join(warehouse, [tables.DIM_GAME]).select("game_name")
        )

    refresh.refresh_from_tables(warehouse, make_raw_tables(listing(name="Edge")))
    # Alpha gets Edge's surrogate key, so joining the new dimensions to the old fact table
    # would return the wrong game name.
    new_raw = make_raw_tables(listing(name="Edge"), listing(name="Alpha"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(gold, "fact_game_stats", crash)
        refresh.refresh_from_tables(reopen_warehouse(), new_raw, run_id="second")
    assert get_fact_game_names() == [("Edge",)]

    monkeypatch.setattr(bronze, "publish_metadata", crash)
    assert (
        refresh.refresh_from_tables(
            reopen_warehouse(), new_raw, run_id="second"
        ).count()
        == 2
    )
    assert get_fact_game_names() == [("Alpha",), ("Edge",)]


def test_second_refresh_of_same_warehouse_uses_new_input(
    spark, warehouse, tmp_path_factory
):
    for name in ("Alpha", "Edge"):
        folder = write_raw_tables(
            tmp_path_factory.mktemp("raw"), game_sales=[listing(name=name)]
        )
        refresh.refresh_up_to_silver(warehouse, RawTables(spark, folder))
        assert warehouse.read(tables.SILVER_SALES).first().name == name


def test_metadata_without_readings_has_core_score_columns(spark, warehouse, tmp_path):
    raw = RawTables(
        spark, write_raw_tables(tmp_path, game_sales=[listing()], game_records=GAMES)
    )
    silver.publish_sales(warehouse, raw.sales)
    silver_df = silver.publish_metadata(
        warehouse, bronze.publish_metadata(warehouse, Catalog.of(raw))
    )
    assert collect_tuples(silver_df.select("id", "game_id", *silver.MEASURES)) == [
        (12, None, 80, 10, 0, 0, 0)
    ]


def test_each_sales_rule_quarantines_its_violating_row(spark):
    violations = {"valid_id": {"sales_rank": 0}, "valid_year": {"sales_year": 2000.5}}
    violations |= {f"valid_{name}": {name: -0.01} for name in schemas.REGIONS}
    violations["valid_global_sales"] = {"global_sales": float("inf")}
    null_text_row = listing(name=None, platform=None, genre=None, publisher=None)
    invalid_rows = [
        listing(name=rule, **overrides) for rule, overrides in violations.items()
    ]
    sales_df = make_df(spark, schemas.SALES, [null_text_row, *invalid_rows])
    assert collect_tuples(silver.clean_sales(sales_df).select("name")) == [(None,)]
    quarantined_df = silver.quarantined_sales(sales_df).select("name", "failed_rules")
    assert collect_sorted_tuples(quarantined_df) == sorted(
        (rule, rule) for rule in violations
    )


@pytest.mark.parametrize("column", silver.TEXT_COLUMNS)
def test_non_string_text_column_fails_validation(spark, column):
    sales_df = make_df(
        spark, schemas.SALES | {column: "bigint"}, [listing(**{column: 2600})]
    )
    assert silver.quarantined_sales(sales_df).first().failed_rules == f"valid_{column}"


def test_clean_sales_accepts_csv_header_column_names(spark):
    sales_df = make_df(spark, schemas.SALES, [listing(global_sales=0.5)]).toDF(
        *CSV_HEADER.split(",")
    )
    cleaned_df = silver.clean_sales(sales_df, min_sales=0.5)
    assert (tuple(cleaned_df.columns), cleaned_df.count()) == (silver.SALES_COLUMNS, 1)


def test_metadata_rule_violations_abort_update_and_preserve_table(spark, warehouse):
    schema = {"id": "bigint", "name": "string"}
    schema |= dict.fromkeys(["first_release_date", *silver.MEASURES], "double")
    valid_row = dict.fromkeys(schema, float("nan")) | {"id": 1, "name": "Alpha"}
    violations = [
        {"id": 0},
        {"name": None},
        *({name: -1.0} for name in silver.MEASURES),
    ]
    silver.publish_metadata(warehouse, make_df(spark, schema, [valid_row]))

    with pytest.raises(RuleViolation) as exc_info:
        silver.publish_metadata(
            warehouse,
            make_df(spark, schema, [valid_row | overrides for overrides in violations]),
        )
    assert exc_info.value.failures == dict.fromkeys(silver.METADATA_RULES, 1)
    assert collect_tuples(warehouse.read(tables.SILVER_METADATA)) == [
        (1, "Alpha", None, 0, 0, 0, 0, 0)
    ]
