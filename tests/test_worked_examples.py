"""Test report and audit jobs against hand-calculated results on a small synthetic dataset."""

import json
from datetime import UTC, datetime, timedelta
from statistics import correlation

import pytest

from playledger.registry import all_jobs
from tests.support import listing, collect_sorted_tuples, write_raw_tables

JOBS = all_jobs()
MILLION = 1_000_000
WANT, PLAYED, REVIEWS, VISITS = 1, 2, 3, 4


def instant(*datetime_args):
    return datetime(*datetime_args, tzinfo=UTC)


def sold(rank, name, platform, year, genre, publisher, na_sales, jp_sales, total):
    return (
        rank,
        name,
        platform,
        float(year),
        genre,
        publisher,
        na_sales,
        0.0,
        jp_sales,
        0.0,
        total,
    )


# Units in the five fact rows: 1,699,999 + 1,700,000 + 5,000,000 + 5,000,001 + 6,600,000 = 20M.
CHART = [
    sold(1, "Ant", "Wii", 2001, "Puzzle", "Acme", 1.0, 0.0, 1.6999995),
    sold(2, "Ant", "DS", 2002, "Puzzle", "Bolt", 1.0, 0.0, 1.7),
    sold(3, "Bee", "Wii", 2002, "Sports", "Bolt", 1.0, 3.0, 5.0),
    sold(4, "Cat", "Wii", 2003, "Sports", "Acme", 1.0, 3.0, 5.0000015),
    sold(5, "Dog", "DS", 2005, "Puzzle", "Core", 6.0, 0.0, 6.6),
    listing(global_sales=0.75),
    listing(global_sales=-0.25),
    listing(global_sales=float("nan")),
    listing(sales_year=99.0, global_sales=3.0),
    listing(platform=None, global_sales=4.0),
    listing(name="ant", platform="PC", sales_year=1990.0, global_sales=2.0),
    listing(name="ant", platform="PC", sales_year=1995.0, global_sales=2.0),
]

LAUNCH = instant(2024, 6, 15)
WINDOW = timedelta(hours=720)
TICK = timedelta(microseconds=1)
GAMES = [
    (1, "Ant", int(instant(1999, 12, 31, 23, 59, 59).timestamp()), 100.0),
    (2, "Bee", int(instant(2000, 1, 1).timestamp()), 70.0),
    (3, "Cat", int(instant(2009, 5, 5).timestamp()), 70.0),
    (4, "Dog", None, None),
    (5, "Eel", int(LAUNCH.timestamp()), -1.0),
]

READINGS = [
    (1, WANT, 2e-7, None),
    (1, WANT, 9e-7, None),
    (1, PLAYED, 1e-7, None),
    (2, WANT, 4e-7, None),
    (3, PLAYED, 6e-7, None),
    (5, WANT, 1.0, LAUNCH - WINDOW - TICK),
    (5, WANT, 4.0, LAUNCH - WINDOW),
    (5, WANT, 2.0, LAUNCH - TICK),
    (5, WANT, 1.0, LAUNCH),
    (5, PLAYED, 9.0, LAUNCH - TICK),
    (5, PLAYED, 7.0, LAUNCH),
    (5, PLAYED, 5.0, LAUNCH + WINDOW - TICK),
    (5, PLAYED, 1.0, LAUNCH + WINDOW),
    (7, VISITS, 1.0, instant(2024, 2, 1) - TICK),
    (7, VISITS, 3.0, instant(2024, 2, 1)),
    (7, VISITS, 2.0, instant(2024, 2, 9)),
    (7, VISITS, 50.0, instant(2024, 4, 1)),
    (6, VISITS, 5.0, instant(2024, 1, 1)),
    (6, VISITS, 7.0, instant(2024, 2, 29)),
    (8, VISITS, 5.0, instant(2024, 1, 1)),
    (8, VISITS, 5.0, instant(2024, 2, 1)),
]

# Fields: endpoint, batch ID, offset, HTTP status, record count.
REQUESTS = [
    ("popularity", 1, 0, 200, 500),
    ("popularity", 1, 1000, 200, 0),
    ("popularity", 2, 0, 503, 0),
    ("popularity", 2, 0, 200, 3),
    ("popularity", 2, 0, 200, 4),
    ("popularity", 2, 500, 200, 0),
    ("popularity", 3, 0, 200, 3),
    ("games", 1, 0, 200, 499),
    ("games", 2, 0, 200, 500),
    ("games", 3, 0, None, 0),
]


def pearson_with_units(*scores):
    return correlation(
        scores, (1_699_999, 1_700_000, 5 * MILLION, 5_000_001, 6_600_000)
    )


def up_to_rounding(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


# Job name -> (columns to compare, row filter, expected rows in ascending order).
EXAMPLES = {
    "sales_tiers": (
        "tier, title_count, total_sales, sales_share",
        "true",
        [
            ("high", 2, 11_600_001, 58.000005),
            ("low", 1, 1_699_999, 8.499995),
            ("mid", 2, 6_700_000, 33.5),
        ],
    ),
    "genre_region_share": (
        "genre_name, region, region_sales, region_share, market_index",
        "region <> 'Other'",
        [
            ("Puzzle", "Europe", 0, 0, None),
            ("Puzzle", "Japan", 0, 0, 0),
            ("Puzzle", "North America", 8 * MILLION, 100, 1.6),
            ("Sports", "Europe", 0, 0, None),
            ("Sports", "Japan", 6 * MILLION, 75, 2),
            ("Sports", "North America", 2 * MILLION, 25, 0.4),
        ],
    ),
    "popularity_sales_correlation": (
        "score_name, fact_count, correlation",
        "true",
        [
            ("played_score", 5, pearson_with_units(1, 1, 0, 6, 0)),
            ("total_reviews_score", 5, None),
            ("want_to_play_score", 5, pearson_with_units(2, 2, 4, 0, 0)),
        ],
    ),
    "sales_rank_correlation": (
        "measure_name, game_count, spearman",
        "true",
        [
            ("played_score", 2, 1),
            ("rating", 3, -(0.75**0.5)),
            ("total_reviews_score", 0, None),
            ("want_to_play_score", 2, 1),
        ],
    ),
    "dashboard_executive": (
        "period, fact_count, game_count, publisher_count, total_sales, mean_rating, top_game",
        "true",
        [
            ("1990s", 2, 1, 2, 3_399_999, 100, "Ant"),
            ("2000s", 2, 2, 2, 10_000_001, 70, "Cat"),
            ("All", 5, 4, 3, 20 * MILLION, 80, "Dog"),
            ("Undated", 1, 1, 1, 6_600_000, None, "Dog"),
        ],
    ),
    "dashboard_sales_cube": (
        "rollup_mask, genre_name, release_year, fact_count, game_count, jp_sales, global_sales",
        "rollup_mask IN (3, 6, 7)",
        [
            (3, "Puzzle", None, 3, 2, 0, 9_999_999),
            (3, "Sports", None, 2, 2, 6 * MILLION, 10_000_001),
            (6, None, 1999, 2, 1, 0, 3_399_999),
            (6, None, 2000, 1, 1, 3 * MILLION, 5 * MILLION),
            (6, None, 2009, 1, 1, 3 * MILLION, 5_000_001),
            (6, None, None, 1, 1, 0, 6_600_000),
            (7, None, None, 5, 4, 6 * MILLION, 20 * MILLION),
        ],
    ),
    "dashboard_engagement": (
        "genre_name, rating_band, game_count, mean_hype, mean_played, played_per_hype, total_sales",
        "true",
        [
            ("Puzzle", 90, 1, 2, 1, 0.5, 3_399_999),
            ("Puzzle", None, 1, 0, 0, None, 6_600_000),
            ("Sports", 70, 2, 2, 3, 1.5, 10_000_001),
        ],
    ),
    "market_concentration": (
        "genre_name, fact_count, publisher_count, gini, round(hhi, 2)",
        "true",
        [
            ("Puzzle", 3, 3, 2 * 4_900_001 / (3 * 9_999_999), 17**2 + 17**2 + 66**2),
            ("Sports", 2, 2, 1 / (2 * 10_000_001), 5000),
        ],
    ),
    "publisher_scorecard": (
        "publisher_name, game_count, total_sales, median_sales, hit_pct, top_genre, market_rank",
        "true",
        [
            ("Acme", 2, 6_700_000, 3_350_000, 50, "Sports", 1),
            ("Bolt", 2, 6_700_000, 3_350_000, 0, "Sports", 1),
            ("Core", 1, 6_600_000, 6_600_000, 100, "Puzzle", 3),
        ],
    ),
    "platform_lifecycle": (
        "platform_name, first_year, last_year, peak_year, peak_sales, half_year, ninety_year",
        "true",
        [
            ("DS", 2002, 2005, 2005, 6_600_000, 2005, 2005),
            ("PC", 1990, 1995, 1990, 2 * MILLION, 1990, 1995),
            ("Wii", 2001, 2003, 2003, 5_000_001, 2002, 2003),
        ],
    ),
    "launch_window_hype": (
        "game_id, name, hype_count, play_count, mean_hype, mean_played, conversion",
        "true",
        [(5, "Eel", 2, 2, 3, 6, 2)],
    ),
    "popularity_monthly_movers": (
        "popularity_type, string(month_start), place, game_id, peak_value, previous_peak, rise",
        "true",
        [(VISITS, "2024-02-01", 1, 6, 7, 5, 2), (VISITS, "2024-02-01", 2, 7, 3, 1, 2)],
    ),
    "sales_attrition": (
        "outcome, row_count, sales_millions",
        "true",
        [
            ("below_threshold", 3, 0.5),
            ("failed_rule", 1, 3),
            ("in_scorecard", 4, 13.400001),
            ("no_metadata", 2, 4),
            ("null_dimension", 1, 4),
            ("undated", 1, 6.6),
        ],
    ),
    "api_fetch_gaps": (
        "endpoint, batch_id, request_count, failed_count, record_count, resume_offset, outcome",
        "true",
        [
            ("games", 1, 1, 0, 499, None, "complete"),
            ("games", 2, 1, 0, 500, None, "capped"),
            ("games", 3, 1, 1, 0, 0, "incomplete"),
            ("popularity", 1, 2, 0, 500, 500, "incomplete"),
            ("popularity", 2, 4, 1, 3, None, "complete"),
            ("popularity", 3, 1, 0, 3, 500, "incomplete"),
        ],
    ),
    "metadata_publish_gate": (
        "attempt_no, offered_rows, invalid_rows, published, stored_rows",
        "true",
        [(1, 4, 0, True, 4), (2, 5, 1, False, 4)],
    ),
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    popularity_rows = [(record_id, *row) for record_id, row in enumerate(READINGS)]
    return write_raw_tables(
        tmp_path_factory.mktemp("market"),
        game_sales=CHART,
        game_records=GAMES * 2,
        popularity_records=popularity_rows + popularity_rows[::2],
        popularity_types=[
            (WANT, "Want to Play"),
            (PLAYED, "Played"),
            (REVIEWS, "Total Reviews"),
        ],
        api_pages=[
            (
                page_id,
                endpoint,
                batch_id,
                offset,
                LAUNCH,
                status,
                json.dumps([{"id": 1}] * count),
            )
            for page_id, (endpoint, batch_id, offset, status, count) in enumerate(
                REQUESTS
            )
        ],
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, market, name):
    columns, condition, expected = EXAMPLES[name]
    result_df = JOBS[name](spark, market).where(condition)
    actual = collect_sorted_tuples(
        spark.sql(f"SELECT {columns} FROM {{result}}", result=result_df)
    )
    assert [tuple(map(up_to_rounding, row)) for row in actual] == expected
