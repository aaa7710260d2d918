"""Check models against exact solutions where available, and by holdout accuracy otherwise."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from playledger.models import (
    drivers,
    effects,
    forecast,
    hits,
    jobs,
    ports,
    ratings,
    regions,
)
from playledger.plans import silver
from playledger.plans.facts import scored_facts
from playledger.sources import schemas
from playledger.sources.raw import RawTables
from tests.support import make_df, listing, collect_sorted_tuples, collect_tuples

NAN, INF = float("nan"), float("inf")

YEARLY_FACTS_SCHEMA = {
    "genre_name": "string",
    "platform_name": "string",
    "sales_year": "double",
}
YEARLY_FACTS_SCHEMA |= dict.fromkeys(schemas.REGIONS, "bigint")


@pytest.fixture(scope="module")
def raw(spark, sample_data):
    return RawTables(spark, sample_data)


def test_sales_drivers_match_least_squares(raw):
    facts_df = scored_facts(raw)
    valid_pdf = facts_df.toPandas().query(
        "rating > 0 and want_to_play_score > 0 and played_score > 0"
    )
    expected = {}
    for genre, genre_pdf in valid_pdf.groupby("genre_name"):
        if len(genre_pdf) >= 10:
            log_scores = np.log(genre_pdf[["want_to_play_score", "played_score"]])
            design = np.column_stack(
                [np.ones(len(genre_pdf)), genre_pdf.rating, log_scores]
            )
            log_sales = np.log(genre_pdf.global_sales)
            coefficients, (rss,), *_ = np.linalg.lstsq(design, log_sales)
            r_squared = 1 - rss / np.var(log_sales) / len(genre_pdf)
            expected[genre] = pytest.approx((len(genre_pdf), *coefficients, r_squared))
    assert {
        row[0]: row[1:] for row in collect_tuples(drivers.fit_sales_drivers(facts_df))
    } == expected


def test_degenerate_regressions(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(12):
        a, b, c = (rng.uniform(1, 90) for _ in range(3))
        units = rng.randrange(10**6, 10**7)
        rows += [
            ("same rating", 70.1, b, c, units),
            ("dependent", a, b, 3 * b, units),
            ("same sales", a, b, c, 10**6),
            ("unusable", a, rng.choice([0.0, INF]), c, units),
        ]
    schema = """genre_name string, rating double, want_to_play_score double, played_score double,
                global_sales bigint"""
    fits = {
        row[0]: row[2:]
        for row in collect_tuples(
            drivers.fit_sales_drivers(make_df(spark, schema, rows))
        )
    }
    assert fits == {
        "same rating": (None,) * 5,
        "dependent": (None,) * 5,
        "same sales": (pytest.approx(math.log(10**6)), 0, 0, 0, None),
    }


@pytest.mark.parametrize("platform_count", [3, 300])
def test_effects_match_ridge_solution(spark, platform_count):
    rng = random.Random(8)
    names = ["Hot"] * 10 + [f"Title {i}" for i in range(20)] + ["PC"]
    platforms = ["PC", *(f"P{i}" for i in range(1, platform_count))]
    valid_rows = [
        (rng.choice(names), platform, rng.lognormvariate(0, 2))
        for platform in platforms + rng.choices(platforms, k=80)
    ]
    invalid_rows = [("Hot", "PC", value) for value in (None, NAN, INF, 0.0, -1.0)]
    invalid_rows += [(None, "PC", 1.0), ("Hot", None, 1.0)]
    level_pairs = [
        {("title", name), ("platform", platform)} for name, platform, _ in valid_rows
    ]
    levels = sorted(set.union(*level_pairs))
    design = np.array(
        [[level in pair for level in levels] for pair in level_pairs], float
    )
    log_sales = np.log([row[2] for row in valid_rows])
    penalised_gram = design.T @ design + np.eye(len(levels))
    coefficients = np.linalg.solve(
        penalised_gram, design.T @ (log_sales - log_sales.mean())
    )

    sales_df = make_df(
        spark,
        "name string, platform string, global_sales double",
        valid_rows + invalid_rows,
    )
    actual = collect_sorted_tuples(effects.title_platform_effects(sales_df))
    assert [row[:3] for row in actual] == [
        (*level, n) for level, n in zip(levels, design.sum(0))
    ]
    assert [row[3] for row in actual] == pytest.approx(np.exp(coefficients), rel=1e-4)


def test_hit_classifier_meets_auc_threshold_without_label_leakage(raw):
    pdf = (
        hits.classify_hits(raw.sales, raw.games, raw.readings)
        .toPandas()
        .set_index("name")
    )
    assert len(pdf) > 500 and pdf.index.is_unique and (pdf.game_id % 5 == 0).all()
    assert pdf.hit_probability.between(0, 1).all()
    probabilities = pdf.hit_probability.to_numpy()
    auc = (probabilities[pdf.is_hit][:, None] > probabilities[~pdf.is_hit]).mean()
    assert auc > 0.82

    masked_sales = when(col("name").isin(list(pdf.index)), 0.0).otherwise(
        col("global_sales")
    )
    masked_df = raw.sales.withColumn("global_sales", masked_sales)
    rescored_df = hits.classify_hits(masked_df, raw.games, raw.readings)
    rescored_probabilities = dict(
        collect_tuples(rescored_df.select("name", "hit_probability"))
    )
    assert rescored_probabilities == pytest.approx(
        pdf.hit_probability.to_dict(), abs=1e-6
    )


def test_imputed_ratings_beat_mean_baseline_without_label_leakage(raw):
    pdf = ratings.impute_ratings(raw.games, raw.readings).toPandas().set_index("id")
    assert pdf.index.is_unique and len(pdf) == raw.games.distinct().count()
    assert pdf.predicted_rating.between(0, 100).all()
    test_pdf = pdf[pdf.usage == "test"]
    mean = pdf.known_rating[pdf.usage == "train"].mean()
    error = np.linalg.norm(test_pdf.predicted_rating - test_pdf.known_rating)
    assert error < 0.85 * np.linalg.norm(mean - test_pdf.known_rating)

    masked_df = raw.games.withColumn(
        "total_rating", expr("if(id % 5 = 0, 1, total_rating)")
    )
    rescored_df = ratings.impute_ratings(masked_df, raw.readings).select(
        "id", "predicted_rating"
    )
    assert dict(collect_tuples(rescored_df)) == pytest.approx(
        pdf.predicted_rating.to_dict()
    )


def test_rating_model_does_not_overfit_small_catalog(spark, small_data):
    """Use 5-fold cross-validation, since a single holdout is too noisy on a small catalog."""
    small_raw = RawTables(spark, small_data)
    errors, baseline_errors = [], []
    for fold in range(5):
        games_df = small_raw.games.withColumn("id", col("id") + fold)
        readings_df = small_raw.readings.withColumn("game_id", col("game_id") + fold)
        pdf = ratings.impute_ratings(games_df, readings_df).toPandas()
        test_pdf = pdf[pdf.usage == "test"]
        mean = pdf.known_rating[pdf.usage == "train"].mean()
        errors.extend(test_pdf.predicted_rating - test_pdf.known_rating)
        baseline_errors.extend(mean - test_pdf.known_rating)
    assert np.linalg.norm(errors) < 0.92 * np.linalg.norm(baseline_errors)


def test_rating_model_learns_from_rarest_popularity_type(spark):
    """Only type 19 predicts the rating. The more frequent types are noise on much larger scales."""
    rng = random.Random(9)
    games = [
        (game_id, f"Game {game_id}", None, rng.uniform(20, 90))
        for game_id in range(600)
    ]
    readings = [
        {
            "game_id": game_id,
            "popularity_type": type_id,
            "metric_value": rng.lognormvariate(type_id, 3),
        }
        for type_id in range(19)
        for game_id in range(600)
    ]
    readings += [
        {
            "game_id": game_id,
            "popularity_type": 19,
            "metric_value": math.exp(rating / 10 - 20),
        }
        for game_id, _, _, rating in games[:500]
    ]
    input_dfs = make_df(spark, schemas.GAMES, games), make_df(
        spark, schemas.READINGS, readings
    )
    test_df = ratings.impute_ratings(*input_dfs).where("usage = 'test' AND id < 500")
    assert (
        test_df.selectExpr("avg(abs(predicted_rating - known_rating))").first()[0] < 3
    )


def test_each_tag_has_unique_feature_index(spark):
    titles_df = spark.range(200).selectExpr("array('on P' || id) AS tags")
    indices = [
        tuple(row.tag_flags.indices) for row in hits.with_tag_flags(titles_df).collect()
    ]
    assert sorted(indices) == [(index,) for index in range(200)]


def test_taste_clusters_are_compact_and_converged(spark, sample_data):
    pdf = jobs.regional_taste_clusters(spark, sample_data).toPandas()
    shares = pdf.filter(like="_share")
    centroids = shares.groupby(pdf.cluster_id).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(shares.sum(axis=1), 1) and list(centroids.index) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == pdf.cluster_id).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 5
    )


@pytest.mark.parametrize("points", [1, 2, 4])
def test_up_to_k_distinct_points_form_separate_clusters(spark, points):
    rows = [listing(name=f"Copy {i}") for i in range(300)]
    rows += [
        listing(name=f"Near {step}", jp_sales=0.25 + step / 100)
        for step in range(1, points)
    ]
    rows += [
        listing(name="Nowhere", **dict.fromkeys(schemas.REGIONS, 0.0)),
        listing(name=None),
    ]
    clustered_df = regions.taste_clusters(
        silver.clean_sales(make_df(spark, schemas.SALES, rows))
    )
    sizes_df = clustered_df.groupBy("cluster_id").count()
    assert (
        collect_sorted_tuples(sizes_df) == [(1, 300), (2, 1), (3, 1), (4, 1)][:points]
    )


def test_comparable_games_match_brute_force(raw):
    sales_df = silver.clean_sales(raw.sales)
    units = sales_df.toPandas().groupby(["genre", "name"])[list(schemas.REGIONS)].sum()
    points = np.log1p(units / 1e6)
    expected = {}
    for genre, genre_pdf in points.groupby("genre"):
        distances = np.linalg.norm(
            genre_pdf.to_numpy()[:, None] - genre_pdf.to_numpy(), axis=2
        )
        for (_, name), nearest in zip(genre_pdf.index, np.sort(distances)[:, 1:6]):
            expected |= {
                (genre, name, rank): dist for rank, dist in enumerate(nearest, start=1)
            }
    actual = regions.comparable_games(sales_df).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row.distance for row in actual} == pytest.approx(expected)


def test_recommendations_beat_popularity_baseline_on_held_out_ports(raw):
    pairs = (
        raw.sales.toPandas()
        .groupby(["name", "platform"], as_index=False)
        .sales_rank.max()
    )
    pairs = pairs.sort_values(["sales_rank", "platform"], ascending=[False, True])
    is_holdout = ~pairs.name.duplicated() & pairs.name.duplicated(keep=False)
    holdout = dict(pairs[is_holdout][["name", "platform"]].to_numpy())
    train = pairs[~is_holdout]
    released_on = train.groupby("name").platform.agg(set)
    by_popularity = train.platform.value_counts().index
    baseline_hits = sum(
        port
        in [
            platform for platform in by_popularity if platform not in released_on[name]
        ][:3]
        for name, port in holdout.items()
    )

    recommendations = ports.recommend_hidden_ports(raw.sales).collect()
    assert sorted(row[:2] for row in recommendations) == sorted(
        product(released_on.index, (1, 2, 3))
    )
    assert len({(row.name, row.platform) for row in recommendations}) == len(
        recommendations
    )
    for row in recommendations:
        assert row.platform not in released_on[row.name]
        assert row.is_hidden == (holdout.get(row.name) == row.platform)
    assert (sum(row.is_hidden for row in recommendations) - baseline_hits) / len(
        holdout
    ) > 0.2


def test_recommendations_fall_back_to_other_years_until_platforms_are_exhausted(spark):
    releases = [
        ("A", "PC", 1990),
        ("B", "PC", 2020),
        ("B", "Wii", 2020),
        ("C", "DS", None),
    ]
    schema = "name string, platform string, year int"
    assert collect_sorted_tuples(
        ports.recommend_platforms(make_df(spark, schema, releases))
    ) == [
        ("A", 1, "DS"),
        ("A", 2, "Wii"),
        ("B", 1, "DS"),
        ("C", 1, "PC"),
        ("C", 2, "Wii"),
    ]


def test_forecast_follows_platform_trends_and_ignores_outlier_year(spark):
    rows = [("Action", "Stray", 9999.0, 5, 0, 0, 0)]
    for age in range(8):
        for platform, units in (
            ("Flat", 100),
            ("Rising", 100 - 10 * age),
            ("Ended", 100 * age),
        ):
            rows += [("Action", platform, 2020.0 - age, units, 0, 0, 0)] * 10
    facts_df = make_df(spark, YEARLY_FACTS_SCHEMA, rows)
    forecast_df = forecast.forecast_sales(facts_df, horizon=2).where(
        "region = 'North America'"
    )
    assert collect_tuples(forecast_df.select("stray_listings").distinct()) == [(1,)]
    assert collect_sorted_tuples(
        forecast_df.select("platform_name", "forecast_year", "forecast_sales")
    ) == [
        ("Ended", 2021, 0),
        ("Ended", 2022, 0),
        ("Flat", 2021, 1000),
        ("Flat", 2022, 1000),
        ("Rising", 2021, 1050),
        ("Rising", 2022, 1075),
    ]


def test_forecast_uses_sparse_recent_years(spark):
    rows = [
        ("Action", "Old", float(year), 1, 0, 0, 0) for year in range(2000, 2011)
    ] * 100
    rows += [
        ("Action", "New", float(year), 1000, 0, 0, 0) for year in range(2011, 2021)
    ] * 9

    def run_forecast(**options):
        forecast_df = forecast.forecast_sales(
            make_df(spark, YEARLY_FACTS_SCHEMA, rows), **options
        )
        columns = ["platform_name", "forecast_year", "forecast_sales", "stray_listings"]
        return collect_sorted_tuples(
            forecast_df.where("region = 'North America'").select(columns)
        )

    assert run_forecast() == [("New", year, 9000, 0) for year in (2021, 2022, 2023)]
    assert run_forecast(horizon=1, last_year=2010) == [("Old", 2011, 100, 90)]


def test_forecast_beats_naive_baseline(spark, sample_data):
    backtest = jobs.sales_forecast_backtest(spark, sample_data).collect()
    assert len(backtest) == 3
    assert sum(row.error_pct for row in backtest) < sum(
        row.naive_error_pct for row in backtest
    )
