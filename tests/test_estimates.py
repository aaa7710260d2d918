"""Check that sketch-based estimates stay within their documented error bounds."""

import math

import numpy as np
import pytest

from playledger.reports import estimates


@pytest.fixture(scope="module")
def readings(spark):
    """Generate enough readings to saturate the sketches, with a hot key, ties and invalid rows."""
    return spark.range(200_000, numPartitions=9).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 101 > 0 THEN id % 70001 END AS game_id",
        "CASE WHEN id % 5000 = 1 THEN 3L WHEN id % 97 > 0 THEN id % 2 END AS popularity_type",
        "if(id % 89 = 0, double('nan'), round(pow(rand(1), 4) - 0.01, 5)) AS metric_value",
        "timestamp_seconds(if(id % 83 = 0, NULL, 1704067200 + id * 30)) AS calculated_at",
    )


def test_distinct_game_counts_are_within_five_percent(readings):
    readings_pdf = readings.drop("metric_value").toArrow().to_pandas().dropna()
    months = readings_pdf.calculated_at.dt.tz_convert("UTC").dt.strftime("%Y-%m")
    exact_counts = {}
    for period in (months, "All"):
        groups = readings_pdf.assign(period=period).groupby(
            ["popularity_type", "period"]
        )
        exact_counts |= groups.game_id.nunique().to_dict()

    actual = estimates.estimate_distinct_games(
        estimates.monthly_game_sketches(readings)
    ).collect()
    assert {row[:2]: row.approx_games for row in actual} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_quantiles_are_observed_values_within_rank_error_bound(readings):
    readings_pdf = (
        readings.toArrow()
        .to_pandas()
        .dropna(subset=["popularity_type", "metric_value"])
    )
    actual = estimates.popularity_quantiles(readings).collect()
    assert len(actual) == 15
    for popularity_type, percentile, count, value in actual:
        values = readings_pdf.metric_value[
            readings_pdf.popularity_type == popularity_type
        ]
        min_rank = (values < value).sum() + 1
        max_rank = (values <= value).sum()
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_top_decile_share_is_within_half_percent_rank_error(spark):
    sales_df = spark.range(120_000, numPartitions=7).selectExpr(
        """CASE WHEN id < 9 THEN 'too few' WHEN id < 19 THEN 'ten' WHEN id < 42 THEN 'small'
                WHEN id % 3 = 0 THEN 'ties' WHEN id % 50 > 0 THEN 'smooth' END AS platform""",
        """CASE WHEN id > 42 AND id % 77 < 3 THEN array(0, double('nan'), double('inf'))[id % 77]
                WHEN platform = 'ties' THEN 1 + int(id % 4 = 0)
                ELSE exp(randn(2)) END AS global_sales""",
    )
    sales_pdf = sales_df.toArrow().to_pandas()
    actual = estimates.platform_top_decile_share(sales_df).collect()
    assert {row.platform for row in actual} == {"ten", "small", "ties", "smooth"}
    for platform, count, share in actual:
        sales = sales_pdf.global_sales[sales_pdf.platform == platform].to_numpy()
        sales = np.sort(sales[np.isfinite(sales) & (sales > 0)])[::-1]
        decile_size, tolerance = math.ceil(count / 10), count // 200
        low, high = (
            100 * sales[:top_n].sum() / sales.sum()
            for top_n in (decile_size - tolerance, decile_size + tolerance)
        )
        assert count == len(sales) and low - 1e-9 <= share <= high + 1e-9
