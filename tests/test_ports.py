"""Tests for platform recommendation scoring and query plans. All releases are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from playledger.models import ports
from playledger.sources import schemas
from tests.support import explain_output, make_df, listing, collect_sorted_tuples

PLATFORMS = ["DS", "GB", "PC", "PS2", "PS3", "Wii", "XB"]


@pytest.fixture
def staged_plans(monkeypatch):
    plans, original_staged = [], ports.staged

    def staged_spy(df):
        plans.append(explain_output(df, "simple"))
        return original_staged(df)

    monkeypatch.setattr(ports, "staged", staged_spy)
    return plans


def assert_no_candidate_sort_or_shuffle(plans):
    """Assert that no sort or shuffle key combines a platform set with an individual platform."""
    keys = re.findall(r"(?:Sort \[|hashpartitioning\().*", "\n".join(plans))
    platform_set_keys = [key for key in keys if "platforms#" in key]
    assert platform_set_keys and not any(
        re.search(r"\b(own|platform)#", key) for key in platform_set_keys
    )


def reference_port_recommendations(titles):
    title_counts = Counter(
        platform for _, released_on in titles.values() for platform in released_on
    )
    by_popularity = sorted(
        title_counts, key=lambda platform: (-title_counts[platform], platform)
    )
    for name, (year, released_on) in titles.items():
        peers = [
            platforms for peer_year, platforms in titles.values() if peer_year == year
        ]
        peer_counts, scores = (
            Counter(platform for peer in peers for platform in peer),
            Counter(),
        )
        for source_platform in released_on:
            weights = {
                platform: sum({source_platform, platform} <= peer for peer in peers)
                + Fraction(
                    ports.PRIOR_TITLES * peer_counts[platform], peer_counts.total()
                )
                for platform in peer_counts.keys() - {source_platform}
            }
            scores.update(
                {key: weight / sum(weights.values()) for key, weight in weights.items()}
            )
        fallbacks = [
            platform for platform in by_popularity if platform not in released_on
        ][:3]
        candidates = sorted(
            (-scores[platform], [*fallbacks, platform].index(platform), platform)
            for platform in {*scores, *fallbacks} - released_on
        )
        yield from (
            (name, rank, row[-1]) for rank, row in enumerate(candidates[:3], start=1)
        )


def test_recommendations_match_reference_without_shuffling_candidates(
    wide_spark, staged_plans
):
    rng = random.Random(7)
    titles = {
        f"Title {i}": (2000 + i % 9, set(rng.sample(PLATFORMS, rng.randint(1, 3))))
        for i in range(40)
    }
    titles |= {
        "Alone in its year": (1990, {"GB"}),
        "Everywhere": (2000, set(PLATFORMS)),
    }
    rows = [
        (name, platform, year)
        for name, (year, released_on) in titles.items()
        for platform in released_on
    ]
    releases_df = make_df(wide_spark, "name string, platform string, year int", rows)
    result_df = ports.recommend_platforms(releases_df)
    assert_no_candidate_sort_or_shuffle(
        [*staged_plans, explain_output(result_df, "simple")]
    )
    assert collect_sorted_tuples(result_df) == sorted(
        reference_port_recommendations(titles)
    )


def test_held_out_ports_avoid_candidate_shuffle_and_keep_size_statistics(
    spark, staged_plans
):
    releases = [("A", "PC"), ("A", "Wii"), ("B", "PC"), ("B", "Wii"), ("B", "DS")]
    rows = [
        listing(sales_rank=i, name=name, platform=platform)
        for i, (name, platform) in enumerate(releases)
    ]
    result_df = ports.recommend_hidden_ports(make_df(spark, schemas.SALES, rows * 2))
    plan = explain_output(result_df, "simple")
    assert_no_candidate_sort_or_shuffle([*staged_plans, plan])
    assert "ExistingRDD" not in plan
    assert collect_sorted_tuples(result_df) == [("A", 1, "Wii", True)]
