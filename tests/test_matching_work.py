"""Tests that matching prunes irrelevant rows before joins. All titles and typos are synthetic."""

import hashlib

from playledger.matching import identity
from playledger.operators import edit_distance, joins
from playledger.sources import schemas
from tests.support import make_df, listing, collect_sorted_tuples, collect_tuples

TITLES = [
    f"Game {hashlib.sha256(bytes([number])).hexdigest()[:16]}" for number in range(200)
]


def test_titles_without_spelling_variants_are_joined_only_for_typo_detection(
    spark, monkeypatch
):
    row_counts = {}
    original_join = identity.lookup_join

    def join_spy(df, lookup_df, join_keys, *how):
        row_counts[join_keys[-1]] = df.count()
        return original_join(df, lookup_df, join_keys, *how)

    monkeypatch.setattr(identity, "lookup_join", join_spy)
    sales_df = make_df(spark, schemas.SALES, [listing(name=name) for name in TITLES])
    games_df = make_df(spark, schemas.GAMES, list(enumerate(TITLES[:190])))
    names_df = identity.resolve_titles(sales_df, games_df).select(
        "name", "canonical_name"
    )
    assert row_counts == {
        "key": 200,
        "pattern": 0,
        "edition": 0,
        "identity_id": 10,
        "label": 0,
    }
    assert collect_sorted_tuples(names_df) == sorted(
        (name, name) for name in TITLES + TITLES[:190]
    )


def test_targets_without_shared_blocking_key_are_pruned_before_join(spark, monkeypatch):
    joined_labels = set()
    original_join = edit_distance._meet

    def join_spy(probes_df, targets_df):
        joined_labels.update(collect_tuples(targets_df.select("label")))
        return original_join(probes_df, targets_df)

    monkeypatch.setattr(edit_distance, "_meet", join_spy)
    probes_df = make_df(spark, "scope string, text string", [("", TITLES[0] + "z")])
    targets_df = make_df(
        spark, "scope string, text string, label string", [("", t, t) for t in TITLES]
    )
    matches_df = edit_distance.nearest_text(probes_df, targets_df)
    assert joined_labels == {(TITLES[0],)}
    assert collect_tuples(matches_df.select("label", "distance")) == [(TITLES[0], 1)]


def test_split_by_match_does_not_drop_or_duplicate_rows(spark):
    df = make_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    matched_df, unmatched_df = joins.split_by_match(
        df, make_df(spark, "key string", [("a",)] * 3), "key"
    )
    assert collect_sorted_tuples(matched_df) == [("a",), ("a",)]
    assert collect_sorted_tuples(unmatched_df) == [("b",), (None,)]
