"""Tests for entity resolution of game titles. All titles and typos are synthetic."""

import random
from datetime import UTC, datetime
from itertools import combinations

import pytest

from playledger.matching.identity import resolve_titles
from playledger.sources import schemas
from playledger.sources.raw import RawTables
from tests.support import make_df, listing, collect_sorted_tuples

CATALOG = [
    (1, "Café Racer: Midnight", 2001, 80.0),
    (2, "CAFE RACER - MIDNIGHT", 2001, None),
    (3, "Harbor Heist", 1995, 70.0),
    (4, "Harbor Heist II", 1996, 70.0),
    (5, "Harbor Heist", 2015, 90.0),
    (6, "Silnet Orchard", 2010, 60.0),
    (7, "Paper Lantern", 1990, 60.0),
    (8, "Undated Voyage", None, None),
    (9, "Twin Peak Rally", 2003, 50.0),
    (10, "Twin Peak Rally", 2004, 50.0),
    (11, "Rock", 2000, 50.0),
    (12, "ガラス", 2000, 50.0),
    (13, "!!!", 2000, 50.0),
    (14, None, 2000, 50.0),
]

# Maps (chart title, year) to (catalog record ID, match type). The ID is None if unmatched.
EXPECTED_MATCHES = {
    ("Café Racer: Midnight", 2001): (1, "exact"),
    ("cafe  racer midnight", 2002): (1, "spelling"),
    ("Harbor Heist", 1995): (3, "exact"),
    ("Harbor Heist", 2005): (3, "exact"),
    ("Harbor Heist", 2016): (5, "exact"),
    ("Harbor Heist", None): (3, "exact"),
    ("Harbor Heist 2", 1996): (4, "spelling"),
    ("Harbour Heist II", 1996): (4, "typo"),
    ("Harbor Heist III", 1996): (None, "none"),
    ("Silent Orchard", 2010): (6, "typo"),
    ("Caper Lantern", 2020): (None, "none"),
    ("Paper Lantern", 1980): (None, "none"),
    ("Undated Voyage", 2008): (8, "exact"),
    ("Twin Peak Rally", 2003): (9, "exact"),
    ("Twin Peak Rally", 2004): (9, "exact"),
    ("Rook", 2000): (None, "none"),
    ("rook", 2000): (None, "none"),
    ("カラス", 2000): (None, "none"),
    ("???", 2000): (None, "none"),
}


def resolve(spark, catalog, chart):
    games = [
        (
            record_id,
            name,
            year and int(datetime(year, 1, 1, tzinfo=UTC).timestamp()),
            rating,
        )
        for record_id, name, year, rating in catalog
    ]
    listings = [
        listing(name=name, sales_year=year) for name, year in [*chart, (None, 2000)]
    ]
    duplicated_dfs = make_df(spark, schemas.SALES, listings * 2), make_df(
        spark, schemas.GAMES, games * 2
    )
    return resolve_titles(*duplicated_dfs).collect()


def same_game_pairs(labels):
    """Return all unordered pairs of mentions that map to the same game."""
    return {
        frozenset(pair)
        for pair in combinations(labels, 2)
        if labels[pair[0]] == labels[pair[1]]
    }


@pytest.fixture(scope="module")
def resolved(spark):
    return resolve(spark, CATALOG, EXPECTED_MATCHES)


def test_chart_titles_match_expected_catalog_records(resolved):
    def parse_catalog_id(row):
        source, _, record_id = row.identity_id.partition(":")
        return int(record_id) if source == "catalog" else None

    rows = [row for row in resolved if row.source == "chart"]
    assert len(rows) == len(EXPECTED_MATCHES)
    assert {
        (row.name, row.year): (parse_catalog_id(row), row.match) for row in rows
    } == EXPECTED_MATCHES


def test_merges_only_catalog_records_with_same_title_and_release_date(resolved):
    actual = sorted(
        (row.record_id, row.identity_id) for row in resolved if row.source == "catalog"
    )
    assert actual == [(i, f"catalog:{1 if i == 2 else i}") for i in range(1, 14)]


def test_canonical_name_is_most_frequent_spelling(resolved):
    canonical_names = {row.name: row.canonical_name for row in resolved}
    assert canonical_names["Silnet Orchard"] == "Silent Orchard"
    assert canonical_names["cafe  racer midnight"] == "Café Racer: Midnight"


def test_clusters_titles_missing_from_catalog(resolved):
    identities = {
        row.name: row.identity_id for row in resolved if "chart:" in row.identity_id
    }
    assert identities.pop("rook") == identities["Rook"]
    assert len(set(identities.values())) == len(identities)


def test_every_sample_title_resolves_to_identity_with_one_canonical_name(
    spark, small_data
):
    raw = RawTables(spark, small_data)
    rows = resolve_titles(raw.sales, raw.games).collect()
    names_df = (
        raw.sales.select("name").union(raw.games.select("name")).dropna().distinct()
    )
    assert sorted({(row.name,) for row in rows}) == collect_sorted_tuples(names_df)
    id_name_pairs = {(row.identity_id, row.canonical_name) for row in rows}
    assert len(id_name_pairs) == len(dict(id_name_pairs)) and all(
        map(all, id_name_pairs)
    )


def test_merges_spelling_variants_but_not_sequels_or_same_name_games(spark):
    records = [
        ("Gridiron Bowl XXI", 2001),
        ("Dragon Saga ２", 2001),
        ("Star Quest 12", 2001),
    ]
    clusters = [
        [records[0], ("Gridiron Bowl 21", 2001)],
        [("Gridiron Bowl XXII", 2002)],
        [("Gridiron Bowl XLIX", 2002), ("Gridiron Bowl 49", 2003)],
        [records[1], ("Dragon Saga II", 2001)],
        [("Dragon Saga ３", 2001), ("Dragon Saga ٣", 2001)],
        [records[2]],
        [("Star Quest I-II", 2001), ("Star Quest 1 & 2", 2001)],
        [("Lone Comet", 1985), ("Lone Comet", 1986), ("Lone Comet", None)],
        [("Lone Comet", 2020)],
        [("Robot Man X", 1993)],
        [("Robot Man 10", 2010)],
        [
            ("Quiet Meadow Farm", 2005),
            ("Quiet Meadow Fram", 2005),
            ("Quiet Medow Farm", 2005),
        ],
        [("Quiet Meadow Firm", 2015)],
    ]
    true_labels = {
        mention: i for i, mentions in enumerate(clusters) for mention in mentions
    }
    catalog = [(record_id, *record, None) for record_id, record in enumerate(records)]
    actual = {
        (row.name, row.year): row.identity_id
        for row in resolve(spark, catalog, true_labels)
    }
    assert same_game_pairs(actual) == same_game_pairs(true_labels)


def test_pairwise_precision_and_recall_on_generated_series(spark):
    rng = random.Random(6)

    def generate_word():
        return "".join(
            rng.choice("bdfghknprstz") + rng.choice("aeou") for _ in range(3)
        )

    def add_typo(title):
        pos = rng.randrange(5)
        head = title[:pos]
        first = title[pos]
        second = title[pos + 1]
        tail = title[pos + 2 :]
        return (
            head
            + rng.choice([second, second + first, "y" + second, first + "y" + second])
            + tail
        )

    true_labels, catalog = {}, []
    for _ in range(40):
        series = f"{generate_word()} {generate_word()}".title()
        year = rng.randrange(1985, 2000)
        entries = [("", "", year), (" 2", " II", year + 1), (" 22", " XXII", year + 1)]
        for arabic, roman, release_year in [*entries, ("", "", year + 15)]:
            title = series + arabic
            variants = [title, series.upper() + roman, add_typo(title)]
            true_labels |= {
                (variant, release_year): (title, release_year) for variant in variants
            }
            true_labels[title, release_year + 1] = (title, release_year)
            if rng.random() < 0.7:
                catalog.append((len(catalog), title, release_year, None))
    rows = resolve(spark, catalog, true_labels)
    predicted_pairs = same_game_pairs(
        {(row.name, row.year): row.identity_id for row in rows}
    )
    true_pairs = same_game_pairs(true_labels)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(true_pairs)
