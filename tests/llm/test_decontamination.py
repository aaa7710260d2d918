"""Test winnowing-based decontamination against a brute-force n-gram search."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from playledger.llm import jobs
from playledger.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from playledger.llm.hashing import winnow
from playledger.llm.tables import read_table
from tests.llm.support import (
    assert_rows,
    documents,
    normalized_words,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df

ITEM_SCHEMA = "item_id bigint, text string"


def search(text, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = normalized_words(item_text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    words = normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= ids
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    passage = random_text(1, 30)
    words = passage.split()
    items = [
        (2, passage),
        (2, passage),
        (10, passage),
        (3, "Two, words"),
        (4, "ΣΊΣΥΦΟΣ"),
        (5, "ha " * 12),
    ]
    items += [(6, None), (7, "?!"), (None, random_text(2, 7)), (8, random_text(9, 9))]
    items += [(20 + i, " ".join(rng.choices("ab", k=14))) for i in range(20)]
    texts = [
        f"{random_text(5, 20)} {passage.upper()}. {random_text(6, 9)}",
        " ".join(words[3:12]),
        "--".join(words[3:13]),
        " ".join(words[:5]),
        " ".join(words[5:10]),
        "ha " * 40,
        f"{random_text(7, 50_000)} {random_text(2, 7)} {random_text(9, 9)}",
        *(" ".join(rng.choices("ab", k=40)) for _ in range(20)),
    ]
    return *with_edge_case_rows(texts), items


@pytest.mark.parametrize(
    "settings", [WinnowingConfig(), WinnowingConfig(gram_words=2, filter_bits=7)]
)
def test_finds_all_shared_ngrams(wide_spark, corpus, settings):
    ids, texts, items = corpus
    docs_df = with_conflicting_columns(documents(wide_spark, texts, ids))
    actual_df = find_contamination(
        docs_df, make_df(wide_spark, ITEM_SCHEMA, items), settings
    )
    assert_rows(actual_df, [(i, *search(text, items)) for i, text in zip(ids, texts)])


def test_drops_only_contaminated_rows(spark, corpus):
    ids, texts, items = corpus
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, items))
    assert_rows(
        clean_df,
        [tuple(row) for row in docs_df.collect() if not search(row.text, items)[1]],
    )


def test_shared_boilerplate_does_not_cause_join_explosion(wide_spark):
    boilerplate = random_text(11, 12)
    ids_df = wide_spark.range(30_000)
    items_df = ids_df.selectExpr("id AS item_id", f"'{boilerplate} item' || id AS text")
    docs_df = ids_df.selectExpr(
        "id AS doc_id", f"if(id < 3, 'clean', '{boilerplate} ') || id AS text"
    )
    assert_rows(
        drop_contaminated(docs_df, items_df), [(i, f"clean{i}") for i in range(3)]
    )


def test_handles_empty_input(spark):
    empty_items_df = make_df(spark, ITEM_SCHEMA, [])
    assert_rows(
        find_contamination(documents(spark, ["a b"]), empty_items_df), [(0, 2, [], [])]
    )
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()


@pytest.mark.parametrize("choices", [1, 2, 5, 8])
def test_winnow_selects_leftmost_minimum_per_window(choices):
    hashes = np.random.default_rng(1).integers(0, 6, 300).astype(
        np.uint64
    ) << np.uint64(40)
    offsets = np.array([0, 0, 7, 15, 15, 120, 300])
    selected = winnow(hashes, offsets, 8, choices)
    actual = {
        start: (doc, pos)
        for doc, pos, a, b in zip(*selected)
        for start in range(a, b + 1)
    }
    assert actual == {
        start: (doc, start + hashes[start : start + choices].argmin())
        for doc in range(6)
        for start in range(offsets[doc], offsets[doc + 1] - 7)
    }


def test_job_matches_brute_force_search(spark, sample_data):
    items = read_table(spark, sample_data, "benchmark").collect()
    expected = []
    for row in read_table(spark, sample_data, "documents").collect():
        n_words, positions, item_ids = search(row.text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                n_words,
                len(positions),
                len(item_ids),
                digest,
                bool(positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(jobs.benchmark_overlap(spark, sample_data), expected)
