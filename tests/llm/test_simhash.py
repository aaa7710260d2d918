"""Check SimHash clustering against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from playledger.llm import jobs
from playledger.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from playledger.llm.tables import read_table
from tests.llm.support import (
    ascii_lower,
    assert_rows,
    documents,
    random_text,
    split_on_whitespace,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = ["01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)]
    return int("".join(majority_bits) or "0", 2)


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_by_distance(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if distance(a, b) <= max_distance
        ],
    )


def expected_rows(ids, texts):
    fingerprints = [fingerprint(text) for text in texts]
    clusters = cluster_by_distance(set(fingerprints), 2)
    min_ids = {}
    for doc_id, value in sorted(
        pair for pair in zip(ids, fingerprints) if pair[0] is not None
    ):
        min_ids.setdefault(clusters[value], doc_id)
    return [
        (doc_id, value, min_ids.get(clusters[value]))
        for doc_id, value in zip(ids, fingerprints)
    ]


@pytest.fixture(scope="module")
def corpus():
    base = random_text(1, 900)
    near_duplicates = [f"{base} {random_text(seed, 2)}" for seed in range(12)]
    return with_edge_case_rows(
        [
            base,
            random_text(2, 50),
            random_text(3, 60_000),
            base.upper(),
            *near_duplicates,
        ]
    )


def test_clusters_match_reference_with_edge_case_rows(wide_spark, corpus):
    ids, texts = corpus
    expected = [
        (i, to_signed_int64(value), min_id)
        for i, value, min_id in expected_rows(ids, texts)
    ]
    assert len({value for _, value, min_id in expected if min_id == 0}) > 1
    assert_rows(
        find_near_duplicates(
            with_conflicting_columns(documents(wide_spark, texts, ids))
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(wide_spark, corpus):
    ids, texts = corpus
    docs = with_conflicting_columns(documents(wide_spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = expected_rows(ids, texts)
    clusters = cluster_by_distance({value for _, value, _ in expected}, 2)
    actual = [
        (clusters[fingerprint(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert len(actual) == len(set(clusters.values()))
    assert set(actual) == {(clusters[value], min_id) for _, value, min_id in expected}


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(crowd=1),
        SimHashConfig(max_distance=3, crowd=2),
        SimHashConfig(3, 4, 3, crowd=3),
    ],
)
def test_hamming_edges_preserve_components_in_dense_and_sparse_buckets(spark, settings):
    rng = random.Random(5)
    fingerprints = set()
    for centre, size in [(0, 150), (2**64 - 1, 80), *((rng.getrandbits(64), 4),) * 30]:
        candidate_bits = [0, 31, 32, 63, *rng.sample(range(64), 20)]
        for _ in range(size):
            flipped_bits = set(rng.sample(candidate_bits, rng.randint(1, 6)))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = find_hamming_edges(fingerprints_df, settings).collect()
    assert all(distance(*edge) <= settings.max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == cluster_by_distance(
        fingerprints, settings.max_distance
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_job_matches_brute_force_reference(spark, sample_data):
    docs = read_table(spark, sample_data, "documents")
    ids, texts = zip(*docs.select("doc_id", "text").collect())
    expected = [
        (i, f"{value:016x}", min_id) for i, value, min_id in expected_rows(ids, texts)
    ]
    assert_rows(jobs.simhash_groups(spark, sample_data), expected)
