"""Test suffix ranks against a plain sort, and substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest

from playledger.llm import jobs, suffix_array
from playledger.llm.repeats import SubstringDedupConfig, remove_repeats
from playledger.llm.suffix_array import BUCKET_SHIFT, suffix_ranks
from playledger.llm.tables import read_table
from tests.llm.support import (
    assert_rows,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def reference_remove_repeats(ids, texts, min_bytes):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + min_bytes]
        for text in encoded_texts
        for i in range(len(text) - min_bytes + 1)
    )
    for doc_id, text in zip(ids, encoded_texts):
        mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )


def assert_matches_reference(spark, ids, texts, settings):
    rows = remove_repeats(
        with_conflicting_columns(documents(spark, texts, ids)), settings
    ).collect()
    actual = [
        (i, size, list(map(tuple, spans)), bytes(deduped))
        for i, size, spans, deduped in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_remove_repeats(ids, texts, settings.min_bytes), key=repr
    )


@pytest.mark.parametrize("depth", [5, 27])
def test_sorts_suffixes_to_depth_and_spreads_ties_across_buckets(spark, depth):
    rng = random.Random(depth)
    sequences = [rng.choices([1, 2], k=length) for length in range(28)]
    sequences += [[2**62] * 27] * 20 + [[1, 2] * 13]
    df = spark.createDataFrame(
        enumerate(sequences), "sequence bigint, symbols array<bigint>"
    )
    rows = suffix_ranks(df, depth, bucket_rows=64).orderBy("rank").collect()
    ranked_suffixes = [sequences[row.sequence][row.position :][:depth] for row in rows]
    assert ranked_suffixes == sorted(
        s[i : i + depth] for s in sequences for i in range(len(s))
    )
    assert len({row.rank for row in rows}) == len(rows)
    assert max(Counter(row.rank >> BUCKET_SHIFT for row in rows).values()) < 3 * 64


@pytest.mark.parametrize("tasks", [5, 1000])
def test_bucket_size_is_bounded_under_skew(spark, tasks, monkeypatch):
    monkeypatch.setattr(suffix_array, "_MOST_TASKS", tasks)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    sequences = [random.Random(seed).choices([1, 2, 3], k=50) for seed in range(40)]
    sequences += [[2] * 50] * 20
    df = session.createDataFrame(
        enumerate(sequences), "sequence bigint, symbols array<bigint>"
    )
    rows = suffix_ranks(df, 7, bucket_rows=64).orderBy("rank").collect()
    ranked_suffixes = [sequences[row.sequence][row.position :][:7] for row in rows]
    assert ranked_suffixes == sorted(
        s[i : i + 7] for s in sequences for i in range(len(s))
    )
    assert len({row.rank for row in rows}) == len(rows)
    assert max(Counter(row.rank >> BUCKET_SHIFT for row in rows).values()) < 3 * 64


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    passage = random_text(1, 200)
    texts = [
        random_text(2, 100),
        random_text(3, 100),
        random_text(4, 30),
        f"A{passage[:399]}B{passage[500:900]}C",
        f"D{passage[:399]}E{passage[500:900]}F",
        passage[900:1100],
        passage[1100:1300],
        passage[900:1300],
        "z" * 400,
        "y" * 401,
        f"start {'w' * 1_000_000} end",
        f"<{random_text(10, 6000)}> and ({random_text(10, 6000)[9:]})",
        f"é{random_text(5, 80)}ä and è{random_text(5, 80)}ö",
        f"{random_text(6, 20_000)} {random_text(7, 90)} {random_text(8, 20_000)} {random_text(7, 90)}",
    ]
    assert_matches_reference(spark, *with_edge_case_rows(texts), SubstringDedupConfig())


@pytest.mark.parametrize(
    ("settings", "tasks"),
    [
        (SubstringDedupConfig(24, 100, 2), 1000),
        (SubstringDedupConfig(24, 100, 2), 3),
        (SubstringDedupConfig(17, 50_000, 1000), 1000),
    ],
)
def test_finds_duplicates_across_buckets_and_partitions(
    wide_spark, settings, tasks, monkeypatch
):
    monkeypatch.setattr(suffix_array, "_MOST_TASKS", tasks)
    rng = random.Random(1)
    fragments = ["".join(rng.choices("ab", k=rng.randint(5, 30))) for _ in range(12)]
    texts = [
        "".join(rng.choice(fragments)[rng.randint(0, 4) :] for _ in range(3))
        + random_text(seed, 2)
        for seed in range(80)
    ]
    assert_matches_reference(wide_spark, range(len(texts)), texts, settings)


def test_handles_input_without_duplicates(spark):
    assert_matches_reference(spark, [], [], SubstringDedupConfig())
    assert_matches_reference(spark, [1], [random_text(1, 200)], SubstringDedupConfig())


def test_job_matches_brute_force_reference(spark, small_data):
    ids, texts = zip(
        *read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_remove_repeats(ids, texts, 400)
    ]
    assert_rows(jobs.repeated_spans(spark, small_data), expected)
