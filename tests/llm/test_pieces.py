"""Test tokenization against SentencePiece and a reference BPE encoder, and check round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import jobs, pieces
from playledger.llm.hashing import mix
from playledger.llm.tables import read_table
from tests.llm.support import (
    assert_rows,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

TOKENIZER_EDGE_CASES = [
    "  two  spaces   and\ttabs \n",
    " " * 150 + "x ",
    "the" * 90,
    "=" * 200,
    random_text(1, 80).replace(" ", ""),
    "<s> </s> <unk> <0x41> 12345",
    "Größe naïve 漢字 😀🧬 \U0010ffff",
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_batch(texts, vocabulary, dropout, key=7):
    keys = np.full(len(texts), key, np.uint64)
    return pieces.encode_texts(pa.array(texts, pa.string()), keys, vocabulary, dropout)


def reference_bpe_encode(text, model, dropout, key=7):
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    salts = mix(np.arange(len(symbols), dtype=np.uint64) + np.uint64(key))
    while True:
        merge_candidates = [
            (-model.get_score(piece_id), index)
            for index, ((offset, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := model.piece_to_id(left + right))
            and not pieces.should_skip_merge(int(salts[offset]), piece_id, dropout)
        ]
        if not merge_candidates:
            return [model.piece_to_id(symbol) for _, symbol in symbols]
        _, index = min(merge_candidates)
        (offset, left), (_, right) = symbols[index : index + 2]
        symbols[index : index + 2] = [(offset, left + right)]


def test_matches_sentencepiece_without_dropout(spark, small_data, vocabulary, model):
    texts = [
        row.text for row in read_table(spark, small_data, "documents").collect()
    ] + TOKENIZER_EDGE_CASES
    assert encode_batch(texts, vocabulary, 0).to_pylist() == model.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_matches_reference_bpe_with_dropout(vocabulary, model, dropout):
    texts = [
        random_text(2, 25),
        "Internationalization  matters",
        *TOKENIZER_EDGE_CASES[1:4],
    ]
    expected = [reference_bpe_encode(text, model, dropout) for text in texts]
    assert encode_batch(texts, vocabulary, dropout).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁ae\n"), max_size=5), st.floats(0, 1))
def test_arbitrary_text_round_trips(vocabulary, texts, dropout):
    decoded = pieces.decode_ids(encode_batch(texts, vocabulary, dropout), vocabulary)
    assert decoded.cast(pa.large_string()).to_pylist() == texts


def test_merge_skip_rate_matches_dropout():
    salts = mix(np.arange(100_000, dtype=np.uint64))
    assert pieces.should_skip_merge(salts, 300, 0.1).mean() == pytest.approx(0.1, 0.05)


def test_edge_case_rows_round_trip(spark, vocabulary):
    ids, texts = with_edge_case_rows(
        [*TOKENIZER_EDGE_CASES, random_text(3, 100_000), "ab" * 200_000]
    )
    encoded_df = pieces.encode(
        with_conflicting_columns(documents(spark, texts, ids)), vocabulary
    )
    assert encoded_df.where("NOT round_trip").isEmpty()
    assert_rows(pieces.decode(encoded_df, vocabulary), list(zip(ids, texts)))


def test_segmentations_vary_by_seed_and_id_but_not_by_partitioning(spark, vocabulary):
    docs_df = documents(spark, [random_text(4, 200)] * 4)

    def get_segmentations(df, seed):
        return {
            tuple(row.ids) for row in pieces.encode(df, vocabulary, 0.1, seed).collect()
        }

    assert get_segmentations(docs_df, 1) == get_segmentations(docs_df.repartition(1), 1)
    assert len(get_segmentations(docs_df, 1) | get_segmentations(docs_df, 2)) == 8


def test_decode_skips_control_and_invalid_ids(spark, vocabulary, model):
    ids = [1, *model.encode("fine"), None, -5, 10**6, 2, model.piece_to_id("<0xFF>")]
    encoded_df = spark.createDataFrame([(1, ids)], "doc_id bigint, ids array<int>")
    assert_rows(pieces.decode(encoded_df, vocabulary), [(1, "fine�")])


def test_handles_empty_input(spark, vocabulary):
    assert pieces.decode(
        pieces.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_sentencepiece_decodes_job_output(spark, small_data, model):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    rows = jobs.piece_ids(spark, small_data).collect()
    assert {row.doc_id: model.decode(row.ids) for row in rows} == texts
    assert sum(row.n_tokens for row in rows) > sum(
        map(len, model.encode(list(texts.values())))
    )
