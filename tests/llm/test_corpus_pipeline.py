"""Test the pipeline on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from playledger.llm import pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df

# Fake credential used only for this test.
SECRET = "token=9f86d081884c7d659a2feaa0"
QUESTION = random_text(900, 25)


def write_corpus(spark, data_dir, texts, ids=None):
    with_conflicting_columns(documents(spark, texts, ids)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    items_df = make_df(spark, "item_id bigint, text string", [(1, QUESTION), (2, None)])
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [random_text(seed, 300) for seed in range(9)] + [random_text(9, 20_000)]
    dropped = [
        random_text(20, 100).replace(" ", " | "),
        random_text(21, 100).upper(),
        clean[0],
        f"{clean[9]} more",
        f"{random_text(22, 100)} {QUESTION}",
        *EDGE_CASE_TEXTS,
    ]
    texts = [*clean, f"{random_text(23, 100)} {SECRET}", *dropped]
    data_dir = write_corpus(
        spark, tmp_path, [*texts, *clean[1:3]], [*range(len(texts)), 1, None]
    )
    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, data_dir), pieces.Vocabulary.load()
    )
    assert_rows(
        decoded_df, list(enumerate([*clean, f"{random_text(23, 100)} [REDACTED]"]))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_empty_input(spark, tmp_path, name, stage):
    data_dir = write_corpus(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    actual_df = stage(spark, docs_df, data_dir)
    assert actual_df.isEmpty()
    assert actual_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
