"""Five-stage pipeline that turns raw documents into token ids.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
stages except the last preserve the input columns, including any extra ones. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playledger.llm import decontamination, pieces, quality, secrets, simhash
from playledger.llm.tables import read_table
from playledger.runtime import release_staged, run_staged_step


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return quality.filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=2)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. No rows are dropped."""
    return secrets.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `round_trip` and `n_tokens`. Null text yields null ids."""
    encoded = pieces.encode(docs, pieces.Vocabulary.load())
    return encoded.withColumn("n_tokens", expr("bigint(ifnull(array_size(ids), 0))"))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, staging intermediate Parquet files in the shared directory.

    Once a stage's output is written, its temporary files and the previous output are deleted.
    """
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    docs = run_staged_step(
        first_stage, spark, read_table(spark, sf_dir, "documents"), sf_dir
    )
    for _, stage in middle_stages:
        previous_docs = docs
        docs = run_staged_step(stage, spark, docs, sf_dir)
        release_staged(previous_docs)
    return last_stage(spark, docs, sf_dir)
