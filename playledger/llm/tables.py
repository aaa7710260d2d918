"""Corpus tables, stored as Parquet under one directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`, which may be a single file or a directory.

    | Table | Columns |
    | --- | --- |
    | documents | doc_id, text, lang, source, n_chars |
    | labels | doc_id, toxic |
    | benchmark | item_id, text |
    | pages | page_id, url, html |
    """
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
