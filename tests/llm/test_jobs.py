"""Test the text jobs through the CLI, comparing with reference SQL where possible."""

from importlib import resources

import duckdb
import pyarrow.parquet as pq
import pytest

from playledger.llm.__main__ import main
from tests.support import assert_same_table


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "piece_ids" in capsys.readouterr().out


def test_benchmark_overlap_matches_reference_sql(spark, small_data, tmp_path):
    main(
        [
            "benchmark_overlap",
            "--tables",
            small_data,
            "--output",
            str(tmp_path / "overlap"),
        ]
    )
    sql = (
        resources.files("playledger.llm")
        .joinpath("sql/benchmark_overlap.sql")
        .read_text("utf-8")
    )
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{small_data}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(pq.read_table(tmp_path / "overlap"), expected)
