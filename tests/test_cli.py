"""Test the CLI end to end, from refreshing a warehouse to querying its tables."""

import json

import pytest

from playledger.cli import main
from playledger.sources.schemas import CSV_HEADER
from tests.support import listing, collect_tuples, write_raw_tables


def test_jobs_command_lists_descriptions(capsys):
    main(["jobs"])
    assert "Rank genres by total sales." in capsys.readouterr().out


def test_refresh_query_and_merge_end_to_end(spark, tmp_path, capsys):
    raw_dir = write_raw_tables(
        tmp_path,
        game_sales=[listing()],
        game_records=[(1, "Alpha", 0)],
        sales_revisions=[listing(revision_id=1, publisher="Bolt")],
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["refresh", "--tables", raw_dir, *warehouse_args])
    assert "Alpha" in capsys.readouterr().out

    query = "SELECT release_year FROM later_gold.game_performance"
    main(["sql", query, *warehouse_args, "--name", "later"])
    assert "1970" in capsys.readouterr().out
    main(["audit", *warehouse_args])
    assert "dim_publisher" in capsys.readouterr().out
    main(
        [
            "report",
            "sales_by_genre",
            *warehouse_args,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        ("Sports", 2_000_000)
    ]

    body = json.dumps([{"id": 1, "name": "Alpha", "first_release_date": 10**9}])
    page = {"page_id": 1, "endpoint": "games", "http_status": 200, "body": body}
    (tmp_path / "pages.json").write_text(json.dumps(page))
    main(
        [
            "merge",
            "--tables",
            raw_dir,
            "--pages",
            str(tmp_path / "pages.json"),
            *warehouse_args,
        ]
    )
    output = capsys.readouterr().out
    assert "Bolt" in output and "2001" in output
    main(["obsolete", *warehouse_args])
    assert "fact_game_stats/0000000001-" in capsys.readouterr().out


def test_refresh_applies_min_sales_and_exact_units_options(spark, tmp_path, capsys):
    sales_rows = [listing(global_sales=0.5), listing(global_sales=2.01)]
    raw_dir = write_raw_tables(
        tmp_path, game_sales=sales_rows, game_records=[(1, "Alpha", 0)]
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--name", "small"]
    main(
        [
            "refresh",
            "--tables",
            raw_dir,
            "--min-sales",
            "0.5",
            "--exact-units",
            *warehouse_args,
        ]
    )
    main(["report", "sales_by_genre", *warehouse_args])
    assert "2510000" in capsys.readouterr().out


def test_job_without_warehouse_leaves_no_database(spark, tmp_path, capsys):
    databases = spark.catalog.listDatabases()
    main(
        [
            "run",
            "dim_genre",
            "--tables",
            write_raw_tables(tmp_path, game_sales=[listing()]),
        ]
    )
    assert "Sports" in capsys.readouterr().out
    assert spark.catalog.listDatabases() == databases


def test_rule_violation_exits_with_rule_name(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path, game_sales=[listing()], game_records=[(1, "Alpha", 0, -1.0)]
    )
    with pytest.raises(SystemExit, match="valid_rating"):
        main(["run", "game_performance", "--tables", raw_dir])


def test_stream_processes_available_files_and_stops(spark, tmp_path, capsys):
    (tmp_path / "chart").mkdir()
    line = "1,Alpha,Wii,2006,Sports,Acme,1,1,0,0,2"
    (tmp_path / "chart" / "new.csv").write_text(f"{CSV_HEADER}\n{line}")
    main(
        [
            "stream",
            "silver_sales",
            "--inbox",
            str(tmp_path),
            "--target",
            str(tmp_path / "target"),
        ]
    )
    assert "2000000" in capsys.readouterr().out
