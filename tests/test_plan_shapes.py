"""Check physical plans for performance regressions that would go unnoticed on small datasets."""

import re

import pytest

from playledger.plans import catalog
from playledger.registry import all_jobs
from playledger.reports import popularity
from playledger.sources.raw import RawTables
from tests.support import explain_output, final_plan

JOBS = all_jobs()


def test_filters_and_projections_are_pushed_down(spark, small_data):
    plan = explain_output(JOBS["sales_by_genre"](spark, small_data), "formatted")
    assert "GreaterThanOrEqual(global_sales,1.0)" in plan
    assert "ReadSchema: struct<name:string>" in plan


@pytest.mark.parametrize(
    ("job", "parser"),
    [("sales_csv_rejects", "from_csv"), ("api_failed_pages", "from_json")],
)
def test_text_is_parsed_once_despite_downstream_filters(spark, small_data, job, parser):
    assert (
        explain_output(JOBS[job](spark, small_data), "formatted").count(f"{parser}(")
        == 1
    )


def test_scorecard_aggregates_fact_table_once(spark, small_data):
    plan = final_plan(JOBS["game_performance"](spark, small_data))
    assert re.search(r"ReusedExchange \[game_key.*Exchange hashpartitioning", plan)


def assert_games_filtered_before_shuffle(df):
    lines = explain_output(df, "simple").splitlines()
    scan_idx = next(
        i for i, line in enumerate(lines) if re.search("FileScan.*metric_value", line)
    )
    ancestor = next(
        line for line in reversed(lines[:scan_idx]) if re.search("Exchange|Join", line)
    )
    assert re.search("BroadcastHashJoin.*_word.*LeftSemi", ancestor)


def test_scores_are_filtered_by_type_and_game_before_shuffle(spark, small_data):
    raw = RawTables(spark, small_data)
    metadata_df = catalog.build_core_metadata(catalog.Catalog.of(raw), raw.sales)
    for df in (metadata_df, JOBS["popularity_sales_correlation"](spark, small_data)):
        assert re.search(
            r"PushedFilters.*In\(popularity_type", explain_output(df, "formatted")
        )
        assert_games_filtered_before_shuffle(df)
    assert_games_filtered_before_shuffle(JOBS["stale_scores"](spark, small_data))


def test_as_of_join_sorts_only_played_scores_of_revised_titles(
    spark, small_data, monkeypatch
):
    history_dfs = []
    original_join = popularity.as_of_join

    def join_spy(df, history_df, *columns):
        history_dfs.append(history_df)
        return original_join(df, history_df, *columns)

    monkeypatch.setattr(popularity, "as_of_join", join_spy)
    JOBS["popularity_at_revision"](spark, small_data)
    assert "EqualTo(popularity_type" in explain_output(history_dfs[0], "formatted")
    assert_games_filtered_before_shuffle(history_dfs[0])
