"""Tests that reports on the published star schema match the reference SQL on the raw tables."""

import pytest

from playledger.plans.refresh import refresh_from_tables
from playledger.registry import all_jobs, load_reference_sql
from playledger.reports.stored import STAR_REPORTS, run_star_report
from playledger.sources.raw import RawTables
from playledger.sources.warehouse import Warehouse
from tests.support import assert_same_table, run_sql


@pytest.fixture(scope="module")
def star(spark, small_data):
    warehouse = Warehouse.scratch(spark)
    refresh_from_tables(warehouse, RawTables(spark, small_data))
    return warehouse


@pytest.mark.parametrize("name", STAR_REPORTS)
def test_report_matches_reference_sql(star, small_data, name):
    expected = run_sql(small_data, load_reference_sql(all_jobs()[name]))
    assert_same_table(run_star_report(star, name).toArrow(), expected)
