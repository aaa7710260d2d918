"""Compare each job with its reference SQL on sample, edge-case and empty datasets.

Jobs without reference SQL must still run on all three; their results are tested separately.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from playledger.registry import all_jobs, load_reference_sql
from tests.awkward import write_edge_case_tables
from tests.support import assert_same_table, explain_output, run_sql, write_raw_tables

JOBS = all_jobs()

# The JVM won't JIT-compile methods above this bytecode size, so they run several times slower.
JIT_LIMIT = 8000

# Jobs that guarantee an output order, mapped to (sort column, descending).
EXPECTED_SORT_ORDERS = {
    "api_types_lookup": ("id", False),
    "game_performance": ("quality_gap", True),
    "platform_averages": ("avg_sales_per_game", True),
    "popularity_type_usage": ("popularity_type", False),
    "publisher_averages": ("avg_sales_per_title", True),
    "refresh_incremental": ("quality_gap", True),
    "region_share": ("region_sales", True),
    "sales_by_genre": ("total_sales", True),
    "silver_sales": ("id", False),
}


@pytest.fixture(scope="module")
def inputs(spark, wide_spark, sample_data, tmp_path_factory):
    """Return the Spark session and input directory for each dataset."""
    return {
        "sample": (spark, sample_data),
        "awkward": (
            wide_spark,
            write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        ),
        "empty": (spark, write_raw_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def runs(request, inputs):
    """Run the selected cases in a thread pool, since small jobs spend most of their time waiting."""

    def run_job(data, name):
        df = JOBS[name](*inputs[data])
        return df.toArrow(), explain_output(df, "simple"), explain_output(df, "codegen")

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {(case["data"], case["name"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_output_and_physical_plan(runs, inputs, data, name):
    result, plan, codegen = runs[data, name].result()

    assert result.num_rows > 0 or data != "sample"
    if sql := load_reference_sql(JOBS[name]):
        assert_same_table(result, run_sql(inputs[data][1], sql))
    if name in EXPECTED_SORT_ORDERS:
        column, descending = EXPECTED_SORT_ORDERS[name]
        values = result[column].to_pylist()
        sorted_values = sorted(
            (value for value in values if value is not None), reverse=descending
        )
        assert values[: len(sorted_values)] == sorted_values
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plan
    assert all(
        int(size) <= JIT_LIMIT
        for size in re.findall(r"maxMethodCodeSize:(\d+)", codegen)
    )
