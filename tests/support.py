"""Helpers for building test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playledger.sources import schemas

TABLE_SCHEMAS = {
    "game_sales": schemas.SALES,
    "sales_revisions": schemas.REVISIONS,
    "game_records": schemas.GAMES,
    "popularity_records": schemas.READINGS,
    "popularity_types": schemas.TYPES,
    "sales_csv_lines": schemas.CSV_LINES,
    "api_pages": schemas.API_PAGES,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts.

    The schema is a mapping or a DDL string such as 'a int, b string'.
    """
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in schema.items()})
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts, filling missing values with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def listing(**overrides):
    """Build a sales row from valid defaults and the given overrides."""
    defaults = (1, "Alpha", "Wii", 2006.0, "Sports", "Acme", 1.0, 0.5, 0.25, 0.25, 2.0)
    return dict(zip(schemas.SALES, defaults)) | overrides


def write_raw_tables(data_dir, **tables):
    """Write all raw tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over a directory of raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(df):
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def collect_sorted_tuples(df):
    """Collect a DataFrame as tuples, sorted with nulls last."""
    return sorted(collect_tuples(df), key=_sort_key)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables match within floating-point tolerance, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_comparable_rows(actual), _comparable_rows(expected)):
        assert all(map(_same_value, got, wanted)), f"{got} != {wanted}"


def explain_output(df, mode):
    """Return the output of `df.explain(mode)` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return explain_output(df, "simple").split("== Initial Plan ==")[0]


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _comparable_rows(table):
    """Return sorted rows, with float columns last so rounding errors don't affect the order."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    normalized_columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in columns
    ]
    return sorted(
        zip(*[column.to_pylist() for column in normalized_columns]), key=_sort_key
    )


def _sort_key(row):
    return [
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    ]


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
