"""Tests for parsing CSV files and catalog API responses, using synthetic, often malformed input."""

import csv
import json
import random

import pytest
from py4j.protocol import Py4JJavaError

from playledger.sources import api_pages, csv_files, csv_inference, schemas
from tests.awkward import MALFORMED_BODIES
from tests.support import make_df, collect_sorted_tuples, collect_tuples

SCHEMA = {"id": "bigint", "name": "string", "sold": "double"}


def pages(spark, *responses, endpoint="games"):
    """Build a DataFrame of API pages from (status, body) pairs, with page IDs starting at 0."""
    rows = [
        {
            "page_id": i,
            "endpoint": endpoint,
            "batch_id": 1,
            "http_status": status,
            "body": body,
        }
        for i, (status, body) in enumerate(responses)
    ]
    return make_df(spark, schemas.API_PAGES, rows)


def test_lines_are_cast_to_schema_or_rejected_with_reason(spark):
    expected = {
        '1,"Beta, ""II""",2.5': (1, 'Beta, "II"', 2.5),
        '"2", spaced ,1e-2': (2, " spaced ", 0.01),
        '#N/A,"None",NaN': (None, None, None),
        "3,none": (3, "none", None),
        '4,12" Vinyl,.5': (4, '12" Vinyl', 0.5),
        '5,a,"1.5': "unclosed quote or too many fields",
        "5,a,1,": "unclosed quote or too many fields",
        "5.0,a,1": "field 1 is not a bigint",
        "9223372036854775808,a,1": "field 1 is not a bigint",
        '5,a,"1,5"': "field 3 is not a double",
        "5,a,1f": "field 3 is not a double",
    }
    lines_df = make_df(spark, "line_text string", [(line,) for line in expected])
    parsed_rows = csv_files.parse_lines(lines_df, SCHEMA).collect()
    assert {
        row.line_text: row.reject_reason or tuple(row[1:4]) for row in parsed_rows
    } == expected


def test_csv_round_trips_across_input_splits(spark, tmp_path):
    rng = random.Random(6)
    alphabet = 'ab,"\\ \t#é\N{VIDEO GAME}'
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.choice([1, 2, 9]))), i / 7)
        for i in range(900)
    ] + [(900, '"",' * 20_000, 0.0)]
    dialects = [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL)]
    for file_index, (line_ending, quoting) in enumerate(dialects):
        with open(
            tmp_path / f"{file_index}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator=line_ending, quoting=quoting)
            writer.writerows([SCHEMA, *rows[file_index::2]])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    assert (
        collect_sorted_tuples(csv_inference.read_csv(session, str(tmp_path), SCHEMA))
        == rows
    )


def test_split_fields_matches_strict_python_csv_reader_on_random_lines(spark):
    def parse_with_python(line):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            return None
        return (
            tuple(field or None for field in [*fields, "", ""][:3])
            if len(fields) <= 3
            else None
        )

    rng = random.Random(9)
    lines = {
        "".join(rng.choices('a",, \\#', k=rng.randrange(1, 9))) for _ in range(5000)
    }
    split_rows = csv_files.split_fields(
        make_df(spark, "line_text string", zip(lines)), 3
    ).collect()
    actual = {row.line_text: row[2:] if row.well_formed else None for row in split_rows}
    assert actual == {line: parse_with_python(line) for line in lines}


def test_truncated_line_does_not_consume_next_line(spark, tmp_path):
    (tmp_path / "chart.csv").write_text('id,name,sold\n1,"Cut\n\n2,Whole,3\n')
    parsed_df = csv_files.parse_lines(
        csv_files.read_lines(spark.read, str(tmp_path)), SCHEMA
    )
    assert collect_tuples(csv_files.accepted_rows(parsed_df, SCHEMA)) == [
        (2, "Whole", 3.0)
    ]
    rejected_df = csv_files.rejected_lines(parsed_df).drop("reject_reason")
    assert collect_tuples(rejected_df) == [("chart.csv", '1,"Cut')]


def test_schema_inference_uses_all_lines(spark, tmp_path):
    lines = ["Rank,Year,Sales (m.),Code", *["1,1999,2,7"] * 50, "2,N/A,2.5,PC"]
    (tmp_path / "chart.csv").write_text("\n".join(lines))
    df = csv_inference.read_csv(spark, str(tmp_path))
    assert df.dtypes == list(
        zip(lines[0].split(","), ["bigint", "double", "double", "string"])
    )
    assert collect_sorted_tuples(df.distinct()) == [
        (1, 1999.0, 2.0, "7"),
        (2, None, 2.5, "PC"),
    ]


def test_records_are_numbered_and_missing_fields_are_null(spark):
    body = """[{"id": 1, "name": "Caf\\u00e9", "total_rating": 7E1},
               {"links": {"id": 9}, "name": null}]"""
    parsed_df = api_pages.parse_endpoint_pages(
        pages(spark, (200, body), (200, " [ ] ")), "games"
    )
    assert collect_tuples(api_pages.explode_page_records(parsed_df)) == [
        (0, 1, 1, "Café", None, 70.0, None),
        (0, 2, None, None, None, None, None),
    ]
    assert api_pages.failed_pages(parsed_df).isEmpty()


def test_failed_page_yields_no_records_and_is_reported(spark):
    bodies = ['[{"id": 1}],[{"_end": 0}]', '[[{"id": 1}]]', '[{"total_rating": NaN}]']
    bodies += MALFORMED_BODIES
    responses = [(None, None), (503, '[{"id": 1}]'), *[(200, body) for body in bodies]]
    parsed_df = api_pages.parse_endpoint_pages(pages(spark, *responses), "games")
    assert api_pages.explode_page_records(parsed_df).isEmpty()
    failures = [
        row.failure
        for row in api_pages.failed_pages(parsed_df).orderBy("page_id").collect()
    ]
    assert failures == ["timeout", "http_error", *["invalid_body"] * len(bodies)]


def test_validation_matches_python_json_parser_on_truncated_and_mutated_bodies(spark):
    def is_valid_body(body):
        try:
            value = json.loads(body)
        except ValueError:
            return False
        return isinstance(value, list) and all(isinstance(item, dict) for item in value)

    records = [
        {"id": 1, "total_rating": 1e-7, "tags": [1, {"a": 2}]},
        {"name": 'Café "]}'},
    ]
    valid_body = json.dumps(records, indent=1)
    bodies = []
    for i in range(len(valid_body) + 1):
        bodies.append(valid_body[:i])
        bodies += [
            valid_body[:i] + char + valid_body[i + 1 :]
            for char in ["", *'"\\[]{},:\n0 x']
        ]
    parsed_df = api_pages.parse_endpoint_pages(
        pages(spark, *[(200, body) for body in bodies]), "games"
    )
    failed_bodies = {
        bodies[row.page_id] for row in api_pages.failed_pages(parsed_df).collect()
    }
    assert failed_bodies == {body for body in bodies if not is_valid_body(body)}


def test_type_mismatch_nulls_field_without_failing_page(spark):
    body = '[{"id": "seven", "name": "A"}, {"id": {"x": [1]}, "name": "B"}, {"id": 3}]'
    records_df = api_pages.explode_page_records(
        api_pages.parse_endpoint_pages(pages(spark, (200, body)), "games")
    )
    assert collect_tuples(records_df.select("id", "name")) == [
        (None, "A"),
        (None, "B"),
        (3, None),
    ]


def test_latest_valid_types_page_is_used_even_if_empty(spark):
    def get_latest_types(*bodies):
        responses = [(200, body) for body in bodies]
        return collect_tuples(
            api_pages.latest_popularity_types(
                pages(spark, *responses, endpoint="types")
            )
        )

    bodies = [
        '[{"id": 1, "name": "Old"}]',
        '[{"id": 1, "name": "New"}, {"id": 1}]',
        "[",
    ]
    assert get_latest_types(*bodies) == [(1, "New", None)]
    assert get_latest_types(*bodies, "[]") == []


def test_read_json_records_unions_files_and_raises_on_malformed_file(spark, tmp_path):
    (tmp_path / "1.json").write_text(
        json.dumps([{"id": 1, "name": "A"}, {"id": 2}], indent=2)
    )
    (tmp_path / "2.json").write_text('[{"id": 1, "name": "A", "extra": true}]')
    records_df = api_pages.read_json_records(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_tuples(records_df) == [
        (1, "A", None),
        (1, "A", None),
        (2, None, None),
    ]

    (tmp_path / "3.json").write_text('[{"id": 3')
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        api_pages.read_json_records(spark, str(tmp_path), SCHEMA).collect()
