"""Parse CSV files with one record per line, RFC 4180 quoting and multiple null tokens.

Spark's CSV reader accepts lines with unclosed quotes and supports only one null token. Files are
therefore read as whole lines, which keeps them splittable, and each line is validated and cast.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, expr, from_csv, lit, regexp_like
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playledger.functions import pushdown_barrier, quoted
from playledger.sources.schemas import CSV_HEADER, Schema

# Field values treated as null, in addition to the empty string.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
}

# A quoted or unquoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# With quoting disabled and a delimiter of Unicode noncharacters, Spark's reader returns each line
# as a single field while still skipping empty lines and the header of every file.
_WHOLE_LINE_OPTIONS = {"header": "true", "quote": "", "sep": "\ufdd0\ufdd1"}
_QUOTE_OPTIONS = {"escape": '"'}


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, header: str = CSV_HEADER
) -> DataFrame:
    """Read CSV data lines as `file_name` and `line_text` using a batch or streaming reader.

    Spark logs a warning for each file whose header does not match `header`.
    """
    lines = reader.options(**_WHOLE_LINE_OPTIONS).csv(
        path, StructType().add(header, "string")
    )
    return lines.select("_metadata.file_name", col(quoted(header)).alias("line_text"))


def filter_data_lines(archived_lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines from archived CSV lines."""
    return archived_lines.where("line_no <> 1 AND line_text <> ''")


def split_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Add `well_formed` and string columns `field_1` to `field_<num_fields>`, null where missing.

    A line is well formed if its quotes are closed and it has at most `num_fields` fields.
    """
    names = field_names(num_fields)
    ddl = ", ".join(f"{name} string" for name in names)
    tokens = ", ".join(f"'{token}'" for token in ("", *NULL_TOKENS))
    line_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{num_fields - 1}}}+\z"
    flagged = lines.withColumn(
        "well_formed", regexp_like("line_text", lit(line_pattern))
    )
    parsed = flagged.withColumn(
        "_fields", pushdown_barrier(from_csv("line_text", ddl, _QUOTE_OPTIONS))
    )
    fields = [
        f"if(_fields.{name} IN ({tokens}), NULL, _fields.{name}) AS {name}"
        for name in names
    ]
    return parsed.selectExpr("* EXCEPT (_fields)", *fields)


def field_names(num_fields: int) -> list[str]:
    """Return the positional column names generated by `split_fields`."""
    return [f"field_{position}" for position in range(1, num_fields + 1)]


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Add the schema's columns, mapped by position, and a `reject_reason` for invalid lines."""
    casts = []
    checks = ["WHEN NOT well_formed THEN 'unclosed quote or too many fields'"]
    for position, type_name in enumerate(schema.values(), start=1):
        field = f"field_{position}"
        casts.append(f"{_strict_cast_sql(field, type_name)} AS {field}")
        checks.append(
            f"WHEN {field} IS NOT NULL AND _row.{field} IS NULL"
            f" THEN 'field {position} is not a {type_name}'"
        )
    return (
        split_fields(lines, len(schema))
        .withColumn("_row", pushdown_barrier(expr(f"struct({', '.join(casts)})")))
        .selectExpr(*lines.columns, "_row.*", f"CASE {' '.join(checks)} END")
        .toDF(*lines.columns, *schema, "reject_reason")
    )


def accepted_rows(parsed: DataFrame, schema: Schema) -> DataFrame:
    """Return the valid, typed rows from the output of `parse_lines`."""
    return parsed.where("reject_reason IS NULL").select(*map(quoted, schema))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by `parse_lines`, with their file name and reject reason."""
    rejected = parsed.where("reject_reason IS NOT NULL")
    return rejected.select("file_name", "line_text", "reject_reason")


def _strict_cast_sql(field: str, type_name: str) -> str:
    """Build a SQL expression that casts a field, yielding null for invalid values.

    A plain cast would accept ` 1`, `1d` and `Infinity`.
    """
    cast_sql = f"try_cast({field} AS {type_name})"
    pattern = _TYPE_PATTERNS.get(type_name)
    return f"if({field} RLIKE r'{pattern}', {cast_sql}, NULL)" if pattern else cast_sql
