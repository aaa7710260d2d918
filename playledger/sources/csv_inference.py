"""Schema inference for CSV files, based on a full scan of the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from playledger.sources import csv_files
from playledger.sources.schemas import Schema


def profile_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Count null, integer, decimal and text values per `field_no` and infer each field's type.

    Integer columns containing nulls are inferred as double. Malformed lines are ignored.
    """
    count_exprs = [
        f"""named_struct(
            'field_no', {position},
            'lines', count(*),
            'filled', count({field}),
            'integers', count_if({field} RLIKE r'{csv_files.INTEGER_PATTERN}'),
            'numbers', count_if({field} RLIKE r'{csv_files.NUMBER_PATTERN}'))"""
        for position, field in enumerate(csv_files.field_names(num_fields), start=1)
    ]
    return (
        csv_files.split_fields(lines, num_fields)
        .where("well_formed")
        .agg(expr(f"array({', '.join(count_exprs)})").alias("fields"))
        .select(inline("fields"))
        .selectExpr(
            "field_no",
            """CASE WHEN numbers < filled THEN 'string'
                    WHEN integers = lines AND lines > 0 THEN 'bigint'
                    ELSE 'double' END AS inferred_type""",
            "lines - filled AS missing_count",
            "integers AS integer_count",
            "numbers - integers AS decimal_count",
            "filled - numbers AS text_count",
        )
    )


def infer_schema(spark: SparkSession, path: str) -> Schema:
    """Infer a schema, taking column names from the header and types from all values."""
    names = spark.read.csv(path, header=True, escape='"').columns
    profile = profile_fields(
        csv_files.read_lines(spark.read, path, ",".join(names)), len(names)
    )
    types = dict(profile.select("field_no", "inferred_type").collect())
    return {name: types[position] for position, name in enumerate(names, start=1)}


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read valid rows from CSV files with a header. If omitted, `schema` is inferred first."""
    schema = schema or infer_schema(spark, path)
    parsed = csv_files.parse_lines(
        csv_files.read_lines(spark.read, path, ",".join(schema)), schema
    )
    return csv_files.accepted_rows(parsed, schema)
