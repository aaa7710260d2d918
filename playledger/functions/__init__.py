"""Column expressions that use only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name that may contain dots or backticks for use in `select`.

    Don't embed data-derived names in SQL text, where Spark would substitute `${...}` variables.
    """
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pushdown_barrier(expensive_expr: Column) -> Column:
    """Wrap an expression to block predicate pushdown. Use it in a separate projection.

    Pushdown inlines the expression behind every column a filter references, which would parse the
    same line dozens of times. Spark never pushes filters into a generator. The value is unchanged.
    """
    return explode(array(expensive_expr))
