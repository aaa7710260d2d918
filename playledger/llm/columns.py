"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    ifnull,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by '' and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def content_hash(content: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash.

    Used as the join key for a text, since ids may be null or duplicated.
    """
    return unhex(substring(sha2(content, 256), 1, 32))


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element in an array function that references it.
    """
    return transform(array(value), lambda evaluated: func(evaluated))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array. `combine` must have identity 0.

    Each pass doubles the stride, for O(n log n) work versus O(n^2) when appending to an array.
    """

    def scan_pass(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, ifnull(get(totals, i - stride), lit(0))),
        )

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(exponents, initial, scan_pass)

    return with_value(values, scan)
