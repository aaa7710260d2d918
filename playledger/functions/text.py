"""String expressions for building labels and normalized match keys."""

import sys
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    java_method,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from playledger.functions import ColumnOrName, as_column

_ROMAN_NUMERAL = "^m{0,3}(?:cm|cd|d?c{0,3})(?:xc|xl|l?x{0,3})(?:ix|iv|v?i{0,3})$"
_ROMAN_VALUES = {"i": 1, "iv": 4, "v": 5, "ix": 9, "x": 10, "xl": 40, "l": 50, "xc": 90}
_ROMAN_VALUES |= {"c": 100, "cd": 400, "d": 500, "cm": 900, "m": 1000}


def classify(
    column: ColumnOrName, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the label of the first group containing the value; `default` if unmatched or null."""
    value = as_column(column)
    matches = [when(value.isin(*members), label) for label, members in groups.items()]
    return coalesce(*matches, lit(default))


def score_label(type_name: ColumnOrName) -> Column:
    """Convert a popularity type to a column name, e.g. `Want to Play` to `want_to_play_score`."""
    return concat(translate(lower(type_name), " ", "_"), lit("_score"))


def normalize_nfd(text: ColumnOrName) -> Column:
    """Apply Unicode NFD normalization using Spark's bundled ICU library. Null becomes ''."""
    normalizer = lit("com.ibm.icu.text.Normalizer")
    compatibility = lit(False)
    non_null_text = coalesce(text, lit(""))
    is_ascii = octet_length(non_null_text) == length(non_null_text)
    decomposed = java_method(normalizer, lit("decompose"), non_null_text, compatibility)
    return when(is_ascii, non_null_text).otherwise(decomposed)


def match_key(title: ColumnOrName) -> Column:
    """Normalize a title to only its lowercase, unaccented letters and digits, in any script."""
    return regexp_replace(lower(normalize_nfd(title)), r"[^\p{L}\p{Nd}]+", "")


def title_words(title: ColumnOrName) -> Column:
    """Tokenize a title into lowercase, unaccented words, with sequel numbers as ASCII digits.

    Converts digits in any script, and Roman numerals except when they are the first word.
    """
    normalized = regexp_replace(
        lower(normalize_nfd(title)), r"\p{InCombiningDiacriticalMarks}+", ""
    )
    normalized = translate(normalized, *_decimal_digits())

    def convert_numeral(word: Column, index: Column) -> Column:
        is_numeral = (index > 0) & word.rlike(_ROMAN_NUMERAL)
        return when(is_numeral, _roman_to_int(word).cast("string")).otherwise(word)

    return transform(
        regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0), convert_numeral
    )


def franchise_name(title: ColumnOrName) -> Column:
    """Extract the franchise by removing the subtitle and one trailing Arabic or Roman numeral."""
    return regexp_replace(
        trim(substring_index(title, ":", 1)), r" (?:[0-9]+|[IVX]+)\z", ""
    )


def _roman_to_int(numeral: Column) -> Column:
    values = map_from_arrays(
        lit(list(_ROMAN_VALUES)), lit(list(_ROMAN_VALUES.values()))
    )
    symbol_pattern = "|".join(sorted(_ROMAN_VALUES, key=len, reverse=True))
    symbols = regexp_extract_all(numeral, lit(symbol_pattern), 0)
    return aggregate(symbols, lit(0), lambda acc, symbol: acc + values[symbol])


@cache
def _decimal_digits() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode))))
    return digits, "".join(str(int(digit)) for digit in digits)
