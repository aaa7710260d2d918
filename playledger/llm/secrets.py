"""Detect and redact credentials using only Spark's built-in functions.

Known formats are detected by regex and unknown ones by entropy: a window slides over every long
run of a character class, and the run is reported if any window's Shannon entropy reaches that
class's threshold and no allow-list pattern matches the run.

Rows are processed independently with no shuffle, so key skew has no effect.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    ifnull,
    inline,
    instr,
    isnotnull,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from playledger.llm.columns import prefix_scan, text_or_empty, with_value

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX_RUN = "[0-9a-f]{16,}"

# Process long strings in blocks of this many characters to avoid unbounded per-character arrays.
_BLOCK_SIZE = 256

PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """An `alphabet` with its sliding `window` size and per-character entropy threshold."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def run_pattern(self) -> str:
        """Regex matching runs of at least `window` characters from the alphabet."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


# Ordered narrowest to widest. Nearly all random window-length strings reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 16, 2.5),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.3),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
)

# High-entropy strings that are not secrets.
ALLOW_LIST = (
    # Numbers and single-case words.
    r"^[0-9+/_-]+$",
    r"^[A-Z+/_-]+$",
    r"^[A-Z]?[a-z+/_-]+$",
    # Identifiers and paths made of words and short numbers.
    r"^(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+(?![a-z0-9])|[/_-]++(?:[a-z]?[0-9]{1,8}+(?![a-z]))?+)++$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Published checksums of scripts and packages.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`), sorted by start, then kind.

    Offsets are zero-based code points, and the end is exclusive. An assignment's span includes its
    keyword. Spans of different kinds may overlap, and the allow-list only suppresses entropy-based
    matches. Null and empty texts have no spans. Rows are scanned independently, regardless of id.
    """
    spans = with_value(
        text_or_empty(), lambda text: _find_secret_spans(text, classes, allow_list)
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace secrets in `text` with `marker`, using a single marker for overlapping secrets.

    If present, `n_chars` is updated to match the redacted text. Rows without secrets, including
    null and empty texts, are returned unchanged.
    """

    def redact_text(text: Column) -> Column:
        return with_value(
            _find_secret_spans(text, classes, allow_list),
            lambda spans: when(size(spans) > 0, _replace(text, spans, marker)),
        )

    def update_row(redacted_text: Column) -> Column:
        row = col("row").withField("text", coalesce(redacted_text, col("row.text")))
        if "n_chars" in docs.columns:
            length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", coalesce(length, col("row.n_chars")))
        return row

    scanned = docs.select(
        struct("*").alias("row"),
        with_value(text_or_empty(), redact_text).alias("clean"),
    )
    return scanned.select(inline(array(update_row(col("clean")))))


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return a string's maximum sliding-window Shannon entropy, in bits per character.

    With counts c, a window's entropy is log2(window) - sum(c log2 c) / window. Each step changes
    two counts, and so two terms of the sum. Returns 0 for strings shorter than the window.
    """
    terms = lit(
        [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    )

    def build_state(
        pos: Column, counts: Column, total: Column, min_total: Column
    ) -> Column:
        return struct(
            pos.alias("at"),
            counts.alias("counts"),
            total.alias("total"),
            min_total.alias("least"),
        )

    def slide_window(acc: Column, step: Column) -> Column:
        def term_delta(symbol: Column, increment: int) -> Column:
            count = get(acc["counts"], symbol)
            return ifnull(get(terms, count + increment) - get(terms, count), lit(0.0))

        added, removed = step["enters"], step["leaves"]
        delta = when(added == removed, 0.0).otherwise(
            term_delta(added, 1) + term_delta(removed, -1)
        )
        total = acc["total"] + delta
        counts = transform(
            acc["counts"],
            lambda count, i: count
            + (i == added).cast("int")
            - (i == removed).cast("int"),
        )
        min_total = least(acc["least"], when(acc["at"] + 1 >= window, total))
        return build_state(acc["at"] + 1, counts, total, min_total)

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("enters"),
                ifnull(get(symbols, i - window), lit(-1)).alias("leaves"),
            ),
        )

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    initial = build_state(
        lit(0), array_repeat(lit(0), len(alphabet)), lit(0.0), terms[window]
    )
    min_total = aggregate(
        with_value(symbols, build_steps),
        initial,
        slide_window,
        lambda acc: acc["least"],
    )
    return math.log2(window) - min_total / window


def _find_secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match, _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    detectors = [
        (_ASSIGNMENT, has_long_value),
        (_ACCESS_KEY, isnotnull),
        (_HEX_RUN, isnotnull),
        *(
            (
                char_class.run_pattern,
                _high_entropy_predicate(char_class, classes[:index], allow_list),
            )
            for index, char_class in enumerate(classes)
        ),
    ]
    kinds = lit([*PATTERN_KINDS, *(char_class.kind for char_class in classes)])
    spans = concat(
        *(
            _find_match_spans(text, *detector, index)
            for index, detector in enumerate(detectors)
        )
    )
    return transform(
        sort_array(spans),
        lambda span: struct(
            kinds[span["order"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _high_entropy_predicate(
    char_class: CharacterClass,
    narrower_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> Callable[[Column], Column]:
    """Build the entropy predicate for a class, skipping runs that fully match a narrower class."""
    block_pattern = f"(?=(.{{{char_class.window},{char_class.window + _BLOCK_SIZE - 1}}})).{{1,{_BLOCK_SIZE}}}"

    def meets_threshold(block: Column) -> Column:
        return (
            peak_entropy(block, char_class.alphabet, char_class.window)
            >= char_class.min_bits
        )

    def predicate(run: Column) -> Column:
        is_candidate = lit(True)
        for pattern in (
            *allow_list,
            *(f"^{other.run_pattern}$" for other in narrower_classes),
        ):
            is_candidate &= ~run.rlike(pattern)
        return is_candidate & exists(
            regexp_extract_all(run, lit(block_pattern), 1), meets_threshold
        )

    return predicate


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], order: int
) -> Column:
    """Return (`start`, `order`, `end`) for each leftmost regex match that satisfies `predicate`.

    A match's end offset is the cumulative length of all gaps and matches up to and including it.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["length"]
        )
        spans = zip_with(
            matches,
            prefix_scan(lengths, add),
            lambda match, end: when(
                match["accepted"],
                struct(
                    (end - match["length"]).alias("start"),
                    lit(order).alias("order"),
                    end.alias("end"),
                ),
            ),
        )
        any_accepted = exists(matches, lambda match: match["accepted"])
        return when(any_accepted, array_compact(spans)).otherwise(array())

    evaluated_matches = transform(
        regexp_extract_all(text, lit(pattern), 0),
        lambda match: struct(
            F.length(match).alias("length"), predicate(match).alias("accepted")
        ),
    )
    return with_value(evaluated_matches, compute_spans)


def _replace(text: Column, spans: Column, marker: str) -> Column:
    """Replace the sorted spans by joining the gaps between them with `marker`.

    Gaps are sliced from fixed-size blocks because `substring` scans from the start on every call.
    """
    gap_starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
    gap_ends = array_append(spans["start"], F.length(text))

    def extract_gaps(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (offset / _BLOCK_SIZE).cast("int") for offset in (start, end)
            )
            block_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return when(
                end >= start,
                substring(block_text, start % _BLOCK_SIZE + 1, end - start),
            )

        return zip_with(gap_starts, gap_ends, slice_text)

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    return array_join(with_value(text_blocks, extract_gaps), marker)
