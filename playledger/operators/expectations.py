"""Named data quality rules for dropping invalid rows, reporting failures or failing an update.

A rule is a SQL predicate. A row passes only if it evaluates to true, so null counts as a failure.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, expr

from playledger.functions import quoted, sql_string

Rules = Mapping[str, str]

_CHECKED = "_checked_rows"
_INVALID = "_invalid_rows"


class RuleViolation(Exception):
    """Raised when rows violate mandatory data quality rules."""

    def __init__(
        self, failures: Mapping[str, int], invalid_rows: int, checked_rows: int
    ):
        self.failures = dict(failures)
        self.invalid_rows = invalid_rows
        self.checked_rows = checked_rows
        summary = ", ".join(f"{name} ({count})" for name, count in failures.items())
        super().__init__(
            f"{invalid_rows} of {checked_rows} rows break a rule: {summary}"
        )


def is_whole_number(column: str) -> str:
    """Return a SQL predicate that checks for a whole number. NaN and infinity fail the check."""
    return f"{column} % 1 = 0"


def has_type(column: str, type_name: str) -> str:
    """Return a SQL predicate that checks the column's declared type, even for null values."""
    return f"typeof({column}) = '{type_name}'"


def violates(rule: str) -> str:
    """Return a SQL predicate that is true when the rule evaluates to false or null."""
    return f"({rule}) IS NOT TRUE"


def failed_rules(rules: Rules) -> Column:
    """Return each row's failed rule names, sorted and comma-separated, or '' for a valid row."""
    name_exprs = [
        f"if({violates(rules[name])}, {sql_string(name)}, NULL)"
        for name in sorted(rules)
    ]
    return concat_ws(",", *map(expr, name_exprs))


def expect_all_or_drop(
    df: DataFrame, rules: Rules, observation: Observation | None = None
) -> DataFrame:
    """Keep the rows that pass every rule.

    If an observation is given, the first action also records failure counts for `observed_metrics`.
    """
    if observation is not None:
        df = df.observe(observation, *map(expr, _count_expressions(rules)))
    return df.where(_all_of(rules))


def expect_all_or_fail(df: DataFrame, rules: Rules) -> DataFrame:
    """Eagerly validate `df` and return it, or raise `RuleViolation` listing the failed rules.

    Validation runs as a separate action so that downstream filters cannot exclude rows from it.
    """
    invalid_count_expr = f"count_if({violates(_all_of(rules))}) AS {_INVALID}"
    counts = df.selectExpr(invalid_count_expr, *_count_expressions(rules)).first()
    if counts[_INVALID]:
        failures = {name: counts[name] for name in rules if counts[name]}
        raise RuleViolation(failures, counts[_INVALID], counts[_CHECKED])
    return df


def rule_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the passed and failed rows for every rule in a single scan."""
    return _unpivot_rule_counts(df.selectExpr(*_count_expressions(rules)), rules)


def observed_metrics(
    spark: SparkSession, observation: Observation, rules: Rules
) -> DataFrame:
    """Build the same table as `rule_metrics` from the counts observed by `expect_all_or_drop`."""
    observed = observation.get
    count_exprs = [
        f"{observed.get(name) or 0}L AS {quoted(name)}" for name in (_CHECKED, *rules)
    ]
    return _unpivot_rule_counts(spark.sql(f"SELECT {', '.join(count_exprs)}"), rules)


def _all_of(rules: Rules) -> str:
    return " AND ".join(f"({rule})" for rule in rules.values()) or "true"


def _count_expressions(rules: Rules) -> list[str]:
    failure_exprs = [
        f"count_if({violates(rule)}) AS {quoted(name)}" for name, rule in rules.items()
    ]
    return [f"count(*) AS {_CHECKED}", *failure_exprs]


def _unpivot_rule_counts(counts: DataFrame, rules: Rules) -> DataFrame:
    unpivoted = counts.unpivot(
        _CHECKED, list(map(quoted, rules)), "rule_name", "failed_rows"
    )
    return unpivoted.selectExpr(
        "rule_name", f"{_CHECKED} - failed_rows AS passed_rows", "failed_rows"
    )
