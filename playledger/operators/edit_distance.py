"""Exact nearest-string search within edit distance 2, using blocking to avoid a cross join.

Each target is split into quarters. Two edits affect at most two of them, so a matching probe equals
the target everywhere outside some pair of quarters. For each pair, the remaining text is hashed
into a blocking key, and only probes and targets in the same block are compared. Most blocks contain
only probes or only targets, and their rows are dropped before the shuffle.

Titles share long phrases, so some blocks are oversized. Their members differ only in the unhashed
segments, which are split into quarters again until the block is small or only two characters remain
unhashed. This limits each join key to a fixed number of pairs, or one per probe.

Columns `one` and `other` hold a row's unhashed segments, which may contain one edit each. If
`other` is null, `one` may contain both. `one_width` and `other_width` are the segment lengths in
the block's targets.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    when,
    xxhash64,
)

from playledger.operators.joins import approx_semi_join
from playledger.operators.ranking import first_per_key
from playledger.runtime import spread, staged

_PARTS = 4
_KEY_COLUMNS = ("scope", "text", "label", "is_probe")


def nearest_text(
    probes: DataFrame, targets: DataFrame, max_pairs: int = 20_000
) -> DataFrame:
    """Return each probe's nearest target in the same `scope`, within edit distance 2.

    Probes must be distinct and have the columns `scope` and `text`. Targets also have a `label`,
    and ties go to the lowest label. The result has `scope`, `text`, `label` and `distance`. Blocks
    with more than `max_pairs` candidate pairs are split further, which affects only performance.
    """
    members = _split_blocks_two_edits(_initial_blocks(probes, targets))
    pair_dfs = []
    while True:
        candidate_blocks = staged(_candidate_blocks(members, max_pairs))
        members = approx_semi_join(members, candidate_blocks, "block")
        oversized_blocks = staged(candidate_blocks.where("step IS NOT NULL"))
        steps = {
            row.step for row in oversized_blocks.select("step").distinct().collect()
        }
        if not steps:
            pair_dfs.append(_candidate_pairs(members))
            break
        pair_dfs.append(
            _candidate_pairs(members.join(oversized_blocks, "block", "left_anti"))
        )
        remaining = spread(
            staged(members.join(oversized_blocks, "block").distinct()), "text"
        )
        if "finish" in steps:
            pair_dfs.append(
                _candidate_pairs_by_pattern(remaining.where("step = 'finish'"))
            )
        if steps == {"finish"}:
            break
        members = _split_blocks_two_edits(remaining.where("step = 'both'")).unionByName(
            _split_blocks_one_edit(remaining.where("step IN ('one', 'other')"))
        )
    scored = reduce(DataFrame.unionByName, pair_dfs).selectExpr(
        "scope", "text", "label", "levenshtein(text, target_text, 2) AS distance"
    )
    return first_per_key(
        scored.where("distance >= 0"), ["scope", "text"], ["distance", "label"]
    )


def _initial_blocks(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Block both sides by `scope` alone, exploding each probe over its possible target lengths."""
    lengths = "explode(sequence(greatest(length(text) - 2, 0), length(text) + 2))"
    members = probes.selectExpr(
        "*", "true AS is_probe", f"{lengths} AS one_width"
    ).unionByName(
        targets.selectExpr("*", "false AS is_probe", "length(text) AS one_width"),
        allowMissingColumns=True,
    )
    return spread(staged(members), "text").selectExpr(
        "*", "xxhash64(scope) AS block", "text AS one"
    )


def _candidate_blocks(members: DataFrame, max_pairs: int) -> DataFrame:
    """Return blocks with at least one candidate pair, setting the next `step` for oversized ones.

    Of two unhashed segments, the more varied is split, since splitting a shared phrase does not
    shrink the block. Variety is estimated by summing hash signs, which cancel out for varied
    segments and accumulate for identical ones.
    """
    step = """CASE WHEN other_width IS NULL THEN if(one_width > 2, 'both', 'finish')
                   WHEN one_width > 1 AND (other_width <= 1 OR one_varies_more) THEN 'one'
                   WHEN other_width > 1 THEN 'other'
                   ELSE 'finish' END"""
    return (
        members.groupBy("block", "one_width", "other_width")
        .agg(
            expr("count_if(is_probe) * double(count_if(NOT is_probe)) AS pairs"),
            expr(
                "abs(sum(sign(hash(one)))) < abs(sum(sign(hash(other)))) AS one_varies_more"
            ),
        )
        .where("pairs > 0")
        .select("block", when(col("pairs") > max_pairs, expr(step)).alias("step"))
    )


def _split_blocks_two_edits(rows: DataFrame) -> DataFrame:
    """Assign each row to a sub-block for every pair of quarters that could contain the two edits.

    The unhashed quarters span `a` to `b` and `c` to `d`. In a probe, the first edit may offset the
    text between them by `shift`. Adjacent quarters form a single segment, from `c` to `d`.
    """
    splits = []
    for first, second in combinations(range(_PARTS), 2):
        if second == first + 1:
            splits.append((first, first, first, second + 1, 0))
        else:
            splits.extend(
                (first, first + 1, second, second + 1, shift) for shift in (-1, 0, 1)
            )
    split_structs = ", ".join(f"struct{split}" for split in splits)
    bounds = {name: expr(f"int(one_width * {name} div {_PARTS})") for name in "abcd"}
    return (
        rows.selectExpr("*", f"inline(array({split_structs})) AS (a, b, c, d, shift)")
        .withColumns(
            {"apart": expr("a < b"), "extra": expr("length(one) - one_width"), **bounds}
        )
        .where("NOT apart OR if(is_probe, abs(extra - shift) <= 1, shift = 0)")
        .where("b + shift >= a AND d + extra >= c + shift")
        .selectExpr(
            *_KEY_COLUMNS,
            """xxhash64(block, one_width, apart, a, b, c, d, substr(one, 1, a),
                        substr(one, b + shift + 1, c - b), substr(one, d + extra + 1)) AS block""",
            "substr(one, c + shift + 1, d + extra - c - shift) AS one",
            "d - c AS one_width",
            "if(apart, substr(one, a + 1, b + shift - a), NULL) AS other",
            "if(apart, b - a, NULL) AS other_width",
        )
    )


def _split_blocks_one_edit(rows: DataFrame) -> DataFrame:
    """Assign each row to a sub-block for every quarter of the segment selected by its `step`."""
    counterparts = {"one": "other", "one_width": "other_width"}
    counterparts |= {counterpart: name for name, counterpart in counterparts.items()}
    swap_exprs = {
        name: expr(f"if(step = 'one', {name}, {counterpart})")
        for name, counterpart in counterparts.items()
    }
    return (
        rows.withColumns(swap_exprs)
        .withColumn("part", explode(lit(list(range(_PARTS)))))
        .selectExpr(
            "*",
            f"int(one_width * part div {_PARTS}) AS a",
            f"int(one_width * (part + 1) div {_PARTS}) AS b",
            "length(one) - one_width AS extra",
        )
        .where("b + extra >= a")
        .selectExpr(
            *_KEY_COLUMNS,
            "xxhash64(block, a, b, substr(one, 1, a), substr(one, b + extra + 1)) AS block",
            "substr(one, a + 1, b + extra - a) AS one",
            "b - a AS one_width",
            "other",
            "other_width",
        )
    )


def _candidate_pairs(members: DataFrame) -> DataFrame:
    """Return all probe-target pairs that share a block."""
    probes = members.where("is_probe").select("block", "scope", "text")
    targets = members.where("NOT is_probe").selectExpr(
        "block", "label", "text AS target_text"
    )
    return _meet(probes, targets)


def _candidate_pairs_by_pattern(members: DataFrame) -> DataFrame:
    """Return candidate pairs for oversized blocks whose targets differ in at most two characters.

    The edit distance then depends only on which of those characters the probe contains, so only the
    target with the lowest label is needed for each match pattern.
    """

    def explode_patterns(
        rows: DataFrame, first_chars: str, second_chars: str
    ) -> DataFrame:
        return (
            rows.withColumn("open", concat_ws("", "one", "other"))
            .withColumn("first", expr(f"explode(array_append({first_chars}, ''))"))
            .withColumn("second", expr(f"explode(array_append({second_chars}, ''))"))
            .withColumn("block", xxhash64("block", "first", length("first"), "second"))
        )

    probes = explode_patterns(
        members.where("is_probe"), "split(open, '')", "split(open, '')"
    )
    targets = explode_patterns(
        members.where("NOT is_probe"),
        "array(substr(open, 1, 1))",
        "array(substr(open, 2, 1))",
    ).selectExpr("block", "label", "text AS target_text")
    deduplicated_targets = first_per_key(targets, ["block"], ["label"])
    return _meet(probes.select("block", "scope", "text"), deduplicated_targets)


def _meet(probes: DataFrame, targets: DataFrame) -> DataFrame:
    # Force a sort-merge join: size estimates ignore rows added by explode, so broadcast is unsafe.
    return probes.join(targets.hint("merge"), "block").drop("block")
