"""Resolve all spellings of a game in the chart and the catalog to a single identity.

1. Spellings that differ only in case, accents, spacing, punctuation or numeral style share a key.
2. A chart key missing from the catalog is replaced by a catalog key that is one typo away and has
   the same numbers and release year. Comparing numbers avoids merging sequels. The remaining
   unmatched keys are merged with each other by the same rules.
3. Catalog records with the same key and release date are one game. Different dates indicate
   remakes or unrelated games with the same title.
4. A key's chart years are grouped into runs. Each run is assigned to the latest game released by
   its start, or gets its own identity if there is none.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lag,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)

from playledger.functions.dates import epoch_to_date
from playledger.functions.statistics import argmax_label
from playledger.functions.text import title_words
from playledger.operators.components import connected_components
from playledger.operators.edit_distance import nearest_text
from playledger.operators.joins import lookup_join, approx_semi_join, split_by_match
from playledger.plans import catalog, silver
from playledger.runtime import run_concurrently, staged

# Shorter keys are too likely to be one edit away from a different title.
MIN_LENGTH_FOR_TYPOS = 6

# A listing at most this many years after another of the same key is a port of the same game.
PORT_YEARS = 2

# A key that returns to the chart more than this many years after its game's release is a remake.
REISSUE_YEARS = 10

# Chart listings outweigh catalog records in the canonical name vote, as the catalog has more typos.
LISTING_VOTES = 2

_NUMBERS = "trim(regexp_replace(key, '[^0-9]+', ' '))"


def resolve_titles(chart: DataFrame, games: DataFrame) -> DataFrame:
    """Assign a game identity to every catalog record and every (title, year) pair in the chart.

    `identity_id` is derived from the game's preferred record, or from its key and first year for
    chart-only games. `match` describes how the row's name matches that record's: `exact`,
    `spelling`, `typo`, or `none` if there is no record. `canonical_name` is the game's most common
    spelling.
    """
    records, mentions = run_concurrently(
        chart.sparkSession,
        lambda: staged(_catalog_records(games)),
        lambda: staged(_chart_mentions(chart)),
    )
    editions = staged(_build_editions(records))
    catalog_keys = staged(
        editions.groupBy("key").agg(
            collect_set("release_year").alias("years"),
            expr("bool_or(release_year IS NULL) AS undated"),
        )
    )
    corrected = staged(_correct_typos(mentions, catalog_keys))
    resolved_chart = _resolve_mentions(
        _merge_chart_typos(corrected, catalog_keys), editions
    )
    resolved_catalog = _resolve_records(records, editions)
    rows = staged(
        resolved_catalog.unionByName(resolved_chart, allowMissingColumns=True)
    )
    return _with_canonical_name(rows).selectExpr(
        "source",
        "name",
        "record_id",
        "year",
        "identity_id",
        "canonical_name",
        """CASE WHEN record_name IS NULL THEN 'none' WHEN name = record_name THEN 'exact'
                WHEN mistyped THEN 'typo' ELSE 'spelling' END AS match""",
    )


def _with_match_key(rows: DataFrame) -> DataFrame:
    """Add a normalized match `key`, keeping spaces only between adjacent numbers.

    Names without letters or digits are used as the key unchanged.
    """
    normalized = array_join(title_words("name"), " ")
    keyed = rows.withColumn(
        "key", regexp_replace(normalized, "(?<![0-9]) | (?![0-9])", "")
    )
    return keyed.withColumn("key", expr("if(key = '', name, key)"))


def _catalog_records(games: DataFrame) -> DataFrame:
    """Return distinct records with an `edition`: the release date, or the record id if undated."""
    release_date = epoch_to_date("first_release_date")
    edition = coalesce(release_date.cast("string"), expr("'#' || id"))
    records = _with_match_key(games.where("name IS NOT NULL").distinct())
    return records.withColumns({"year": F.year(release_date), "edition": edition})


def _chart_mentions(chart: DataFrame) -> DataFrame:
    year = expr(f"{silver.VALID_YEAR_OR_NULL} AS year")
    listings = chart.where("name IS NOT NULL")
    return _with_match_key(
        listings.groupBy("name", year).agg(count("*").alias("listings"))
    )


def _build_editions(records: DataFrame) -> DataFrame:
    """Return one row per catalog game, with its preferred record and its count of `records`.

    That record's `preference` also ranks the game among others with the same key.
    """
    preference = struct(*catalog.record_priority_order(records)).alias("preference")
    candidate = struct(
        preference, "id", expr("year AS release_year"), expr("name AS record_name")
    )
    return (
        records.groupBy("key", "edition")
        .agg(F.min(candidate).alias("best"), count("*").alias("records"))
        .select("key", "edition", "best.*", "records")
    )


def _resolve_records(records: DataFrame, editions: DataFrame) -> DataFrame:
    """Map each catalog record to its game, skipping the join for single-record games."""
    single_record = editions.where("records = 1").selectExpr(
        "record_name AS name", "id AS record_id", "release_year", "id", "record_name"
    )
    multi_record = editions.where("records > 1")
    candidates = approx_semi_join(records, multi_record, "key").withColumnRenamed(
        "id", "record_id"
    )
    joined = lookup_join(candidates, multi_record.hint("merge"), ["key", "edition"])
    return single_record.unionByName(joined.select(single_record.columns)).selectExpr(
        "'catalog' AS source",
        "name",
        "record_id",
        "release_year AS year",
        "'catalog:' || id AS identity_id",
        "record_name",
        "false AS mistyped",
        "1L AS votes",
    )


def _with_canonical_name(rows: DataFrame) -> DataFrame:
    """Add `canonical_name` by weighted vote, skipped if all of a game's names match its record."""
    name_mismatches = rows.where("name IS DISTINCT FROM record_name")
    conflicting, consistent = split_by_match(rows, name_mismatches, "identity_id")
    canonical_names = (
        conflicting.groupBy("identity_id", "name")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("identity_id")
        .agg(argmax_label("name", "votes").alias("canonical_name"))
    )
    return lookup_join(conflicting, canonical_names, ["identity_id"]).unionByName(
        consistent.withColumn("canonical_name", col("name"))
    )


def _correct_typos(mentions: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Replace each mistyped key with its catalog key, and flag those rows as `mistyped`."""
    blocking_key = f"{_NUMBERS} AS scope"
    # Force a sort-merge join: catalog keys compress too well for a size-based broadcast decision.
    releases = catalog_keys.hint("merge")
    unmatched = staged(
        mentions.where(length("key") >= MIN_LENGTH_FOR_TYPOS)
        .groupBy("key")
        .agg(F.min("year").alias("first_year"))
        .join(releases, "key", "left_anti")
    )
    nearest = nearest_text(
        unmatched.selectExpr(blocking_key, "key AS text"),
        catalog_keys.selectExpr(blocking_key, "key AS text", "key AS label"),
    )
    # Two edits count as one typo only if they just move a letter.
    is_anagram = "sort_array(split(text, '')) = sort_array(split(label, ''))"
    typos = nearest.where(f"distance = 1 OR {is_anagram}")
    # A game without a release year matches any year.
    year_matches = "undated OR first_year IS NULL OR exists(years, year -> abs(first_year - year) <= 1)"
    labels = releases.withColumnRenamed("key", "label")
    corrections = staged(
        lookup_join(unmatched.join(typos, expr("key = text")), labels, ["label"])
        .where(year_matches)
        .select("key", "label")
    )
    return lookup_join(mentions, corrections, ["key"], "left").selectExpr(
        "name",
        "year",
        "listings",
        "coalesce(label, key) AS key",
        "label IS NOT NULL AS mistyped",
    )


def _merge_chart_typos(mentions: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Merge keys missing from the catalog with chart keys from the same year and one typo away.

    Two keys are one typo apart if they share a pattern: what remains after removing a substituted,
    inserted or moved letter. Each key links to its pattern's first key, which avoids a pairwise
    join. Catalog keys sort first and never change; they are included only for years with no
    matching catalog release.
    """
    unresolved = staged(
        mentions.where(length("key") >= MIN_LENGTH_FOR_TYPOS)
        .select("key", "year")
        .repartition("key")
        .distinct()
        .join(catalog_keys.hint("merge"), "key", "left")
        .where("exists(years, released -> abs(year - released) <= 1) IS NOT TRUE")
        .selectExpr(
            "key", "years IS NULL AS unknown", f"xxhash64({_NUMBERS}, year) AS scope"
        )
    )
    pattern_hashes = """array_distinct(flatten(transform(sequence(0, length(key)), at -> array(
        xxhash64(scope, at, left(key, at) || substr(key, at + 2)),
        xxhash64(scope, at, key),
        xxhash64(scope, substr(key, at + 1, 1), left(key, at) || substr(key, at + 2))))))"""
    patterns = unresolved.selectExpr(
        "struct(unknown, key) AS own", f"explode({pattern_hashes}) AS pattern"
    )
    # Few patterns repeat, so count them first without shuffling their source keys.
    repeated = patterns.groupBy("pattern").count().where("count > 1")
    patterns = staged(approx_semi_join(patterns, repeated, "pattern"))
    key_bounds = patterns.groupBy("pattern").agg(
        F.min("own").alias("first"), F.max("own").alias("last")
    )
    edges = lookup_join(
        patterns.where("own.unknown"), key_bounds.where("first <> last"), ["pattern"]
    )
    roots = connected_components(edges, "own", "first").where("node.unknown")
    roots = roots.selectExpr("node.key", "root.key AS root")
    joined = lookup_join(mentions, roots, ["key"], "left")
    return joined.withColumn("key", coalesce("root", "key"))


def _resolve_mentions(mentions: DataFrame, editions: DataFrame) -> DataFrame:
    """Map each chart mention to its catalog game, falling back to a chart-only identity."""
    with_slot = mentions.withColumn("slot", expr("coalesce(year, 0)"))
    return _choose_editions(with_slot, editions).selectExpr(
        "'chart' AS source",
        "name",
        "year",
        "coalesce('catalog:' || game.id, 'chart:' || md5(key || '@' || start)) AS identity_id",
        "game.record_name",
        "mistyped",
        f"listings * {LISTING_VOTES} AS votes",
    )


def _choose_editions(mentions: DataFrame, editions: DataFrame) -> DataFrame:
    """Add the matching catalog `game`, or null, for each key and chart year (`slot`, 0 if unknown).

    `start` is the first year of the slot's run; unknown years are assigned to the key's first run.
    The chart has one row per spelling and year, and the catalog is reduced to one per key and year,
    which bounds the rows per key regardless of how many listings or games share it.
    """
    year_window = Window.partitionBy("key").orderBy("slot")
    continues_run = col("slot") - lag("slot").over(year_window) <= PORT_YEARS
    first_year = F.min(nullif("slot", lit(0))).over(Window.partitionBy("key"))
    run_start = coalesce(
        nullif(F.max("opens").over(year_window), lit(0)), first_year, lit(0)
    )
    with_boundaries = mentions.withColumn(
        "opens", when(continues_run, None).otherwise(col("slot"))
    )
    runs = with_boundaries.withColumns(
        {"start": run_start, "returns": run_start > first_year}
    )
    game = struct("release_year", "preference", "id", "record_name")
    candidates = (
        editions.groupBy("key", "release_year")
        .agg(F.min(game).alias("game"))
        .groupBy("key")
        .agg(collect_list("game").alias("games"))
    )
    preferred_game = "array_min(transform(games, game -> struct(game.preference, game AS game))).game"
    with_game = runs.join(candidates, "key", "left").selectExpr(
        *runs.columns,
        f"""if(slot = 0, {preferred_game}, coalesce(
               array_max(filter(games, game -> game.release_year <= start)),
               array_max(filter(games, game -> coalesce(game.release_year = start + 1, true)))
           )) AS game""",
    )
    is_remake = f"returns AND slot > 0 AND start - game.release_year > {REISSUE_YEARS}"
    return with_game.withColumn("game", expr(f"if({is_remake}, NULL, game)"))
