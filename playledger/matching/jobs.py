"""Title and publisher matching jobs that run on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.matching import identity, publishers, titles
from playledger.plans.silver import clean_sales
from playledger.sources.raw import RawTables


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """List million sellers dropped by the name join, with suggested matches by normalised name."""
    raw = RawTables(spark, folder)
    return titles.unmatched_titles(clean_sales(raw.sales), raw.games)


def title_match_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a catalog title for each sales title that fails to match because of a typo."""
    raw = RawTables(spark, folder)
    return titles.fuzzy_matches(raw.sales, raw.games)


def title_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve a game's spellings to one entity, keeping sequels, remakes and namesakes distinct."""
    raw = RawTables(spark, folder)
    return identity.resolve_titles(raw.sales, raw.games)


def publisher_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group publishers that are connected, directly or transitively, by shared titles."""
    return publishers.publisher_groups(RawTables(spark, folder).sales)
