"""Jobs that apply each text operator to a table and summarize the result as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
)

from playledger.llm import (
    decontamination,
    languages,
    licenses,
    pieces,
    quality,
    repeats,
    secrets,
    simhash,
    site_trees,
    toxicity,
)
from playledger.llm.license_templates import NAMES
from playledger.llm.tables import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs_df, read_table(spark, folder, "labels").where(~is_held_out)
    )
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses, and count and locate mentions of the three main families."""
    name_matches = F.filter("matches", lambda match: match["template"] < len(NAMES))
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        _count(name_matches).alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = languages.identify_languages(
        docs_df, languages.fit_languages(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (_count("hit_words") > 0).alias("contaminated"),
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings, and hash the remaining text."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, and count and hash the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secrets.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            _count(filter_spans(kind)).alias(f"n_{kind}")
            for kind in secrets.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    quality_df = quality.assess_quality(read_table(spark, folder, "documents"))
    return quality_df.withColumn("outliers", array_join("outliers", ","))


def extracted_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    articles_df = site_trees.extract_main_text(read_table(spark, folder, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def piece_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids with 10% BPE dropout, and check round-trip decoding."""
    docs_df = read_table(spark, folder, "documents")
    encoded_df = pieces.encode(docs_df, pieces.Vocabulary.load(model_path))
    return encoded_df.select(
        "doc_id", _count("ids").alias("n_tokens"), "ids", "round_trip"
    )


def _count(array: Column | str) -> Column:
    return ifnull(array_size(array), lit(0)).cast("long")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
