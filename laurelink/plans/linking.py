"""Jobs that link awards to the catalogue and compute match metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.functions.credits import award_business_key, split_credit
from laurelink.functions.text import has_text
from laurelink.integration import awards, matching, metrics, near_names
from laurelink.integration.matching import AWARD_ID
from laurelink.integration.prepared import (
    AWARD_COLUMNS,
    BRIDGE_COLUMNS,
    ARTIST_INPUT_COLUMNS,
    SONG_INPUT_COLUMNS,
    Integration,
    build_catalogue_index,
    link_awards,
)
from laurelink.integration.transform import transform
from laurelink.operators.sizing import ensure_min_parallelism
from laurelink.session import run_concurrently
from laurelink.sources.scratch import output_folder, stage
from laurelink.sources.store import TableStore
from laurelink.sources.tables import NO_LOOKUPS, TIER_LOOKUPS, Sources, read_table


def _awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "award_records")


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_catalogue_index(read_table(spark, data_dir, "track_listings"))


def _stage_matches_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the award matches and catalogue index, since fuzzy matching reads both repeatedly."""
    index_df, lookups_df = run_concurrently(
        spark,
        lambda: stage(_index(spark, data_dir)),
        lambda: stage(matching.build_award_lookups(_awards(spark, data_dir))),
    )
    return stage(matching.resolve_awards(lookups_df, index_df)), index_df


def classify_award_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each award category label and assign it a category family."""
    category_counts_df = (
        _awards(spark, data_dir)
        .groupBy("category")
        .agg(F.count("*").alias("award_rows"))
    )
    rules = awards.CategoryRules(read_table(spark, data_dir, "category_rules"))
    return rules.classify(category_counts_df).select(
        "category", "category_clean", "category_family", "award_rows"
    )


def split_award_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct credit into candidate names, stripping roles and annotations."""
    distinct_credits_df = (
        _awards(spark, data_dir).selectExpr("artist AS credit").dropna().distinct()
    )
    exploded_df = distinct_credits_df.select(
        "credit", F.posexplode(split_credit(F.col("credit")))
    )
    return exploded_df.selectExpr("credit", "pos + 1 AS piece_no", "col AS piece")


def parse_award_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each award's business key, performer credit (from its contributors) and placeholder flag."""
    parsed_df = matching.parse_credits(
        ensure_min_parallelism(_awards(spark, data_dir), AWARD_ID)
    )
    return parsed_df.select(
        AWARD_ID,
        award_business_key().alias("award_bk"),
        "worker_credit",
        "is_aggregate_credit",
    )


def resolve_credit_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every distinct credit, contributor and nominee text to catalogue artists."""
    parsed_df = matching.parse_credits(
        ensure_min_parallelism(_awards(spark, data_dir), AWARD_ID)
    )
    credits_df = parsed_df.select(
        F.explode(F.array("artist", "nominee", "worker_credit")).alias("credit")
    )
    distinct_credits_df = (
        credits_df.where(has_text(F.col("credit")))
        .distinct()
        .withColumn("digest", F.sha2("credit", 256))
    )
    lookups_df = matching.build_credit_lookups(
        ensure_min_parallelism(distinct_credits_df, "digest"), "digest", "credit"
    )
    resolved_df = matching.resolve_credits(
        lookups_df, _index(spark, data_dir), "digest"
    )
    return resolved_df.select(
        "credit", "method", "artist_key", "matched_keys", "n_pieces"
    )


def match_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each award to catalogue artists by credit, falling back to contributors and then nominee."""
    return matching.match_awards(_awards(spark, data_dir), _index(spark, data_dir))


def fuzzy_match_awards(
    spark: SparkSession, data_dir: str, threshold: int = near_names.MATCH_THRESHOLD
) -> DataFrame:
    """Match the awards, then fuzzy match any unmatched ones to the most similar catalogue name."""
    return near_names.with_fuzzy_matches(
        *_stage_matches_and_index(spark, data_dir), threshold
    ).drop("is_aggregate_credit")


def propose_match_candidates(
    spark: SparkSession, data_dir: str, threshold: int = near_names.REVIEW_THRESHOLD
) -> DataFrame:
    """List all fuzzy match candidates for each unmatched credit, for manual review."""
    return near_names.find_review_candidates(
        *_stage_matches_and_index(spark, data_dir), threshold
    )


def prepare_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prepared award table: every award with its match, family, tier and song confirmation."""
    return Integration(
        Sources.read(spark, data_dir, TIER_LOOKUPS), SONG_INPUT_COLUMNS
    ).awards.select(*AWARD_COLUMNS)


def prepare_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the award-artist bridge table, with a row for each artist in a joint credit."""
    return awards.award_artists(
        link_awards(Sources.read(spark, data_dir, TIER_LOOKUPS))
    ).select(*BRIDGE_COLUMNS)


def display_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artist keys that map to more than one name spelling."""
    integration = Integration(
        Sources.read(spark, data_dir, NO_LOOKUPS), ARTIST_INPUT_COLUMNS
    )
    return metrics.name_conflicts(
        integration.performers_by_artist, integration.linked_awards
    )


def match_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count awards for each match method and recognition tier, including those with zero awards."""
    return metrics.match_distribution(
        link_awards(Sources.read(spark, data_dir, TIER_LOOKUPS))
    )


def song_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lower bound on match precision from song awards whose title the matched artist recorded."""
    return metrics.song_confirmation(
        Integration(
            Sources.read(spark, data_dir, TIER_LOOKUPS), SONG_INPUT_COLUMNS
        ).awards
    )


def integration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integration's integrity and coverage metrics as a single row."""
    return metrics.integration_metrics(
        Integration(Sources.read(spark, data_dir), SONG_INPUT_COLUMNS)
    )


def transform_and_integrate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fuzzy: bool = False,
) -> DataFrame:
    """Write the prepared tracks, awards, bridge and metrics, and return the source row count reconciliation."""
    store = TableStore(output_folder(spark, output_dir) / "prepared")
    return transform(Sources.read(spark, data_dir), store, fuzzy).balance
