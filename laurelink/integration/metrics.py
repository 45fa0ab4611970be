"""Data quality and completeness metrics for the integration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurelink.functions.categories import is_song_category
from laurelink.functions.numbers import metric_pct, total
from laurelink.functions.text import has_text
from laurelink.integration.awards import RECOGNITION_TIERS
from laurelink.integration.matching import MATCH_METHODS
from laurelink.integration.prepared import Integration, PreparedTables
from laurelink.integration.tracks import LISTING_GRAIN
from laurelink.operators.groups import combine_aggregates, union_all
from laurelink.operators.repeats import split_shared_key_candidates
from laurelink.sources.buckets import Bucketed
from laurelink.sources.tables import Sources, missing_as_null


def _conditional_pct(numerator_filter: str, denominator_filter: str = "true") -> Column:
    """Return the ratio of two filtered row counts as a percentage, or 0 if the denominator is zero."""
    return F.coalesce(
        metric_pct(
            F.expr(f"count_if({numerator_filter})"),
            F.expr(f"count_if({denominator_filter})"),
        ),
        F.lit(0.0),
    )


def match_rate_pct() -> Column:
    return _conditional_pct("match_method <> 'none'").alias("match_rate_pct")


def dropped_listings(listings: DataFrame) -> DataFrame:
    """Return one row with the raw listing count and the number dropped by each deduplication step."""
    listing_keys = missing_as_null(
        listings.select(*LISTING_GRAIN, has_text(F.col("artists")).alias("credited"))
    )
    return (
        listing_keys.groupBy(*listing_keys.columns)
        .count()
        .agg(
            total("count").alias("raw_listings"),
            total(F.expr("if(credited, 0, count)")).alias("dropped_missing_artist"),
            total(F.expr("if(credited, count - 1, 0)")).alias(
                "dropped_duplicate_grain"
            ),
        )
    )


def name_conflicts(performers: Bucketed, awards: DataFrame) -> DataFrame:
    """Find artist keys that have more than one spelling across the two sources.

    Artists with a single spelling and no award credit cannot conflict, so they are not shuffled.
    """
    award_names = awards.selectExpr("artist_key", "artist AS name").where(
        "artist_key IS NOT NULL AND name <> ''"
    )
    catalogue_names = performers.map(
        lambda df: df.selectExpr("artist_key", "display_name AS name").distinct()
    )
    flagged_names = catalogue_names.map(
        lambda df: df.withColumn(
            "is_sole", F.count("*").over(Window.partitionBy("artist_key")) == 1
        ),
        lambda df: df.withColumn("is_sole", F.lit(False)),
    ).rows
    credited_names, _ = split_shared_key_candidates(
        catalogue_names.ordinary, ["artist_key"], award_names
    )
    return (
        union_all(
            [
                flagged_names.where("NOT is_sole").drop("is_sole"),
                credited_names,
                award_names,
            ]
        )
        .distinct()
        .groupBy("artist_key")
        .agg(
            F.count("*").alias("n_names"),
            F.min("name").alias("least_name"),
            F.max("name").alias("greatest_name"),
        )
        .where("n_names > 1")
    )


def song_confirmation(awards: DataFrame) -> DataFrame:
    """Return one row summarizing how many matched song awards name a song in the artist's catalogue."""
    return awards.where(is_song_category(F.col("category_clean"))).agg(
        F.count("*").alias("song_rows"),
        F.expr("count_if(is_matched = 1) AS matched_rows"),
        F.expr("count_if(is_song_confirmed = 1) AS confirmed_rows"),
        _conditional_pct("is_song_confirmed = 1", "is_matched = 1").alias(
            "confirmation_rate_pct"
        ),
    )


def match_distribution(awards: DataFrame) -> DataFrame:
    """Count awards by match method and by recognition tier, reporting zero for values that do not occur."""
    breakdowns = [
        ("method", "match_method", MATCH_METHODS),
        ("tier", "recognition_tier", RECOGNITION_TIERS),
    ]
    count_structs = ", ".join(
        f"struct('{breakdown}' AS breakdown, '{value}' AS value, count_if({column} = '{value}') AS award_rows)"
        for breakdown, column, values in breakdowns
        for value in values
    )
    counts = awards.selectExpr(
        f"array({count_structs}) AS cells", "count(*) AS awards"
    ).selectExpr("inline(cells)", "awards")
    share = F.coalesce(metric_pct(F.col("award_rows"), F.col("awards")), F.lit(0.0))
    return counts.select("breakdown", "value", "award_rows", share.alias("share_pct"))


def integration_metrics(prepared: Integration | PreparedTables) -> DataFrame:
    """Compute the single row of metrics that is validated by the metrics gate and stored in the batch log."""
    tracks = prepared.performers
    awards = prepared.linked_awards
    grain_counts = prepared.performers_by_artist.map(
        lambda df: df.groupBy(*LISTING_GRAIN, "artist_key").count()
    ).rows
    return combine_aggregates(
        grain_counts.agg(
            total("count").alias("track_rows"),
            total(F.col("count") - 1).alias("duplicate_grain_rows"),
        ),
        tracks.agg(
            _conditional_pct("is_zero_popularity = 1").alias(
                "zero_popularity_share_pct"
            )
        ),
        awards.agg(
            F.count("artist_key").alias("rows_with_artist_key"),
            F.expr(
                "count_if(artist_key IS NOT NULL AND is_matched = 0) AS unmatched_artist_rows"
            ),
            total("is_aggregate_credit").alias("aggregate_excluded_rows"),
            match_rate_pct(),
            _conditional_pct("is_matched_strict = 1").alias("match_rate_strict_pct"),
            _conditional_pct("artist_key IS NULL").alias("without_artist_pct"),
            _conditional_pct("recognition_tier = 'C'", "is_matched = 1").alias(
                "tier_c_share_pct"
            ),
        ),
        prepared.bridge.selectExpr("count(DISTINCT artist_key) AS matched_artist_keys"),
        name_conflicts(prepared.performers_by_artist, awards).selectExpr(
            "count(*) AS name_conflicts"
        ),
        prepared.genre_profiles.agg(
            _conditional_pct("genre_tie").alias("genre_tie_share_pct")
        ),
        song_confirmation(prepared.awards).selectExpr(
            "confirmation_rate_pct AS song_confirmation_rate_pct"
        ),
    ).select(
        "track_rows",
        "duplicate_grain_rows",
        "rows_with_artist_key",
        "unmatched_artist_rows",
        "aggregate_excluded_rows",
        "matched_artist_keys",
        "name_conflicts",
        "zero_popularity_share_pct",
        "match_rate_pct",
        "match_rate_strict_pct",
        "without_artist_pct",
        "tier_c_share_pct",
        "genre_tie_share_pct",
        "song_confirmation_rate_pct",
    )


def row_balance(
    sources: Sources, nameless_listings: DataFrame, prepared: PreparedTables
) -> DataFrame:
    """Return one row reconciling source row counts with the written tables, without shuffling the listings."""
    missing_artist_count = F.count_if(~has_text(F.col("artists"))).alias(
        "dropped_missing_artist"
    )
    return combine_aggregates(
        sources.listings.agg(F.count("*").alias("raw_listings"), missing_artist_count),
        nameless_listings.selectExpr("count(*) AS dropped_no_name"),
        sources.awards.selectExpr("count(*) AS raw_awards"),
        prepared.tracks.selectExpr(
            "count(*) AS track_rows",
            "count_if(artist_position = 1) AS prepared_listings",
            "count_if(is_primary_song = 1) AS primary_rows",
            "count_if(is_recognized = 1) AS recognized_rows",
        ),
        prepared.tracks_by_artist.keys.selectExpr("count(*) AS catalogue_artists"),
        prepared.awards.selectExpr(
            "count(*) AS award_rows",
            "count_if(winner_flag = 1) AS winner_rows",
            "count_if(is_matched = 1) AS matched_rows",
        ),
        prepared.bridge.selectExpr("count(*) AS bridge_rows"),
    ).selectExpr(
        "raw_listings",
        "raw_awards",
        "dropped_missing_artist",
        "raw_listings - dropped_missing_artist - dropped_no_name - prepared_listings AS dropped_duplicate_grain",
        "dropped_no_name",
        "track_rows",
        "primary_rows",
        "recognized_rows",
        "catalogue_artists",
        "award_rows",
        "winner_rows",
        "matched_rows",
        "bridge_rows",
    )
