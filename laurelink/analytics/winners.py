"""Award winner analytics: genre breakdowns, audio features by decade and leaderboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.analytics import coverage
from laurelink.analytics.mart import Mart
from laurelink.functions import names
from laurelink.functions.numbers import report_pct, round_mean
from laurelink.integration.awards import IS_PERFORMING_TIER
from laurelink.operators.groups import grand_total, top_n_by_dense_rank
from laurelink.operators.lookup import lookup
from laurelink.operators.repeats import split_shared_key_candidates
from laurelink.sources.scratch import stage

PROFILE_FEATURES = ("energy", "valence", "danceability", "acousticness")


def _count_distinct_awards() -> Column:
    """Count distinct (year, category) pairs, so an award with several winner rows counts once."""
    return F.count_distinct("year", "category").alias("awards")


def _awards_with_genre(mart: Mart) -> DataFrame:
    award_artists = lookup(
        mart.award_artists, {"artist_id": mart.genre_profiles}, ["source_row_number"]
    )
    return award_artists.where("dominant_genre_family IS NOT NULL")


def by_dominant_genre(mart: Mart) -> DataFrame:
    """Count awards by the artists' dominant genre family. A joint award counts once in each family involved."""
    family_col = "dominant_genre_family"
    artist_counts = mart.genre_profiles.groupBy(family_col).agg(
        F.count("*").alias("n_artists")
    )
    awards = F.col("awards")
    return (
        _awards_with_genre(mart)
        .groupBy(family_col)
        .agg(_count_distinct_awards())
        .join(artist_counts, family_col)
        .withColumn("award_share_pct", report_pct(awards, grand_total("awards")))
        .withColumn("awards_per_100_artists", report_pct(awards, F.col("n_artists")))
    )


def genre_category_heatmap(mart: Mart) -> DataFrame:
    """Count awards by dominant genre family and category family."""
    return (
        _awards_with_genre(mart)
        .groupBy("dominant_genre_family", "category_family")
        .agg(_count_distinct_awards())
    )


def decade_profile(mart: Mart) -> DataFrame:
    """Return coverage and awarded artists' mean audio features per decade, weighting artists equally."""
    songs, _ = split_shared_key_candidates(
        mart.primary_tracks(*PROFILE_FEATURES), ["artist_id"], mart.award_artists
    )
    artist_features = songs.groupBy("artist_id").agg(
        *[F.avg(feature).alias(feature) for feature in PROFILE_FEATURES]
    )
    profiles = (
        mart.award_artists.select("decade", "artist_id")
        .distinct()
        .join(artist_features, "artist_id")
        .groupBy("decade")
        .agg(
            *[
                round_mean(F.avg(feature), 4).alias(f"mean_{feature}")
                for feature in PROFILE_FEATURES
            ]
        )
    )
    return coverage.award_trend(mart.awards, "decade").join(profiles, "decade", "left")


def _aggregate_careers(awards: DataFrame, *group_cols: str) -> DataFrame:
    return awards.groupBy(*group_cols).agg(
        _count_distinct_awards(),
        F.min("year").alias("first_award_year"),
        F.max("year").alias("last_award_year"),
    )


def _build_leaderboard(
    mart: Mart, award_artists: DataFrame, ranks: int, *group_cols: str
) -> DataFrame:
    leaders = top_n_by_dense_rank(
        _aggregate_careers(award_artists, "artist_id", *group_cols),
        "awards",
        ranks,
        "award_rank",
    )
    return leaders.join(mart.artists, "artist_id").select(
        "artist_key",
        *group_cols,
        "display_name",
        "awards",
        "first_award_year",
        "last_award_year",
        "track_count",
        "award_rank",
    )


def top_performers(mart: Mart, ranks: int = 10) -> DataFrame:
    """Return the top artists, dense-ranked by number of performing awards."""
    return _build_leaderboard(mart, mart.award_artists.where(IS_PERFORMING_TIER), ranks)


def top_artists_by_tier(mart: Mart, ranks: int = 20) -> DataFrame:
    """Return a single ranking across all tiers, in which an artist can appear once per tier."""
    return _build_leaderboard(mart, mart.award_artists, ranks, "recognition_tier")


def top_missing_artists(
    awards: DataFrame, performers: DataFrame, ranks: int = 20
) -> DataFrame:
    """Return the most awarded credits missing from the catalogue, excluding placeholders."""
    careers = _aggregate_careers(
        awards.where("match_method = 'none' AND artist_key IS NOT NULL"), "artist_key"
    )
    missing_artists = (
        careers.join(
            performers.selectExpr("artist_key", "true AS is_listed").distinct(),
            "artist_key",
            "left",
        )
        .withColumn(
            "is_blocked", names.is_blocked(names.match_key(F.col("artist_key")))
        )
        .where("is_listed IS NULL AND NOT is_blocked")
        .select(careers.columns)
    )
    return top_n_by_dense_rank(stage(missing_artists), "awards", ranks, "award_rank")
