"""Award counts and catalogue match rates. Every source row is counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.analytics.mart import Mart
from laurelink.functions.numbers import report_pct
from laurelink.operators.groups import grand_total, combine_aggregates
from laurelink.operators.lookup import lookup

UNCLASSIFIED = "Other / Unclassified"

_MATCH_CONDITIONS = {
    "strict": "is_matched_strict = 1",
    "matched": "is_matched = 1",
    "without_artist": "artist_id IS NULL",
}


def _count_and_pct_columns(*match_types: str) -> list[Column]:
    counts = {
        match_type: F.expr(f"count_if({_MATCH_CONDITIONS[match_type]})")
        for match_type in match_types
    }
    return [
        F.count("*").alias("award_rows"),
        *[count.alias(f"{match_type}_rows") for match_type, count in counts.items()],
        *[
            report_pct(count, F.count("*")).alias(f"{match_type}_pct")
            for match_type, count in counts.items()
        ],
    ]


def overall(awards: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of awards with an exact match, any match and no artist."""
    return awards.agg(*_count_and_pct_columns("strict", "matched", "without_artist"))


def coverage_by_decade(awards: DataFrame) -> DataFrame:
    """Compute overall and exact match counts and rates per decade."""
    return awards.groupBy("decade").agg(*_count_and_pct_columns("matched", "strict"))


def _award_shares_by(awards: DataFrame, *group_cols: str) -> DataFrame:
    counts = awards.groupBy(*group_cols).agg(F.count("*").alias("award_rows"))
    return counts.withColumn(
        "share_pct", report_pct(F.col("award_rows"), grand_total("award_rows"))
    )


def coverage_by_method(awards: DataFrame) -> DataFrame:
    """Compute the award count and percentage of the total per match method."""
    return _award_shares_by(awards, "match_method")


def coverage_by_tier(awards: DataFrame) -> DataFrame:
    """Compute the award count and percentage of the total per recognition tier and match method."""
    return _award_shares_by(awards, "recognition_tier", "match_method")


def award_trend(awards: DataFrame, period_col: str) -> DataFrame:
    """Compute the award count, distinct credited artists and match rate per ``year`` or ``decade``."""
    counts = awards.groupBy(period_col).agg(
        F.count("*").alias("awards"),
        F.count_distinct("artist_id").alias("distinct_artists"),
        F.sum("is_matched").alias("matched_awards"),
    )
    return counts.withColumn(
        "matched_pct", report_pct(F.col("matched_awards"), F.col("awards"))
    )


def awards_by_family_and_decade(awards: DataFrame) -> DataFrame:
    return awards.groupBy("decade", "category_family").agg(F.count("*").alias("awards"))


def breakdown(mart: Mart) -> DataFrame:
    """Count awards by the dashboard filter dimensions, taking the genre from the award's ``artist_id``."""
    enriched = lookup(
        mart.awards, {"artist_id": mart.genre_profiles}, ["source_row_number"]
    )
    genre_family = F.coalesce("dominant_genre_family", F.lit(UNCLASSIFIED)).alias(
        "genre_family"
    )
    return enriched.groupBy(
        "decade", "category_family", genre_family, "match_method"
    ).agg(F.count("*").alias("awards"))


def compute_ratio_measures(
    awards: DataFrame, group_col: str = "category_family"
) -> DataFrame:
    """Compute the reporting ratios per group. Each is a ratio of totals, so it is valid at any grain."""
    return (
        awards.groupBy(group_col)
        .agg(
            F.count("*").alias("award_rows"),
            F.expr("sum(is_matched) / count(*) AS recognition_rate"),
            F.expr("sum(is_matched_strict) / count(*) AS strict_rate"),
            F.expr(
                "try_divide(sum(is_song_confirmed), sum(is_matched)) AS confirmation_rate"
            ),
            F.count_distinct("artist_id").alias("artists"),
        )
        .withColumn("award_share", F.col("award_rows") / grand_total("award_rows"))
        .withColumn(
            "awards_per_100_artists", F.expr("try_divide(100 * award_rows, artists)")
        )
        .drop("artists")
    )


def funnels(mart: Mart) -> DataFrame:
    """Return the row count at each grain of the award and track funnels."""
    steps = {
        ("awards", 1, "awards"): "award_rows",
        ("awards", 2, "awards with a catalogue artist"): "bridged_awards",
        ("awards", 3, "links between an award and an artist"): "bridge_rows",
        ("awards", 4, "awarded artists"): "bridged_artists",
        ("tracks", 1, "performers of listings"): "track_rows",
        ("tracks", 2, "primary songs"): "primary_rows",
        ("tracks", 3, "artists"): "artists",
        ("tracks", 4, "recognized artists"): "recognized_artists",
    }
    counts = combine_aggregates(
        mart.awards.selectExpr("count(*) AS award_rows"),
        mart.award_artists.selectExpr(
            "count(DISTINCT source_row_number) AS bridged_awards",
            "count(*) AS bridge_rows",
            "count(DISTINCT artist_id) AS bridged_artists",
        ),
        mart.primary_tracks("popularity").selectExpr("count(*) AS primary_rows"),
        mart.tracks.groupBy("artist_id", "is_recognized")
        .count()
        .selectExpr(
            "nvl(sum(count), 0) AS track_rows",
            "count(*) AS artists",
            "count_if(is_recognized = 1) AS recognized_artists",
        ),
    )
    stack_args = ", ".join(
        f"'{funnel}', {step}, '{stage}', {count_col}"
        for (funnel, step, stage), count_col in steps.items()
    )
    return counts.selectExpr(
        f"stack({len(steps)}, {stack_args}) AS (funnel, step, stage, row_count)"
    )
