"""Denormalized views over the star tables for reporting tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.operators.lookup import lookup
from laurelink.sources.scratch import stage
from laurelink.sources.tables import AUDIO_FEATURES
from laurelink.warehouse.star import AWARD_FLAGS, TRACK_FLAGS, Star, StarBuilder

TRACK_VIEW = "view_track_artist"
AWARD_VIEW = "view_award"
NO_ARTIST_LABEL = "Unmatched / No Artist"


def track_view(star: Star | StarBuilder) -> DataFrame:
    """Join track facts to the genre and artist dimensions, dropping rows without a genre."""
    artists_df = star.dim_artist.select("artist_sk", "artist_key", "display_name")
    dimensions = {}
    if isinstance(star, StarBuilder):
        # The builder's tracks are bucketed by artist, so add the names in the same join as the surrogate key.
        fact_df = star.track_facts_with(stage(artists_df))
    else:
        fact_df = star.fact_track_artist
        dimensions = {"artist_sk": artists_df}
    joined_df = lookup(
        fact_df,
        {"genre_sk": star.dim_genre, **dimensions},
        ["track_id", "genre_sk"],
        costly_rows=True,
    )
    return joined_df.dropna(subset="genre_sk").selectExpr(
        "track_id",
        "artist_sk",
        "genre_sk",
        "track_genre",
        "genre_family",
        "artist_key",
        "display_name",
        "popularity",
        *AUDIO_FEATURES,
        "song_key",
        *TRACK_FLAGS,
        "batch_id",
    )


def award_view(star: Star | StarBuilder) -> DataFrame:
    """Join award facts to the year, category and artist dimensions, keeping awards without an artist."""
    dimensions = {
        "year_sk": star.dim_year,
        "category_sk": star.dim_award_category,
        "artist_sk": star.dim_artist.select("artist_sk", "artist_key", "display_name"),
    }
    return lookup(star.fact_award, dimensions, ["award_sk"], costly_rows=True).select(
        "source_row_number",
        "award_bk",
        "artist_sk",
        "artist_key",
        F.coalesce("display_name", F.lit(NO_ARTIST_LABEL)).alias("artist_name"),
        "year",
        "decade",
        "category_sk",
        "category",
        "category_family",
        *AWARD_FLAGS,
        "match_method",
        "recognition_tier",
        "batch_id",
    )


def register_view(star: Star | StarBuilder, view_name: str) -> DataFrame:
    """Register ``TRACK_VIEW`` or ``AWARD_VIEW`` as a temporary view and return its DataFrame."""
    view_df = {TRACK_VIEW: track_view, AWARD_VIEW: award_view}[view_name](star)
    view_df.createOrReplaceTempView(view_name)
    return view_df
