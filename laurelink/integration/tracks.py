"""Catalogue transformations: convert raw listings to one row per listing and performer.

Source values are never corrected. Suspect values are flagged for the quality gates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurelink.functions import names
from laurelink.functions.categories import OTHER_FAMILY
from laurelink.functions.text import has_text
from laurelink.operators.groups import first_per_group, nulls_last
from laurelink.operators.lookup import lookup
from laurelink.operators.repeats import split_duplicate_candidates
from laurelink.sources.buckets import Bucketed
from laurelink.sources.tables import missing_as_null

LISTING_ID = "source_row_index"
LISTING_GRAIN = ("track_id", "track_genre")
PERFORMER_ID = (LISTING_ID, "artist_position")
SONG_GRAIN = ("song_key", "artist_key")

MAX_PLAUSIBLE_DURATION_MS = 600_000

# Flag name -> (measure column, SQL condition that sets the flag).
QUALITY_FLAGS = {
    "is_zero_popularity": ("popularity", "popularity = 0"),
    "is_outlier_duration": (
        "duration_ms",
        f"duration_ms = 0 OR duration_ms > {MAX_PLAUSIBLE_DURATION_MS}",
    ),
    "is_outlier_loudness": ("loudness", "loudness > 0 AND NOT isnan(loudness)"),
    "is_outlier_tempo": ("tempo", "tempo <= 0"),
}


def filter_credited_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Filter to listings that credit an artist, selecting the key columns, ``artists`` and ``columns``."""
    credited = listings.where(has_text(F.col("artists")))
    return missing_as_null(
        credited.select(LISTING_ID, *LISTING_GRAIN, "artists", *columns)
    )


def deduplicate_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Keep the first credited listing per track and genre; ``copies`` is the row count before deduplication."""
    candidates, unique = split_duplicate_candidates(
        filter_credited_listings(listings, *columns), LISTING_GRAIN
    )
    deduplicated = first_per_group(
        candidates, LISTING_GRAIN, [LISTING_ID], totals={"copies": F.count("*")}
    )
    return deduplicated.unionByName(unique.selectExpr("*", "1L AS copies"))


def with_genre_family(
    listings: DataFrame, genre_families: DataFrame, default: str | None = OTHER_FAMILY
) -> DataFrame:
    """Add ``genre_family`` from the lookup table, using ``default`` for unknown or missing genres."""
    genre_lookup = genre_families.selectExpr(
        "genre AS track_genre", "family AS genre_family"
    )
    mapped = lookup(listings, {"track_genre": genre_lookup}, spread_by=[LISTING_ID])
    return mapped.withColumn("genre_family", F.coalesce("genre_family", F.lit(default)))


def with_quality_flags(listings: DataFrame) -> DataFrame:
    """Add quality flags for the measure columns present. Missing values are not flagged."""
    columns = listings.columns
    flag_exprs = [
        f"if({rule}, 1, 0) AS {name}"
        for name, (measure, rule) in QUALITY_FLAGS.items()
        if measure in columns
    ]
    return listings.selectExpr("*", *flag_exprs)


def explode_performers(listings: DataFrame, keep_nameless: bool = False) -> DataFrame:
    """Explode ``artists`` to one row per name. Names that normalize to null are dropped before assigning positions.

    With ``keep_nameless``, a listing with no valid names yields one row with an ``artist_total`` of 0.
    """
    explode_fn = "posexplode_outer" if keep_nameless else "posexplode"
    parsed_names = F.transform(
        F.split("artists", ";"),
        lambda name: F.struct(
            names.display_name(name).alias("display_name"),
            names.artist_key(name).alias("artist_key"),
        ),
    )
    valid_names = F.filter(
        parsed_names,
        lambda name: name["display_name"].isNotNull() & name["artist_key"].isNotNull(),
    )
    passthrough_columns = [name for name in listings.columns if name != "artists"]
    return (
        listings.select(*passthrough_columns, valid_names.alias("names"))
        .selectExpr(*passthrough_columns, "size(names) AS artist_total", "names")
        .selectExpr(
            *passthrough_columns,
            "artist_total",
            f"{explode_fn}(names) AS (offset, name)",
        )
        .selectExpr(
            *passthrough_columns,
            "offset + 1 AS artist_position",
            "artist_total",
            "name.*",
        )
    )


def explode_songs(listings: DataFrame, keep_nameless: bool = False) -> DataFrame:
    """Apply ``explode_performers`` and add the keys that group reissues of the same song."""
    return with_song_key(explode_performers(with_title_key(listings), keep_nameless))


def with_title_key(listings: DataFrame) -> DataFrame:
    """Replace ``track_name`` with its match key, ``title_key``."""
    return listings.withColumn("title_key", names.match_key(F.col("track_name"))).drop(
        "track_name"
    )


def with_song_key(performers: DataFrame) -> DataFrame:
    key_parts = (F.col("title_key"), names.match_key(F.col("display_name")))
    return performers.withColumn(
        "song_key",
        F.concat_ws("|", *[F.coalesce(part, F.lit("")) for part in key_parts]),
    )


def extract_title_key(song_key_column: str) -> Column:
    """Extract the ``title_key`` prefix from a song key."""
    return F.nullif(F.substring_index(song_key_column, "|", 1), F.lit("")).alias(
        "title_key"
    )


def _song_order() -> list[Column | str]:
    return [
        *nulls_last(-F.col("popularity").cast("long"), *map(F.col, LISTING_GRAIN)),
        "artist_position",
    ]


def primary_songs(songs: DataFrame, *columns: str) -> DataFrame:
    """Return the most popular row per song and artist, breaking ties by the smallest track ID, then genre."""
    return first_per_group(songs, SONG_GRAIN, _song_order(), columns=columns)


def with_primary_flag(songs: DataFrame, primaries: DataFrame) -> DataFrame:
    """Flag the rows selected by ``primary_songs``. Joining on the row ID avoids skew from songs with many rows."""
    flagged = songs.join(
        primaries.selectExpr(*PERFORMER_ID, "1 AS is_primary_song"),
        list(PERFORMER_ID),
        "left",
    )
    return flagged.fillna(0, "is_primary_song")


def flag_primary_songs(songs: Bucketed) -> Bucketed:
    """Add ``is_primary_song`` to songs bucketed by artist. Only rows with skewed artist keys are shuffled."""
    row_number = F.row_number().over(
        Window.partitionBy("artist_key", "song_key").orderBy(*_song_order())
    )
    return songs.map(
        lambda df: df.withColumn("is_primary_song", (row_number == 1).cast("int")),
        lambda df: with_primary_flag(df, primary_songs(df, *PERFORMER_ID)),
    )


def genre_profiles(primaries: DataFrame) -> DataFrame:
    """Find each artist's dominant genre by primary song count, then average popularity, then alphabetical order."""
    genre_stats = (
        primaries.where("track_genre IS NOT NULL")
        .groupBy("artist_key", "track_genre", "genre_family")
        .agg(F.count("*").alias("songs"), F.avg("popularity").alias("popularity"))
    )
    sort_key = F.struct(
        -F.col("songs"), *nulls_last(-F.col("popularity")), "track_genre"
    )
    first_top_genre = F.expr("min_by(track_genre, struct(-songs, track_genre))")
    last_top_genre = F.expr("max_by(track_genre, struct(songs, track_genre))")
    return genre_stats.groupBy("artist_key").agg(
        F.min_by("track_genre", sort_key).alias("dominant_genre"),
        F.min_by("genre_family", sort_key).alias("dominant_genre_family"),
        F.count("*").alias("n_genres"),
        (first_top_genre != last_top_genre).alias("genre_tie"),
    )


def catalogue_artists(performers: DataFrame) -> DataFrame:
    """Return each artist's ``track_count`` and most frequent ``display_name``, breaking ties lexicographically."""
    name_counts = performers.groupBy("artist_key", "display_name").agg(
        F.count("*").alias("uses")
    )
    return name_counts.groupBy("artist_key").agg(
        F.expr("min_by(display_name, struct(-uses, display_name)) AS display_name"),
        F.sum("uses").alias("track_count"),
    )
