"""Jobs that prepare the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.functions import names
from laurelink.functions.numbers import millis_to_minutes
from laurelink.integration import metrics, near_names, tracks
from laurelink.integration.prepared import Integration, build_catalogue_index
from laurelink.sources.scratch import output_folder, stage
from laurelink.sources.tables import Sources, read_table


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_listings")


def normalize_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name, artist key and match key of every distinct artist name across both sources."""
    catalogue_names = _read_listings(spark, data_dir).select(
        F.explode(F.split("artists", ";")).alias("name")
    )
    award_artist_names = (
        read_table(spark, data_dir, "award_records")
        .selectExpr("artist AS name")
        .dropna()
    )
    name = F.col("name")
    return (
        catalogue_names.unionByName(award_artist_names)
        .distinct()
        .select(
            name,
            names.display_name(name).alias("display_name"),
            names.artist_key(name).alias("artist_key"),
            names.match_key(name).alias("match_key"),
        )
        .withColumn("is_blocked", names.is_blocked(F.col("match_key")))
    )


def dedupe_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate listings by track and genre, keeping the first that has an artist, and report the dropped rows."""
    listings = _read_listings(spark, data_dir)
    output_folder(spark, output_dir).add_report(
        "dropped_listings", metrics.dropped_listings(listings).first().asDict()
    )
    detail_cols = ("album_name", "track_name", "popularity", "duration_ms")
    return tracks.deduplicate_listings(listings, *detail_cols).select(
        tracks.LISTING_ID, *tracks.LISTING_GRAIN, "artists", *detail_cols, "copies"
    )


def flag_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre family, duration in minutes and quality flags of every raw listing."""
    flagged_df = tracks.with_quality_flags(_read_listings(spark, data_dir))
    return tracks.with_genre_family(
        flagged_df, read_table(spark, data_dir, "genre_families")
    ).select(
        tracks.LISTING_ID,
        "genre_family",
        millis_to_minutes(F.col("duration_ms")).alias("duration_min"),
        *tracks.QUALITY_FLAGS
    )


def explode_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each deduplicated listing into one row per performer."""
    return tracks.explode_performers(
        tracks.deduplicate_listings(_read_listings(spark, data_dir))
    ).select(
        *tracks.PERFORMER_ID,
        "artist_total",
        *tracks.LISTING_GRAIN,
        "display_name",
        "artist_key"
    )


def select_primary_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one primary row per song and artist, so that reissues and listings in several genres count once."""
    songs = stage(
        tracks.explode_songs(
            tracks.deduplicate_listings(
                _read_listings(spark, data_dir), "track_name", "popularity"
            )
        ).select(
            *tracks.PERFORMER_ID,
            *tracks.LISTING_GRAIN,
            "artist_key",
            "popularity",
            "song_key"
        )
    )
    return tracks.with_primary_flag(
        songs, tracks.primary_songs(songs, *tracks.PERFORMER_ID)
    )


def prepare_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prepared track table: one row per listing and performer, with flags and award recognition."""
    return Integration(Sources.read(spark, data_dir)).tracks


def artist_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's dominant genre and its family."""
    listings = tracks.deduplicate_listings(
        _read_listings(spark, data_dir), "track_name", "popularity"
    )
    songs = tracks.explode_songs(
        tracks.with_genre_family(
            listings, read_table(spark, data_dir, "genre_families")
        )
    )
    return tracks.genre_profiles(
        tracks.primary_songs(songs, "track_genre", "genre_family", "popularity")
    )


def build_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from match key to catalogue artist, used by all matching steps."""
    return build_catalogue_index(_read_listings(spark, data_dir))


def cluster_artist_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalogue artists that are likely spelling variants of the same name."""
    return near_names.cluster_aliases(
        tracks.explode_performers(
            tracks.deduplicate_listings(_read_listings(spark, data_dir))
        )
    )
