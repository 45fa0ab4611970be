"""The star schema: four dimensions, two fact tables and the award-artist bridge table."""

from dataclasses import dataclass, fields
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions.text import has_text
from laurelink.integration.matching import AWARD_ID
from laurelink.integration.prepared import Integration, PreparedTables
from laurelink.integration.tracks import LISTING_ID, catalogue_artists
from laurelink.operators.groups import union_all
from laurelink.operators.lookup import lookup, lookup_by_id
from laurelink.operators.ordering import add_row_numbers
from laurelink.session import map_concurrently
from laurelink.sources.buckets import Bucketed
from laurelink.sources.scratch import stage, stage_all
from laurelink.sources.tables import AUDIO_FEATURES

DEFAULT_BATCH_ID = "manual"

# The source's primary key serves as the award's surrogate key, which keeps it stable across loads.
AWARD_KEY_EXPR = f"{AWARD_ID} AS award_sk"

TRACK_FLAGS = (
    "is_recognized",
    "is_recognized_strict",
    "is_zero_popularity",
    "is_primary_song",
)
AWARD_FLAGS = ("winner_flag", "is_matched", "is_matched_strict", "is_song_confirmed")

SMALL_DIMENSIONS = {
    "dim_award_category": (
        "category AS member",
        "category_sk AS sk",
        "category_clean AS clean_label",
        "category_family AS family",
    ),
    "dim_genre": ("track_genre AS member", "genre_sk AS sk", "genre_family AS family"),
    "dim_year": ("string(year) AS member", "bigint(year_sk) AS sk", "decade"),
}

# Maps each business key to its lookup table on the builder and its surrogate key column.
_SURROGATE_KEYS = {
    "artist_key": ("artist_keys", "artist_sk"),
    "track_genre": ("dim_genre", "genre_sk"),
    "category": ("dim_award_category", "category_sk"),
}


@dataclass(frozen=True)
class Star:
    """A snapshot of the seven star tables."""

    dim_artist: DataFrame
    dim_genre: DataFrame
    dim_year: DataFrame
    dim_award_category: DataFrame
    fact_track_artist: DataFrame
    fact_award: DataFrame
    bridge_award_artist: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def staged(self) -> "Star":
        """Materialize the tables in scratch storage for jobs that read them repeatedly without loading a warehouse."""
        return Star(**stage_all(self.tables()))


STAR_TABLES = tuple(field.name for field in fields(Star))


def artist_keys(performers_df: DataFrame, awards_df: DataFrame) -> DataFrame:
    """Assign ``artist_sk`` 1..n to the distinct artist keys of both sources, including unmatched credits."""
    keys_df = (
        performers_df.select("artist_key")
        .union(awards_df.select("artist_key").dropna())
        .distinct()
    )
    return add_row_numbers(keys_df, ["artist_key"], "artist_sk")


def dim_genre(performers_df: DataFrame) -> DataFrame:
    """Build the genre dimension from the retained listings, assigning ``genre_sk`` 1..n in genre order."""
    genres_df = (
        performers_df.select("track_genre", "genre_family")
        .dropna(subset="track_genre")
        .distinct()
    )
    return add_row_numbers(genres_df, ["track_genre"], "genre_sk").select(
        "genre_sk", *genres_df.columns
    )


def dim_year(awards_df: DataFrame) -> DataFrame:
    return awards_df.selectExpr("year AS year_sk", "year", "decade").distinct()


def dim_award_category(awards_df: DataFrame) -> DataFrame:
    """Build the category dimension from raw category names, assigning ``category_sk`` 1..n in name order."""
    categories_df = awards_df.select(
        "category", "category_clean", "category_family"
    ).distinct()
    return add_row_numbers(categories_df, ["category"], "category_sk").select(
        "category_sk", *categories_df.columns
    )


def dimension_members(name: str, dimension: DataFrame) -> DataFrame:
    """Project one of the ``SMALL_DIMENSIONS`` onto their shared column names."""
    return dimension.selectExpr(f"'{name}' AS dimension", *SMALL_DIMENSIONS[name])


class StarBuilder:
    """Builds each star table lazily, assigning surrogate keys as needed."""

    def __init__(
        self, integrated: Integration | PreparedTables, batch_id: str = DEFAULT_BATCH_ID
    ):
        self._integrated = integrated
        self._batch_id = batch_id
        self.dim_year = dim_year(integrated.linked_awards)

    def star(self) -> Star:
        build_tables = partial(
            map_concurrently, self.dim_year.sparkSession, partial(getattr, self)
        )
        build_tables([table_name for table_name, _ in _SURROGATE_KEYS.values()])
        return Star(**build_tables(STAR_TABLES))

    @cached_property
    def artist_keys(self) -> DataFrame:
        return artist_keys(
            self._integrated.performers_by_artist.keys, self._integrated.linked_awards
        )

    @cached_property
    def dim_genre(self) -> DataFrame:
        return dim_genre(self._integrated.performers)

    @cached_property
    def dim_award_category(self) -> DataFrame:
        return dim_award_category(self._integrated.linked_awards)

    def _surrogates(self, key: str) -> DataFrame:
        table_name, surrogate_key = _SURROGATE_KEYS[key]
        return getattr(self, table_name).select(key, surrogate_key)

    def _resolved(self, df: DataFrame, id_column: str, *keys: str) -> DataFrame:
        key_lookups = {key: self._surrogates(key) for key in keys}
        return lookup(df, key_lookups, [id_column], costly_rows=True).withColumn(
            "batch_id", F.lit(self._batch_id)
        )

    def _unresolved_counts(self, table: DataFrame | Bucketed, key: str) -> DataFrame:
        """Count rows per key value missing from the dimension. A table bucketed by the key is counted per bucket."""
        lookup_df = self._surrogates(key)
        if not isinstance(table, Bucketed):
            return table.groupBy(key).count().join(lookup_df, key, "left_anti")
        if table.layout.key != key:
            return self._unresolved_counts(table.rows, key)
        counts_df = table.map(lambda df: df.groupBy(key).count()).lookup(lookup_df).rows
        return counts_df.where(F.isnull(_SURROGATE_KEYS[key][1]))

    def unresolved_keys(self, table: DataFrame | Bucketed, *keys: str) -> DataFrame:
        """For each key column, count nulls and the rows and distinct values with no match in its dimension."""
        return union_all(
            self._unresolved_counts(table, key).selectExpr(
                f"'{key}' AS key_column",
                f"nvl(sum(count) FILTER (WHERE {key} IS NULL), 0) AS rows_without_value",
                f"nvl(sum(count) FILTER (WHERE {key} IS NOT NULL), 0) AS unresolved_rows",
                f"count({key}) AS unresolved_members",
                f"min({key}) AS first_unresolved_member",
            )
            for key in keys
        )

    @cached_property
    def dim_artist(self) -> DataFrame:
        """The artist dimension. Catalogue names take precedence over names from award credits."""
        tables = self._integrated
        credit_expr = F.min_by(
            "artist", F.struct(~has_text(F.col("artist")), "artist")
        ).alias("credit")
        credits_df = (
            tables.linked_awards.where("artist <> ''")
            .groupBy("artist_key")
            .agg(credit_expr)
        )
        wins_df = tables.award_artists.groupBy("artist_key").agg(
            F.count_distinct("year", "category").alias("award_count")
        )
        performers = tables.performers_by_artist
        artists = (
            performers.layout.split(self.artist_keys)
            .join(performers.map(catalogue_artists))
            .join(tables.genre_profiles_by_artist)
            .lookup(stage(credits_df.join(wins_df, "artist_key", "full")))
        )
        return artists.rows.selectExpr(
            "artist_sk",
            "artist_key",
            "coalesce(display_name, credit, artist_key) AS display_name",
            "track_count IS NOT NULL AS in_catalogue",
            "nvl(award_count, 0) AS award_count",
            "nvl(track_count, 0) AS track_count",
            "dominant_genre",
            "dominant_genre_family",
            "n_genres",
            "nvl(genre_tie, false) AS genre_tie",
        )

    @cached_property
    def fact_track_artist(self) -> DataFrame:
        """One row per listing and performer. Grain violations are kept so the constraint checks can reject them."""
        return self.track_facts_with(self._surrogates("artist_key")).drop("artist_key")

    def track_facts_with(self, artists_df: DataFrame) -> DataFrame:
        """Build the track facts joined to ``artists_df`` without shuffling the tracks for that join.

        ``artists_df`` must be materialized and contain ``artist_key`` and ``artist_sk`` for every artist.
        """
        tracks_df = (
            self._integrated.tracks_by_artist.map(lambda df: df.drop("display_name"))
            .lookup(artists_df)
            .rows
        )
        fact_columns = (
            "track_id",
            "artist_sk",
            "genre_sk",
            "popularity",
            *AUDIO_FEATURES,
            "song_key",
            *TRACK_FLAGS,
        )
        artist_columns = [name for name in artists_df.columns if name != "artist_sk"]
        return self._resolved(tracks_df, LISTING_ID, "track_genre").selectExpr(
            *fact_columns, "batch_id", *artist_columns
        )

    @cached_property
    def fact_award(self) -> DataFrame:
        """One row per award, including unmatched awards."""
        tables = self._integrated
        key_lookups = {key: self._surrogates(key) for key in ("artist_key", "category")}
        resolved_df = lookup_by_id(
            tables.awards, key_lookups, AWARD_ID, keys=tables.linked_awards
        )
        return resolved_df.withColumn("batch_id", F.lit(self._batch_id)).selectExpr(
            AWARD_ID,
            AWARD_KEY_EXPR,
            "award_bk",
            "artist_sk",
            "year AS year_sk",
            "category_sk",
            "nullif(title, '') AS title",
            "nullif(nominee, '') AS nominee",
            "nullif(artist, '') AS artist_credit",
            "nullif(workers, '') AS workers",
            *AWARD_FLAGS,
            "match_method",
            "recognition_tier",
            "batch_id",
        )

    @cached_property
    def bridge_award_artist(self) -> DataFrame:
        return self._resolved(
            self._integrated.bridge, AWARD_ID, "artist_key"
        ).selectExpr(
            AWARD_ID,
            "artist_sk",
            AWARD_KEY_EXPR,
            "artist_position",
            "match_method",
            "recognition_tier",
            "batch_id",
        )
