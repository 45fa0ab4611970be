"""Denormalized input tables for the KPIs, built from a loaded star schema or directly from the sources.

``artist_id`` identifies an artist only within a single mart. In a star schema it is the surrogate key,
so the large track fact table can be aggregated without first joining it to the artist dimension.
"""

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.integration.awards import with_recognition
from laurelink.integration.prepared import Integration
from laurelink.integration.tracks import LISTING_ID, catalogue_artists, primary_songs
from laurelink.operators.lookup import lookup
from laurelink.sources.scratch import stage
from laurelink.warehouse.star import Star


class Mart(Protocol):
    """Interface to the tables available to KPIs."""

    @property
    def awards(self) -> DataFrame:
        """One row per award, with its year, decade, category, category family, match result and ``artist_id``."""

    @property
    def award_artists(self) -> DataFrame:
        """One row per award and matched artist, with the award's year, decade, category, family and tier."""

    @property
    def tracks(self) -> DataFrame:
        """One row per listing and performer, with its measures and recognition flags."""

    @property
    def artists(self) -> DataFrame:
        """The ``artist_key``, ``display_name`` and ``track_count`` of each catalogue artist."""

    @property
    def genre_profiles(self) -> DataFrame:
        """The ``dominant_genre`` and ``dominant_genre_family`` of each artist that has one."""

    def primary_tracks(self, *columns: str) -> DataFrame:
        """Select ``artist_id`` and ``columns`` from each song's primary track. ``genre_family`` is also available."""


def with_artist_id(df: DataFrame) -> DataFrame:
    return df.withColumn("artist_id", F.col("artist_key"))


class SourceMart:
    """Mart backed by the raw sources. Tables are built lazily on first access."""

    def __init__(self, integration: Integration):
        self._integration = integration

    @cached_property
    def awards(self) -> DataFrame:
        return with_artist_id(self._integration.linked_awards)

    @cached_property
    def award_artists(self) -> DataFrame:
        return with_artist_id(self._integration.award_artists)

    @cached_property
    def tracks(self) -> DataFrame:
        return with_artist_id(
            with_recognition(
                self._integration.performers, self._integration.award_artists
            )
        )

    @cached_property
    def artists(self) -> DataFrame:
        return with_artist_id(catalogue_artists(self._integration.performers))

    @cached_property
    def genre_profiles(self) -> DataFrame:
        profiles = with_artist_id(self._integration.genre_profiles)
        return profiles.select("artist_id", "dominant_genre", "dominant_genre_family")

    def primary_tracks(self, *columns: str) -> DataFrame:
        performers = self._integration.performers
        primary_df = primary_songs(
            performers,
            LISTING_ID,
            *[name for name in columns if name in performers.columns]
        )
        if not set(columns) <= set(primary_df.columns):
            primary_df = with_recognition(
                primary_df.drop("song_key"), self._integration.award_artists
            )
        return with_artist_id(primary_df).select("artist_id", *columns)


class StarMart:
    """Mart backed by a single snapshot of the star schema."""

    def __init__(self, star: Star):
        self._star = star

    def for_many_readers(self) -> "StarMart":
        """Materialize the joined award tables so that the joins are not recomputed for every KPI."""
        self.awards = stage(self.awards)
        self.award_artists = stage(self.award_artists)
        return self

    @cached_property
    def awards(self) -> DataFrame:
        facts = self._star.fact_award.drop(
            "award_bk", "title", "nominee", "artist_credit", "workers", "batch_id"
        )
        dimensions = {
            "year_sk": self._star.dim_year,
            "category_sk": self._star.dim_award_category,
        }
        return lookup(facts, dimensions, ["award_sk"]).withColumnRenamed(
            "artist_sk", "artist_id"
        )

    @cached_property
    def award_artists(self) -> DataFrame:
        bridge = self._star.bridge_award_artist.selectExpr(
            "award_sk", "artist_sk AS artist_id"
        )
        return bridge.join(self.awards.drop("artist_id"), "award_sk")

    @cached_property
    def tracks(self) -> DataFrame:
        return self._star.fact_track_artist.withColumnRenamed("artist_sk", "artist_id")

    @cached_property
    def artists(self) -> DataFrame:
        catalogue_df = self._star.dim_artist.where("in_catalogue")
        return catalogue_df.selectExpr(
            "artist_sk AS artist_id", "artist_key", "display_name", "track_count"
        )

    @cached_property
    def genre_profiles(self) -> DataFrame:
        artists_with_genre = self._star.dim_artist.where("dominant_genre IS NOT NULL")
        return artists_with_genre.selectExpr(
            "artist_sk AS artist_id", "dominant_genre", "dominant_genre_family"
        )

    def primary_tracks(self, *columns: str) -> DataFrame:
        primary_df = self.tracks.where("is_primary_song = 1")
        if "genre_family" in columns:
            primary_df = lookup(
                primary_df, {"genre_sk": self._star.dim_genre}, ["track_id"]
            )
        return primary_df.select("artist_id", *columns)
