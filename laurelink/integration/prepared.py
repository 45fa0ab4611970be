"""Orchestrate the integration steps that build the prepared tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.integration import awards, matching, tracks
from laurelink.integration.near_names import with_fuzzy_matches
from laurelink.operators.sizing import (
    has_full_scan_parallelism,
    fits_broadcast,
    get_shuffle_partitions,
    ensure_min_parallelism,
)
from laurelink.session import run_concurrently
from laurelink.sources.buckets import Bucketed, Layout
from laurelink.sources.scratch import scratch_folder, stage, stage_all
from laurelink.sources.tables import AUDIO_FEATURES, Sources

TRACK_COLUMNS = (
    *tracks.PERFORMER_ID,
    "artist_total",
    *tracks.LISTING_GRAIN,
    "genre_family",
    "artist_key",
    "display_name",
    "song_key",
    "popularity",
    *AUDIO_FEATURES,
    *tracks.QUALITY_FLAGS,
    "is_primary_song",
    "is_recognized",
    "is_recognized_strict",
    "artist_awards",
)
AWARD_COLUMNS = (
    matching.AWARD_ID,
    "award_bk",
    "year",
    "decade",
    "category",
    "category_clean",
    "category_family",
    "artist_key",
    "match_method",
    "artist_source",
    "recognition_tier",
    "winner_flag",
    "is_matched",
    "is_matched_strict",
    "is_aggregate_credit",
    "is_song_confirmed",
    "track_count",
)
# Source text columns retained in the stored award table for the award fact table.
AWARD_TEXT_COLUMNS = ("title", "nominee", "artist", "workers")
BRIDGE_COLUMNS = (
    matching.AWARD_ID,
    "artist_key",
    "artist_position",
    "award_bk",
    "match_method",
    "recognition_tier",
)

# Listing columns required at each level of catalogue detail, in addition to the key columns and artists.
ARTIST_INPUT_COLUMNS = ()
SONG_INPUT_COLUMNS = ("track_name", "popularity")
AUDIO_INPUT_COLUMNS = (*SONG_INPUT_COLUMNS, *AUDIO_FEATURES)
PREPARED_TRACK_INPUT_COLUMNS = (
    *AUDIO_INPUT_COLUMNS,
    "duration_ms",
    "loudness",
    "tempo",
)


def build_catalogue_index(listings: DataFrame) -> DataFrame:
    """Build the name index directly from raw listings, for jobs that need no other catalogue data."""
    return matching.build_name_index(
        tracks.explode_performers(tracks.deduplicate_listings(listings))
    )


def link_awards(sources: Sources) -> DataFrame:
    """Build ``Integration.linked_awards`` as a single lazy plan, for jobs that read it only once."""
    matches = matching.match_awards(
        sources.awards, build_catalogue_index(sources.listings)
    )
    return awards.enrich_matches(matches, sources.awards, _rules(sources))


@dataclass(frozen=True)
class PreparedTables:
    """Materialized ``Integration`` output, exposing the same tables to quality gates, metrics and the warehouse."""

    tracks_by_artist: Bucketed
    awards: DataFrame
    bridge: DataFrame

    @property
    def tracks(self) -> DataFrame:
        return self.tracks_by_artist.rows

    @property
    def performers_by_artist(self) -> Bucketed:
        return self.tracks_by_artist

    @property
    def performers(self) -> DataFrame:
        return self.tracks

    @property
    def linked_awards(self) -> DataFrame:
        return self.awards

    @cached_property
    def award_artists(self) -> DataFrame:
        return self.bridge.join(
            self.awards.select(matching.AWARD_ID, "year", "category"), matching.AWARD_ID
        )

    @cached_property
    def genre_profiles_by_artist(self) -> Bucketed:
        return self.tracks_by_artist.where("is_primary_song = 1").map(
            tracks.genre_profiles
        )

    @property
    def genre_profiles(self) -> DataFrame:
        return self.genre_profiles_by_artist.rows


class Integration:
    """Integrated tables derived from the sources.

    Text is parsed once into two staged tables, and all others are derived from them lazily:
    ``performers`` has one row per deduplicated listing and performer, and ``linked_awards`` has every
    award with its match, category family and recognition tier. The catalogue is pruned to
    ``listing_columns``, and the award text columns are retained only if ``award_texts`` is set.
    Without the respective lookup table, the genre family is null and the category family and tier are omitted.

    Performers are bucketed by artist, so per-artist operations need no shuffle.
    Large award tables are bucketed by ID, so key lookups do not shuffle their text columns.
    """

    def __init__(
        self,
        sources: Sources,
        listing_columns: Sequence[str] = PREPARED_TRACK_INPUT_COLUMNS,
        fuzzy: bool = False,
        award_texts: bool = True,
    ):
        exploded, lookups, rules = run_concurrently(
            sources.listings.sparkSession,
            lambda: _stage_performers(sources, listing_columns),
            lambda: stage(matching.build_award_lookups(sources.awards), compact=True),
            lambda: _rules(sources),
        )
        if not has_full_scan_parallelism(lookups):
            lookups = ensure_min_parallelism(lookups, matching.AWARD_ID)
        self.performers_by_artist = exploded.where("artist_total > 0")
        self.performers = self.performers_by_artist.rows
        self.nameless_listings = exploded.rows.where("artist_total = 0")
        name_index = matching.build_name_index(
            self.performers_by_artist, None if fuzzy else lookups
        )
        if fuzzy:
            name_index = stage(name_index)
            matches = with_fuzzy_matches(
                stage(matching.resolve_awards(lookups, name_index)), name_index
            )
        else:
            matches = matching.resolve_awards(lookups, name_index)
        enriched = awards.enrich_matches(matches, sources.awards, rules)
        if award_texts and not fits_broadcast(sources.awards):
            # Matching already partitions the awards this way, so each bucket is written as one file.
            self._award_layout = Layout(
                matching.AWARD_ID, get_shuffle_partitions(enriched.sparkSession)
            )
            self.linked_awards = self._award_layout.write(
                enriched, scratch_folder(enriched.sparkSession)
            ).ordinary
        else:
            self._award_layout = None
            self.linked_awards = stage(
                (
                    enriched
                    if award_texts
                    else enriched.drop("award_bk", *AWARD_TEXT_COLUMNS)
                ),
                compact=True,
            )

    @cached_property
    def award_artists(self) -> DataFrame:
        """One row per award and matched artist, with all columns of the award."""
        return awards.award_artists(self.linked_awards)

    @cached_property
    def genre_profiles_by_artist(self) -> Bucketed:
        """Each artist's dominant genre. Requires ``SONG_INPUT_COLUMNS``."""
        columns = ("track_genre", "genre_family", "popularity")
        primary_songs = self.performers_by_artist.map(
            lambda df: tracks.primary_songs(df, *columns)
        )
        return primary_songs.map(tracks.genre_profiles)

    @property
    def genre_profiles(self) -> DataFrame:
        return self.genre_profiles_by_artist.rows

    @cached_property
    def tracks_by_artist(self) -> Bucketed:
        """The prepared tracks, with the measures that were read. Requires ``SONG_INPUT_COLUMNS``."""
        flagged = awards.with_track_flags(self.performers_by_artist, self.award_artists)
        return flagged.map(
            lambda df: df.selectExpr(
                *[name for name in TRACK_COLUMNS if name in df.columns]
            )
        )

    @property
    def tracks(self) -> DataFrame:
        return self.tracks_by_artist.rows

    @cached_property
    def awards(self) -> DataFrame:
        """The prepared awards with their source text columns. Requires ``SONG_INPUT_COLUMNS``."""
        enriched = awards.with_catalogue_evidence(
            self.linked_awards, self.performers_by_artist
        )
        return enriched.selectExpr(*AWARD_COLUMNS, *AWARD_TEXT_COLUMNS)

    @cached_property
    def bridge(self) -> DataFrame:
        return self.award_artists.select(*BRIDGE_COLUMNS)

    def prepare(self, write: Callable[[dict], dict] = stage_all) -> PreparedTables:
        """Write the three prepared tables, to scratch storage by default."""
        layout = self._award_layout
        awards_table = (
            Bucketed(layout, self.awards, self.awards) if layout else self.awards
        )
        stored_tables = write(
            {
                "tracks": self.tracks_by_artist,
                "awards": awards_table,
                "bridge": self.bridge,
            }
        )
        stored_awards = (
            stored_tables["awards"].ordinary if layout else stored_tables["awards"]
        )
        return PreparedTables(
            stored_tables["tracks"], stored_awards, stored_tables["bridge"]
        )


def _rules(sources: Sources) -> awards.CategoryRules | None:
    return (
        None
        if sources.category_rules is None
        else awards.CategoryRules(sources.category_rules)
    )


def _stage_performers(sources: Sources, listing_columns: Sequence[str]) -> Bucketed:
    spark = sources.listings.sparkSession
    performers, layout = run_concurrently(
        spark,
        lambda: _build_performers(sources, listing_columns),
        lambda: Layout.of(
            sources.listings,
            "artist_key",
            lambda df: tracks.explode_performers(df, True),
        ),
    )
    partitioned = layout.deal(performers, spread_by=tracks.LISTING_ID)
    if "track_name" not in listing_columns:
        return layout.write(partitioned, scratch_folder(spark))
    # song_key duplicates two other columns, so it is added after the shuffle. It replaces title_key, which is its prefix.
    return layout.write(
        tracks.with_song_key(partitioned).drop("title_key"),
        scratch_folder(spark),
        "song_key",
        "track_id",
    )


def _build_performers(sources: Sources, listing_columns: Sequence[str]) -> DataFrame:
    listings = tracks.with_quality_flags(
        tracks.deduplicate_listings(sources.listings, *listing_columns)
    )
    if sources.genre_families is None:
        listings = listings.withColumn("genre_family", F.lit(None).cast("string"))
    else:
        listings = tracks.with_genre_family(listings, sources.genre_families)
    if "track_name" in listing_columns:
        listings = tracks.with_title_key(listings)
    performers = tracks.explode_performers(listings, keep_nameless=True)
    return performers.selectExpr(
        *[name for name in performers.columns if name in (*TRACK_COLUMNS, "title_key")]
    )
