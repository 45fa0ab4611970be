"""Check definitions for the six quality gates. Check IDs appear in reports and alerts, so they must stay stable."""

from datetime import UTC, datetime
from functools import partial

from laurelink.functions.names import BLOCKED_NAMES
from laurelink.integration.awards import RECOGNITION_TIERS
from laurelink.integration.matching import ARTIST_SOURCES, MATCH_METHODS
from laurelink.integration.tracks import MAX_PLAUSIBLE_DURATION_MS, SONG_GRAIN
from laurelink.quality.checks import (
    INFO,
    WARNING,
    Between,
    Check,
    ColumnsMatchSet,
    InDictionary,
    InSet,
    NotInSet,
    NotNull,
    MaxFlagRate,
    RowCheck,
    Unique,
)
from laurelink.sources.extracts import CATALOGUE_EXTRACT_COLUMNS
from laurelink.sources.tables import FIRST_AWARD_YEAR

MIN_MATCH_RATE_PCT = 40

RowCountRange = tuple[int, int | None]

# Expected row count ranges for prepared tracks: the full production catalogue, or any non-empty dataset.
FULL_CATALOGUE_ROW_RANGE = (100_000, 10_000_000)
NON_EMPTY_ROW_RANGE = (1, None)

# KPI groups. A check's ``affects`` lists the KPIs that may be unreliable when it fails.
POPULARITY = ("popularity",)
GENRES = ("genres",)
DECADES = ("decades",)
RANKINGS = ("rankings",)
COMPARISON_KPIS = POPULARITY + GENRES + DECADES
ALL_KPIS = COMPARISON_KPIS + RANKINGS

_GATED_FEATURES = ("danceability", "energy", "valence")

LISTING_CHECKS: tuple[RowCheck, ...] = (
    NotNull("S1", "track_id", affects=COMPARISON_KPIS),
    NotNull("S2", "artists", required_pct=99.9, affects=COMPARISON_KPIS),
    Between("S3", "popularity", 0, 100, affects=POPULARITY),
    Between(
        "S4",
        "duration_ms",
        1,
        MAX_PLAUSIBLE_DURATION_MS,
        required_pct=99,
        severity=WARNING,
        affects=POPULARITY,
    ),
    *(
        Between(f"S5_{feature}", feature, 0, 1, affects=DECADES)
        for feature in _GATED_FEATURES
    ),
    NotNull("S6", "track_genre", required_pct=99.9, affects=GENRES),
)


def _build_year_range_check(check_id: str) -> Between:
    return Between(
        check_id,
        "year",
        FIRST_AWARD_YEAR,
        datetime.now(UTC).year,
        affects=DECADES + RANKINGS,
    )


def raw_catalogue() -> list[Check]:
    return [
        *LISTING_CHECKS,
        ColumnsMatchSet("S7", CATALOGUE_EXTRACT_COLUMNS, affects=COMPARISON_KPIS),
    ]


def raw_awards() -> list[Check]:
    return [
        NotNull("G1_null", "year", affects=DECADES + RANKINGS),
        _build_year_range_check("G1_range"),
        NotNull("G2", "category", affects=RANKINGS),
        InSet("G3", "winner", ("True", "False"), affects=DECADES + RANKINGS),
        NotNull("G4", "nominee", required_pct=99.5, severity=WARNING, affects=RANKINGS),
        NotNull(
            "G5", "artist", required_pct=60, severity=WARNING, affects=COMPARISON_KPIS
        ),
    ]


def prepared_tracks() -> list[Check]:
    return [
        NotNull("P1", "track_id", affects=POPULARITY),
        NotNull("P2", "artist_key", affects=POPULARITY + GENRES),
        Between("P3", "popularity", 0, 100, affects=POPULARITY),
        *(
            Between(f"P4_{feature}", feature, 0, 1, affects=DECADES)
            for feature in _GATED_FEATURES
        ),
        InSet("P5", "is_recognized", (0, 1), affects=POPULARITY + GENRES),
        InDictionary("G8", "genre_family", affects=GENRES),
        MaxFlagRate(
            "P13",
            "is_zero_popularity",
            required_pct=80,
            severity=WARNING,
            affects=POPULARITY,
        ),
        Unique("G10", SONG_GRAIN, where="is_primary_song = 1", affects=POPULARITY),
    ]


def prepared_awards() -> list[Check]:
    tier_check_kwargs = {"dimension": "consistency", "affects": ALL_KPIS}
    return [
        _build_year_range_check("P6"),
        NotNull("P7", "category", affects=RANKINGS),
        InSet("P8", "winner_flag", (0, 1), affects=DECADES),
        NotNull(
            "P9",
            "artist_key",
            required_pct=60,
            severity=WARNING,
            affects=POPULARITY + GENRES,
        ),
        InSet("G6", "match_method", MATCH_METHODS, affects=GENRES + DECADES + RANKINGS),
        InSet("G7", "artist_source", ARTIST_SOURCES, affects=RANKINGS),
        NotNull("G9_null", "category_family", affects=RANKINGS),
        InDictionary("G9_set", "category_family", required_pct=90, affects=RANKINGS),
        InSet("G13", "recognition_tier", RECOGNITION_TIERS, affects=ALL_KPIS),
        InSet(
            "G14_unmatched",
            "recognition_tier",
            ("none",),
            where="match_method = 'none'",
            **tier_check_kwargs,
        ),
        NotInSet(
            "G14_matched",
            "recognition_tier",
            ("none",),
            where="match_method <> 'none'",
            **tier_check_kwargs,
        ),
    ]


def prepared_bridge() -> list[Check]:
    return [
        Unique("G11", ("award_bk", "artist_key"), affects=POPULARITY + GENRES),
        NotInSet("G12", "artist_key", BLOCKED_NAMES, affects=ALL_KPIS),
    ]


def integration_metrics(
    track_row_range: RowCountRange = FULL_CATALOGUE_ROW_RANGE,
) -> list[Between]:
    non_blocking_check = partial(Between, severity=WARNING, dimension="consistency")
    return [
        Between(
            "P10",
            "duplicate_grain_rows",
            0,
            0,
            dimension="uniqueness",
            affects=POPULARITY,
        ),
        non_blocking_check("P11", "match_rate_pct", 25, 100, affects=COMPARISON_KPIS),
        Between(
            "P12",
            "track_rows",
            *track_row_range,
            dimension="completeness",
            affects=POPULARITY,
        ),
        non_blocking_check(
            "P14",
            "match_rate_pct",
            MIN_MATCH_RATE_PCT,
            100,
            affects=POPULARITY + GENRES,
        ),
        non_blocking_check(
            "P15",
            "song_confirmation_rate_pct",
            0,
            100,
            severity=INFO,
            affects=POPULARITY,
        ),
        non_blocking_check("P16", "genre_tie_share_pct", 0, 15, affects=GENRES),
        non_blocking_check(
            "P17", "tier_c_share_pct", 0, 17.1, dimension="validity", affects=GENRES
        ),
    ]
