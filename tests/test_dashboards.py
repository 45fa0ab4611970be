"""Tests for dashboard chart data."""

import json
from collections import Counter

from laurelink.plans import kpis
from laurelink.sources.tables import AUDIO_FEATURES
from tests.compare import assert_same_rows, collect_rows
from tests.model import basics as b
from tests.tables import award, listing, write_tables
from tests.test_jobs import DOCUMENTED_COLUMNS

CAREER_COLUMNS = (
    "award_rank display_name awards track_count first_award_year last_award_year"
)
COHORT_FILTER = {"recognition": "core", "basis": "excl_zero"}


def expected_charts(reference, decade, family):
    """Return the expected rows of each chart with the given decade and genre family filters applied."""

    def select_rows(job, columns, **filters):
        names = [name for name, _ in DOCUMENTED_COLUMNS[job]]
        rows = [
            row if isinstance(row, dict) else dict(zip(names, row, strict=True))
            for row in getattr(reference, job)
        ]
        return [
            {name: row[name] for name in columns.split()}
            for row in rows
            if filters.items() <= row.items()
        ]

    def select_trend(measure):
        return select_rows("kpi_decade_profile", f"decade {measure}", decade=decade)

    headline_kpis = {
        "Awards loaded": select_rows("kpi_integration_coverage", "award_rows"),
        "Match rate": select_rows("kpi_integration_coverage", "matched_pct"),
        "Exact match rate": select_rows("kpi_integration_coverage", "strict_pct"),
        "Recognized artists": select_rows(
            "warehouse_funnels", "row_count", funnel="tracks", step=4
        ),
    }
    gap = select_rows("kpi_within_genre_gap", "genre_family gap", genre_family=family)
    genre_filter = {"dominant_genre_family": family}
    breakdown = select_rows(
        "awards_breakdown", "category_family awards", decade=decade, genre_family=family
    )
    artists = select_rows(
        "kpi_artist_popularity", "is_recognized mean_popularity", **COHORT_FILTER
    )
    audio_columns = " ".join(f"mean_{name}" for name in AUDIO_FEATURES)
    summary_columns = "n_tracks n_artists mean_popularity p25_popularity median_popularity p75_popularity"
    return {
        "executive": {
            **headline_kpis,
            "Popularity gap by genre family": gap,
            "Awards by category family and decade": [
                {
                    "decade": decade,
                    "category_family": name,
                    "awards": sum(b.column(group, "awards")),
                }
                for name, group in b.groups(breakdown, "category_family").items()
            ],
            "Most awarded performers": select_rows(
                "kpi_top_performers", CAREER_COLUMNS
            ),
        },
        "questions": {
            "Match rate": headline_kpis["Match rate"],
            "Artist popularity by recognition": [
                {
                    "is_recognized": is_recognized,
                    "mean_popularity": b.round_half_up(
                        b.mean(b.column(group, "mean_popularity")), 4
                    ),
                }
                for is_recognized, group in b.groups(artists, "is_recognized").items()
            ],
            "Audio profile by recognition": select_rows(
                "kpi_popularity_by_recognition",
                f"is_recognized {audio_columns}",
                **COHORT_FILTER,
            ),
            "Popularity gap by genre family": gap,
            "Popularity summary": select_rows(
                "kpi_popularity_by_recognition",
                f"is_recognized {summary_columns}",
                **COHORT_FILTER,
            ),
            "Genres against categories": select_rows(
                "kpi_genre_category_heatmap", "category_family awards", **genre_filter
            ),
            "Awards per 100 artists": select_rows(
                "kpi_awards_by_dominant_genre", "awards_per_100_artists", **genre_filter
            ),
            "Energy by decade": select_trend("mean_energy"),
            "Valence by decade": select_trend("mean_valence"),
            "Danceability by decade": select_trend("mean_danceability"),
            "Match rate by decade": select_trend("matched_pct"),
            "Awards by category family and decade": select_rows(
                "kpi_awards_by_family_decade",
                "decade category_family awards",
                decade=decade,
            ),
            "Top ten performers": sorted(
                select_rows("kpi_top_performers", CAREER_COLUMNS),
                key=lambda row: [*row.values()],
            )[:10],
            "Most awarded in all tiers": select_rows(
                "kpi_top_artists_by_tier", f"{CAREER_COLUMNS} recognition_tier"
            ),
            "Most awarded for craft": select_rows(
                "kpi_top_artists_by_tier", CAREER_COLUMNS, recognition_tier="C"
            ),
        },
        "data_quality": {
            **headline_kpis,
            "Tables and grains": [
                {
                    "table_name": name,
                    "layer": layer,
                    "row_count": max(rows_before, rows_after * (layer != "Audit")),
                }
                for name, layer, rows_before, rows_after, _ in reference.load_star_schema
            ],
            "From awards to artists": select_rows(
                "warehouse_funnels", "step row_count", funnel="awards"
            ),
            "From listings to artists": select_rows(
                "warehouse_funnels", "step row_count", funnel="tracks"
            ),
            "Match methods": select_rows(
                "kpi_coverage_by_method", "match_method award_rows share_pct"
            ),
            "Recognition tiers": select_rows(
                "kpi_coverage_by_tier", "recognition_tier match_method award_rows"
            ),
            "Match rates by decade": select_rows(
                "kpi_coverage_by_decade", "decade matched_pct strict_pct", decade=decade
            ),
            "Latest loads": select_rows(
                "recent_batches",
                "recency batch_id status track_rows award_rows bridge_rows",
            ),
        },
    }


def test_filtered_charts_match_reference_model(spark, data_dir, model):
    reference = model("sf0.01")
    family = reference.kpi_within_genre_gap[0][0]
    charts_df = kpis.refresh_dashboard_charts(
        spark, data_dir("sf0.01"), filters={"decade": [1990], "genre_family": family}
    )
    charts = b.groups(collect_rows(charts_df), "dashboard", "chart")
    for dashboard, expected_by_title in expected_charts(
        reference, 1990, family
    ).items():
        for title, expected in expected_by_title.items():
            rows = charts.pop((dashboard, title))
            assert sorted(b.column(rows, "row_no")) == list(
                range(1, len(expected) + 1)
            ), title
            assert_same_rows(
                [
                    {name: json.loads(row["data"])[name] for name in expected[0]}
                    for row in rows
                ],
                expected,
            )
    assert not charts


def test_chart_query_applies_request_parameters(spark, data_dir, model):
    request = {
        "dataset": "awards_breakdown",
        "columns": ["decade"],
        "metrics": {"awards": "sum(awards)"},
        "filters": {"match_method": "exact"},
        "order": ["-awards"],
        "row_limit": 2,
    }
    counts = Counter(
        row["decade"]
        for row in model("awkward").prepare_awards
        if row["match_method"] == "exact"
    )
    actual = kpis.dashboard_chart_query(
        spark, data_dir("awkward"), request=request
    ).collect()
    assert actual == [
        (row_no, *entry) for row_no, entry in enumerate(counts.most_common(2), 1)
    ]


def test_chart_query_without_limit_returns_all_rows_in_order(shuffling_spark, tmp_path):
    names = [f"Band {n}" for n in range(1200)]
    folder = write_tables(
        tmp_path,
        track_listings=map(listing, names, names),
        award_records=map(award, names),
    )
    request = {
        "dataset": "kpi_top_performers",
        "columns": ["display_name"],
        "order": ["-display_name"],
    }
    actual = kpis.dashboard_chart_query(
        shuffling_spark, folder, request=request
    ).collect()
    assert sorted(actual) == list(enumerate(sorted(names, reverse=True), 1))
