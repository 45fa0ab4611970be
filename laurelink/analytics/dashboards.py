"""Chart, shared filter and dataset definitions for the three dashboards."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.analytics import coverage, popularity
from laurelink.analytics.charts import ChartRequest
from laurelink.analytics.export import KPIS
from laurelink.analytics.mart import Mart, StarMart
from laurelink.operators.groups import union_all
from laurelink.session import map_concurrently
from laurelink.sources.scratch import stage
from laurelink.sources.tables import AUDIO_FEATURES
from laurelink.warehouse.batch_log import recent_batches
from laurelink.warehouse.load import LOG_TABLE, inventory
from laurelink.warehouse.star import Star

# Popularity charts must filter to exactly one cohort to avoid double-counting songs.
DEFAULT_FILTERS = {"recognition": "core", "basis": ["excl_zero"]}


def _artist_popularity_by_genre(mart: Mart) -> DataFrame:
    return popularity.artist_means(
        mart, mart.genre_profiles.withColumnRenamed("dominant_genre", "genre")
    )


DATASETS: dict[str, Callable[[Mart], DataFrame]] = {
    **{name: kpi.compute for name, kpi in KPIS.items()},
    "artist_means": popularity.artist_means,
    "artist_popularity_by_genre": _artist_popularity_by_genre,
    "awards_breakdown": coverage.breakdown,
    "funnels": coverage.funnels,
}

POPULARITY_BY_GENRE = ChartRequest(
    "artist_popularity_by_genre",
    ("genre", "is_recognized"),
    {
        "primary_tracks": "sum(primary_tracks)",
        "mean_popularity": "avg(mean_popularity)",
        "max_popularity": "max(mean_popularity)",
    },
    DEFAULT_FILTERS,
    order=("-primary_tracks",),
    row_limit=50,
)


@dataclass(frozen=True)
class Dashboard:
    """A set of charts keyed by title. A dashboard filter applies to every chart whose dataset has that column."""

    filter_columns: Sequence[str]
    charts: Mapping[str, ChartRequest]


def _sum_measures(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


def _avg_measures(*columns: str) -> dict[str, str]:
    return {name: f"round(avg({name}), 4)" for name in columns}


def _funnel_chart(name: str) -> ChartRequest:
    return ChartRequest(
        "funnels", ("step", "stage", "row_count"), filters={"funnel": name}
    )


def _decade_trend_chart(measure: str) -> ChartRequest:
    return ChartRequest("kpi_decade_profile", ("decade", measure))


_MATCH_RATE_CHART = ChartRequest("kpi_integration_coverage", ("matched_pct",))
_HEADLINE_CHARTS = {
    "Awards loaded": ChartRequest("kpi_integration_coverage", ("award_rows",)),
    "Match rate": _MATCH_RATE_CHART,
    "Exact match rate": ChartRequest("kpi_integration_coverage", ("strict_pct",)),
    "Recognized artists": ChartRequest(
        "funnels", ("row_count",), filters={"funnel": "tracks", "step": 4}
    ),
}
_GENRE_GAP_CHART = ChartRequest(
    "kpi_within_genre_gap", ("genre_family", "gap"), order=("gap",)
)
_CAREER_COLUMNS = (
    "award_rank",
    "display_name",
    "awards",
    "track_count",
    "first_award_year",
    "last_award_year",
)

DASHBOARDS = {
    "executive": Dashboard(
        ("decade", "category_family", "genre_family", "match_method"),
        {
            **_HEADLINE_CHARTS,
            "Popularity gap by genre family": _GENRE_GAP_CHART,
            "Awards by category family and decade": ChartRequest(
                "awards_breakdown",
                ("decade", "category_family"),
                _sum_measures("awards"),
            ),
            "Most awarded performers": ChartRequest(
                "kpi_top_performers", _CAREER_COLUMNS
            ),
        },
    ),
    "questions": Dashboard(
        ("decade", "genre_family", "category_family", "basis", "recognition"),
        {
            "Match rate": _MATCH_RATE_CHART,
            "Artist popularity by recognition": ChartRequest(
                "artist_means", ("is_recognized",), _avg_measures("mean_popularity")
            ),
            "Audio profile by recognition": ChartRequest(
                "kpi_popularity_by_recognition",
                ("is_recognized",),
                _avg_measures(*[f"mean_{feature}" for feature in AUDIO_FEATURES]),
            ),
            "Popularity gap by genre family": _GENRE_GAP_CHART,
            "Popularity summary": ChartRequest(
                "kpi_popularity_by_recognition",
                (
                    *popularity.GROUP_KEYS,
                    "n_tracks",
                    "n_artists",
                    *[
                        f"{measure}_popularity"
                        for measure in ("mean", "p25", "median", "p75")
                    ],
                ),
            ),
            "Genres against categories": ChartRequest(
                "kpi_genre_category_heatmap",
                ("genre_family", "category_family", "awards"),
            ),
            "Awards per 100 artists": ChartRequest(
                "kpi_awards_by_dominant_genre",
                ("genre_family", "awards_per_100_artists"),
                order=("-awards_per_100_artists",),
            ),
            "Energy by decade": _decade_trend_chart("mean_energy"),
            "Valence by decade": _decade_trend_chart("mean_valence"),
            "Danceability by decade": _decade_trend_chart("mean_danceability"),
            "Match rate by decade": _decade_trend_chart("matched_pct"),
            "Awards by category family and decade": ChartRequest(
                "kpi_awards_by_family_decade", ("decade", "category_family", "awards")
            ),
            "Top ten performers": ChartRequest(
                "kpi_top_performers", _CAREER_COLUMNS, row_limit=10
            ),
            "Most awarded in all tiers": ChartRequest(
                "kpi_top_artists_by_tier", (*_CAREER_COLUMNS, "recognition_tier")
            ),
            "Most awarded for craft": ChartRequest(
                "kpi_top_artists_by_tier",
                _CAREER_COLUMNS,
                filters={"recognition_tier": "C"},
            ),
        },
    ),
    "data_quality": Dashboard(
        ("decade", "match_method", "recognition_tier"),
        {
            **_HEADLINE_CHARTS,
            "Tables and grains": ChartRequest(
                "inventory", ("layer", "table_name", "grain", "row_count")
            ),
            "From awards to artists": _funnel_chart("awards"),
            "From listings to artists": _funnel_chart("tracks"),
            "Match methods": ChartRequest(
                "kpi_coverage_by_method",
                ("match_method", "award_rows", "share_pct"),
                order=("-award_rows",),
            ),
            "Recognition tiers": ChartRequest(
                "kpi_coverage_by_tier",
                ("recognition_tier", "match_method", "award_rows"),
            ),
            "Match rates by decade": ChartRequest(
                "kpi_coverage_by_decade", ("decade", "matched_pct", "strict_pct")
            ),
            "Latest loads": ChartRequest(
                "recent_batches",
                (
                    "recency",
                    "batch_id",
                    "status",
                    "track_rows",
                    "award_rows",
                    "bridge_rows",
                ),
            ),
        },
    ),
}


def with_filter_aliases(df: DataFrame) -> DataFrame:
    """Add ``genre_family`` as an alias of ``dominant_genre_family`` so that one filter applies to all charts."""
    if "dominant_genre_family" in df.columns and "genre_family" not in df.columns:
        return df.withColumn("genre_family", F.col("dominant_genre_family"))
    return df


def refresh(
    star: Star, batch_log: DataFrame, filters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run every chart query with the given filters, serializing each result row as JSON in ``data``.

    Each dataset is computed once and shared by all charts that use it.
    """
    merged_filters = {**DEFAULT_FILTERS, **(filters or {})}
    if unknown_keys := set(merged_filters).difference(
        *(dashboard.filter_columns for dashboard in DASHBOARDS.values())
    ):
        raise ValueError(f"no dashboard filters on {', '.join(sorted(unknown_keys))}")
    mart = StarMart(star).for_many_readers()
    builders = {
        **DATASETS,
        "inventory": lambda _: inventory({**star.tables(), LOG_TABLE: batch_log}),
        "recent_batches": lambda _: recent_batches(batch_log),
    }
    charts_by_dataset: dict[str, list[tuple[str, str]]] = {}
    for name, dashboard in DASHBOARDS.items():
        for title, request in dashboard.charts.items():
            charts_by_dataset.setdefault(request.dataset, []).append((name, title))

    def run_chart_queries(dataset_name: str) -> DataFrame:
        df = with_filter_aliases(builders[dataset_name](mart))
        if len(charts_by_dataset[dataset_name]) > 1:
            df = stage(df)
        chart_dfs = []
        for name, title in charts_by_dataset[dataset_name]:
            dashboard = DASHBOARDS[name]
            filter_keys = (
                set(merged_filters) & set(dashboard.filter_columns) & set(df.columns)
            )
            result = (
                dashboard.charts[title]
                .with_filters({key: merged_filters[key] for key in filter_keys})
                .answer(df)
            )
            row_json = F.to_json(
                F.struct(*result.columns[1:]), {"ignoreNullFields": "false"}
            )
            labels = [
                F.lit(name).alias("dashboard"),
                F.lit(title).alias("chart"),
                F.lit(dataset_name).alias("dataset"),
            ]
            chart_dfs.append(result.select(*labels, "row_no", row_json.alias("data")))
        return union_all(chart_dfs)

    return union_all(
        map_concurrently(
            batch_log.sparkSession, run_chart_queries, charts_by_dataset
        ).values()
    )
