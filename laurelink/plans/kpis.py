"""KPI and analytics jobs.

When ``warehouse_dir`` is set, a job reads the loaded star schema. Otherwise, it derives only
the tables and columns it needs from the raw sources.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from laurelink.analytics import (
    collaborations,
    coverage,
    dashboards,
    export,
    popularity,
    winners,
)
from laurelink.analytics.charts import ChartRequest
from laurelink.analytics.mart import Mart, SourceMart, StarMart, with_artist_id
from laurelink.integration.awards import CategoryRules, with_decade
from laurelink.integration.prepared import (
    ARTIST_INPUT_COLUMNS,
    SONG_INPUT_COLUMNS,
    AUDIO_INPUT_COLUMNS,
    Integration,
    link_awards,
)
from laurelink.plans.warehouse import loaded_star, scratch_star, get_star_and_log
from laurelink.session import create_literal_df
from laurelink.sources.scratch import output_folder
from laurelink.sources.store import TableStore
from laurelink.sources.tables import (
    NO_LOOKUPS,
    ALL_LOOKUPS,
    GENRE_LOOKUPS,
    TIER_LOOKUPS,
    Sources,
    read_table,
)


def _build_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    lookup_tables: Sequence[str] = ALL_LOOKUPS,
    columns: Sequence[str] = SONG_INPUT_COLUMNS,
) -> Mart:
    if warehouse_dir:
        return StarMart(loaded_star(spark, warehouse_dir))
    return SourceMart(
        Integration(
            Sources.read(spark, data_dir, lookup_tables), columns, award_texts=False
        )
    )


def _awards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    lookup_tables: Sequence[str],
) -> DataFrame:
    """Return the mart's awards for single-pass queries, skipping preparation of the catalogue's songs."""
    if warehouse_dir:
        return _build_mart(spark, data_dir, warehouse_dir).awards
    return with_artist_id(link_awards(Sources.read(spark, data_dir, lookup_tables)))


def kpi_integration_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count awards with an exact catalogue match, with any match, and with no credited artist."""
    return coverage.overall(_awards(spark, data_dir, warehouse_dir, NO_LOOKUPS))


def kpi_coverage_by_method(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate awards by match method."""
    return coverage.coverage_by_method(
        _awards(spark, data_dir, warehouse_dir, NO_LOOKUPS)
    )


def kpi_coverage_by_tier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate awards by recognition tier and match method."""
    return coverage.coverage_by_tier(
        _awards(spark, data_dir, warehouse_dir, TIER_LOOKUPS)
    )


def kpi_coverage_by_decade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the match rate per decade."""
    return coverage.coverage_by_decade(
        _awards(spark, data_dir, warehouse_dir, NO_LOOKUPS)
    )


def kpi_awards_per_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the award count, credited artist count and match rate per year."""
    return coverage.award_trend(
        _awards(spark, data_dir, warehouse_dir, NO_LOOKUPS), "year"
    )


def kpi_awards_by_family_decade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the distribution of awards across category families for each decade."""
    if warehouse_dir:
        return coverage.awards_by_family_and_decade(
            _awards(spark, data_dir, warehouse_dir, TIER_LOOKUPS)
        )
    rules = CategoryRules(read_table(spark, data_dir, "category_rules"))
    return coverage.awards_by_family_and_decade(
        rules.classify(with_decade(read_table(spark, data_dir, "award_records")))
    )


def kpi_popularity_by_recognition(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare song popularity and audio features between recognized and other artists."""
    return popularity.by_recognition(
        _build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS, AUDIO_INPUT_COLUMNS)
    )


def kpi_artist_popularity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute mean popularity per artist and cohort."""
    return popularity.by_artist(
        _build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS)
    )


def kpi_within_genre_gap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the popularity gap between recognized and other artists per genre family, plus a pooled gap."""
    return popularity.within_genre_gap(_build_mart(spark, data_dir, warehouse_dir))


def kpi_dedupe_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how deduplicating songs affects the mean popularity of recognized and other artists."""
    return popularity.dedupe_impact(
        _build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS)
    )


def recognition_rank_test(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test whether recognized artists are more popular, using medians, a Mann-Whitney U test and Cliff's delta."""
    return popularity.rank_test(
        _build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS)
    )


def bootstrap_median_gap(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    resamples: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the median popularity gap between recognized and other artists."""
    return popularity.recognition_stats(
        _build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS), resamples, seed
    ).select(
        *popularity.COHORT_KEYS,
        "n_recognized",
        "n_other",
        "median_gap",
        "ci_lower",
        "ci_upper",
    )


def approx_cohort_quartiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute approximate quartiles of artist popularity per cohort for box plots."""
    return popularity.estimate_quartiles(
        _build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS)
    )


def kpi_awards_by_dominant_genre(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count awards by the artist's dominant genre family, in total and per 100 artists."""
    return winners.by_dominant_genre(
        _build_mart(spark, data_dir, warehouse_dir, GENRE_LOOKUPS)
    )


def kpi_genre_category_heatmap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate the winners' genre families against award category families."""
    return winners.genre_category_heatmap(_build_mart(spark, data_dir, warehouse_dir))


def kpi_decade_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize award volume, coverage and the awarded artists' audio features per decade."""
    return winners.decade_profile(
        _build_mart(spark, data_dir, warehouse_dir, NO_LOOKUPS, AUDIO_INPUT_COLUMNS)
    )


def kpi_top_performers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank catalogue artists by their number of performing awards, keeping ties."""
    return winners.top_performers(
        _build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS, ARTIST_INPUT_COLUMNS)
    )


def kpi_top_artists_by_tier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank artists by award count within each tier, including craft awards."""
    return winners.top_artists_by_tier(
        _build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS, ARTIST_INPUT_COLUMNS)
    )


def top_awarded_missing_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most awarded credits with no matching artist, to identify gaps in the catalogue."""
    integration = Integration(
        Sources.read(spark, data_dir, NO_LOOKUPS),
        ARTIST_INPUT_COLUMNS,
        award_texts=False,
    )
    return winners.top_missing_artists(
        integration.linked_awards, integration.performers
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's distance to the nearest recognized artist in the collaboration graph."""
    integration = Integration(
        Sources.read(spark, data_dir, TIER_LOOKUPS),
        ARTIST_INPUT_COLUMNS,
        award_texts=False,
    )
    return collaborations.compute_collaboration_distance(
        integration.performers, integration.award_artists
    )


def awards_breakdown(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count awards by decade, category family, genre family and match method."""
    return coverage.breakdown(_build_mart(spark, data_dir, warehouse_dir))


def warehouse_funnels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report award and track row counts at each successive grain."""
    return coverage.funnels(_build_mart(spark, data_dir, warehouse_dir, TIER_LOOKUPS))


def dashboard_measures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the reporting ratios for each category family."""
    if warehouse_dir:
        return coverage.compute_ratio_measures(
            _awards(spark, data_dir, warehouse_dir, TIER_LOOKUPS)
        )
    awards_df = Integration(
        Sources.read(spark, data_dir, TIER_LOOKUPS), SONG_INPUT_COLUMNS
    ).awards
    return coverage.compute_ratio_measures(with_artist_id(awards_df))


def dashboard_chart_query(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    request: ChartRequest | Mapping[str, Any] = dashboards.POPULARITY_BY_GENRE,
) -> DataFrame:
    """Run a chart query. Defaults to the popularity of recognized and other artists in the largest genres."""
    chart_request = (
        request if isinstance(request, ChartRequest) else ChartRequest(**request)
    )
    if chart_request.dataset not in dashboards.DATASETS:
        raise ValueError(
            f"unknown dataset {chart_request.dataset}; choose from {', '.join(sorted(dashboards.DATASETS))}"
        )
    dataset_df = dashboards.DATASETS[chart_request.dataset](
        _build_mart(spark, data_dir, warehouse_dir, ALL_LOOKUPS, AUDIO_INPUT_COLUMNS)
    )
    return chart_request.answer(dashboards.with_filter_aliases(dataset_df))


def refresh_dashboard_charts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Refresh every chart on the three dashboards using the given filters."""
    return dashboards.refresh(
        *get_star_and_log(spark, data_dir, warehouse_dir), filters
    )


def export_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export every KPI and the recognition statistics as CSV from a single snapshot of the star schema."""
    star = (
        loaded_star(spark, warehouse_dir)
        if warehouse_dir
        else scratch_star(spark, data_dir)
    )
    row_counts = export.export_kpis(
        star, TableStore(output_folder(spark, output_dir) / "kpis")
    )
    return create_literal_df(
        spark, row_counts.items(), "export_name string, row_count bigint"
    )
