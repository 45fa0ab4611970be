"""KPI registry and CSV export."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from laurelink.analytics import coverage, popularity, winners
from laurelink.analytics.mart import Mart, StarMart
from laurelink.operators.groups import parse_sort_order
from laurelink.session import map_concurrently
from laurelink.sources.csv_files import read_csv
from laurelink.sources.files import Folder
from laurelink.sources.store import TableStore
from laurelink.warehouse.star import Star

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Kpi:
    """A KPI's compute function and the sort order of its export."""

    compute: Callable[[Mart], DataFrame]
    order: Sequence[str]


KPIS = {
    "recognition_stats": Kpi(popularity.recognition_stats, popularity.COHORT_KEYS),
    "kpi_popularity_by_recognition": Kpi(
        popularity.by_recognition, (*popularity.COHORT_KEYS, "-is_recognized")
    ),
    "kpi_artist_popularity": Kpi(
        popularity.by_artist, (*popularity.COHORT_KEYS, "artist_key")
    ),
    "kpi_within_genre_gap": Kpi(popularity.within_genre_gap, ("-gap", "genre_family")),
    "kpi_dedupe_impact": Kpi(
        popularity.dedupe_impact, ("dedupe_status", "-is_recognized")
    ),
    "kpi_awards_by_dominant_genre": Kpi(
        winners.by_dominant_genre, ("-awards", "dominant_genre_family")
    ),
    "kpi_genre_category_heatmap": Kpi(
        winners.genre_category_heatmap, ("dominant_genre_family", "category_family")
    ),
    "kpi_decade_profile": Kpi(winners.decade_profile, ("decade",)),
    "kpi_top_performers": Kpi(winners.top_performers, ("award_rank", "artist_key")),
    "kpi_top_artists_by_tier": Kpi(
        winners.top_artists_by_tier, ("award_rank", "artist_key", "recognition_tier")
    ),
    "kpi_integration_coverage": Kpi(
        lambda mart: coverage.overall(mart.awards), ("award_rows",)
    ),
    "kpi_coverage_by_method": Kpi(
        lambda mart: coverage.coverage_by_method(mart.awards),
        ("-award_rows", "match_method"),
    ),
    "kpi_coverage_by_tier": Kpi(
        lambda mart: coverage.coverage_by_tier(mart.awards),
        ("recognition_tier", "match_method"),
    ),
    "kpi_coverage_by_decade": Kpi(
        lambda mart: coverage.coverage_by_decade(mart.awards), ("decade",)
    ),
    "kpi_awards_per_year": Kpi(
        lambda mart: coverage.award_trend(mart.awards, "year"), ("year",)
    ),
    "kpi_awards_by_family_decade": Kpi(
        lambda mart: coverage.awards_by_family_and_decade(mart.awards),
        ("decade", "category_family"),
    ),
}


def export_kpis(star: Star, store: TableStore) -> dict[str, int]:
    """Atomically replace all KPI exports and return the row count read back from each.

    Each export is globally sorted; a large one spans multiple part files, ordered by file name.
    A ``summary.json`` written alongside them lists each export's location, row count and preview rows.
    """
    mart = StarMart(star).for_many_readers()
    transaction = store.begin()

    def export_kpi(name: str) -> dict[str, Any]:
        exported_df = transaction.replace(
            name,
            KPIS[name].compute(mart).orderBy(*parse_sort_order(KPIS[name].order)),
            "csv",
        )
        preview = read_first_rows(transaction.folder / name, exported_df.schema)
        row_count = (
            exported_df.count() if len(preview) == PREVIEW_ROWS else len(preview)
        )
        return {
            "location": (transaction.folder / name).path,
            "row_count": row_count,
            "preview": preview,
        }

    summary = map_concurrently(store.root.spark, export_kpi, KPIS)
    transaction.folder.write_json("summary.json", summary)
    transaction.commit()
    return {name: entry["row_count"] for name, entry in summary.items()}


def read_first_rows(
    export_dir: Folder, schema: StructType, size: int = PREVIEW_ROWS
) -> list[dict[str, Any]]:
    """Read the first ``size`` rows of an export without scanning the rest."""
    rows = []
    for part_file in sorted(
        name for name in export_dir.names() if name.startswith("part-")
    ):
        rows += read_csv(export_dir.spark, (export_dir / part_file).path, schema).take(
            size - len(rows)
        )
        if len(rows) == size:
            break
    return [row.asDict() for row in rows]
