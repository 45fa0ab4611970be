"""Batch transform step: integrate the sources, persist the results and reconcile row counts."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.errors import ReconciliationError
from laurelink.integration import metrics
from laurelink.integration.prepared import Integration, PreparedTables
from laurelink.session import run_concurrently, create_literal_df
from laurelink.sources.store import TableStore
from laurelink.sources.tables import Sources

METRICS_REPORT = "integration_metrics.json"

TRANSFORM_DECISIONS = {
    "dropped_missing_artist": "listings without artists cannot be linked and are dropped",
    "dropped_duplicate_grain": "of repeated listings of a track in a genre, the first source row is kept",
    "dropped_no_name": "listings whose artists are mere punctuation yield no row",
    "track_rows": "a listing gives one row per performer",
    "primary_rows": "one row per song and artist is marked primary; the others stay",
    "recognized_rows": "performing awards (tiers A and B) recognize an artist; craft awards do not",
    "matched_rows": "awards are linked by name and are kept when no artist matches",
    "bridge_rows": "every matched member of a joint credit gets a bridge row",
}


@dataclass(frozen=True)
class TransformResult:
    """The stored tables, their single-row ``metrics`` and ``balance``, and the ``report`` for the batch log."""

    prepared: PreparedTables
    metrics: DataFrame
    balance: DataFrame
    report: dict[str, Any]


def _collect_as_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict() for row in df.collect()]


def transform(
    sources: Sources, store: TableStore, fuzzy: bool = False
) -> TransformResult:
    """Overwrite the ``tracks``, ``awards``, ``bridge`` and ``metrics`` tables in a single commit.

    Also writes the metrics and a summary of decisions and row counts as JSON alongside the tables.
    """
    spark = store.root.spark
    txn = store.begin()
    integration = Integration(sources, fuzzy=fuzzy)
    prepared = integration.prepare(txn.replace_all)

    balance_df = metrics.row_balance(sources, integration.nameless_listings, prepared)
    by_decade_df = prepared.awards.groupBy("decade").agg(
        F.count("*").alias("award_rows"),
        F.sum("is_matched").alias("matched_rows"),
        metrics.match_rate_pct(),
    )
    metrics_df, counts, distribution, song_stats, decade_stats = run_concurrently(
        spark,
        lambda: txn.replace("metrics", metrics.integration_metrics(prepared)),
        balance_df.first,
        lambda: _collect_as_dicts(metrics.match_distribution(prepared.awards)),
        metrics.song_confirmation(prepared.awards).first,
        lambda: sorted(
            _collect_as_dicts(by_decade_df), key=lambda record: record["decade"]
        ),
    )
    if counts.award_rows != counts.raw_awards:
        raise ReconciliationError(
            f"{counts.raw_awards} awards were read but {counts.award_rows} prepared"
        )

    report = {
        **metrics_df.first().asDict(),
        "fuzzy_matching": fuzzy,
        "match_distribution": distribution,
        "match_rate_by_decade": decade_stats,
        "song_awards": song_stats.asDict(),
    }
    txn.folder.write_json(METRICS_REPORT, report)
    decisions = [
        {"decision": text, "measure": name, "rows": counts[name]}
        for name, text in TRANSFORM_DECISIONS.items()
    ]
    txn.folder.write_json(
        "summary.json", {"decisions": decisions, "row_balance": counts.asDict()}
    )
    txn.commit()
    return TransformResult(
        prepared,
        metrics_df,
        create_literal_df(spark, [counts], balance_df.schema),
        report,
    )
