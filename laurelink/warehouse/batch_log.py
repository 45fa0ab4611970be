"""Audit log of warehouse loads, with one row per batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions.json_members import get_integer_member
from laurelink.operators.groups import first_per_group, top_n_rows

LOG_SCHEMA = (
    "batch_id string, dag_id string, run_id string, strategy string, target_rows_before string, "
    "target_rows_after string, status string, started_at timestamp, finished_at timestamp, notes string"
)
STATUS_SUCCESS = "success"
COMMIT_ORDER = ("finished_at", "batch_id")

# Maps each report column to the table whose logged row count it shows.
ROW_COUNT_TABLES = {
    "track_rows": "fact_track_artist",
    "award_rows": "fact_award",
    "bridge_rows": "bridge_award_artist",
}


def committed(log_df: DataFrame) -> DataFrame:
    return log_df.where(F.col("status") == STATUS_SUCCESS)


def last_committed(log_df: DataFrame) -> DataFrame:
    return committed(log_df).orderBy(*map(F.desc, COMMIT_ORDER)).limit(1)


def upsert(log_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert rows into the log by ``batch_id``."""
    return log_df.join(updates_df, "batch_id", "left_anti").unionByName(updates_df)


def latest_successful_attempts(attempts_df: DataFrame) -> DataFrame:
    """Return each batch's latest successful attempt, by finish time, as a log row."""
    latest_df = first_per_group(
        committed(attempts_df),
        ["batch_id"],
        ["finished_at", "attempt_id"],
        descending=True,
    )
    return latest_df.drop("attempt_id")


def with_merge_outcome(
    merged_df: DataFrame, log_df: DataFrame, attempts_df: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column marking each merged log row as 'inserted', 'updated' or 'kept'."""
    sources_df = log_df.selectExpr("batch_id", "true AS logged").union(
        committed(attempts_df).selectExpr("batch_id", "false")
    )
    outcome_expr = "CASE WHEN every(logged) THEN 'kept' WHEN any(logged) THEN 'updated' ELSE 'inserted' END AS outcome"
    return merged_df.join(
        sources_df.groupBy("batch_id").agg(F.expr(outcome_expr)), "batch_id"
    )


def with_row_counts(log_df: DataFrame) -> DataFrame:
    """Add the logged row counts of the fact and bridge tables. Missing or non-integer counts become null."""
    counts_json = F.col("target_rows_after")
    return log_df.withColumns(
        {
            column: get_integer_member(counts_json, table)
            for column, table in ROW_COUNT_TABLES.items()
        }
    )


def recent_batches(log_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently started loads and their row counts, regardless of status."""
    latest_df = with_row_counts(
        top_n_rows(log_df, [F.desc("started_at"), F.desc("batch_id")], limit, "recency")
    )
    report_df = latest_df.select(
        "recency",
        "batch_id",
        "dag_id",
        "run_id",
        "status",
        "started_at",
        *ROW_COUNT_TABLES
    )
    return report_df.fillna(0, list(ROW_COUNT_TABLES))
