"""Detect match rate regressions between consecutive committed batches."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from laurelink.functions.json_members import has_member, get_number_member
from laurelink.operators.ordering import with_previous_value
from laurelink.quality.rules import MIN_MATCH_RATE_PCT
from laurelink.warehouse.batch_log import COMMIT_ORDER, committed, last_committed

MAX_RATE_DROP = 0.02


def _with_logged_rate(batch_log: DataFrame) -> DataFrame:
    """Extract each batch's match rate from its JSON notes as a fraction.

    The rate may be logged under either of two keys, as a percentage or a fraction.
    """
    notes = F.col("notes")
    logged_rate = F.when(
        has_member(notes, "match_rate_pct"), get_number_member(notes, "match_rate_pct")
    ).otherwise(get_number_member(notes, "award_match_rate_pct"))
    return batch_log.select(*COMMIT_ORDER, logged_rate.alias("rate")).withColumn(
        "rate", F.expr("if(rate > 1, rate / 100, rate)")
    )


def _flag_regressions(rates: DataFrame, is_current: bool) -> DataFrame:
    return rates.selectExpr(
        f"{is_current} AS is_current",
        "batch_id",
        "rate",
        "previous_rate",
        "previous_rate - rate AS rate_drop",
        f"nvl(rate < {MIN_MATCH_RATE_PCT / 100}D, false) AS below_minimum",
        f"nvl(previous_rate - rate > {MAX_RATE_DROP}D, false) AS dropped",
    ).withColumn("severity", F.expr("if(below_minimum OR dropped, 'warning', 'pass')"))


def check_logged_regressions(batch_log: DataFrame) -> DataFrame:
    """Compare each committed batch's match rate with that of the previous committed batch."""
    return _flag_regressions(
        with_previous_value(
            _with_logged_rate(committed(batch_log)),
            COMMIT_ORDER,
            "rate",
            "previous_rate",
        ),
        False,
    )


def check_current_regression(
    metrics: DataFrame, batch_log: DataFrame, batch_id: str
) -> DataFrame:
    """Compare the current run's ``match_rate_pct`` with that of the last committed batch."""
    previous_batch = _with_logged_rate(last_committed(batch_log)).first() or Row(
        rate=None
    )
    rates = metrics.select(
        F.lit(batch_id).alias("batch_id"),
        (F.col("match_rate_pct") / 100).alias("rate"),
        F.lit(previous_batch.rate).cast("double").alias("previous_rate"),
    )
    return _flag_regressions(rates, True)
