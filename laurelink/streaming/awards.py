"""Streaming jobs that match awards against a static catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions.times import MICROS_PER_DAY, parse_iso_timestamp, to_utc_date
from laurelink.integration.awards import CategoryRules, enrich_matches
from laurelink.integration.matching import AWARD_ID, match_awards
from laurelink.integration.prepared import build_catalogue_index
from laurelink.quality.rules import MIN_MATCH_RATE_PCT
from laurelink.sources.scratch import stage
from laurelink.sources.store import Transaction, TableStore
from laurelink.sources.tables import AWARDS_SCHEMA
from laurelink.streaming.runner import StreamJob


class MatchAwards(StreamJob):
    """Appends every award, with its match and tier, to ``matched_awards``."""

    schema, table = AWARDS_SCHEMA, "matched_awards"

    def __init__(
        self, store: TableStore, listings: DataFrame, category_rules: DataFrame
    ):
        super().__init__(store)
        self._index = stage(build_catalogue_index(listings))
        self._rules = CategoryRules(category_rules)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        matched_awards = enrich_matches(
            match_awards(batch, self._index), batch, self._rules
        ).select(
            AWARD_ID,
            "award_bk",
            "artist_key",
            "matched_keys",
            "match_method",
            "artist_source",
            "category_family",
            "recognition_tier",
        )
        txn.append(self.table, matched_awards)


class DailyCoverage(StreamJob):
    """Maintains the ``days`` table: award and match counts by UTC update date.

    Totals are stored in the table rather than in watermarked state, so late-arriving awards
    always update the totals for their event date.
    """

    schema, table = AWARDS_SCHEMA, "days"

    def __init__(self, store: TableStore, listings: DataFrame):
        super().__init__(store)
        self._index = stage(build_catalogue_index(listings))

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        event_times = batch.select(
            AWARD_ID,
            "loaded_at",
            F.coalesce(parse_iso_timestamp(F.col("updated_at")), "loaded_at").alias(
                "event_time"
            ),
        )
        counts = (
            match_awards(batch, self._index)
            .join(event_times, AWARD_ID, "left")
            .select(
                to_utc_date(F.col("event_time")).alias("event_day"),
                F.expr("1L AS award_rows"),
                F.expr(
                    f"bigint(unix_micros(loaded_at) - unix_micros(event_time) > {MICROS_PER_DAY}) AS late_rows"
                ),
                F.expr("bigint(match_method <> 'none') AS matched_rows"),
            )
        )
        if self.table in txn.base.tables:
            counts = counts.union(txn.base.read(self.table).select(counts.columns))
        daily_totals = counts.groupBy("event_day").agg(
            *[F.sum(name).alias(name) for name in counts.columns[1:]]
        )
        is_below_minimum = (
            F.col("matched_rows") * 100 < F.col("award_rows") * MIN_MATCH_RATE_PCT
        )
        txn.replace(
            self.table, daily_totals.withColumn("below_minimum", is_below_minimum)
        )
