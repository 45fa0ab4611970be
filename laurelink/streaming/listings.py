"""Streaming jobs for catalogue listings and delivered catalogue files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.integration.deliveries import (
    LISTING_DETAIL_COLUMNS,
    merge_listings,
    build_base_catalogue,
)
from laurelink.integration.tracks import (
    LISTING_GRAIN,
    LISTING_ID,
    filter_credited_listings,
)
from laurelink.operators.groups import first_per_group
from laurelink.quality.checks import evaluate_row_checks
from laurelink.quality.deliveries import gate_files
from laurelink.quality.rules import LISTING_CHECKS
from laurelink.session import create_literal_df
from laurelink.sources.store import Transaction, TableStore
from laurelink.sources.tables import (
    DELIVERED_LINES_SCHEMA,
    LISTINGS_SCHEMA,
    missing_as_null,
)
from laurelink.streaming.runner import StreamJob, upsert


class DedupeListings(StreamJob):
    """Deduplicates ``listings`` by track and genre, keeping the first source row regardless of arrival order."""

    schema, table = LISTINGS_SCHEMA, "listings"

    def __init__(self, store: TableStore):
        super().__init__(store)
        if self.table not in store.snapshot().tables:
            store.publish(
                self.table,
                self.prepare(create_literal_df(self.spark, [], LISTINGS_SCHEMA)),
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_credited_listings(stream, *LISTING_DETAIL_COLUMNS).selectExpr(
            "*", "1L AS copies"
        )

    @staticmethod
    def _merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(incoming_df)
        return first_per_group(
            combined_df, LISTING_GRAIN, [LISTING_ID], totals={"copies": F.sum("copies")}
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        upsert(txn, self.table, batch, LISTING_GRAIN, self._merge)


class RawQualityGate(StreamJob):
    """Maintains ``checks``: cumulative raw catalogue check results, written as JSON on each batch for auditing."""

    schema, table = LISTINGS_SCHEMA, "checks"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return evaluate_row_checks(missing_as_null(stream), LISTING_CHECKS)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        txn.replace(self.table, batch, "json")


class MergeDeliveries(StreamJob):
    """Validates incoming files, records their ``verdicts`` and upserts the accepted records into ``catalogue``.

    All records of a file must arrive in the same micro-batch. The latest delivery for each track
    and genre is kept, regardless of arrival order.
    """

    schema, table = DELIVERED_LINES_SCHEMA, "catalogue"

    def __init__(self, store: TableStore, listings: DataFrame):
        """Seed the catalogue table with the deduplicated ``listings`` unless it already exists."""
        super().__init__(store)
        if self.table not in store.snapshot().tables:
            store.publish(self.table, build_base_catalogue(listings))

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        verdicts, accepted_records = gate_files(batch)
        txn.append("verdicts", verdicts)
        upsert(txn, self.table, accepted_records, LISTING_GRAIN, merge_listings)
