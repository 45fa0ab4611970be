"""Build batch sources from deliveries: upsert listings and quarantine rows that would fail the load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions.credits import award_business_key
from laurelink.integration.matching import AWARD_ID
from laurelink.integration.tracks import (
    LISTING_GRAIN,
    LISTING_ID,
    deduplicate_listings,
    with_genre_family,
)
from laurelink.operators.groups import first_per_group
from laurelink.operators.lookup import lookup
from laurelink.operators.ordering import add_row_numbers_by_id, add_row_numbers
from laurelink.operators.repeats import split_shared_key_candidates
from laurelink.sources.store import TableStore
from laurelink.sources.tables import LISTINGS_SCHEMA

LISTING_DETAIL_COLUMNS = tuple(
    name
    for name in LISTINGS_SCHEMA.names
    if name not in (LISTING_ID, *LISTING_GRAIN, "artists")
)


def build_base_catalogue(listings: DataFrame) -> DataFrame:
    """Build the initial catalogue from the deduplicated listings, before any delivery is applied."""
    lineage_exprs = (
        "timestamp(NULL) AS received_at",
        "string(NULL) AS file_name",
        "bigint(NULL) AS line_no",
    )
    return deduplicate_listings(listings, *LISTING_DETAIL_COLUMNS).selectExpr(
        *LISTINGS_SCHEMA.names, *lineage_exprs, "'kept' AS outcome"
    )


def merge_listings(catalogue: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge to one row per track and genre, preferring the latest delivery, then greatest file name, then first line.

    ``outcome`` marks the row as 'kept', 'updated' or 'inserted' relative to ``build_base_catalogue``.
    """
    combined = catalogue.unionByName(delivered.withColumn("outcome", F.lit("inserted")))
    recency_order = ["received_at", "file_name", -F.col("line_no")]
    was_listed = F.expr("any(outcome <> 'inserted')")
    latest = first_per_group(
        combined,
        LISTING_GRAIN,
        recency_order,
        descending=True,
        totals={"was_listed": was_listed},
    )
    outcome = F.expr("if(was_listed AND outcome = 'inserted', 'updated', outcome)")
    return latest.withColumn("outcome", outcome).select(catalogue.columns)


def upsert_catalogue(listings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered listings into the base catalogue. Listings unaffected by a delivery skip the merge shuffle."""
    candidates, unchanged = split_shared_key_candidates(
        build_base_catalogue(listings), LISTING_GRAIN, delivered
    )
    return merge_listings(candidates, delivered).unionByName(unchanged)


def renumber_listings(listings: DataFrame) -> DataFrame:
    """Reassign row indexes in source order, since indexes from multiple files may be duplicated or missing."""
    lineage_columns = [
        name for name in ("file_name", "line_no") if name in listings.columns
    ]
    is_base = F.expr(
        " AND ".join(["true", *[f"{name} IS NULL" for name in lineage_columns]])
    )
    base_listings = listings.where(is_base)
    delivered = add_row_numbers(
        listings.where(~is_base), [*lineage_columns, LISTING_ID], "place"
    )
    numbered = add_row_numbers_by_id(base_listings, LISTING_ID, "place").unionByName(
        delivered.withColumn("place", F.col("place") + base_listings.count())
    )
    return numbered.withColumn(LISTING_ID, F.col("place") - 1).drop("place")


def combine_awards(existing: DataFrame, imported: DataFrame) -> DataFrame:
    """Append the imported awards to the existing ones and reassign sequential IDs."""
    combined = existing.withColumn("source", F.lit(0)).unionByName(
        imported.withColumn("source", F.lit(1)), True
    )
    return (
        add_row_numbers(combined, ["source", AWARD_ID], "place")
        .withColumn(AWARD_ID, F.col("place"))
        .drop("source", "place")
    )


def with_award_reject_reason(awards: DataFrame) -> DataFrame:
    """Add a ``reason`` to awards the warehouse would reject for duplicating an earlier row's business key."""
    keyed_awards = awards.withColumn("award_bk", award_business_key())
    key_stats = keyed_awards.groupBy("award_bk").agg(
        F.min(AWARD_ID).alias("first_id"), F.count("*").alias("copies")
    )
    reason = (
        f"if({AWARD_ID} > first_id, concat('repeats award ', first_id), NULL) AS reason"
    )
    return lookup(
        keyed_awards, {"award_bk": key_stats.where("copies > 1")}, [AWARD_ID]
    ).selectExpr(*awards.columns, reason)


def with_listing_reject_reason(
    listings: DataFrame, genre_families: DataFrame
) -> DataFrame:
    """Add a ``reason`` to listings whose popularity or genre would fail the quality gates or the warehouse load."""
    reason = (
        F.when(F.col("popularity").isNull(), "no popularity")
        .when(F.col("track_genre").isNull(), "no genre")
        .when(F.col("genre_family").isNull(), "genre not in the dictionary")
    )
    return with_genre_family(listings, genre_families, default=None).select(
        *listings.columns, reason.alias("reason")
    )


def quarantine(df: DataFrame, store: TableStore, table_name: str) -> int:
    """Write rows with a ``reason`` to ``quarantined`` and the rest to ``table_name``; return the quarantined count."""
    transaction = store.begin()
    tables = {
        table_name: df.where("reason IS NULL").drop("reason"),
        "quarantined": df.where("reason IS NOT NULL"),
    }
    stored_tables = transaction.replace_all(tables)
    transaction.commit()
    return stored_tables["quarantined"].count()
