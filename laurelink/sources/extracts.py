"""Raw extracts: the contract columns of each source, with values unchanged."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurelink.functions.numbers import millis_to_minutes
from laurelink.sources.tables import (
    AWARDS_SCHEMA,
    LISTINGS_SCHEMA,
    conform_to_schema,
    missing_as_null,
)

CATALOGUE_EXTRACT_COLUMNS = (*LISTINGS_SCHEMA.names, "duration_min")
REQUIRED_LISTING_COLUMNS = tuple(
    name for name in LISTINGS_SCHEMA.names if name != "source_row_index"
)
AWARD_EXTRACT_COLUMNS = (
    "year",
    "title",
    "published_at",
    "updated_at",
    "category",
    "nominee",
    "artist",
    "workers",
    "winner",
)


def with_duration_minutes(listings: DataFrame) -> DataFrame:
    return listings.withColumn("duration_min", millis_to_minutes(F.col("duration_ms")))


def catalogue_extract(listings: DataFrame) -> DataFrame:
    """Return the listings with the columns in ``CATALOGUE_EXTRACT_COLUMNS``."""
    return with_duration_minutes(
        conform_to_schema(listings, LISTINGS_SCHEMA, "the catalogue")
    )


def award_extract(award_records: DataFrame, *provenance_columns: str) -> DataFrame:
    """Select any ``provenance_columns`` followed by the nine contract columns, converting empty strings to null."""
    schema = StructType(
        [AWARDS_SCHEMA[name] for name in (*provenance_columns, *AWARD_EXTRACT_COLUMNS)]
    )
    return missing_as_null(conform_to_schema(award_records, schema, "the award source"))


def with_winner_text(extract: DataFrame) -> DataFrame:
    """Format ``winner`` as 'True' or 'False' to match the CSV extract."""
    return extract.withColumn(
        "winner",
        F.expr("CASE WHEN winner THEN 'True' WHEN NOT winner THEN 'False' END"),
    )


def read_award_database(
    spark: SparkSession,
    url: str,
    table: str = "award_records",
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read the award source table over JDBC in parallel, partitioned by primary key range."""
    key = "source_row_number"
    jdbc_props = dict(properties or {})
    bounds_query = f"(SELECT min({key}) AS low, max({key}) AS high FROM {table}) bounds"
    min_key, max_key = spark.read.jdbc(url, bounds_query, properties=jdbc_props).first()
    return spark.read.jdbc(
        url,
        table,
        key,
        min_key or 0,
        (max_key or 0) + 1,
        connections,
        properties=jdbc_props,
    )
