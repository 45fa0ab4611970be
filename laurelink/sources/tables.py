"""Schemas, readers and schema validation for the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from laurelink.errors import SourceContractError
from laurelink.session import run_concurrently


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType([StructField(name, dtype()) for name, dtype in columns.items()])


LISTINGS_SCHEMA = _build_schema(
    track_id=StringType,
    artists=StringType,
    album_name=StringType,
    track_name=StringType,
    popularity=IntegerType,
    duration_ms=LongType,
    explicit=BooleanType,
    danceability=DoubleType,
    energy=DoubleType,
    valence=DoubleType,
    acousticness=DoubleType,
    speechiness=DoubleType,
    liveness=DoubleType,
    loudness=DoubleType,
    tempo=DoubleType,
    track_genre=StringType,
    key=IntegerType,
    mode=IntegerType,
    instrumentalness=DoubleType,
    time_signature=IntegerType,
    source_row_index=LongType,
)

AWARDS_SCHEMA = _build_schema(
    source_row_number=LongType,
    year=IntegerType,
    title=StringType,
    published_at=StringType,
    updated_at=StringType,
    category=StringType,
    nominee=StringType,
    artist=StringType,
    workers=StringType,
    img=StringType,
    winner=BooleanType,
    loaded_at=TimestampType,
)

# Delivered CSV files, unparsed: one row per record, with the header at line_no 0.
DELIVERED_LINES_SCHEMA = _build_schema(
    line_id=LongType,
    file_name=StringType,
    line_no=LongType,
    line_text=StringType,
    received_at=TimestampType,
)

AUDIO_FEATURES = ("danceability", "energy", "valence", "acousticness", "speechiness")

# Valid year range for award records.
FIRST_AWARD_YEAR = 1958
LAST_AWARD_YEAR = 2100

# Lookup tables a job can load: for genre families, for category families and recognition tiers, both or none.
GENRE_LOOKUPS = ("genre_families",)
TIER_LOOKUPS = ("category_rules",)
ALL_LOOKUPS = (*GENRE_LOOKUPS, *TIER_LOOKUPS)
NO_LOOKUPS = ()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. If any are missing, raise an error listing them all."""
    if missing_columns := sorted(set(schema.names) - set(df.columns)):
        raise SourceContractError(
            f"{source_name} lacks the required columns {', '.join(missing_columns)}"
        )
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SourceContractError(
            f"{source_name} has a column of the wrong type: {error.getMessage()}"
        ) from error


def missing_as_null(df: DataFrame) -> DataFrame:
    """Convert empty strings and NaN to null. Other values are preserved: 'N/A' is a valid artist name."""
    null_markers = {"string": "''", "double": "double('NaN')"}
    return df.selectExpr(
        *[
            (
                f"if(`{name}` = {null_markers[dtype]}, NULL, `{name}`) AS `{name}`"
                if dtype in null_markers
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        ]
    )


@dataclass(frozen=True)
class Sources:
    """The two raw source tables and the lookup tables a job needs to classify them."""

    listings: DataFrame
    awards: DataFrame
    genre_families: DataFrame | None = None
    category_rules: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        lookup_names: Sequence[str] = ALL_LOOKUPS,
    ) -> "Sources":
        names = ("track_listings", "award_records", *lookup_names)
        listings, awards, *lookups = run_concurrently(
            spark, *[partial(read_table, spark, data_dir, name) for name in names]
        )
        return cls(listings, awards, **dict(zip(lookup_names, lookups, strict=True)))
