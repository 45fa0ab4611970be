"""Jobs that profile the raw sources."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laurelink.functions.credits import award_business_key
from laurelink.integration.tracks import LISTING_GRAIN, LISTING_ID
from laurelink.operators.groups import union_all
from laurelink.profiling import columns, sources
from laurelink.sources.deliveries import load_delivered_lines
from laurelink.sources.files import write_json_report
from laurelink.sources.scratch import output_folder
from laurelink.sources.tables import Sources, read_table


def _profile_both_sources(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS source", "*"
        )
        for name in ("track_listings", "award_records")
    )


def profile_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the type, completeness and cardinality of every column in both sources."""
    profile_df = _profile_both_sources(spark, data_dir, columns.completeness)
    return write_json_report(
        profile_df, output_folder(spark, output_dir), "source_profile"
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in both sources without shuffling their values."""
    return _profile_both_sources(spark, data_dir, columns.estimated_cardinality)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the candidate keys of both sources for uniqueness by counting duplicate rows."""
    listings_df = read_table(spark, data_dir, "track_listings")
    candidate_keys = {
        "track_id": (listings_df, ["track_id"]),
        "track_and_genre": (listings_df, LISTING_GRAIN),
        "whole_listing": (listings_df, listings_df.drop(LISTING_ID).columns),
        "award_bk": (
            read_table(spark, data_dir, "award_records"),
            [award_business_key()],
        ),
    }
    return union_all(
        columns.count_duplicates(df, key_columns).selectExpr(
            f"'{name}' AS candidate", "*"
        )
        for name, (df, key_columns) in candidate_keys.items()
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent value in each award column to detect constants and placeholders."""
    return columns.find_most_frequent_values(
        read_table(spark, data_dir, "award_records").drop(
            "source_row_number", "loaded_at"
        )
    )


def profile_genre_sizes(
    spark: SparkSession, data_dir: str, top_n: int = 8
) -> DataFrame:
    """Profile genre skew: the largest and smallest genres, and the range of listing counts."""
    return columns.find_frequency_extremes(
        read_table(spark, data_dir, "track_listings"), "track_genre", top_n
    ).toDF(
        "side",
        "track_genre",
        "size_rank",
        "listings",
        "n_genres",
        "min_listings",
        "max_listings",
        "mean_listings",
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalogue's numeric columns, with exact medians."""
    return columns.summarize_numeric_columns(
        read_table(spark, data_dir, "track_listings").select(*sources.NUMERIC_COLUMNS)
    )


def profile_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that violate each range check."""
    return columns.count_condition_matches(
        read_table(spark, data_dir, "track_listings"),
        sources.RANGE_VIOLATION_CONDITIONS,
    )


def profile_award_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years with no awards and count parseable publication timestamps."""
    return sources.summarize_award_years(read_table(spark, data_dir, "award_records"))


def profile_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the two sources on artist key alone, before any matching."""
    return sources.compute_source_overlap(
        *[
            read_table(spark, data_dir, name)
            for name in ("track_listings", "award_records")
        ]
    )


def profile_dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the raw data the genre lookup table and the category rules cover."""
    return sources.compute_dictionary_coverage(Sources.read(spark, data_dir))


def detect_numeric_columns(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Infer which columns in each delivered file can be losslessly cast to a numeric type."""
    return sources.infer_numeric_file_columns(
        load_delivered_lines(spark, data_dir, "catalogue_csv", files_dir)
    )
