"""Profiles that are specific to the catalogue, the award register and the delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions import names
from laurelink.functions.categories import OTHER_FAMILY
from laurelink.functions.numbers import DECIMAL_PATTERN, metric_pct
from laurelink.functions.times import parse_iso_timestamp
from laurelink.integration.awards import CategoryRules
from laurelink.sources.deliveries import file_headers, parse_records
from laurelink.sources.scratch import stage
from laurelink.sources.tables import (
    AUDIO_FEATURES,
    FIRST_AWARD_YEAR,
    LAST_AWARD_YEAR,
    Sources,
)

NUMERIC_COLUMNS = (
    "popularity",
    "duration_ms",
    *AUDIO_FEATURES,
    "liveness",
    "loudness",
    "tempo",
    "key",
    "mode",
    "time_signature",
)

RANGE_VIOLATION_CONDITIONS = {
    "popularity_negative": "popularity < 0",
    "popularity_over_100": "popularity > 100",
    "duration_not_positive": "duration_ms <= 0",
    "duration_over_10_min": "duration_ms > 600000",
    "duration_over_1_hour": "duration_ms > 3600000",
    "loudness_positive": "loudness > 0 AND NOT isnan(loudness)",
    "loudness_under_60": "loudness < -60",
    "tempo_not_positive": "tempo <= 0",
    "time_signature_zero": "time_signature = 0",
    "energy_not_in_range": "energy IS NULL OR energy NOT BETWEEN 0 AND 1",
}


def summarize_award_years(award_records: DataFrame) -> DataFrame:
    """Count awards and parseable timestamps for every year from the first to the last valid year in the data."""
    counts = (
        award_records.where(F.col("year").between(FIRST_AWARD_YEAR, LAST_AWARD_YEAR))
        .groupBy("year")
        .agg(
            F.count("*").alias("award_rows"),
            F.count(parse_iso_timestamp(F.col("published_at"))).alias(
                "published_readable"
            ),
            F.count(parse_iso_timestamp(F.col("updated_at"))).alias("updated_readable"),
        )
    )
    years = counts.selectExpr("sequence(min(year), max(year)) AS years").selectExpr(
        "explode(years) AS year"
    )
    return (
        years.join(counts, "year", "left")
        .fillna(0)
        .selectExpr(
            "year",
            "award_rows",
            "award_rows = 0 AS is_gap",
            "published_readable",
            "updated_readable",
        )
    )


def compute_source_overlap(listings: DataFrame, award_records: DataFrame) -> DataFrame:
    """Return a one-row summary of source overlap on exact artist keys, with unmatched awards counted by reason."""
    listing_artists = listings.selectExpr(
        "explode(split(artists, ';')) AS name", "true AS listed", "0L AS awards"
    )
    award_artists = award_records.selectExpr(
        "artist AS name", "false AS listed", "1L AS awards"
    )
    agg_exprs = [F.max("listed").alias("listed"), F.sum("awards").alias("awards")]
    key_stats = (
        listing_artists.union(award_artists)
        .groupBy("name")
        .agg(*agg_exprs)
        .withColumn("key", names.artist_key(F.col("name")))
        .groupBy("key")
        .agg(*agg_exprs, F.expr("sum(if(name <> '', 0, awards)) AS uncredited"))
    )
    counts = key_stats.selectExpr(
        "count(key) FILTER (WHERE listed) AS catalogue_keys",
        "count(key) FILTER (WHERE awards > 0) AS award_keys",
        "count(key) FILTER (WHERE listed AND awards > 0) AS shared_keys",
        "nvl(sum(awards), 0) AS award_rows",
        "nvl(sum(uncredited), 0) AS rows_without_credit",
        "nvl(sum(awards) FILTER (WHERE listed AND key IS NOT NULL), 0) AS rows_matched",
    )
    matched_count = F.col("rows_matched")
    credited_count = F.expr("award_rows - rows_without_credit")
    return counts.withColumns(
        {
            "rows_without_overlap": credited_count - matched_count,
            "matched_pct_of_credited": metric_pct(matched_count, credited_count),
            "matched_pct_of_all": metric_pct(matched_count, F.col("award_rows")),
        }
    )


def _aggregate_coverage(
    lookup_name: str, counts: DataFrame, column: str, mapped_condition: str
) -> DataFrame:
    return counts.selectExpr(
        f"'{lookup_name}' AS dictionary",
        f"count(DISTINCT {column}) AS distinct_values",
        f"count(DISTINCT {column}) FILTER (WHERE {mapped_condition}) AS mapped_values",
        "nvl(sum(count), 0) AS total_rows",
        f"nvl(sum(count) FILTER (WHERE {mapped_condition}), 0) AS mapped_rows",
    )


def compute_dictionary_coverage(sources: Sources) -> DataFrame:
    """Count the distinct values and rows mapped by the genre and category lookup tables."""
    genres = sources.listings.groupBy(F.col("track_genre").alias("genre")).count()
    categories = CategoryRules(sources.category_rules).classify(
        sources.awards.groupBy("category").count()
    )
    genre_coverage = _aggregate_coverage(
        "genre",
        genres.join(sources.genre_families, "genre", "left"),
        "genre",
        "family IS NOT NULL",
    )
    category_coverage = _aggregate_coverage(
        "category", categories, "category_clean", f"category_family <> '{OTHER_FAMILY}'"
    )
    return genre_coverage.union(category_coverage).withColumns(
        {
            "mapped_values_pct": metric_pct(
                F.col("mapped_values"), F.col("distinct_values")
            ),
            "mapped_rows_pct": metric_pct(F.col("mapped_rows"), F.col("total_rows")),
        }
    )


def infer_numeric_file_columns(lines: DataFrame) -> DataFrame:
    """Infer whether each column of each delivered file is numeric and, if so, report its range."""
    headers = stage(file_headers(lines).select("file_name", "header"))
    numeric_value = F.when(
        F.col("field").rlike(DECIMAL_PATTERN), F.col("field").cast("double")
    )
    metrics = (
        parse_records(lines, headers)
        .where("problem IS NULL")
        .selectExpr("file_name", "posexplode(fields) AS (place, field)")
        .where("field <> ''")
        .withColumn("number", numeric_value)
        .groupBy("file_name", "place")
        .agg(
            F.count("*").alias("n_values"),
            F.count("number").alias("n_numeric"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
    )
    columns = headers.selectExpr(
        "file_name", "posexplode(header) AS (place, column_name)"
    )
    return (
        columns.join(metrics, ["file_name", "place"], "left")
        .fillna(0, ["n_values", "n_numeric"])
        .selectExpr(
            "file_name",
            "place + 1 AS column_no",
            "column_name",
            "n_values",
            "n_numeric",
            "n_values = n_numeric AS is_numeric",
            "if(n_values = n_numeric, low, NULL) AS min_value",
            "if(n_values = n_numeric, high, NULL) AS max_value",
        )
    )
