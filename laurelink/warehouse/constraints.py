"""Validate the unique, not-null, domain and foreign key constraints that a database would enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.errors import ConstraintError
from laurelink.operators.groups import union_all
from laurelink.operators.lookup import lookup
from laurelink.quality.checks import (
    Between,
    Check,
    InSet,
    NotNull,
    Unique,
    evaluate_checks,
)
from laurelink.sources.tables import FIRST_AWARD_YEAR, LAST_AWARD_YEAR
from laurelink.warehouse.star import AWARD_FLAGS, TRACK_FLAGS, Star


def _targets(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag_column, F.lit(True))


def _are_binary(flags: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"nvl({name} IN (0, 1), false)" for name in flags))


def _count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return evaluate_checks(df, checks).selectExpr(
        "check_id AS constraint_name",
        "element_count AS rows_checked",
        "unexpected_count AS violations",
    )


def _foreign_key_violations(
    constraint_name: str,
    df: DataFrame,
    reference_df: DataFrame,
    join_key: str,
    offends: str = "found IS NULL",
) -> DataFrame:
    """Count violations based on whether each key is ``found`` in the reference table, aggregating before the join."""
    counts_df = (
        df.groupBy(join_key)
        .count()
        .join(_targets(reference_df, join_key, "found"), join_key, "left")
    )
    return counts_df.selectExpr(
        f"'{constraint_name}' AS constraint_name",
        "nvl(sum(count), 0) AS rows_checked",
        f"nvl(sum(count) FILTER (WHERE {offends}), 0) AS violations",
    )


def _track_violations(star: Star) -> DataFrame:
    fact_df = star.fact_track_artist
    checks = [
        NotNull("track_id_filled", "track_id"),
        NotNull("popularity_filled", "popularity"),
        InSet("track_flags", "flags", [True]),
        Unique("track_grain_unique", ("track_id", "genre_sk", "artist_sk")),
    ]
    return union_all(
        [
            _count_violations(
                fact_df.withColumn("flags", _are_binary(TRACK_FLAGS)), checks
            ),
            _foreign_key_violations(
                "track_artist_reference", fact_df, star.dim_artist, "artist_sk"
            ),
            _foreign_key_violations(
                "track_genre_reference", fact_df, star.dim_genre, "genre_sk"
            ),
        ]
    )


def _award_violations(star: Star) -> DataFrame:
    fact_df = star.fact_award
    empty_category_df = star.dim_award_category.where("category = ''")
    checks = [
        Between("award_year_range", "year_sk", FIRST_AWARD_YEAR, LAST_AWARD_YEAR),
        InSet("award_flags", "flags", [True]),
        Unique("award_bk_unique", ["award_bk"]),
    ]
    is_orphan = "found IS NULL AND artist_sk IS NOT NULL"
    return union_all(
        [
            _count_violations(
                fact_df.withColumn("flags", _are_binary(AWARD_FLAGS)), checks
            ),
            _foreign_key_violations(
                "award_category_filled",
                fact_df,
                empty_category_df,
                "category_sk",
                offends="found",
            ),
            _foreign_key_violations(
                "award_artist_reference",
                fact_df,
                star.dim_artist,
                "artist_sk",
                offends=is_orphan,
            ),
        ]
    )


def bridge_violations(
    bridge_df: DataFrame, awards_df: DataFrame, artists_df: DataFrame
) -> DataFrame:
    """Return the subset of ``star_violations`` that applies to the bridge table."""
    references = {
        "award_sk": _targets(awards_df, "award_sk", "award_found"),
        "artist_sk": _targets(artists_df, "artist_sk", "artist_found"),
    }
    key_columns = ("award_sk", "artist_sk")
    joined_df = lookup(bridge_df, references, key_columns).withColumn(
        "found", F.expr("award_found AND artist_found")
    )
    return _count_violations(joined_df, [NotNull("bridge_references", "found")]).union(
        _count_violations(bridge_df, [Unique("bridge_pair_unique", key_columns)])
    )


def star_violations(star: Star) -> DataFrame:
    """Return one row per constraint with its ``rows_checked`` and ``violations`` counts."""
    return union_all(
        [
            _count_violations(
                star.dim_artist, [Unique("artist_key_unique", ["artist_key"])]
            ),
            _track_violations(star),
            _award_violations(star),
            bridge_violations(
                star.bridge_award_artist, star.fact_award, star.dim_artist
            ),
        ]
    )


def require_no_violations(violations_df: DataFrame) -> None:
    """Raise a ``ConstraintError`` listing all violated constraints, if there are any."""
    failures = sorted(
        f"{row.constraint_name} ({row.violations} rows)"
        for row in violations_df.collect()
        if row.violations
    )
    if failures:
        raise ConstraintError(f"violated constraints: {', '.join(failures)}")
