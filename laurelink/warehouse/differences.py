"""Diff two snapshots of the star schema by business key, since surrogate keys can change between loads."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.operators.groups import union_all
from laurelink.operators.lookup import lookup
from laurelink.operators.repeats import key_hash, split_by_hashes
from laurelink.operators.sizing import fits_broadcast
from laurelink.session import map_concurrently
from laurelink.sources.scratch import stage
from laurelink.warehouse.star import Star, dimension_members

KEY_COLUMNS = ("member", "artist_key", "track_id", "track_genre", "award_bk")
BUSINESS_KEYS = {
    "dim_artist": ("artist_key",),
    "dim_genre": ("member",),
    "dim_year": ("member",),
    "dim_award_category": ("member",),
    "fact_track_artist": ("track_id", "track_genre", "artist_key"),
    "fact_award": ("award_bk",),
    "bridge_award_artist": ("award_bk", "artist_key"),
}

# Maps each large table to the business key columns available without a join.
_FILTER_KEYS = {
    "dim_artist": ("artist_key",),
    "fact_track_artist": ("track_id",),
    "fact_award": ("award_bk",),
}

# Like surrogate keys, these columns may differ between two loads of the same data.
_IGNORED_COLUMNS = ("sk", "source_row_number", "batch_id", "display_name")


def star_differences(old: Star, new: Star) -> DataFrame:
    """Return one row per table and 'added', 'removed' or 'changed' business key. Unused key columns are null."""

    def diff_table(name: str) -> DataFrame:
        tables = [
            _select_compared_columns(star, name)
            for star in _drop_unchanged_keys((old, new), name)
        ]
        diff_df = table_differences(*tables, BUSINESS_KEYS[name])
        keys = [
            key if key in BUSINESS_KEYS[name] else f"string(NULL) AS {key}"
            for key in KEY_COLUMNS
        ]
        return diff_df.selectExpr(
            f"'{name}' AS table_name",
            *keys,
            "change",
            "old_rows",
            "new_rows",
            "changed_columns",
        )

    return union_all(
        map_concurrently(
            old.dim_artist.sparkSession, diff_table, BUSINESS_KEYS
        ).values()
    )


def table_differences(
    old: DataFrame, new: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return keys whose row count or set of values in any column differs, using null-safe comparison.

    A key may have any number of duplicates, so identical rows are aggregated first. Only keys
    with a row found on just one side are compared column by column.
    """
    value_columns = [name for name in old.columns if name not in key]
    combined_df = old.withColumn("is_old", F.lit(True)).unionByName(
        new.withColumn("is_old", F.lit(False))
    )
    count_exprs = (
        F.expr("count_if(is_old) AS old_rows"),
        F.expr("count_if(NOT is_old) AS new_rows"),
    )
    counts_df = stage(
        combined_df.groupBy(*key, *value_columns).agg(*count_exprs), compact=True
    )
    counts_df = counts_df.withColumn("business_key", F.struct(*key))

    sum_exprs = [F.sum(name).alias(name) for name in ("old_rows", "new_rows")]
    is_unmatched = "(old_rows = 0 OR new_rows = 0)"
    keys_df = counts_df.groupBy("business_key").agg(
        F.expr(f"any({is_unmatched}) AS has_other_rows"), *sum_exprs
    )
    keys_df = stage(keys_df.where("has_other_rows OR old_rows <> new_rows"))
    candidate_keys_df = keys_df.where(f"NOT {is_unmatched}").select(
        "business_key", "has_other_rows"
    )
    stack_args = ", ".join(f"'{name}', string({name})" for name in value_columns)
    changed_columns_df = (
        lookup(counts_df, {"business_key": candidate_keys_df}, value_columns)
        .where("has_other_rows")
        .selectExpr(
            "business_key",
            "old_rows",
            "new_rows",
            f"stack({len(value_columns)}, {stack_args}) AS (name, value)",
        )
        .groupBy("business_key", "name", "value")
        .agg(*sum_exprs)
        .where(is_unmatched)
        .groupBy("business_key")
        .agg(F.sort_array(F.collect_set("name")).alias("changed"))
    )
    diff_df = keys_df.join(changed_columns_df, "business_key", "left").where(
        "old_rows <> new_rows OR changed IS NOT NULL"
    )
    return diff_df.selectExpr(
        "business_key.*",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change",
        "old_rows",
        "new_rows",
        "nvl(changed, array()) AS changed_columns",
    )


def _drop_unchanged_keys(snapshots: Sequence[Star], name: str) -> Sequence[Star]:
    """Return both snapshots, filtering a large table to the keys whose 64-bit row digests differ."""
    tables = [getattr(star, name) for star in snapshots]
    if name not in _FILTER_KEYS or all(map(fits_broadcast, tables)):
        return snapshots
    old_df, new_df = (_row_digests(star, name) for star in snapshots)
    combined_df = old_df.withColumn("side", F.lit(1)).union(
        new_df.withColumn("side", F.lit(-1))
    )
    mismatched_df = (
        combined_df.groupBy("key_hash", "digest")
        .agg(F.sum("side").alias("surplus"))
        .where("surplus <> 0")
    )
    hashes_df = stage(mismatched_df.select("key_hash"))
    candidate_dfs = [
        stage(split_by_hashes(df, _FILTER_KEYS[name], hashes_df)[0], compact=True)
        for df in tables
    ]
    return [
        replace(star, **{name: df})
        for star, df in zip(snapshots, candidate_dfs, strict=True)
    ]


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns along with a null indicator for each, since ``xxhash64`` skips nulls."""
    return F.xxhash64(
        *[expr for name in columns for expr in (F.isnull(name), name)]
    ).alias("digest")


def _row_digests(star: Star, name: str) -> DataFrame:
    """Return each row's ``key_hash`` and a ``digest`` of its business key and compared columns."""
    df = getattr(star, name)
    key_hash_expr = key_hash(_FILTER_KEYS[name])
    compared_columns = _drop_ignored_columns(df).columns
    if name != "fact_track_artist":
        return df.select(key_hash_expr, _null_safe_hash(*compared_columns))
    df = lookup(
        df, {"genre_sk": star.dim_genre.select("genre_sk", "track_genre")}, ["track_id"]
    )
    digests_df = df.select(
        key_hash_expr, "artist_sk", _null_safe_hash("track_genre", *compared_columns)
    )
    joined_df = lookup(
        digests_df,
        {"artist_sk": star.dim_artist.select("artist_sk", "artist_key")},
        ["digest"],
    )
    return joined_df.select("key_hash", _null_safe_hash("digest", "artist_key"))


def _select_compared_columns(star: Star, name: str) -> DataFrame:
    """Return a star table with only its business key and the columns to compare."""
    df = getattr(star, name)
    artists_df = star.dim_artist.select("artist_sk", "artist_key")
    if name == "fact_track_artist":
        genres_df = star.dim_genre.select("genre_sk", "track_genre")
        df = lookup(df, {"artist_sk": artists_df, "genre_sk": genres_df}, ["track_id"])
    elif name == "bridge_award_artist":
        awards_df = star.fact_award.select("award_sk", "award_bk")
        df = lookup(
            df,
            {"artist_sk": artists_df, "award_sk": awards_df},
            ["award_sk", "artist_sk"],
        )
    elif BUSINESS_KEYS[name] == ("member",):
        df = dimension_members(name, df)
    return _drop_ignored_columns(df)


def _drop_ignored_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(
        *_IGNORED_COLUMNS,
        *[column for column in rows.columns if column.endswith("_sk")],
    )
