"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.operators.sizing import (
    fits_broadcast,
    is_materialized,
    get_shuffle_partitions,
)
from laurelink.sources.scratch import stage

JoinKey = tuple[str, ...]

# Maximum number of values salted per join key. The rest each cover under 1 / MAX_HOT_KEYS of the rows
# and are left to adaptive query execution, which splits oversized partitions of the salted join.
MAX_HOT_KEYS = 200

# Salts per partition's worth of rows. Using several helps them hash evenly across partitions.
SALTS_PER_PARTITION = 4


def lookup(
    rows: DataFrame,
    tables: Mapping[str | JoinKey, DataFrame],
    spread_by: Sequence[str],
    costly_rows: bool = False,
) -> DataFrame:
    """Left-join lookup tables that have at most one row per key, given as ``{key columns: table}``.

    Tables within the session's broadcast threshold are broadcast. Larger ones use a shuffle join
    in which hot keys, including null, are salted by ``spread_by``: columns that vary within a key,
    such as a row id. Detecting hot keys takes an extra pass over ``rows``; set ``costly_rows`` to
    stage them first if they are expensive to recompute.
    """
    return LookupProbe(rows, spread_by, costly_rows).lookup(tables)


def lookup_by_id(
    rows: DataFrame,
    tables: Mapping[str | JoinKey, DataFrame],
    id_col: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` on wide rows bucketed by ``id_col``, shuffling only ids and keys and joining the matches back.

    ``keys`` optionally provides the same rows from a source where the ids and join keys are cheaper
    to read. Falls back to shuffling the full rows if any id is duplicated or null.
    """
    keys = rows if keys is None else keys
    small_tables, large_tables = _split_broadcastable(tables, keys)
    if (
        large_tables
        and not keys.groupBy(id_col)
        .count()
        .where(f"count > 1 OR {id_col} IS NULL")
        .isEmpty()
    ):
        return LookupProbe(rows, [id_col], costly_rows=True).join(
            small_tables, large_tables
        )
    for key, table in large_tables.items():
        matches = LookupProbe(keys.select(id_col, *key).dropna(), [id_col]).join(
            {}, {key: table}
        )
        value_cols = [name for name in table.columns if name not in key]
        rows = rows.join(
            matches.select(id_col, *value_cols).dropna("all", subset=value_cols),
            id_col,
            "left",
        )
    return LookupProbe(rows).join(small_tables, {})


class LookupProbe:
    """The probe side of repeated lookups, which detects hot keys only once. ``spread_by`` defaults to all columns."""

    def __init__(
        self, rows: DataFrame, spread_by: Sequence[str] = (), costly_rows: bool = False
    ):
        self.rows = rows
        self._spread_by = spread_by or rows.columns
        self._costly_rows = costly_rows
        self._salts: dict[JoinKey, Column] = {}

    def lookup(self, tables: Mapping[str | JoinKey, DataFrame]) -> DataFrame:
        return self.join(*_split_broadcastable(tables, self.rows))

    def join(
        self,
        small_tables: Mapping[JoinKey, DataFrame],
        large_tables: Mapping[JoinKey, DataFrame],
    ) -> DataFrame:
        """Left-join ``large_tables`` with salted shuffle joins and ``small_tables`` with broadcast joins."""
        if uncached_keys := [key for key in large_tables if key not in self._salts]:
            if self._costly_rows and not is_materialized(self.rows):
                self.rows = stage(self.rows)
            self._salts |= _compute_salt_counts(self.rows, uncached_keys)
        rows = self.rows
        for key, table in large_tables.items():
            rows = _salted_join(rows, table, key, self._salts[key], self._spread_by)
        for key, table in small_tables.items():
            rows = rows.join(F.broadcast(table), list(key), "left")
        return rows


def intersect_keys(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Return the distinct non-null keys present in both DataFrames, which must have the same key columns."""
    key = small_df.columns
    distinct_keys = small_df.distinct()
    if fits_broadcast(distinct_keys):
        return large_df.join(F.broadcast(distinct_keys), key, "left_semi").distinct()
    return large_df.distinct().join(distinct_keys, key)


def _split_broadcastable(
    tables: Mapping[str | JoinKey, DataFrame], rows: DataFrame
) -> tuple[dict[JoinKey, DataFrame], dict[JoinKey, DataFrame]]:
    """Split lookup tables into those that can be broadcast, after pruning if needed, and those that cannot."""
    small_tables, large_tables = {}, {}
    for columns, table in tables.items():
        key = (columns,) if isinstance(columns, str) else columns
        if not fits_broadcast(table):
            table = _prune_lookup_table(table, rows.select(*key).distinct())
        (small_tables if fits_broadcast(table) else large_tables)[key] = table
    return small_tables, large_tables


def _prune_lookup_table(table: DataFrame, probe_keys: DataFrame) -> DataFrame:
    """Filter a table to ``probe_keys`` if they can be broadcast, then materialize it so its actual size is known."""
    if fits_broadcast(probe_keys):
        table = table.join(F.broadcast(probe_keys), probe_keys.columns, "left_semi")
    return table if is_materialized(table) else stage(table)


def _compute_salt_counts(
    rows: DataFrame, keys: Sequence[JoinKey]
) -> dict[JoinKey, Column]:
    """Build a salt count expression for each join key, proportional to each value's frequency, in a single pass."""
    hash_exprs = [
        "xxhash64({})".format(", ".join(f"string({name})" for name in key))
        for key in keys
    ]
    hashed = rows.selectExpr(
        *[f"{key_hash} AS hash_{index}" for index, key_hash in enumerate(hash_exprs)]
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Limit the task count: each task produces a sketch, and a single task merges them all.
    num_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, num_partitions)
    top_k_exprs = [
        f"approx_top_k({name}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"
        for name in hashed.columns
    ]
    total, *top_k_per_key = (
        hashed.coalesce(num_tasks).selectExpr("count(*)", *top_k_exprs).first()
    )

    salt_count_exprs = {}
    for key, key_hash, top_k in zip(keys, hash_exprs, top_k_per_key, strict=True):
        salt_counts = {
            value: ceil(SALTS_PER_PARTITION * num_partitions * count / total)
            for value, count in top_k or ()
        }
        hot_keys = {
            f"{value}L": num_salts
            for value, num_salts in salt_counts.items()
            if num_salts > 1
        }
        entries = ", ".join(
            f"{value}, {num_salts}" for value, num_salts in hot_keys.items()
        )
        salt_count_exprs[key] = F.expr(
            f"if({key_hash} IN ({', '.join(hot_keys)}), map({entries})[{key_hash}], 1)"
            if hot_keys
            else "1"
        )
    return salt_count_exprs


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    num_salts: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join on a salted key, hashing each key's rows over ``num_salts`` and replicating ``table`` rows per salt."""
    salted = rows.withColumn("salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, "salt"], "left").drop("salt")
