"""Tables bucketed by a single key, so that aggregations and joins on that key avoid a shuffle.

Each bucket is read by one task. Rows with skewed (frequent) keys would create oversized buckets,
so they are stored separately and read as unbucketed files that can be split across tasks::

    <folder>/frequent=false/part-*
    <folder>/frequent=true/part-*
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurelink.operators.sizing import fits_broadcast
from laurelink.sources.files import COMPACT_PARQUET_OPTIONS, Folder

# Target bucket size, small enough for one task to sort comfortably in memory.
ROWS_PER_BUCKET = 400_000
# Each task writes one file per bucket. Repartition first only if files would have fewer rows than this.
MIN_ROWS_PER_FILE = 1000
# Spark's own limit, ``spark.sql.sources.bucketing.maxBuckets``.
MAX_BUCKETS = 100_000
# A range is an equal share of the rows. A key that exceeds one range is skewed and gets one salt per range it fills.
RANGES_PER_BUCKET = 4
MIN_RANGES = 64
SAMPLES_PER_RANGE = 100

_ORDINARY = "frequent=false"
_FREQUENT = "frequent=true"

DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """A specification for bucketing by ``key``. ``portions`` maps each skewed key's hash to its salt count."""

    key: str
    buckets: int
    portions: dict[str, int] = field(default_factory=dict)
    shuffle_first: bool = True

    @classmethod
    def of(cls, source: DataFrame, key: str, transform: DataFrameTransform) -> "Layout":
        """Choose a layout for ``transform(source)``.

        Skewed keys are estimated from a sample, which affects load balancing but not correctness.
        """
        parallelism = source.sparkSession.sparkContext.defaultParallelism
        if fits_broadcast(source) or not (row_count := source.count()):
            return cls(key, parallelism)
        num_buckets = min(
            parallelism * ceil(row_count / ROWS_PER_BUCKET / parallelism), MAX_BUCKETS
        )
        num_ranges = max(RANGES_PER_BUCKET * num_buckets, MIN_RANGES)
        sample_size = min(SAMPLES_PER_RANGE * num_ranges, row_count)
        key_counts = (
            transform(source.sample(sample_size / row_count, seed=0))
            .groupBy(F.xxhash64(key))
            .count()
        )
        skewed_keys = (
            key_counts.where(F.col("count") > max(sample_size / num_ranges, 1))
            .orderBy(F.desc("count"))
            .take(num_ranges)
        )
        salt_counts = {
            str(key_hash): ceil(key_count * num_ranges / sample_size)
            for key_hash, key_count in skewed_keys
        }
        return cls(
            key,
            num_buckets,
            salt_counts,
            row_count < MIN_ROWS_PER_FILE * num_buckets * source.rdd.getNumPartitions(),
        )

    @property
    def parts(self) -> list[str]:
        """The partition directories of a table with this layout."""
        return [_ORDINARY, _FREQUENT] if self.portions else [_ORDINARY]

    @property
    def is_frequent(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.portions)
        return F.expr(f"xxhash64({self.key}) IN ({hashes})" if hashes else "false")

    def deal(self, df: DataFrame, spread_by: str) -> DataFrame:
        """If ``shuffle_first`` is set, repartition to one task per bucket, salting skewed keys by ``spread_by``."""
        if not self.shuffle_first:
            return df
        if not self.portions:
            return df.repartition(self.buckets, self.key)
        map_entries = ", ".join(
            f"{key_hash}L, {salt_count}"
            for key_hash, salt_count in self.portions.items()
        )
        salt = F.expr(
            f"string(pmod(xxhash64({spread_by}), map({map_entries})[xxhash64({self.key})]))"
        )
        partition_key = F.when(
            self.is_frequent, F.concat_ws("#", self.key, salt)
        ).otherwise(F.col(self.key))
        return df.repartition(self.buckets, partition_key)

    def split(self, df: DataFrame) -> "Bucketed":
        """Split ``df`` into non-skewed and skewed rows for a ``join`` with a table of this layout.

        ``df`` should be cheap to read, as each part scans it separately.
        """
        if not self.portions:
            return Bucketed(self, df, df)
        return Bucketed(
            self, df, df.where(~self.is_frequent), df.where(self.is_frequent)
        )

    def write(
        self, partitioned_df: DataFrame, folder: Folder, *sort_columns: str
    ) -> "Bucketed":
        """Write the output of ``deal`` in buckets, sorted by key and then ``sort_columns``, and read it back."""
        writer = partitioned_df.withColumn(
            "frequent", self.is_frequent
        ).write.partitionBy("frequent")
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key, *sort_columns)
        with _temporary_external_table(folder.spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=folder.uri(), **COMPACT_PARQUET_OPTIONS
            )
        for partition in self.parts:
            (folder / partition).create()
        return self.read(folder, partitioned_df.schema)

    def read(self, folder: Folder, schema: StructType) -> "Bucketed":
        spark = folder.spark
        with _temporary_external_table(spark) as table_name:
            location = (
                (folder / _ORDINARY).uri().replace("\\", "\\\\").replace("'", "\\'")
            )
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS (path '{location}') "
                f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS"
            )
            non_skewed_df = spark.table(table_name)

        def read_unbucketed(*partitions: str) -> DataFrame:
            return spark.read.schema(schema).parquet(
                *[(folder / partition).path for partition in partitions]
            )

        return Bucketed(
            self,
            read_unbucketed(*self.parts),
            non_skewed_df,
            read_unbucketed(_FREQUENT) if self.portions else None,
        )


@dataclass(frozen=True)
class Bucketed:
    """A bucketed table: ``rows`` holds all rows, ``ordinary`` the non-skewed ones and ``frequent`` the skewed ones."""

    layout: Layout
    rows: DataFrame
    ordinary: DataFrame
    frequent: DataFrame | None = None

    @property
    def keys(self) -> DataFrame:
        """The distinct values of the bucket key."""
        return self.map(lambda df: df.select(self.layout.key).distinct()).rows

    def map(
        self,
        transform: DataFrameTransform,
        skewed_transform: DataFrameTransform | None = None,
    ) -> "Bucketed":
        """Apply a transform that processes each key independently.

        Pass ``skewed_transform`` for the skewed rows if ``transform`` would send all of a key's rows to one task.
        """
        non_skewed_df = transform(self.ordinary)
        if self.frequent is None:
            return Bucketed(self.layout, non_skewed_df, non_skewed_df)
        skewed_df = (skewed_transform or transform)(self.frequent).select(
            non_skewed_df.columns
        )
        return Bucketed(
            self.layout, non_skewed_df.union(skewed_df), non_skewed_df, skewed_df
        )

    def where(self, condition: str) -> "Bucketed":
        skewed_df = None if self.frequent is None else self.frequent.where(condition)
        return Bucketed(
            self.layout,
            self.rows.where(condition),
            self.ordinary.where(condition),
            skewed_df,
        )

    def lookup(self, lookup_df: DataFrame) -> "Bucketed":
        """Left-join a lookup table, shuffling or broadcasting only the lookup side.

        ``lookup_df`` must have at most one row per key and should be cheap to read.
        """
        key = self.layout.key
        skewed_lookup_df = F.broadcast(lookup_df.where(self.layout.is_frequent))
        return self.map(
            lambda df: df.join(lookup_df, key, "left"),
            lambda df: df.join(skewed_lookup_df, key, "left"),
        )

    def join(self, other: "Bucketed") -> "Bucketed":
        """Left-join a table with the same layout and at most one row per key, without shuffling its buckets."""
        key = self.layout.key
        return self.map(
            lambda df: df.join(other.ordinary, key, "left"),
            lambda df: df.join(other.frequent, key, "left"),
        )

    def write(self, folder: Folder) -> "Bucketed":
        """Write the non-skewed and skewed rows without repartitioning, and read them back."""
        writer = self.ordinary.write.bucketBy(self.layout.buckets, self.layout.key)
        with _temporary_external_table(folder.spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=(folder / _ORDINARY).uri(),
                **COMPACT_PARQUET_OPTIONS,
            )
        if self.frequent is not None:
            self.frequent.write.save(
                (folder / _FREQUENT).path, "parquet", **COMPACT_PARQUET_OPTIONS
            )
        return self.layout.read(folder, self.rows.schema)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place.

    This is needed because Spark only tracks bucketing metadata through its catalog.
    """
    table_name = f"laurelink_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
