"""Exactly-once streaming writes to a table store.

Each micro-batch is written in a single commit that also records its batch ID. If Spark replays
a batch after a failure, it is detected by that ID and skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from laurelink.operators.repeats import split_shared_key_candidates
from laurelink.operators.sizing import estimate_size_bytes
from laurelink.session import create_literal_df
from laurelink.sources.files import unique_folder_name
from laurelink.sources.retention import RetentionPolicy
from laurelink.sources.scratch import scratch_scope, stage
from laurelink.sources.store import Transaction, TableStore

# A keyed table has at least MIN_BUCKETS buckets. The count doubles when the average size reaches BUCKET_BYTES.
MIN_BUCKETS = 4
BUCKET_BYTES = 256 << 20

# By default, Spark ignores files modified more than a week before the newest file it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def upsert(
    change: Transaction,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Upsert rows into a stored table using ``merge(table, rows)``, which must handle each key independently.

    The table is hash-bucketed by key, and only the affected buckets are read and rewritten.
    Other rows in those buckets are copied unchanged, and are shuffled only when the bucket count changes.
    """
    table = change.base.tables[name]
    root = change.base.root
    num_buckets = max(
        MIN_BUCKETS,
        1 << (estimate_size_bytes(table.read(root)) // BUCKET_BYTES).bit_length(),
    )
    bucket = F.concat(
        F.pmod(F.xxhash64(*key), F.lit(num_buckets)), F.lit(f"-of-{num_buckets}")
    )
    rows = stage(rows)
    affected_buckets = {label for (label,) in rows.select(bucket).distinct().collect()}
    stale_folders = [
        folder
        for folder in table.folders
        if folder.rpartition("=")[2] in affected_buckets
        or not folder.endswith(f"-of-{num_buckets}")
    ]
    candidates_df, unchanged_df = split_shared_key_candidates(
        replace(table, folders=stale_folders).read(root), key, rows
    )
    merged_df, unchanged_df = (
        df.withColumn("bucket", bucket)
        for df in (merge(candidates_df, rows), unchanged_df)
    )
    if all(folder.endswith(f"-of-{num_buckets}") for folder in stale_folders):
        output_df = merged_df.hint("rebalance", "bucket").unionByName(unchanged_df)
    else:
        output_df = merged_df.unionByName(unchanged_df).hint("rebalance", "bucket")
    change.append(name, output_df, stale_folders, "bucket")


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a landing directory into a table store."""

    schema: ClassVar[StructType]
    table: ClassVar[str]

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.root.spark
        self._retention: RetentionPolicy | None = None

    def keeping(self, num_versions: int | None) -> Self:
        """Set how many versions to retain when vacuuming after each micro-batch. By default, all are retained."""
        self._retention = (
            None if num_versions is None else RetentionPolicy(num_versions)
        )
        return self

    def arrivals(self, landing_dir: str, **options: object) -> DataFrame:
        """Read the landing directory as a stream, using the given Spark file source options."""
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(landing_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Aggregations here store their state in the checkpoint."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, change: Transaction) -> None:
        """Write the changes from one micro-batch to the transaction."""

    def result(self) -> DataFrame:
        """Read the output ``table`` from the latest committed snapshot."""
        return self.store.snapshot().read(self.table)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if unset, with ``availableNow``."""
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return (
            self.prepare(self.arrivals(landing_dir, **_NO_FILE_AGE_LIMIT, **rate_limit))
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.store.root / "checkpoint").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.commit_batch)
            .start()
        )

    def drain(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(landing_dir, files_per_batch=files_per_batch).awaitTermination()
        return self._final_result()

    def commit_batch(self, batch_df: DataFrame, number: int) -> None:
        """Apply a micro-batch in a single commit, skipping batches that are already committed."""
        last_batch_id = self.store.snapshot().properties.get("stream_batch")
        if last_batch_id is not None and number <= last_batch_id:
            # A stateful stream only advances its state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        transaction = self.store.begin()
        with scratch_scope(self.spark):
            self.apply(batch_df, transaction)
        transaction.commit(stream_batch=number)
        if self._retention:
            self._retention.free(self.store)

    def backfill(
        self, source_df: DataFrame, partition_key: str, num_partitions: int = 3
    ) -> DataFrame:
        """Replay a stored table one hash partition at a time, restarting the stream for each partition.

        Rows with the same ``partition_key`` value arrive together. A store is backfilled only once;
        calling this again resumes an interrupted backfill and is otherwise a no-op.
        """
        backfill_folder = self.store.root / "backfill"
        pending = backfill_folder / "pending"
        landing = backfill_folder / "landing"
        if "pending" not in backfill_folder.names():
            temp_name = unique_folder_name()
            partitioned_df = source_df.withColumn(
                "wave", F.pmod(F.xxhash64(partition_key), F.lit(num_partitions))
            )
            partitioned_df.write.partitionBy("wave").parquet(
                (backfill_folder / temp_name).path
            )
            landing.create()
            backfill_folder.move(temp_name, backfill_folder, "pending")
        else:
            self.start(landing.path).awaitTermination()
        for partition in pending.names():
            pending.move(partition, landing, partition)
            self.start(landing.path).awaitTermination()
        return self._final_result()

    def _final_result(self) -> DataFrame:
        if "stream_batch" not in self.store.snapshot().properties:
            # No data has arrived yet, so commit an empty batch to create the tables.
            self.commit_batch(
                self.prepare(create_literal_df(self.spark, [], self.schema)), -1
            )
        return self.result()
