"""Helpers for running this package's Python code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laurelink.sources.scratch import application_folder

Tool = TypeVar("Tool")
# A batch of output rows, mapping each column name to a list, a NumPy array or an Arrow array.
ColumnBatch = dict[str, Any]

# Text is processed in slices of about this size to bound a task's array sizes regardless of Spark's batch size.
SLICE_BYTES = 4 << 20
# Several copies of each batch are held off-heap, which makes Spark's default of 64 MB expensive.
BATCH_BYTES = 7 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_applications: set[str] = set()
_worker_cache: dict[str, Any] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on all executors, and keep Arrow batches small unless the session sets their size."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    if sc.applicationId in _prepared_applications or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = application_folder(spark)
    zip_name = f"{package_dir.name}-tasks.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile((folder / zip_name).path)
    _prepared_applications.add(sc.applicationId)


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterable[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``task`` to the Arrow batches of each partition."""
    prepare_workers(rows.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)
    step_id = uuid4().hex

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _init_worker_step(step_id)
        for columns in task(batches):
            yield pa.record_batch(columns, schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_text_slices(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to batch slices containing about ``slice_bytes`` of ``text`` each."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for row_slice in split_balanced_slices(
                pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            ):
                yield transform(batch[row_slice])

    return map_batches(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each group. Groups are loaded into memory, so the caller must bound their size."""
    prepare_workers(rows.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(transform(group), schema=arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[..., ColumnBatch],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``."""
    prepare_workers(left_df.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(transform(left, right), schema=arrow_schema),
        schema,
    )


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def cache_per_worker(build: Callable[[], Tool]) -> Callable[[], Tool]:
    """Return a getter for an expensive resource, cached per Python worker across tasks of the same step."""
    return partial(_get_worker_resource, uuid4().hex, build)


def _get_worker_resource(name: str, build: Callable[[], Tool]) -> Tool:
    if name not in _worker_cache:
        _worker_cache[name] = build()
    return _worker_cache[name]


def _init_worker_step(name: str) -> None:
    """Clear resources cached by an earlier step, since workers are reused across jobs.

    Also switch Arrow to the system allocator used by NumPy and the tokenizers, so they can reuse each other's freed memory.
    """
    if name not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[name] = None
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(pa.system_memory_pool())


def split_balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices of roughly equal size, none of which exceeds ``limit`` by more than its last row."""
    offsets = sizes_to_offsets(sizes)
    num_slices = max(1, -(-offsets[-1] // limit))
    starts = np.searchsorted(
        offsets[:-1], np.arange(num_slices) * offsets[-1] // num_slices
    )
    return [
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(sizes)])
        if start < end
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the run sizes, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )
