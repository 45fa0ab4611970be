"""Stage intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from laurelink.session import map_concurrently
from laurelink.sources.buckets import Bucketed
from laurelink.sources.files import (
    COMPACT_PARQUET_OPTIONS,
    Folder,
    OwnedFolder,
    unique_folder_name,
)

_application_roots: dict[tuple[str, str], str] = {}
_scope_root: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="laurelink-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "laurelink"


def output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a new folder deleted on application exit."""
    return (
        Folder(spark, path)
        if path
        else application_folder(spark) / "output" / unique_folder_name()
    )


def application_folder(spark: SparkSession) -> Folder:
    """Return this application's scratch root in the shared folder. It is deleted on application exit."""
    parent = shared_checkpoint_folder(spark) / "scratch"
    owner_key = (spark.sparkContext.applicationId, parent.path)
    if owner_key not in _application_roots:
        app_root = OwnedFolder(parent)
        app_root.remove_on_exit()
        _application_roots[owner_key] = app_root.path
    return Folder(spark, _application_roots[owner_key])


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch folder, deleted when the enclosing scope (or, without one, the application) exits."""
    root = _scope_root.get()
    return (
        Folder(spark, root) if root else application_folder(spark)
    ) / unique_folder_name()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so it does not accumulate in a long-running application."""
    folder = OwnedFolder(shared_checkpoint_folder(spark) / "scratch")
    token = _scope_root.set(folder.path)
    try:
        yield
    finally:
        _scope_root.reset(token)
        folder.remove()


def stage(df: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back for reuse.

    Unlike caching, this survives executor loss, truncates the lineage, lets each reader prune columns
    and gives the optimizer accurate size statistics. ``compact`` uses more CPU to save disk space.
    """
    spark = df.sparkSession
    path = scratch_folder(spark).path
    df.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_all(
    tables: Mapping[str, DataFrame | Bucketed],
) -> dict[str, DataFrame | Bucketed]:
    """Stage several tables concurrently as compact Parquet, preserving any bucketing."""
    first_table = next(iter(tables.values()))
    spark = (
        first_table.rows if isinstance(first_table, Bucketed) else first_table
    ).sparkSession

    def stage_table(name: str) -> DataFrame | Bucketed:
        table = tables[name]
        return (
            table.write(scratch_folder(spark))
            if isinstance(table, Bucketed)
            else stage(table, compact=True)
        )

    return map_concurrently(spark, stage_table, tables)
