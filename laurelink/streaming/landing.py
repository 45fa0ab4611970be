"""Streaming jobs that ingest raw catalogue CSV files from a landing folder and its subfolders.

The stream contains only file names. Each micro-batch then loads its files with a regular batch
read, so a file of any size is split and parsed in parallel, with one task per input split.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurelink.operators.lookup import lookup
from laurelink.quality.deliveries import ADMITTED_VERDICTS, GatedFiles
from laurelink.session import map_concurrently
from laurelink.sources.catalogue_files import build_raw_extract, unreadable
from laurelink.sources.deliveries import read_landed_files
from laurelink.sources.file_tree import FileTree
from laurelink.sources.store import Transaction, Snapshot, TableStore
from laurelink.sources.tables import DELIVERED_LINES_SCHEMA
from laurelink.streaming.listings import MergeDeliveries
from laurelink.streaming.runner import StreamJob

# Each micro-batch's file names are collected to the driver. A larger backlog is spread over several micro-batches.
FILES_PER_BATCH = 10_000


class CsvFileJob(StreamJob):
    """Ingests each file under one landing folder once, and writes a ``verdicts`` row for it, even if it is empty.

    Files must arrive atomically. They are never modified or moved, and a correction must use a new path.
    """

    schema = StructType([DELIVERED_LINES_SCHEMA["file_name"]])

    @abstractmethod
    def apply_records(self, lines: DataFrame, txn: Transaction) -> None:
        """Process a batch of complete files, given as ``DELIVERED_LINES_SCHEMA`` rows, and write the results."""

    def arrivals(self, landing_dir: str, **options: object) -> DataFrame:
        self._tree = FileTree(self.spark, landing_dir)
        stored_landing_uri = self.store.snapshot().properties.get("landing_folder")
        if stored_landing_uri not in (None, self._tree.root.uri()):
            raise ValueError(
                f"{self.store.root.path} names its files by their paths below {stored_landing_uri}"
            )
        return self._tree.arrivals(**{"maxFilesPerTrigger": FILES_PER_BATCH, **options})

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        files = batch.union(self._unreported_empty_files(txn.base))
        self.apply_records(
            read_landed_files(
                self._tree, sorted({name for (name,) in files.collect()})
            ),
            txn,
        )
        txn.properties["landing_folder"] = self._tree.root.uri()

    def _unreported_empty_files(self, snapshot: Snapshot) -> DataFrame:
        files = self._tree.empty_files()
        return (
            files.join(snapshot.read("verdicts"), "file_name", "left_anti")
            if "verdicts" in snapshot.tables
            else files
        )


class IngestCatalogueFiles(CsvFileJob):
    """Appends valid records from files that pass validation to the raw ``catalogue`` extract, keeping duplicates.

    Malformed records go to ``unreadable_records``, including those from rejected files.
    """

    table = "catalogue"

    def apply_records(self, lines: DataFrame, txn: Transaction) -> None:
        files = GatedFiles.of(lines)
        tables = {
            self.table: build_raw_extract(files.admitted(), lines, files.contracts),
            "unreadable_records": unreadable(files.records),
            "verdicts": files.verdicts,
        }
        map_concurrently(
            self.spark, lambda name: txn.append(name, tables[name]), tables
        )

    def result(self) -> DataFrame:
        """Return stored records with their file's validation results. A file with none gets one ``line_no`` 0 row."""
        snapshot = self.store.snapshot()
        files = snapshot.read("verdicts")
        verdict_columns = ("file_name", "verdict", "missing_columns", "bad_records")
        skipped = files.where(
            ~F.col("verdict").isin(*ADMITTED_VERDICTS) | (F.col("good_records") == 0)
        )
        records = lookup(
            snapshot.read(self.table),
            {"file_name": files.select(*verdict_columns)},
            ["line_no"],
        )
        return records.unionByName(
            skipped.selectExpr(*verdict_columns, "0L AS line_no"),
            allowMissingColumns=True,
        )


class MergeCatalogueFiles(CsvFileJob):
    """Runs ``MergeDeliveries`` on raw files, using each file's modification time as its received time."""

    table = MergeDeliveries.table

    def __init__(self, store: TableStore, listings: DataFrame):
        super().__init__(store)
        self._merge = MergeDeliveries(store, listings)

    def apply_records(self, lines: DataFrame, txn: Transaction) -> None:
        self._merge.apply(lines, txn)
