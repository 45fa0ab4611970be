"""Utilities for folders and small files on any file system that Spark supports."""

import json
import logging
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from laurelink.session import create_literal_df

logger = logging.getLogger(__name__)

# Writer options for large tables: Zstandard compression, plus delta encodings for IDs and sorted strings.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def unique_folder_name() -> str:
    """Generate a folder name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:12]}"


class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting local, HDFS and object-store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self, name: str = ""):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as required by tools outside Spark."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def is_folder(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.getFileStatus(hadoop_path).isDirectory()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).depth()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, hadoop_path = self._locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry with a single rename, failing if the destination exists."""
        fs, source = self._locate(name)
        _, destination = target._locate(new_name)
        if fs.exists(destination) or not fs.rename(source, destination):
            raise FileExistsError(
                f"cannot move {self.path}/{name} to {target.path}/{new_name}"
            )

    def read_json(self, name: str) -> Any:
        fs, hadoop_path = self._locate(name)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        self.write_bytes(name, json.dumps(document, indent=2, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a file atomically via a temporary file. An existing file is never overwritten."""
        temp_name = f"_{unique_folder_name()}"
        fs, hadoop_path = self._locate(temp_name)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def add_report(self, topic: str, document: Any) -> str:
        """Write a JSON report to the ``topic`` subfolder, keeping earlier reports, and return its path."""
        name = f"{unique_folder_name()}.json"
        (self / topic).write_json(name, document)
        logger.info("wrote report %s/%s/%s", self.path, topic, name)
        return f"{self.path}/{topic}/{name}"

    def latest_report(self, topic: str) -> Any:
        """Return the latest report for ``topic``, or None if there are no reports."""
        names = (self / topic).names()
        return (self / topic).read_json(names[-1]) if names else None


class OwnedFolder(Folder):
    """A folder that this object creates under ``parent``. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, suffix: str = ""):
        self.name = unique_folder_name() + suffix
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self.create()

    def remove(self) -> None:
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        fs, hadoop_path = self._locate()
        fs.deleteOnExit(hadoop_path)


def write_json_report(report: DataFrame, folder: Folder, topic: str) -> DataFrame:
    """Collect a small, fixed-size report once, write it as JSON and return the collected rows as a DataFrame."""
    rows = report.collect()
    folder.add_report(topic, [row.asDict() for row in rows])
    return create_literal_df(folder.spark, rows, report.schema)
