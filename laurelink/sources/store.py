"""A versioned table store with atomic multi-table commits.

File systems have no transactions, so tables are written to a new folder and then published by
atomically writing a small manifest. Readers follow only the latest manifest, so partial writes
from an interrupted run are never visible, and published data is immutable. Superseded data
remains until a ``retention`` policy deletes it::

    <root>/data/<change>/<table>/part-*
    <root>/versions/0000000001.json
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from laurelink.session import map_concurrently
from laurelink.sources.buckets import Bucketed, Layout
from laurelink.sources.csv_files import read_csv, write_csv
from laurelink.sources.files import COMPACT_PARQUET_OPTIONS, Folder, OwnedFolder


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. The transaction's writes are not visible and it can be retried."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: data folders relative to the store root, file format, schema and bucket layout."""

    folders: list[str]
    file_format: str
    schema: dict[str, Any]
    layout: dict[str, Any] | None = None

    def read(self, root: Folder) -> DataFrame:
        paths = [(root / folder).path for folder in self.folders]
        schema = StructType.fromJson(self.schema)
        if self.file_format == "csv":
            return read_csv(root.spark, paths, schema)
        return root.spark.read.schema(schema).format(self.file_format).load(paths)


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a store. It stays readable after later commits, until retention deletes its data."""

    root: Folder
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"{self.root.path} holds no table {name!r}")
        return self.tables[name].read(self.root)

    def read_by(self, name: str, bucket_key: str) -> Bucketed:
        """Read a table as ``Bucketed``. If it was not bucketed by ``bucket_key``, operations on that key shuffle."""
        df, metadata = self.read(name), self.tables[name]
        if not metadata.layout or metadata.layout["key"] != bucket_key:
            return Bucketed(Layout(bucket_key, buckets=1), df, df)
        return Layout(**metadata.layout).read(
            self.root / metadata.folders[0].rpartition("/")[0], df.schema
        )

    def report(self, name: str) -> Any:
        """Read a JSON report that was written with this commit's tables."""
        return (self.root / self.properties["change"]).read_json(name)


class ChangeFolder(OwnedFolder):
    """A transaction's data folder, owned by this application. ``parts`` tracks the tables or buckets written to it."""

    def __init__(self, base: Snapshot):
        super().__init__(base.root / "data", f"-after-{base.version}")
        self.location = f"data/{self.name}"
        self.parts: set[str] = set()
        self._siblings = _owned_change_folders[_owner_key(base.root)]
        self._siblings.add(self)

    def note(self, *parts: str) -> list[str]:
        """Register written parts and return their paths relative to the store root."""
        self.parts.update(parts)
        return [f"{self.location}/{part}" for part in parts]

    def free(self, referenced: Collection[str], spare_reports: bool) -> None:
        """Delete parts not in ``referenced``. If none remain, delete the folder too unless ``spare_reports`` is set."""
        unreferenced = {
            part for part in self.parts if f"{self.location}/{part}" not in referenced
        }
        if unreferenced == self.parts and not spare_reports:
            self.remove()
            return
        for part in unreferenced:
            fs, hadoop_path = self._locate(part)
            fs.delete(hadoop_path, True)
            self.parts.remove(part)

    def remove(self) -> None:
        super().remove()
        self._siblings.discard(self)


_owned_change_folders: dict[tuple[str, str], set[ChangeFolder]] = defaultdict(set)


def _owner_key(root: Folder) -> tuple[str, str]:
    return root.spark.sparkContext.applicationId, root.uri()


def parse_base_version(name: str) -> int | None:
    """Parse the base version from a ``ChangeFolder`` name, or return None if the name does not match."""
    match = re.fullmatch(r"\d{8}T\d{12}-[0-9a-f]{12}-after-(\d+)", name)
    return int(match[1]) if match else None


class Transaction:
    """Pending table writes and ``properties`` that become visible atomically on ``commit``."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.folder = ChangeFolder(base)
        self.properties = dict(base.properties)
        self._tables = dict(base.tables)

    def replace(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        path = (self.folder / name).path
        if file_format == "csv":
            write_csv(rows, path)
        else:
            rows.write.save(
                path,
                file_format,
                **(COMPACT_PARQUET_OPTIONS if file_format == "parquet" else {}),
            )
        self._tables[name] = StoredTable(
            self.folder.note(name), file_format, rows.schema.jsonValue()
        )
        return self._tables[name].read(self.base.root)

    def replace_all(
        self, tables: Mapping[str, DataFrame | Bucketed], file_format: str = "parquet"
    ) -> dict[str, DataFrame | Bucketed]:
        """Overwrite several tables concurrently. Bucketed tables keep their bucketing and are written as Parquet."""

        def write_table(name: str) -> DataFrame | Bucketed:
            table = tables[name]
            if not isinstance(table, Bucketed):
                return self.replace(name, table, file_format)
            written_table = table.write(self.folder / name)
            folders = self.folder.note(
                *[f"{name}/{part}" for part in table.layout.parts]
            )
            self._tables[name] = StoredTable(
                folders, "parquet", table.rows.schema.jsonValue(), asdict(table.layout)
            )
            return written_table

        return map_concurrently(self.folder.spark, write_table, tables)

    def append(
        self,
        name: str,
        rows: DataFrame,
        superseded: Collection[str] = (),
        partition_by: str | None = None,
    ) -> None:
        """Append rows, optionally partitioned by a column, and drop the ``superseded`` folders from the table."""
        metadata = self._tables.get(name)
        retained = (
            [folder for folder in metadata.folders if folder not in superseded]
            if metadata
            else []
        )
        rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            (self.folder / name).path, partitionBy=partition_by
        )
        new_parts = (
            [f"{name}/{part}" for part in (self.folder / name).names()]
            if partition_by
            else [name]
        )
        schema = rows.drop(partition_by).schema if partition_by else rows.schema
        self._tables[name] = StoredTable(
            [*retained, *self.folder.note(*new_parts)], "parquet", schema.jsonValue()
        )

    def discard(self) -> None:
        """Abort the transaction and delete the files it wrote."""
        self.folder.remove()

    def commit(self, **properties: Any) -> Snapshot:
        """Publish the written tables. Unchanged tables and properties carry over from the base snapshot."""
        root = self.base.root
        properties = {**self.properties, **properties, "change": self.folder.location}
        snapshot = Snapshot(root, self.base.version + 1, self._tables, properties)
        manifest = {
            "tables": {name: asdict(table) for name, table in snapshot.tables.items()},
            "properties": snapshot.properties,
        }
        try:
            (root / "versions").write_json(f"{snapshot.version:010d}.json", manifest)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {snapshot.version} of {root.path} exists already"
            ) from error
        return snapshot


class TableStore:
    """Versioned tables under a root folder. Read from a ``snapshot``; ``begin`` a transaction to write."""

    def __init__(self, root: Folder):
        self.root = root

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``. Defaults to the latest, or an empty snapshot for a new store."""
        if version is None:
            return next(self.history(), Snapshot(self.root))
        manifest = (self.root / "versions").read_json(f"{version:010d}.json")
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self.root, version, tables, manifest["properties"])

    def history(self) -> Iterator[Snapshot]:
        """Yield committed snapshots from newest to oldest, loading each lazily."""
        for name in reversed((self.root / "versions").names()):
            yield self.snapshot(int(name.removesuffix(".json")))

    def begin(self) -> Transaction:
        return Transaction(self.snapshot())

    def own_changes(self) -> list[ChangeFolder]:
        """Return the folders this application created in the store and has not yet deleted, oldest first."""
        return sorted(
            _owned_change_folders[_owner_key(self.root)], key=lambda folder: folder.name
        )

    def publish(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a single table, commit, and return a DataFrame that reads the written data."""
        txn = self.begin()
        written_df = txn.replace(name, rows, file_format)
        txn.commit()
        return written_df
