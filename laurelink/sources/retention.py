"""Clean up table store data that later commits have superseded.

The store alone determines which data is still needed. A transaction records its base version and can
commit only while that version is the latest. An uncommitted transaction is therefore *running* until
another one commits first, and *abandoned* after that; no timeouts or leases are involved.

Only folders written by the current application are deleted. Folders from earlier applications are
reported with their state and size for the storage administrator.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

from laurelink.sources.store import Snapshot, TableStore, parse_base_version

KEPT = "kept"
RUNNING = "running"
REPLACED = "replaced"
ABANDONED = "abandoned"
FOREIGN = "foreign"


class FolderStatus(NamedTuple):
    """The retention state and size of a folder in a store."""

    folder: str
    state: str
    size_bytes: int


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain the last ``keep`` versions. Consecutive versions that leave the given ``tables`` unchanged count once."""

    keep: int
    tables: Collection[str] = ()

    def __post_init__(self):
        if self.keep < 1:
            raise ValueError("at least the current version must be kept")

    def free(self, store: TableStore) -> None:
        """Delete this application's replaced and abandoned data. Idempotent and safe to interrupt.

        Reading an expired snapshot fails, so retain enough versions to cover the maximum reader lag.
        """
        retained = self._kept_versions(store)
        latest = max((snapshot.version for snapshot in retained), default=0)
        referenced = _referenced_folders(retained)
        report_folders = {snapshot.properties["change"] for snapshot in retained}
        for change_folder in store.own_changes():
            if parse_base_version(change_folder.name) < latest:
                change_folder.free(
                    referenced, spare_reports=change_folder.location in report_folders
                )

    def holdings(self, store: TableStore) -> list[FolderStatus]:
        """Return the status of every committed table or bucket, uncommitted transaction and unrecognized entry."""
        # List folders first so that a transaction starting between the two reads isn't compared to a stale version.
        names = (store.root / "data").names()
        retained = self._kept_versions(store)
        latest = max((snapshot.version for snapshot in retained), default=0)
        referenced = _referenced_folders(retained)

        def classify_folders(name: str) -> Iterator[tuple[str, str]]:
            location = f"data/{name}"
            base_version = parse_base_version(name)
            if base_version is None:
                yield location, (
                    KEPT
                    if any(folder.startswith(f"{location}/") for folder in referenced)
                    else FOREIGN
                )
            elif base_version >= latest:
                yield location, RUNNING
            elif (next_snapshot := store.snapshot(base_version + 1)).properties[
                "change"
            ] != location:
                yield location, ABANDONED
            else:
                for folder in sorted(_referenced_folders([next_snapshot])):
                    if folder.startswith(f"{location}/"):
                        yield folder, KEPT if folder in referenced else REPLACED

        folder_states = [
            (store.root / location, state)
            for name in names
            for location, state in classify_folders(name)
        ]
        return [
            FolderStatus(folder.path, state, folder.size())
            for folder, state in folder_states
            if folder.exists()
        ]

    def _kept_versions(self, store: TableStore) -> list[Snapshot]:
        def group_key(snapshot: Snapshot) -> object:
            return [
                snapshot.tables.get(name) for name in self.tables
            ] or snapshot.version

        return [
            next(snapshots)
            for _, snapshots in islice(groupby(store.history(), group_key), self.keep)
        ]


def _referenced_folders(snapshots: list[Snapshot]) -> set[str]:
    return {
        folder
        for snapshot in snapshots
        for table in snapshot.tables.values()
        for folder in table.folders
    }
