"""Load the warehouse by atomically replacing the seven star tables and the batch log."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from laurelink.errors import ConstraintError
from laurelink.operators.groups import union_all
from laurelink.session import run_concurrently, create_literal_df
from laurelink.sources.files import Folder
from laurelink.sources.retention import FolderStatus, RetentionPolicy
from laurelink.sources.store import Transaction, Snapshot, TableStore
from laurelink.sources.tables import read_table
from laurelink.warehouse import batch_log
from laurelink.warehouse.constraints import require_no_violations, star_violations
from laurelink.warehouse.star import STAR_TABLES, Star

LOG_TABLE = "batch_log"

# The layer and grain of every warehouse table.
TABLES = {
    "dim_artist": ("Dimension", "one artist key"),
    "dim_genre": ("Dimension", "one catalogue genre"),
    "dim_year": ("Dimension", "one ceremony year"),
    "dim_award_category": ("Dimension", "one category as written"),
    "fact_track_artist": ("Fact", "one performer of one track in one genre"),
    "fact_award": ("Fact", "one award"),
    "bridge_award_artist": ("Bridge", "one matched artist of one award"),
    LOG_TABLE: ("Audit", "one batch"),
}


def inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the layer, grain and row count of each given warehouse table."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"'{layer}' AS layer",
            f"'{grain}' AS grain",
            "count(*) AS row_count",
        )
        for name, (layer, grain) in TABLES.items()
        if name in tables
    )


def _row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    table_stats = inventory(tables).collect() if tables else []
    return dict.fromkeys(TABLES, 0) | {
        row.table_name: row.row_count for row in table_stats
    }


def _tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {name: snapshot.read(name) for name in snapshot.tables}


@dataclass(frozen=True)
class LoadResult:
    """Row counts for every warehouse table before and after a committed load."""

    rows_before: dict[str, int]
    rows_after: dict[str, int]


@dataclass(frozen=True)
class StagedLoad:
    """A load whose star tables are written and validated but not yet visible to readers."""

    change: Transaction
    batch_id: str
    started_at: datetime
    counts: LoadResult


class Warehouse:
    """The star schema and batch log under a root folder. Readers never see a partial load."""

    def __init__(self, root: Folder):
        self.root = root
        self._store = TableStore(root)

    def start_log(self, history_df: DataFrame) -> "Warehouse":
        """Seed the batch log with earlier loads, unless a log already exists."""
        if LOG_TABLE not in self._store.snapshot().tables:
            self._store.publish(LOG_TABLE, history_df)
        return self

    def tables(self) -> dict[str, DataFrame]:
        """Return all stored tables from a single snapshot."""
        return _tables(self._store.snapshot())

    def star(self) -> Star:
        snapshot = self._store.snapshot()
        return Star(**{name: snapshot.read(name) for name in STAR_TABLES})

    def log(self) -> DataFrame:
        return self._log(self._store.snapshot())

    def version(self) -> int:
        return self._store.snapshot().version

    def row_counts(self) -> dict[str, int]:
        return _row_counts(self.tables())

    def _log(self, snapshot: Snapshot) -> DataFrame:
        if LOG_TABLE in snapshot.tables:
            return snapshot.read(LOG_TABLE)
        return create_literal_df(self.root.spark, [], batch_log.LOG_SCHEMA)

    def merge_attempts(self, attempts_df: DataFrame) -> DataFrame:
        """Upsert the latest successful attempts into the log and return it with each row's ``outcome``."""
        transaction = self._store.begin()
        log_df = self._log(transaction.base)
        merged_df = transaction.replace(
            LOG_TABLE,
            batch_log.upsert(log_df, batch_log.latest_successful_attempts(attempts_df)),
        )
        transaction.commit()
        return batch_log.with_merge_outcome(merged_df, log_df, attempts_df)

    def load(
        self,
        star: Star,
        batch_id: str,
        metrics: Mapping[str, Any],
        **run_metadata: str | None,
    ) -> LoadResult:
        """Atomically replace all star tables and log the batch by calling ``write``, then ``commit``.

        A load that fails or is interrupted before committing leaves the warehouse unchanged and is safe to retry.
        """
        return self.commit(self.write(star, batch_id), metrics, **run_metadata)

    def write(self, star: Star, batch_id: str) -> StagedLoad:
        """Stage the star tables and validate constraints against the written files."""
        started_at = datetime.now(UTC)
        transaction = self._store.begin()
        staged_tables = transaction.replace_all(star.tables())
        try:
            _, before, after = run_concurrently(
                self.root.spark,
                lambda: require_no_violations(star_violations(Star(**staged_tables))),
                lambda: _row_counts(_tables(transaction.base)),
                lambda: _row_counts(staged_tables),
            )
        except ConstraintError as error:
            transaction.discard()
            summary = {
                "batch_id": batch_id,
                "started_at": started_at,
                "committed": False,
                "reason": str(error),
            }
            self.root.add_report("loads", summary)
            raise
        return StagedLoad(transaction, batch_id, started_at, LoadResult(before, after))

    def commit(
        self,
        staged: StagedLoad,
        metrics: Mapping[str, Any],
        dag_id: str | None = None,
        run_id: str | None = None,
        token: str | None = None,
    ) -> LoadResult:
        """Commit the staged tables together with their log row. ``find_load`` can look up the commit by ``token``.

        ``dag_id`` defaults to the Spark application name, and ``run_id`` to the transaction's folder name.
        """
        spark = self.root.spark
        transaction = staged.change
        before = staged.counts.rows_before
        after = staged.counts.rows_after
        counts_json = [
            json.dumps({name: counts[name] for name in STAR_TABLES})
            for counts in (before, after)
        ]
        run_metadata = (
            dag_id or spark.sparkContext.appName,
            run_id or transaction.folder.name,
        )
        times = (staged.started_at, datetime.now(UTC))
        entry = (
            staged.batch_id,
            *run_metadata,
            "replace",
            *counts_json,
            batch_log.STATUS_SUCCESS,
            *times,
            json.dumps(dict(metrics)),
        )
        log_df = batch_log.upsert(
            self._log(transaction.base),
            create_literal_df(spark, [entry], batch_log.LOG_SCHEMA),
        )
        result = LoadResult(
            before, after | {LOG_TABLE: transaction.replace(LOG_TABLE, log_df).count()}
        )
        transaction.commit(load=asdict(result), load_token=token)
        summary = {
            "batch_id": staged.batch_id,
            "started_at": staged.started_at,
            "committed": True,
        }
        self.root.add_report("loads", summary | asdict(result))
        return result

    def find_load(self, token: str, after_version: int = 0) -> LoadResult | None:
        """Return the load committed with this token, even if a later load has superseded it."""
        for snapshot in takewhile(
            lambda snapshot: snapshot.version > after_version, self._store.history()
        ):
            if snapshot.properties.get("load_token") == token:
                return LoadResult(**snapshot.properties["load"])
        return None

    def free(self, keep_loads: int) -> None:
        """Vacuum data written by this application, retaining the latest committed loads and any load in progress."""
        RetentionPolicy(keep_loads, STAR_TABLES).free(self._store)

    def holdings(self, keep_loads: int) -> list[FolderStatus]:
        """List all stored folders and whether a retained or in-progress load needs them."""
        return RetentionPolicy(keep_loads, STAR_TABLES).holdings(self._store)


def read_current_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the batch log from ``warehouse_dir`` if given, otherwise from ``data_dir``."""
    return (
        Warehouse(Folder(spark, warehouse_dir)).log()
        if warehouse_dir
        else read_table(spark, data_dir, "batch_log")
    )
