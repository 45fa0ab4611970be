"""End-to-end batch pipeline: extract, validate, transform, validate again, load and report.

Each task reads the stored output of its upstream tasks and publishes its own output atomically.
Attempts are recorded in a journal, so a run can be resumed from the task that failed.
A failed task blocks its downstream tasks. Data errors are reported in the task result; any other
exception is also re-raised once all runnable tasks have finished.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from time import sleep
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from laurelink.analytics.export import export_kpis
from laurelink.errors import DataError
from laurelink.integration.matching import AWARD_ID
from laurelink.integration.prepared import PreparedTables
from laurelink.integration.transform import METRICS_REPORT, transform
from laurelink.journal import (
    FAILED,
    NO_RETRIES,
    SUCCESS,
    Journal,
    RetryPolicy,
    TaskAttempt,
)
from laurelink.quality import gates, rules
from laurelink.quality.gates import QualityGate, GateResult
from laurelink.quality.regression import check_current_regression
from laurelink.session import run_concurrently
from laurelink.sources.extracts import award_extract, catalogue_extract
from laurelink.sources.files import Folder
from laurelink.sources.scratch import scratch_scope
from laurelink.sources.store import Snapshot, TableStore
from laurelink.sources.tables import Sources
from laurelink.warehouse.load import Warehouse
from laurelink.warehouse.star import DEFAULT_BATCH_ID, STAR_TABLES, Star, StarBuilder

logger = logging.getLogger(__name__)

UPSTREAM_FAILED = "upstream_failed"
SKIPPED = "skipped"

# Maps each task to its upstream dependencies.
TASKS = {
    "read_catalogue": (),
    "validate_catalogue": ("read_catalogue",),
    "read_awards": (),
    "validate_awards": ("read_awards",),
    "transform": ("validate_catalogue", "validate_awards"),
    "validate_prepared": ("transform",),
    "load": ("validate_prepared",),
    "kpis": ("load",),
}

# Table store directories where tasks publish their output for downstream use.
_TASK_OUTPUT_DIRS = {
    "read_catalogue": "raw/catalogue",
    "read_awards": "raw/awards",
    "transform": "prepared",
    "kpis": "kpis",
}


class TaskResult(NamedTuple):
    task: str
    state: str
    row_count: int | None = None
    error: str | None = None
    seconds: float | None = None


@dataclass(frozen=True)
class BatchOptions:
    """Batch settings. ``skip_load`` also skips the KPIs. ``track_rows`` bounds the prepared track row count.

    ``dag_id`` and ``run_id`` identify the caller's schedule and run in the batch log and evidence reports.
    If ``keep_loads`` is set, the load task purges the data this application wrote for older loads.
    """

    batch_id: str = DEFAULT_BATCH_ID
    fuzzy: bool = False
    skip_load: bool = False
    skip_kpis: bool = False
    track_rows: rules.RowCountRange = rules.NON_EMPTY_ROW_RANGE
    dag_id: str | None = None
    run_id: str | None = None
    keep_loads: int | None = None

    @property
    def run_ids(self) -> dict[str, str | None]:
        return {"batch_id": self.batch_id, "dag_id": self.dag_id, "run_id": self.run_id}


@dataclass(frozen=True)
class BatchInputs:
    """Input data for a batch. The two sources are callables so that a read error is recorded as a task failure."""

    read_listings: Callable[[], DataFrame]
    read_awards: Callable[[], DataFrame]
    genre_families: DataFrame
    category_rules: DataFrame

    @classmethod
    def of(cls, sources: Sources) -> "BatchInputs":
        return cls(
            lambda: sources.listings,
            lambda: sources.awards,
            sources.genre_families,
            sources.category_rules,
        )


def create_journal(
    output: Folder, warehouse: Warehouse, options: BatchOptions, **settings: Any
) -> Journal:
    """Create the journal for a new run, recording the settings needed to resume it."""
    base_settings = {
        "options": asdict(options),
        "warehouse_version": warehouse.version(),
    }
    return Journal.start(output, options.batch_id, base_settings | settings)


class Batch:
    """Writes ``raw``, ``prepared``, ``evidence``, ``kpis`` and ``runs`` under ``output``, and loads the warehouse.

    Pass the ``journal`` of an earlier run to resume it. ``work`` maps each task name to a
    callable that runs the task and returns its row count.
    """

    def __init__(
        self,
        inputs: BatchInputs,
        warehouse: Warehouse,
        output: Folder,
        options: BatchOptions,
        journal: Journal | None = None,
    ):
        self._inputs = inputs
        self._warehouse = warehouse
        self._output = output
        self._options = options
        self.journal = journal or create_journal(output, warehouse, options)
        self.verdicts: dict[str, GateResult] = {}
        self.outcomes: dict[str, TaskResult] = {}
        self._failures: dict[str, Exception] = {}
        self.work: dict[str, Callable[[], int]] = {
            "read_catalogue": lambda: self._read(
                "catalogue", catalogue_extract(inputs.read_listings())
            ),
            "validate_catalogue": lambda: self._validate(
                gates.raw_catalogue(self._raw("catalogue"))
            ),
            "read_awards": lambda: self._read(
                "awards", award_extract(inputs.read_awards(), AWARD_ID)
            ),
            "validate_awards": lambda: self._validate(
                gates.raw_awards(self._raw("awards"))
            ),
            "transform": self._transform,
            "validate_prepared": self._validate_prepared,
            "load": self._load,
            "kpis": self._export,
        }

    def run(self, policy: RetryPolicy = NO_RETRIES) -> list[TaskResult]:
        """Run all runnable tasks that have not yet succeeded, write a run report and return all task results."""
        if unknown := sorted(set(policy.tries) - set(TASKS)):
            raise ValueError(f"the batch has no task {', '.join(unknown)}")

        def run_sequentially(*tasks: str) -> None:
            for task in tasks:
                self.outcomes[task] = self._settle(task, policy)

        run_concurrently(
            self._output.spark,
            lambda: run_sequentially("read_catalogue", "validate_catalogue"),
            lambda: run_sequentially("read_awards", "validate_awards"),
        )
        run_sequentially("transform", "validate_prepared", "load", "kpis")

        results = [self.outcomes[task] for task in TASKS]
        self._output.add_report(
            "runs",
            {**self._options.run_ids, "tasks": [entry._asdict() for entry in results]},
        )
        for result in results:
            if result.state == FAILED and not isinstance(
                self._failures[result.task], DataError
            ):
                raise self._failures[result.task]
        return results

    def star(self) -> Star:
        """Build the star schema tables for the load task."""
        return StarBuilder(self._prepared(), self._options.batch_id).star()

    def _settle(self, task: str, policy: RetryPolicy) -> TaskResult:
        options = self._options
        if (task in ("load", "kpis") and options.skip_load) or (
            task == "kpis" and options.skip_kpis
        ):
            return TaskResult(task, SKIPPED)
        if any(self.outcomes[upstream].state != SUCCESS for upstream in TASKS[task]):
            return TaskResult(task, UPSTREAM_FAILED)
        for delay in policy.waits(task):
            if not self.journal.success(task):
                sleep(delay)
                attempt = self._try(task)
                level = logging.ERROR if attempt.error else logging.INFO
                logger.log(
                    level,
                    "%s, try %d: %s",
                    task,
                    attempt.number,
                    attempt.error or attempt.state,
                )
        last_attempt = self.journal.tries(task)[-1]
        seconds = round(
            (last_attempt.finished_at - last_attempt.started_at).total_seconds(), 3
        )
        return TaskResult(
            task,
            last_attempt.state,
            last_attempt.row_count,
            last_attempt.error,
            seconds,
        )

    def _try(self, task: str) -> TaskAttempt:
        attempt = self.journal.begin(task)
        try:
            with scratch_scope(self._output.spark):
                row_count = self.work[task]()
        except Exception as error:
            self._failures[task] = error
            return self.journal.end(
                attempt, FAILED, error=str(error) or type(error).__name__
            )
        version = (
            self._store(task).snapshot().version if task in _TASK_OUTPUT_DIRS else None
        )
        return self.journal.end(attempt, SUCCESS, row_count=row_count, version=version)

    def _store(self, task: str) -> TableStore:
        return TableStore(self._output / _TASK_OUTPUT_DIRS[task])

    def _stored(self, task: str) -> Snapshot:
        """Return the snapshot the task published in this run, even if other runs have published newer ones."""
        return self._store(task).snapshot(self.journal.success(task).version)

    def _raw(self, source: str) -> DataFrame:
        return self._stored(f"read_{source}").read(source)

    def _extracts(self) -> Sources:
        inputs = self._inputs
        return Sources(
            self._raw("catalogue"),
            self._raw("awards"),
            inputs.genre_families,
            inputs.category_rules,
        )

    def _prepared(self) -> PreparedTables:
        snapshot = self._stored("transform")
        tracks = snapshot.read_by("tracks", "artist_key")
        awards = snapshot.read_by("awards", AWARD_ID)
        return PreparedTables(tracks, awards.ordinary, snapshot.read("bridge"))

    def _read(self, source: str, extract: DataFrame) -> int:
        return self._store(f"read_{source}").publish(source, extract).count()

    def _validate(self, *stage_gates: QualityGate) -> int:
        """Run all quality gates before enforcing any, and return the row count of the first gate's table."""
        gate_results = gates.run_gates(
            stage_gates, self._output / "evidence", **self._options.run_ids
        )
        self.verdicts.update({result.stage: result for result in gate_results})
        gates.enforce_gate_results(gate_results)
        return gate_results[0].results[0].element_count

    def _transform(self) -> int:
        return transform(
            self._extracts(), self._store("transform"), self._options.fuzzy
        ).report["track_rows"]

    def _validate_prepared(self) -> int:
        metrics = self._stored("transform").read("metrics")
        options = self._options
        regression = check_current_regression(
            metrics, self._warehouse.log(), options.batch_id
        ).first()
        (self._output / "evidence").add_report("match_rate", regression.asDict())
        if regression.severity != "pass":
            logger.warning(
                "the match rate is %s after %s in the previous batch",
                regression.rate,
                regression.previous_rate,
            )
        return self._validate(
            *gates.build_prepared_gates(
                self._extracts(), self._prepared(), metrics, options.track_rows
            )
        )

    def _load(self) -> int:
        """Load idempotently: if an earlier attempt committed but crashed before journaling it, reuse that load."""
        warehouse = self._warehouse
        options = self._options
        token = self.journal.name
        load = warehouse.find_load(token, self.journal.settings["warehouse_version"])
        if load is None:
            metrics = self._stored("transform").report(METRICS_REPORT)
            load = warehouse.load(
                self.star(), metrics=metrics, token=token, **options.run_ids
            )
        if options.keep_loads is not None:
            warehouse.free(options.keep_loads)
        return sum(load.rows_after[name] for name in STAR_TABLES)

    def _export(self) -> int:
        return sum(export_kpis(self._warehouse.star(), self._store("kpis")).values())
