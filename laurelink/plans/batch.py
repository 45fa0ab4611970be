"""Jobs that run the batch pipeline end to end."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laurelink.batch import Batch, BatchInputs, BatchOptions, TaskResult, create_journal
from laurelink.integration import deliveries
from laurelink.journal import (
    FIRST_WAIT_SECONDS,
    LONGEST_WAIT_SECONDS,
    SUCCESS,
    DEFAULT_MAX_ATTEMPTS,
    ATTEMPT_SCHEMA,
    Journal,
    RetryPolicy,
)
from laurelink.plans.warehouse import open_warehouse
from laurelink.quality.deliveries import gate_files
from laurelink.quality.rules import NON_EMPTY_ROW_RANGE, RowCountRange
from laurelink.session import run_concurrently, create_literal_df
from laurelink.sources.award_files import import_awards
from laurelink.sources.catalogue_files import read_catalogue_csv
from laurelink.sources.deliveries import load_delivered_lines
from laurelink.sources.extracts import read_award_database
from laurelink.sources.files import Folder
from laurelink.sources.scratch import output_folder, scratch_scope
from laurelink.sources.store import TableStore
from laurelink.sources.tables import read_table
from laurelink.warehouse.load import Warehouse
from laurelink.warehouse.star import DEFAULT_BATCH_ID

_TASK_SCHEMA = "task string, state string, row_count bigint"


@dataclass(frozen=True)
class BatchSources:
    """Source locations saved in a run's journal. Excludes the JDBC URL and properties, which may contain secrets."""

    data_dir: str
    catalogue_csv: str | None = None
    catalogue_store: str | None = None
    awards_store: str | None = None
    awards_jdbc_table: str | None = None

    def inputs(
        self,
        spark: SparkSession,
        jdbc_url: str | None,
        properties: Mapping[str, str] | None,
    ) -> BatchInputs:
        read_input = partial(read_table, spark, self.data_dir)

        def read_from_store(store_path: str, table_name: str) -> DataFrame:
            return TableStore(Folder(spark, store_path)).snapshot().read(table_name)

        def read_listings() -> DataFrame:
            if self.catalogue_store:
                return deliveries.renumber_listings(
                    read_from_store(self.catalogue_store, "catalogue")
                )
            return (
                read_catalogue_csv(spark, self.catalogue_csv)
                if self.catalogue_csv
                else read_input("track_listings")
            )

        def read_awards() -> DataFrame:
            if self.awards_jdbc_table is None:
                return (
                    read_from_store(self.awards_store, "awards")
                    if self.awards_store
                    else read_input("award_records")
                )
            if not jdbc_url:
                raise ValueError(
                    "this run reads its awards from a database; give its address again"
                )
            return read_award_database(
                spark, jdbc_url, self.awards_jdbc_table, properties
            )

        return BatchInputs(
            read_listings,
            read_awards,
            read_input("genre_families"),
            read_input("category_rules"),
        )


def register_run(output: Folder, sources: BatchSources, options: BatchOptions) -> None:
    """Save a new run's sources and options, and register it as the latest run of its batch."""
    create_journal(
        output,
        open_warehouse(output.spark, sources.data_dir, output),
        options,
        sources=asdict(sources),
    )


def open_run(
    output: Folder,
    batch_id: str,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> Batch:
    """Load the latest run of a batch from its journal under ``output``."""
    journal = Journal.latest(output, batch_id)
    inputs = BatchSources(**journal.settings["sources"]).inputs(
        output.spark, jdbc_url, jdbc_properties
    )
    return Batch(
        inputs,
        Warehouse(output / "warehouse"),
        output,
        BatchOptions(**journal.settings["options"]),
        journal,
    )


def _build_task_state_table(
    spark: SparkSession, outcomes: list[TaskResult]
) -> DataFrame:
    return create_literal_df(
        spark,
        [(result.task, result.state, result.row_count) for result in outcomes],
        _TASK_SCHEMA,
    )


def run_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    dag_id: str | None = None,
    run_id: str | None = None,
    catalogue_csv: str | None = None,
    catalogue_store: str | None = None,
    awards_store: str | None = None,
    awards_jdbc_url: str | None = None,
    awards_jdbc_table: str = "award_records",
    awards_jdbc_properties: Mapping[str, str] | None = None,
    fuzzy: bool = False,
    skip_load: bool = False,
    skip_kpis: bool = False,
    track_rows: RowCountRange = NON_EMPTY_ROW_RANGE,
    keep_loads: int | None = None,
    retry: bool = False,
    tries: Mapping[str, int] | None = None,
    first_wait: float = FIRST_WAIT_SECONDS,
    longest_wait: float = LONGEST_WAIT_SECONDS,
) -> DataFrame:
    """Run the whole batch, from the sources to the exported KPIs, and return the state of each task.

    Inputs are read from ``data_dir`` by default. The catalogue can instead come from a CSV file, the
    awards from a database, and either from a table store written by a delivery import or merge. The
    batch ID defaults to ``<dag_id>__<run_id>``, or to 'manual' if neither is set. With ``retry``,
    failed tasks are retried with the same policy as in ``resume_batch``.
    """
    if (catalogue_csv and catalogue_store) or (awards_jdbc_url and awards_store):
        raise ValueError(
            "name at most one source for the catalogue and one for the awards"
        )
    output = output_folder(spark, output_dir)
    batch_id = batch_id or "__".join(filter(None, (dag_id, run_id))) or DEFAULT_BATCH_ID
    paths = [
        path and Folder(spark, path).uri()
        for path in (data_dir, catalogue_csv, catalogue_store, awards_store)
    ]
    options = BatchOptions(
        batch_id, fuzzy, skip_load, skip_kpis, track_rows, dag_id, run_id, keep_loads
    )
    register_run(
        output,
        BatchSources(*paths, awards_jdbc_table if awards_jdbc_url else None),
        options,
    )
    policy = RetryPolicy(
        {**(DEFAULT_MAX_ATTEMPTS if retry else {}), **(tries or {})},
        first_wait,
        longest_wait,
    )
    return _build_task_state_table(
        spark,
        open_run(output, batch_id, awards_jdbc_url, awards_jdbc_properties).run(policy),
    )


def resume_batch(
    spark: SparkSession,
    output_dir: str,
    batch_id: str = DEFAULT_BATCH_ID,
    awards_jdbc_url: str | None = None,
    awards_jdbc_properties: Mapping[str, str] | None = None,
    tries: Mapping[str, int] | None = None,
    first_wait: float = FIRST_WAIT_SECONDS,
    longest_wait: float = LONGEST_WAIT_SECONDS,
) -> DataFrame:
    """Resume the latest run of a batch with its saved sources and options, skipping tasks that already succeeded.

    The read and load tasks get three attempts, the KPIs two and all others one; ``tries`` overrides this per
    task. Retries use exponential backoff, doubling from ``first_wait`` up to ``longest_wait`` seconds.
    """
    run = open_run(
        Folder(spark, output_dir), batch_id, awards_jdbc_url, awards_jdbc_properties
    )
    return _build_task_state_table(
        spark,
        run.run(
            RetryPolicy(
                {**DEFAULT_MAX_ATTEMPTS, **(tries or {})}, first_wait, longest_wait
            )
        ),
    )


def list_batch_tries(
    spark: SparkSession, output_dir: str, batch_id: str = DEFAULT_BATCH_ID
) -> DataFrame:
    """List every task attempt in the latest run of a batch, with its timestamps, state and error."""
    attempts = Journal.latest(Folder(spark, output_dir), batch_id).tries()
    return create_literal_df(
        spark, sorted(attempts, key=lambda attempt: attempt.started_at), ATTEMPT_SCHEMA
    )


def deliveries_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    award_files_dir: str | None = None,
    catalogue_files_dir: str | None = None,
    dag_id: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Import the delivered awards, upsert the delivered listings into the catalogue, and run a batch on both.

    Duplicate awards, and listings without a popularity or a known genre, would block the load.
    They are written under ``quarantine`` with a reject reason; any other data quality error fails the batch.
    """
    output = output_folder(spark, output_dir)
    read_input = partial(read_table, spark, data_dir)
    awards_folder = output / "quarantine" / "awards"
    catalogue_folder = output / "quarantine" / "catalogue"

    def ingest_awards() -> dict[str, int]:
        lines_df = load_delivered_lines(spark, data_dir, "award_csv", award_files_dir)
        imported_df = import_awards(lines_df, TableStore(output / "award_source"))
        quarantined_count = deliveries.quarantine(
            deliveries.with_award_reject_reason(imported_df),
            TableStore(awards_folder),
            "awards",
        )
        return {
            "import_awards": imported_df.count(),
            "quarantine_awards": quarantined_count,
        }

    def ingest_listings() -> dict[str, int]:
        validation_df, accepted_df = gate_files(
            load_delivered_lines(spark, data_dir, "catalogue_csv", catalogue_files_dir)
        )
        merged_df = deliveries.upsert_catalogue(
            read_input("track_listings"), accepted_df
        )
        transaction = TableStore(output / "merged_catalogue").begin()
        merged_df = transaction.replace_all(
            {"catalogue": merged_df, "verdicts": validation_df}
        )["catalogue"]
        transaction.commit()
        flagged_df = deliveries.with_listing_reject_reason(
            merged_df, read_input("genre_families")
        )
        quarantined_count = deliveries.quarantine(
            flagged_df, TableStore(catalogue_folder), "catalogue"
        )
        return {
            "merge_catalogue": merged_df.count(),
            "quarantine_listings": quarantined_count,
        }

    with scratch_scope(spark):
        row_counts = run_concurrently(spark, ingest_awards, ingest_listings)
    ingest_results = [
        (task, SUCCESS, count)
        for source_counts in row_counts
        for task, count in source_counts.items()
    ]
    sources = {
        "awards_store": awards_folder.path,
        "catalogue_store": catalogue_folder.path,
    }
    batch_results_df = run_batch(
        spark, data_dir, output.path, dag_id=dag_id, run_id=run_id, **sources
    )
    return create_literal_df(
        spark, [*ingest_results, *batch_results_df.collect()], _TASK_SCHEMA
    )
