"""Compare each exact-result job with the brute-force reference model and, where available, its SQL equivalent."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from laurelink.plans import jobs, sql
from laurelink.session import map_concurrently
from tests.compare import assert_same_rows, collect_rows
from tests.model.reports import ReferenceModel
from tests.tables import SCHEMAS

JOBS = jobs()
STATEMENTS = sql.get_sql_statements()
EXACT_JOBS = [
    name for name in JOBS if hasattr(ReferenceModel, name) or name in STATEMENTS
]

JOB_DOCS = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = {
    job: [tuple(column.split()) for column in columns.split(",")]
    for job, columns in re.findall(r"### (\w+).*?```(.*?)```", JOB_DOCS, re.DOTALL)
}
DOCUMENTED_TABLES = {
    job: re.findall(r"`(\w+)`", tables)
    for job, tables in re.findall(r"### (\w+).*?^Reads (.*?)$", JOB_DOCS, re.S | re.M)
}

# These results depend on randomness, implementation choices or message wording; other modules test their guarantees.
NON_EXACT_JOBS = {
    "approx_cohort_quartiles",
    "approx_source_profile",
    "bootstrap_median_gap",
    "check_award_files",
    "clean_warehouse",
    "cut_csv_files",
    "ingest_catalogue_files",
    "learn_genre_family",
    "learn_match_verdict",
    "learn_recognition_effect",
    "list_unreadable_records",
    "refresh_dashboard_charts",
    "sample_match_audit",
    "warehouse_inventory",
}
# These jobs require a previous run and are tested separately with one.
RUN_HISTORY_JOBS = {"list_batch_tries", "resume_batch"}


def _normalize_rows(rows, job):
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
            if (job, name) != ("warehouse_funnels", "stage")
        }
        for row in rows
    ]


@pytest.fixture(scope="module")
def tables_of(data_dir, tmp_path_factory):
    """Return a factory that creates a directory containing only a job's documented input tables."""

    def link_input_tables(job, dataset):
        input_dir = tmp_path_factory.mktemp(job)
        for name in (f"{table}.parquet" for table in DOCUMENTED_TABLES[job]):
            (input_dir / name).symlink_to(Path(data_dir(dataset), name))
        return str(input_dir)

    return link_input_tables


@pytest.fixture(scope="module")
def results(request, spark, shuffling_spark, tables_of):
    """Yield futures for the selected jobs. Jobs are mostly idle on tables this small, so they run concurrently."""

    def run_job(job, dataset, input_dir):
        result_df = JOBS[job](
            shuffling_spark if dataset == "awkward" else spark, input_dir
        )
        assert result_df.dtypes == DOCUMENTED_COLUMNS[job]
        return collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_result"
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["dataset"]): pool.submit(
            run_job, **case, input_dir=tables_of(**case)
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_result(job, dataset, results, model, data_dir):
    actual = _normalize_rows(results.pop((job, dataset)).result(), job)
    if hasattr(ReferenceModel, job):
        assert_same_rows(actual, getattr(model(dataset), job))
    if job in STATEMENTS:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{data_dir(dataset)}/{table}.parquet'"
                )
            sql_rows = connection.sql(STATEMENTS[job]).to_arrow_table().to_pylist()
        assert_same_rows(actual, _normalize_rows(sql_rows, job))


def test_non_exact_jobs_return_documented_schema_on_empty_input(spark, tables_of):
    input_dirs = {job: tables_of(job, "empty") for job in NON_EXACT_JOBS}
    schemas = map_concurrently(
        spark, lambda job: JOBS[job](spark, input_dirs[job]).dtypes, NON_EXACT_JOBS
    )
    assert schemas == {job: DOCUMENTED_COLUMNS[job] for job in NON_EXACT_JOBS}


def test_every_job_is_tested_and_documented():
    assert (
        set(JOBS)
        == set(EXACT_JOBS) | NON_EXACT_JOBS | RUN_HISTORY_JOBS
        == set(DOCUMENTED_COLUMNS)
    )
