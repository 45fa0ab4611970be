"""Import delivered award files into the typed source table, accepting or rejecting each file as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.errors import ReconciliationError
from laurelink.functions.numbers import total
from laurelink.functions.text import has_text, null_if_empty, trim_space
from laurelink.operators.groups import combine_aggregates
from laurelink.operators.lookup import lookup
from laurelink.operators.ordering import with_running_totals
from laurelink.sources.deliveries import (
    column_positions,
    field_at_sql,
    file_headers,
    parse_records,
    with_record_index,
)
from laurelink.sources.scratch import stage
from laurelink.sources.store import TableStore
from laurelink.sources.tables import AWARDS_SCHEMA, FIRST_AWARD_YEAR, LAST_AWARD_YEAR

FILE_COLUMNS = tuple(
    name
    for name in AWARDS_SCHEMA.names
    if name not in ("source_row_number", "loaded_at")
)


def _validate_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse typed records and set ``problem`` to the first constraint that each one violates."""
    records = parse_records(
        lines,
        files.select(
            "file_name", "header", column_positions(FILE_COLUMNS).alias("positions")
        ),
    )
    string_columns = [
        null_if_empty(F.expr(field_at_sql(position))).alias(name)
        for position, name in enumerate(FILE_COLUMNS)
    ]
    year = F.when(F.col("year").rlike(r"^[0-9]+\z"), F.col("year").try_cast("int"))
    validation_error = F.coalesce(
        "problem",
        F.when(F.col("title").isNull(), "no title")
        .when(F.col("category").isNull(), "no category")
        .when(~has_text(F.col("winner")), "no winner")
        .when(year.between(FIRST_AWARD_YEAR, LAST_AWARD_YEAR), None)
        .otherwise(f"year not within {FIRST_AWARD_YEAR}..{LAST_AWARD_YEAR}"),
    )
    is_winner = F.lower(trim_space(F.col("winner"))) == "true"
    return records.select(
        "file_name", "line_no", "line_id", "problem", *string_columns
    ).withColumns({"problem": validation_error, "year": year, "winner": is_winner})


def _compute_file_verdicts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's record count and rejection ``reason``, which is null for valid files."""
    first_error = F.expr(
        "min_by(concat('line ', line_no, ': ', problem), line_no) AS reason"
    )
    file_errors = (
        _validate_records(lines, files)
        .where("problem IS NOT NULL")
        .groupBy("file_name")
        .agg(first_error)
    )
    return files.join(file_errors, "file_name", "left").selectExpr(
        "file_name",
        "records",
        "if(header IS NULL, 'no readable header', reason) AS reason",
    )


def _number_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Number the records 1..n by file name and line number. Only the file list is sorted."""
    offsets = with_running_totals(
        files.select("file_name", "records"), [], "file_name", "records"
    )
    records = with_record_index(_validate_records(lines, files), lines, files)
    return lookup(
        records,
        {"file_name": offsets.select("file_name", "records_before")},
        ["line_id"],
    ).selectExpr(
        "records_before + earlier + 1 AS source_row_number",
        "file_name",
        "line_no",
        *FILE_COLUMNS,
    )


def validate_award_files(lines: DataFrame) -> DataFrame:
    """Return each file's validation result without importing it."""
    return _compute_file_verdicts(lines, stage(file_headers(lines)))


def import_awards(lines: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the store's ``awards`` table with the records from all valid files and return it.

    The ``files`` table lists every file and its rejection reason, if any. Nothing is committed unless
    the stored and accepted row counts match. The counts are written to ``reconciliation.json``.
    """
    files = stage(file_headers(lines))
    transaction = store.begin()
    validation_results = transaction.replace(
        "files", _compute_file_verdicts(lines, files)
    )
    accepted_files = stage(
        files.join(validation_results.where("reason IS NULL"), "file_name", "left_semi")
    )
    stored_awards = transaction.replace(
        "awards", _number_records(lines, accepted_files)
    )

    counts = combine_aggregates(
        validation_results.agg(
            F.count("reason").alias("files_rejected"),
            total("records").alias("records_delivered"),
            total(F.expr("if(reason IS NULL, records, 0)")).alias("records_accepted"),
        ),
        stored_awards.selectExpr(
            "count(*) AS rows_stored",
            "min(year) AS first_year",
            "max(year) AS last_year",
            "sort_array(collect_set(winner)) AS winner_values",
        ),
    ).first()
    transaction.folder.write_json("reconciliation.json", counts.asDict())
    if counts.rows_stored != counts.records_accepted:
        raise ReconciliationError(
            f"{counts.records_accepted} records were accepted but {counts.rows_stored} stored"
        )
    transaction.commit()
    return stored_awards
