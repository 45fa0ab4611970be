"""Validate delivered catalogue files against the source contract and parse them into typed listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.errors import SourceContractError
from laurelink.functions.csv_fields import cast_field
from laurelink.functions.evaluation import optimizer_barrier
from laurelink.functions.text import has_text
from laurelink.sources.deliveries import (
    column_positions,
    field_at_sql,
    file_headers,
    read_delivered_files,
    parse_records,
    with_record_index,
)
from laurelink.sources.extracts import (
    CATALOGUE_EXTRACT_COLUMNS,
    REQUIRED_LISTING_COLUMNS,
    with_duration_minutes,
)
from laurelink.sources.scratch import stage
from laurelink.sources.store import TableStore
from laurelink.sources.tables import DELIVERED_LINES_SCHEMA, LISTINGS_SCHEMA

INDEX_COLUMN = "source_row_index"


def file_contracts(lines: DataFrame) -> DataFrame:
    """Return ``file_headers`` with each file's missing columns, extra columns, index column and ``accepted`` flag."""
    required_columns = F.array(*map(F.lit, sorted(REQUIRED_LISTING_COLUMNS)))
    header_columns = F.coalesce("header", F.array())
    unnamed_columns = F.filter(
        header_columns, lambda name: ~has_text(name) | name.startswith("Unnamed")
    )
    index_column = F.when(
        F.array_contains(header_columns, INDEX_COLUMN), INDEX_COLUMN
    ).otherwise(F.get(unnamed_columns, 0))
    return (
        file_headers(lines)
        .withColumns(
            {
                "missing_columns": F.array_except(required_columns, header_columns),
                "index_column": index_column,
            }
        )
        .withColumns(
            {
                "accepted": F.size("missing_columns") == 0,
                "dropped_columns": F.sort_array(
                    F.array_except(
                        header_columns,
                        F.array_append(required_columns, F.col("index_column")),
                    )
                ),
            }
        )
    )


def parse_typed_records(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Parse records from accepted files and cast the listing columns. ``problem`` is null for valid records."""
    positions = column_positions([*REQUIRED_LISTING_COLUMNS, F.col("index_column")])
    records = parse_records(
        lines,
        contracts.where("accepted").select(
            "file_name", "header", positions.alias("positions")
        ),
    )
    typed_columns = [
        cast_field(F.expr(field_at_sql(position)), field.dataType).alias(field.name)
        for position, field in enumerate(LISTINGS_SCHEMA)
    ]
    cast_errors = [
        F.expr(
            f"if(`{field.name}` IS NULL AND {field_at_sql(position)} <> '', 'unreadable {field.name}', NULL)"
        )
        for position, field in enumerate(LISTINGS_SCHEMA)
        if field.dataType.typeName() != "string"
    ]
    return (
        records.select("*", *typed_columns)
        .withColumn("problem", optimizer_barrier(F.coalesce("problem", *cast_errors)))
        .selectExpr(*DELIVERED_LINES_SCHEMA.names, "problem", *LISTINGS_SCHEMA.names)
    )


def parse_and_stage_records(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Stage the output of ``parse_typed_records`` for reuse, keeping the raw text only for malformed records."""
    return stage(
        parse_typed_records(lines, contracts).withColumn(
            "line_text", F.expr("nvl2(problem, line_text, NULL)")
        )
    )


def build_raw_extract(
    valid_records: DataFrame, lines: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return the file name, line number and contract columns of the valid records parsed from ``lines``."""
    listings = with_duration_minutes(_with_row_index(valid_records, lines, contracts))
    return listings.selectExpr("file_name", "line_no", *CATALOGUE_EXTRACT_COLUMNS)


def _with_row_index(
    records: DataFrame, lines: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Assign a zero-based row index in files that have no index column. Malformed records count towards it."""
    indexed_records = with_record_index(
        records, lines, contracts.where("accepted AND index_column IS NULL")
    )
    return indexed_records.withColumn(INDEX_COLUMN, F.coalesce("earlier", INDEX_COLUMN))


def unreadable(records: DataFrame) -> DataFrame:
    """Return the malformed records from ``parse_typed_records`` with their raw text."""
    return records.where("problem IS NOT NULL").select(
        "file_name", "line_no", "problem", "line_text"
    )


def extract_deliveries(lines: DataFrame, store: TableStore) -> DataFrame:
    """Store the raw ``catalogue`` extract and return it.

    No record is silently dropped: malformed records are quarantined in ``unreadable_records``,
    and rejected files are listed in ``refused_files``.
    """
    contracts = stage(file_contracts(lines))
    records = parse_and_stage_records(lines, contracts)
    tables = {
        "catalogue": build_raw_extract(
            records.where("problem IS NULL"), lines, contracts
        ),
        "unreadable_records": unreadable(records),
        "refused_files": contracts.where("NOT accepted").select(
            "file_name", "missing_columns", "records"
        ),
    }
    transaction = store.begin()
    stored_tables = transaction.replace_all(tables)
    transaction.commit()
    return stored_tables["catalogue"]


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a full catalogue from one CSV file of any size, failing on missing columns or malformed records."""
    lines = read_delivered_files(spark, path)
    contracts = stage(file_contracts(lines))
    files = contracts.take(2)
    if len(files) != 1:
        raise SourceContractError(f"{path} must be one file")
    if missing_columns := files[0].missing_columns:
        raise SourceContractError(
            f"{path} lacks the required columns {', '.join(missing_columns)}"
        )
    records = parse_and_stage_records(lines, contracts)
    if malformed_record := unreadable(records).orderBy("line_no").first():
        raise SourceContractError(
            f"line {malformed_record.line_no} after the header of {path}: {malformed_record.problem}"
        )
    return _with_row_index(records, lines, contracts).selectExpr(*LISTINGS_SCHEMA.names)
