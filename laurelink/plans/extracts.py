"""Jobs that ingest source data.

If ``files_dir`` is set, deliveries are read from the CSV files under that directory instead of from
their input table. File names are then paths relative to that directory.
"""

from pyspark.sql import DataFrame, SparkSession

from laurelink.functions.csv_fields import has_stray_quote
from laurelink.integration.matching import AWARD_ID
from laurelink.operators.groups import parse_sort_order
from laurelink.sources.award_files import validate_award_files, import_awards
from laurelink.sources.catalogue_files import (
    extract_deliveries,
    file_contracts,
    parse_typed_records,
    unreadable,
)
from laurelink.sources.csv_records import split_and_number_records
from laurelink.sources.deliveries import load_delivered_lines
from laurelink.sources.extracts import award_extract, with_winner_text
from laurelink.sources.file_tree import FileTree
from laurelink.sources.scratch import output_folder, stage
from laurelink.sources.store import TableStore
from laurelink.sources.tables import read_table


def cut_csv_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Cut raw CSV files into numbered records, keeping quoted line breaks inside and marking broken quoting."""
    tree = FileTree(spark, files_dir)
    records = split_and_number_records(tree.lines(), tree.file_name()).select(
        "file_name", "line_no", "first_line", "line_text"
    )
    return records.withColumn("broken_quoting", has_stray_quote(records.line_text))


def check_file_contracts(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Validate the header of every delivered catalogue file and report its missing and extra columns."""
    return file_contracts(
        load_delivered_lines(spark, data_dir, "catalogue_csv", files_dir)
    ).select(
        "file_name",
        "accepted",
        "missing_columns",
        "dropped_columns",
        "index_column",
        "records",
    )


def extract_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse the delivered catalogue files into the typed raw extract and report parse failures."""
    store = TableStore(output_folder(spark, output_dir) / "delivered_catalogue")
    return extract_deliveries(
        load_delivered_lines(spark, data_dir, "catalogue_csv", files_dir), store
    )


def list_unreadable_records(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """List the malformed records in accepted catalogue files, with reasons, so the sender can correct them."""
    lines = load_delivered_lines(spark, data_dir, "catalogue_csv", files_dir)
    return unreadable(parse_typed_records(lines, stage(file_contracts(lines))))


def check_award_files(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Validate every delivered award file and report the reason an import would reject it, if any."""
    return validate_award_files(
        load_delivered_lines(spark, data_dir, "award_csv", files_dir)
    )


def import_award_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Import the delivered award files into the source table, assigning row IDs and reconciling row counts."""
    store = TableStore(output_folder(spark, output_dir) / "award_source")
    return import_awards(
        load_delivered_lines(spark, data_dir, "award_csv", files_dir), store
    )


def extract_awards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the award source's contract columns to a sorted CSV extract, then read it back and return it."""
    extract_df = with_winner_text(
        award_extract(read_table(spark, data_dir, "award_records"), AWARD_ID)
    )
    # The row ID breaks ties, so many awards with the same sort key do not skew the sort's partitions.
    sorted_df = extract_df.orderBy(
        *parse_sort_order(["year", "category", "nominee", AWARD_ID])
    ).drop(AWARD_ID)
    return TableStore(output_folder(spark, output_dir) / "award_extract").publish(
        "awards", sorted_df, "csv"
    )
