"""Read delivered CSV files into a table with one row per record.

Each file has its own header. The header is mapped to the positions of the required columns and
joined to the records, so a large file is parsed in parallel, with one task per input split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.functions.csv_fields import split_record
from laurelink.functions.evaluation import optimizer_barrier
from laurelink.operators.groups import first_per_group
from laurelink.operators.lookup import lookup
from laurelink.operators.ordering import with_running_totals
from laurelink.operators.sizing import ensure_min_parallelism
from laurelink.sources.csv_records import split_csv_records, split_and_number_records
from laurelink.sources.file_tree import FileTree
from laurelink.sources.scratch import stage
from laurelink.sources.tables import DELIVERED_LINES_SCHEMA, read_table


def load_delivered_lines(
    spark: SparkSession, data_dir: str, table_name: str, files_dir: str | None
) -> DataFrame:
    """Load records from the CSV files in ``files_dir`` if given, otherwise from the input table."""
    return (
        read_delivered_files(spark, files_dir)
        if files_dir
        else read_table(spark, data_dir, table_name)
    )


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``FileTree`` into ``DELIVERED_LINES_SCHEMA``, numbering each record by its starting line.

    Empty lines are skipped. An empty file gets one placeholder row with null text so it is still validated.
    """
    tree = FileTree(spark, path)
    scan = tree.lines()
    records = _strip_carriage_returns(split_csv_records(scan, tree.file_name())).where(
        "line_text <> ''"
    )
    return _add_empty_file_placeholders(records, tree.listing(scan))


def read_landed_files(tree: FileTree, file_names: Sequence[str]) -> DataFrame:
    """Read the named files like ``read_delivered_files``, but keep empty records and number records consecutively."""
    scan = tree.lines(file_names)
    records = stage(
        _strip_carriage_returns(split_and_number_records(scan, tree.file_name()))
    )
    return _add_empty_file_placeholders(records, tree.listing(scan))


def _strip_carriage_returns(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "line_text", F.expr(r"trim(TRAILING '\r' FROM line_text)")
    ).select(DELIVERED_LINES_SCHEMA.names)


def _add_empty_file_placeholders(records: DataFrame, all_files: DataFrame) -> DataFrame:
    headerless = all_files.join(records.where("line_no = 0"), "file_name", "left_anti")
    placeholders = headerless.selectExpr(
        "file_name", "0L AS line_no", "xxhash64(file_name) | (1L << 63) AS line_id"
    )
    return records.unionByName(placeholders, allowMissingColumns=True)


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` (null if missing or malformed), ``records``, ``first_line`` and ``last_line``."""
    record_no = F.when(F.col("line_no") > 0, F.col("line_no"))
    file_stats = lines.groupBy("file_name").agg(
        F.count(record_no).alias("records"),
        F.min(record_no).alias("first_line"),
        F.max(record_no).alias("last_line"),
    )
    headers = first_per_group(
        lines.where("line_no = 0"), ["file_name"], ["line_id"], columns=["line_text"]
    )
    return file_stats.join(
        headers.select("file_name", split_record(F.col("line_text")).alias("header")),
        "file_name",
        "left",
    )


def column_positions(names: Sequence[str | Column]) -> Column:
    """Return the zero-based index of each name's first occurrence in ``header``, or -1 if it is missing."""
    return F.transform(
        F.array(*map(F.lit, names)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )


def parse_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the records of the ``files`` that have a header, and attach the other file-level columns.

    ``fields`` holds the parsed values; ``problem`` holds the error reason for a malformed record.
    """
    layouts = (
        files.where("header IS NOT NULL")
        .withColumn("width", F.size("header"))
        .drop("header")
    )
    records = lookup(
        ensure_min_parallelism(lines.where("line_no > 0"), "line_id"),
        {"file_name": layouts},
        ["line_id"],
    )
    error_sql = "CASE WHEN fields IS NULL THEN 'broken quoting' WHEN size(fields) <> width THEN 'wrong field count' END"
    return (
        records.where("width IS NOT NULL")
        .withColumn("fields", optimizer_barrier(split_record(F.col("line_text"))))
        .withColumn("problem", F.expr(error_sql))
    )


def with_record_index(
    records: DataFrame, lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Add ``earlier``, each record's zero-based index within its file, or null if the file is not in ``files``.

    ``files`` holds rows from ``file_headers``. The index is derived from the line number to avoid
    shuffling the records. Only files with gaps in their line numbers need a running count.
    """
    lookups = {"file_name": files.select("file_name", "first_line")}
    record_index = F.expr("line_no - first_line")
    files_with_gaps = files.where("last_line - first_line + 1 <> records").selectExpr(
        "file_name", "1L AS tally"
    )
    if not files_with_gaps.isEmpty():
        line_positions = lines.where("line_no > 0").selectExpr(
            "file_name", "struct(line_no, line_id) AS place"
        )
        lines_to_count = lookup(
            line_positions, {"file_name": files_with_gaps}, ["place"]
        ).where("tally = 1")
        running_counts = with_running_totals(
            lines_to_count, ["file_name"], "place", "tally"
        )
        lookups["line_id"] = running_counts.select("place.line_id", "tally_before")
        record_index = F.coalesce("tally_before", record_index)
    return lookup(records, lookups, ["line_id"]).select(
        *records.columns, record_index.alias("earlier")
    )


def field_at_sql(index: int) -> str:
    """Return SQL for a record's field at ``positions[index]``, which is null if the file lacks that column."""
    return f"get(fields, positions[{index}])"
