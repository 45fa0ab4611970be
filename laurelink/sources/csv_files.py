"""Read and write CSV files, treating only empty fields as null and preserving all other text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one file per partition, each with a header. File names sort in row order."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files with the given schema, failing on a header mismatch or a malformed record."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files without a predefined schema, loading every column as a string."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
