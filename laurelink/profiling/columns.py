"""Generic column profiling. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.functions.numbers import metric_pct
from laurelink.functions.text import has_text
from laurelink.operators.groups import top_n_rows
from laurelink.operators.histograms import exact_quantile
from laurelink.operators.ordering import with_running_totals
from laurelink.session import create_literal_df
from laurelink.sources.scratch import stage

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Pre-aggregate sketches into this many groups so that no single task merges a sketch from every partition.
SKETCH_GROUPS = 256


def _normalized_value_expr(name: str, data_type: str) -> str:
    """Return a SQL expression for the column that normalizes NaN to null and -0.0 to 0.0."""
    return (
        f"nanvl(`{name}`, NULL) + 0D"
        if data_type in ("float", "double")
        else f"`{name}`"
    )


def _join_column_metadata(table: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join column names and types to ``metrics`` on ``column_no``, keeping columns that have no values."""
    columns = [(index, *column) for index, column in enumerate(table.dtypes)]
    metadata = create_literal_df(
        table.sparkSession,
        columns,
        "column_no int, column_name string, data_type string",
    )
    return metadata.join(metrics, "column_no", "left").drop("column_no")


def _count_values(table: DataFrame) -> DataFrame:
    """Count each value per ``column_no``. Numbers stay numeric because casting to string is slow."""
    struct_exprs = []
    for name, data_type in table.dtypes:
        int_expr = float_expr = text_expr = "NULL"
        if data_type in ("boolean", "tinyint", "smallint", "int", "bigint"):
            int_expr = f"`{name}`"
        elif data_type == "timestamp":
            int_expr = f"unix_micros(`{name}`)"
        elif data_type in ("float", "double"):
            float_expr = _normalized_value_expr(name, data_type)
        else:
            text_expr = f"`{name}`"
        struct_exprs.append(
            f"struct(bigint({int_expr}) AS whole, double({float_expr}) AS real, string({text_expr}) AS text)"
        )
    values = table.selectExpr(
        f"posexplode(array({', '.join(struct_exprs)})) AS (column_no, cell)"
    )
    return values.groupBy("column_no", "cell.whole", "cell.real", "cell.text").count()


def completeness(table: DataFrame) -> DataFrame:
    """Compute the null, blank and exact distinct counts of every column."""
    is_null = F.expr("whole IS NULL AND real IS NULL AND text IS NULL")
    count = F.col("count")
    metrics = (
        _count_values(table)
        .groupBy("column_no")
        .agg(
            F.sum(F.when(~is_null, count)).alias("non_null"),
            F.sum(F.when(is_null, count)).alias("null_count"),
            F.sum(
                F.when(F.col("text").isNotNull() & ~has_text(F.col("text")), count)
            ).alias("blank_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    total_rows = F.expr("non_null + null_count")
    percentages = {
        "null_pct": metric_pct(F.col("null_count"), total_rows),
        "missing_pct": metric_pct(F.expr("null_count + blank_count"), total_rows),
    }
    return _join_column_metadata(table, metrics).fillna(0).withColumns(percentages)


def estimated_cardinality(table: DataFrame) -> DataFrame:
    """Compute the exact ``non_null`` count and a HyperLogLog ``distinct_estimate`` for every column.

    Only sketches are shuffled, never values.
    """
    value_exprs = [_normalized_value_expr(*column) for column in table.dtypes]
    agg_exprs = ", ".join(
        f"struct(count({expr}) AS non_null, "
        f"hll_sketch_agg(nvl2({expr}, xxhash64({expr}), NULL), {SKETCH_BITS}) AS sketch)"
        for expr in value_exprs
    )
    metrics = (
        table.withColumn("sketch_group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(F.expr(f"array({agg_exprs}) AS cells"))
        .selectExpr("posexplode(cells) AS (column_no, cell)")
        .groupBy("column_no")
        .agg(
            F.expr("sum(cell.non_null) AS non_null"),
            F.expr("hll_sketch_estimate(hll_union_agg(cell.sketch)) AS seen"),
        )
    )
    profile = _join_column_metadata(table, metrics).fillna(0)
    return profile.selectExpr(
        "column_name", "non_null", "least(seen, non_null) AS distinct_estimate"
    )


def find_most_frequent_values(table: DataFrame) -> DataFrame:
    """Return the most frequent value of every column as a string, choosing the smallest string on a tie."""
    string_exprs = ", ".join(f"string(`{name}`)" for name in table.columns)
    metrics = (
        table.selectExpr(f"posexplode(array({string_exprs})) AS (column_no, text)")
        .dropna()
        .groupBy("column_no", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.count("*").alias("distinct_count"),
            F.expr("min_by(text, struct(-count, text)) AS top_value"),
            F.max("count").alias("top_value_rows"),
        )
    )
    return _join_column_metadata(table, metrics).drop("data_type").fillna(0)


def summarize_numeric_columns(table: DataFrame) -> DataFrame:
    """Compute count, range, mean, exact median and sample standard deviation per column of an all-numeric table."""
    double_exprs = ", ".join(
        f"double({_normalized_value_expr(*column)})" for column in table.dtypes
    )
    values = table.selectExpr(
        f"posexplode(array({double_exprs})) AS (column_no, value)"
    ).dropna()
    histogram = (
        values.groupBy("column_no", "value")
        .count()
        .withColumn("amount", F.expr("value * count"))
    )
    metrics = (
        with_running_totals(histogram, ["column_no"], "value", "count", "amount")
        .withColumn("mean", F.expr("amount_overall / count_overall"))
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max("mean").alias("mean_value"),
            exact_quantile("value", 0.5, "count").alias("median_value"),
            F.expr(
                "sqrt(try_divide(sum(count * pow(value - mean, 2)), sum(count) - 1)) AS stddev_value"
            ),
        )
    )
    return _join_column_metadata(table, metrics).drop("data_type").fillna(0, "n_values")


def count_duplicates(
    table: DataFrame, key_columns: Sequence[Column | str]
) -> DataFrame:
    """Return a one-row summary of duplicates on a candidate key. Nulls are treated as equal."""
    counts = table.groupBy(*key_columns).count()
    return counts.selectExpr(
        "nvl(sum(count), 0) AS total_rows",
        "count(*) AS distinct_values",
        "nvl(sum(count - 1), 0) AS duplicate_rows",
    )


def count_condition_matches(
    table: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Count the rows that match each named SQL condition, as ``rows_failing``."""
    counts = table.selectExpr(
        *[f"count_if({condition}) AS {name}" for name, condition in conditions.items()]
    )
    return counts.unpivot([], list(conditions), "check_name", "rows_failing")


def find_frequency_extremes(table: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most and least frequent values, with their ``size_rank`` and overall frequency statistics."""
    value_counts = stage(table.dropna(subset=column).groupBy(column).count())
    n_values, min_count, max_count, mean_count = value_counts.selectExpr(
        "count(*)", "min(count)", "max(count)", "avg(count)"
    ).first()
    most_frequent = top_n_rows(
        value_counts, [F.desc("count"), F.asc(column)], n, "place"
    )
    least_frequent = top_n_rows(
        value_counts, [F.asc("count"), F.desc(column)], n, "place"
    )
    overall_stats = {
        "n_values": F.lit(n_values).cast("long"),
        "min_count": F.lit(min_count).cast("long"),
        "max_count": F.lit(max_count).cast("long"),
        "mean_count": F.lit(mean_count).cast("double"),
    }
    return (
        most_frequent.selectExpr(
            "'largest' AS side", column, "bigint(place) AS size_rank", "count"
        )
        .union(
            least_frequent.selectExpr(
                "'smallest'", column, f"{n_values + 1}L - place", "count"
            )
        )
        .withColumns(overall_stats)
    )
