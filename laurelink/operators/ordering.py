"""Global row numbers and running totals without a single-partition sort.

Both range-partition the data, compute within each partition, and add an offset for the preceding
partitions. The partitioned data is staged first: range boundaries come from sampling, so they
could change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurelink.operators.sizing import fits_broadcast
from laurelink.sources.scratch import stage

# monotonically_increasing_id() stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33

# Maximum size of a broadcast id bitmap, in 64-bit words: 48 MB including word indexes and counts.
MAX_ID_WORDS = 1 << 21


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers 1..n. Ties in ``order_by`` are broken arbitrarily."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(sorted_df.withColumn(output_col, F.monotonically_increasing_id()))
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(staged.groupBy(partition_id).count().collect())

    offsets, preceding_rows = [], 0
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{preceding_rows + 1 - (index << _ROW_BITS)}L")
        preceding_rows += partition_sizes.get(index, 0)
    return staged.withColumn(
        output_col,
        F.col(output_col) + F.expr(f"array({', '.join(offsets)})")[partition_id],
    )


def add_row_numbers_by_id(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Like ``add_row_numbers``, but ordered by an integer column and suited to wide rows that are cheap to read.

    A row's number is the count of ids up to its own, read from a broadcast bitmap to avoid shuffling
    the rows. Falls back to sorting if ids are duplicated, null or too sparse for a bitmap.
    """
    if fits_broadcast(df):
        return add_row_numbers(df, [id_col], output_col)
    indexed = df.withColumn("id_word", F.shiftright(id_col, 6))
    bit_index = f"int({id_col} & 63)"
    agg_exprs = (
        F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS id_bits"),
        F.expr("count(*) AS ids"),
    )
    words = stage(indexed.groupBy("id_word").agg(*agg_exprs))
    num_words, has_unique_ids = words.selectExpr(
        "count(*)", "every(bit_count(id_bits) <=> ids)"
    ).first()
    if num_words > MAX_ID_WORDS or not has_unique_ids:
        return add_row_numbers(df, [id_col], output_col)
    bitmap = stage(
        with_running_totals(words, [], "id_word", "ids").select(
            "id_word", "id_bits", "ids_before"
        )
    )
    row_number_expr = (
        f"ids_before + bit_count(shiftleft(id_bits, 63 - {bit_index})) AS {output_col}"
    )
    return indexed.join(F.broadcast(bitmap), "id_word", "left").select(
        *df.columns, F.expr(row_number_expr)
    )


def with_previous_value(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col`` (a global lag); null for the first row."""
    numbered = add_row_numbers(df, order_by, "place")
    lagged = numbered.select(
        (F.col("place") + 1).alias("place"), F.col(value_col).alias(output_col)
    )
    return numbered.join(lagged, "place", "left").drop("place")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, *weight_cols: str
) -> DataFrame:
    """Add ``<weight_col>_before``, the sum of the group's preceding rows, and ``<weight_col>_overall``, its total.

    ``keys`` and ``weight_cols`` must not be null, and ``order_by`` must be unique within a group.
    """
    staged = stage(
        df.repartitionByRange(*keys, order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    range_window = Window.partitionBy(*keys, "range_no")
    offset_exprs, totals = [], {}
    for weight_col in weight_cols:
        range_total = F.sum(weight_col)
        before_col = f"{weight_col}_before"
        offset_exprs.append(
            (
                F.sum(range_total).over(group_window.orderBy("range_no")) - range_total
            ).alias(before_col)
        )
        offset_exprs.append(
            F.sum(range_total).over(group_window).alias(f"{weight_col}_overall")
        )
        totals[before_col] = (
            F.col(before_col)
            + F.sum(weight_col).over(range_window.orderBy(order_by))
            - F.col(weight_col)
        )
    range_offsets = staged.groupBy(*keys, "range_no").agg(*offset_exprs)
    return staged.join(range_offsets, [*keys, "range_no"]).withColumns(totals)
