"""Split CSV files of any size into records in parallel.

Spark's built-in reader processes each multiline CSV file in a single task. This module supports
arbitrary input splits. Only lines with an unescaped quote affect the quote state: each may close
a previously opened field and may leave a field open. Each line's state transition is computed for
both initial states (outside or inside a quoted field), then composed within each split and across
the splits of a file to find where each line's record starts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurelink.functions.csv_fields import (
    closes_field,
    has_unescaped_quote,
    leaves_field_open,
)
from laurelink.operators.lookup import lookup
from laurelink.operators.ordering import with_running_totals
from laurelink.operators.sizing import fits_broadcast
from laurelink.operators.sparse_lookup import sparse_lookup
from laurelink.session import run_concurrently
from laurelink.sources.scratch import stage

_SPLIT_KEY = ("file_name", "split")
_RECORD_COLUMNS = ("file_name", "received_at", "line_no", "line_id", "line_text")
_SPLIT_WINDOW = "OVER (PARTITION BY file_name, split ORDER BY line_id)"
_FILE_WINDOW = "OVER (PARTITION BY file_name ORDER BY split)"


def split_csv_records(scan: DataFrame, file_name: Column) -> DataFrame:
    """Split a text scan into CSV records.

    ``line_text`` is the raw record without its final line feed, and ``line_no`` is the zero-based
    number of its first line.

    A quote opens a quoted field only at the start of the field, and only if its closing quote is
    directly followed by a comma or line end. A stray or unterminated quote therefore corrupts only
    its own line. Records can be any length and end only at a line feed outside quoted fields.
    Single-line records skip the shuffle that reassembles multiline records wherever
    ``sparse_lookup`` can distinguish them.
    """
    raw_lines = stage(_with_line_ids(scan, file_name))
    offsets, quote_states = run_concurrently(
        scan.sparkSession,
        lambda: stage(_line_number_offsets(raw_lines)),
        lambda: stage(_trace_quote_state_within_splits(raw_lines)),
    )
    lines = lookup(raw_lines, {_SPLIT_KEY: offsets}, ["line_id"]).withColumn(
        "line_no", F.expr("line_id + shift")
    )
    if not fits_broadcast(offsets):
        lines = stage(lines)
    lines_with_start = sparse_lookup(
        lines,
        ("file_name", "line_no"),
        _multiline_record_starts(quote_states, offsets),
        ["line_id"],
    )
    multiline_records = (
        lines_with_start.where("start IS NOT NULL")
        .groupBy("file_name", "received_at", F.col("start").alias("line_no"))
        .agg(
            F.min("line_id").alias("line_id"),
            F.expr(
                r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
            ),
        )
    )
    return stage(
        multiline_records.unionByName(
            lines_with_start.where("start IS NULL").selectExpr(*_RECORD_COLUMNS)
        )
    )


def split_and_number_records(scan: DataFrame, file_name: Column) -> DataFrame:
    """Run ``split_csv_records`` and number the records within each file.

    ``line_no`` becomes the zero-based record index, and ``first_line`` is the one-based starting line number.
    """
    records = split_csv_records(scan, file_name)
    indexed_records = with_running_totals(
        records.withColumn("tally", F.lit(1)), ["file_name"], "line_no", "tally"
    )
    position_columns = {
        "line_no": F.col("tally_before"),
        "first_line": F.col("line_no") + 1,
    }
    return indexed_records.withColumns(position_columns).select(
        *records.columns, "first_line"
    )


def _with_line_ids(scan: DataFrame, file_name: Column) -> DataFrame:
    """Return each text line with its file metadata and a ``line_id`` that is consecutive within its split."""
    return scan.select(
        file_name,
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )


def _line_number_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's offset (``shift``) from ``line_id`` to the line number within the file."""
    return lines.groupBy(*_SPLIT_KEY).agg(
        F.expr(f"sum(count(*)) {_FILE_WINDOW} - count(*) - min(line_id) AS shift")
    )


def _multiline_record_starts(quote_states: DataFrame, offsets: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's first line number (``start``)."""
    start_exprs = [
        f"{name} + shift AS {name}" for name in ("start_if_shut", "start_if_open")
    ]
    line_states = lookup(quote_states, {_SPLIT_KEY: offsets}, ["line_id"]).selectExpr(
        *_SPLIT_KEY, "line_id + shift AS line_no", "if_shut", "if_open", *start_exprs
    )
    end_state_aggs = [
        F.max_by(name, "line_no").alias(name)
        for name in ("if_shut", "if_open", "start_if_shut", "start_if_open")
    ]
    local_start_sql = "if(begins_open, start_if_open, start_if_shut)"
    split_states = (
        _accumulate_quote_state(
            line_states.groupBy(*_SPLIT_KEY).agg(*end_state_aggs),
            ("file_name",),
            "split",
        )
        .withColumn("begins_open", F.expr(f"lag(if_shut, 1, false) {_FILE_WINDOW}"))
        .withColumn("last_start", F.expr(f"max({local_start_sql}) {_FILE_WINDOW}"))
        .selectExpr(
            *_SPLIT_KEY,
            "begins_open",
            f"lag(last_start) {_FILE_WINDOW} AS earlier_start",
        )
    )
    return (
        lookup(line_states, {_SPLIT_KEY: stage(split_states)}, ["line_no"])
        .withColumn("start", F.expr(f"nvl({local_start_sql}, earlier_start)"))
        .where("start < line_no")
        .groupBy("file_name", "start")
        .agg(F.expr("explode(sequence(start, max(line_no))) AS line_no"))
    )


def _trace_quote_state_within_splits(lines: DataFrame) -> DataFrame:
    """For each line with an unescaped quote, find whether it leaves a field open and its record's first ``line_id``.

    Both are computed for each possible initial state of the split: outside a quoted field
    (``if_shut``) or inside one (``if_open``). The start is null if the record begins in an earlier split.
    """
    text = F.col("line_text")
    transitions = (
        lines.where(has_unescaped_quote(text))
        .withColumns({"closes": closes_field(text), "if_shut": leaves_field_open(text)})
        .withColumn(
            "if_open",
            F.when(F.col("closes"), leaves_field_open(F.concat(F.lit('"'), text))),
        )
        .selectExpr(
            *_SPLIT_KEY,
            "line_id",
            "closes",
            "if_shut",
            "nvl(if_open, if_shut) AS if_open",
        )
    )
    quote_states = _accumulate_quote_state(transitions, _SPLIT_KEY, "line_id")
    for state_column, initial_state in (("if_shut", "false"), ("if_open", "true")):
        quote_states = quote_states.withColumn(
            "continues",
            F.expr(
                f"closes AND lag({state_column}, 1, {initial_state}) {_SPLIT_WINDOW}"
            ),
        )
        quote_states = quote_states.withColumn(
            f"start_{state_column}",
            F.expr(f"max(if(continues, NULL, line_id)) {_SPLIT_WINDOW}"),
        )
    return quote_states.drop("closes", "continues")


def _accumulate_quote_state(
    transitions: DataFrame, partition_keys: tuple[str, ...], order_column: str
) -> DataFrame:
    """Compose the per-row transitions ``if_shut`` and ``if_open`` into cumulative states (true if a field is open).

    A transition with the same result for both initial states resets the state. The cumulative state
    is that of the last reset, or the initial state if there is none, toggled once per inverting
    transition since then.
    """
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    toggle_parity = (
        F.expr("count_if(if_shut AND NOT if_open)").over(running_window) % 2 == 1
    )
    base_state = F.last(
        F.expr("if(if_shut = if_open, if_shut <> flipped, NULL)"), True
    ).over(running_window)
    end_states = {
        "if_shut": F.expr("nvl(fixed, false) <> flipped"),
        "if_open": F.expr("nvl(fixed, true) <> flipped"),
    }
    return (
        transitions.withColumn("flipped", toggle_parity)
        .withColumn("fixed", base_state)
        .withColumns(end_states)
        .drop("flipped", "fixed")
    )
