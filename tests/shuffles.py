"""Test helpers for counting the rows a query shuffles."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


def _walk_operators(plan):
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif plan.nodeName().endswith("QueryStage"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(i) for i in range(plan.children().size())]
    for child in children:
        yield from _walk_operators(child)


def collect_with_shuffle_count(df, column):
    """Return the collected rows and the number of records written by shuffles whose schema includes ``column``."""
    rows = df.collect()
    shuffled_row_count = sum(
        operator.metrics().apply("shuffleRecordsWritten").value()
        for operator in _walk_operators(df._jdf.queryExecution().executedPlan())
        if operator.nodeName() == "Exchange"
        and f"{column}:" in operator.schema().catalogString()
    )
    return rows, shuffled_row_count


@contextmanager
def written_tables():
    """Capture every DataFrame whose ``write`` property is accessed inside the ``with`` block."""
    written_dfs = []
    original_write = DataFrame.write.fget

    def capture_write(df):
        written_dfs.append(df)
        return original_write(df)

    with patch.object(DataFrame, "write", property(capture_write)):
        yield written_dfs
