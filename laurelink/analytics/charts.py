"""Declarative chart queries: filters, grouping, named metrics, sort order and row limit."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.operators.groups import parse_sort_order, top_n_rows
from laurelink.operators.ordering import add_row_numbers


@dataclass(frozen=True)
class ChartRequest:
    """The query that a chart runs against its dataset.

    ``metrics`` maps output column names to SQL aggregate expressions, grouped by ``columns``.
    Without metrics, ``columns`` are selected with no aggregation. Each filter is a single value
    or a list of values. Prefix a column in ``order`` with '-' to sort descending. If
    ``row_limit`` is None, all rows are returned.
    """

    dataset: str
    columns: Sequence[str] = ()
    metrics: Mapping[str, str] = field(default_factory=dict)
    filters: Mapping[str, Any] = field(default_factory=dict)
    order: Sequence[str] = ()
    row_limit: int | None = None

    def with_filters(self, filters: Mapping[str, Any]) -> "ChartRequest":
        """Return a copy with ``filters`` merged in. Existing filters take precedence."""
        return replace(self, filters={**filters, **self.filters})

    def answer(self, df: DataFrame) -> DataFrame:
        """Run the query and number the result rows as ``row_no``, using the output columns as tiebreakers."""
        for name, filter_value in self.filters.items():
            values = (
                filter_value
                if isinstance(filter_value, list | tuple | set)
                else [filter_value]
            )
            df = df.where(F.col(name).isin(*values))
        if self.metrics:
            result = df.groupBy(*self.columns).agg(
                *[F.expr(sql).alias(name) for name, sql in self.metrics.items()]
            )
        else:
            result = df.select(*self.columns)
        sort_order = parse_sort_order([*self.order, *result.columns])
        if self.row_limit is None:
            return add_row_numbers(result, sort_order, "row_no").select(
                F.col("row_no").cast("int"), *result.columns
            )
        return top_n_rows(result, sort_order, self.row_limit, "row_no").select(
            "row_no", *result.columns
        )
