"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def optimizer_barrier(value: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that it is evaluated only at this step of the plan.

    Otherwise the optimizer inlines the expression into every downstream filter that references the column.
    """
    return F.explode(F.array(value))
