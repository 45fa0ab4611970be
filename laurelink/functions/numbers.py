"""Ratios, rounding and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Beyond this many decimal places, a mean's digits are floating-point noise that depends on summation order.
_FLOAT_NOISE_DECIMALS = 10


def rounded_ratio(
    numerator: Column, denominator: Column, decimals: int, half_even: bool = False
) -> Column:
    """Divide two integers and round in decimal arithmetic so that ties are exact; null on division by zero."""
    ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(18,0)")
    )
    return (F.bround if half_even else F.round)(ratio, decimals).cast("double")


def report_pct(part: Column, whole: Column) -> Column:
    """Compute a percentage for reports, rounded half-up to two decimals."""
    return rounded_ratio(part * 100, whole, 2)


def metric_pct(part: Column, whole: Column) -> Column:
    """Compute a percentage for monitoring, rounded half-even to four decimals."""
    return rounded_ratio(part * 100, whole, 4, half_even=True)


def round_mean(value: Column, decimals: int) -> Column:
    """Round a floating-point statistic half away from zero, with the same result regardless of partitioning."""
    return F.round(F.round(value, _FLOAT_NOISE_DECIMALS), decimals)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def decade(year: Column) -> Column:
    return (year - F.pmod(year, F.lit(10))).cast("int")


def millis_to_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes, rounded half-even to two decimals."""
    return F.rint(milliseconds / 60000.0 * 100.0) / 100.0
