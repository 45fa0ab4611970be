"""Declarative data quality checks on a DataFrame.

All row-level checks are evaluated in one pass. Each uniqueness check adds one aggregation, either
over keys with duplicate hashes or, if the data is bucketed by one of the key columns, within each bucket.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.operators.groups import top_n_per_group, top_n_rows, union_all
from laurelink.operators.lookup import lookup
from laurelink.operators.repeats import split_duplicate_candidates
from laurelink.session import create_literal_df
from laurelink.sources.buckets import Bucketed

CRITICAL = "critical"
WARNING = "warning"
INFO = "info"
SEVERITIES = (CRITICAL, WARNING, INFO)

SAMPLE_SIZE = 20

RESULT_SCHEMA = (
    "check_id string, severity string, element_count bigint, missing_count bigint, "
    "unexpected_count bigint, unexpected_pct double, success boolean"
)


@dataclass(frozen=True)
class Check(ABC):
    """A rule that at least ``required_pct`` percent of the rows selected by the SQL condition ``where`` must meet."""

    check_id: str
    _: KW_ONLY
    severity: str = CRITICAL
    required_pct: float = 100
    where: str = "true"
    dimension: str = "validity"
    affects: Sequence[str] = ()

    @property
    @abstractmethod
    def rule(self) -> str:
        """A human-readable description of the rule, used in reports."""

    def tally(
        self, element_count: Column, missing_count: Column, unexpected_count: Column
    ) -> Column:
        """Build a struct of the three counts and the check's ID, severity and pass threshold."""
        metadata_exprs = f"'{self.check_id}' AS check_id, '{self.severity}' AS severity"
        threshold_expr = f"CAST({self.required_pct} AS decimal(9, 6)) AS required_pct"
        return F.struct(
            F.expr(f"struct({metadata_exprs}, {threshold_expr}) AS spec"),
            element_count.alias("elements"),
            missing_count.alias("missing"),
            unexpected_count.alias("unexpected"),
        )


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check on one column. Nulls are skipped and counted as missing."""

    column: str

    @abstractmethod
    def is_broken(self) -> Column:
        """Return whether a row violates the rule; a null result is not a violation."""

    def is_skipped(self) -> str:
        return f"{self.column} IS NULL"

    def is_unexpected(self) -> Column:
        return (
            self.is_broken()
            if self.where == "true"
            else F.expr(self.where) & self.is_broken()
        )

    def count(self) -> Column:
        """Return the aggregate expression that computes this check's counts."""
        return self.tally(
            F.expr(f"count_if({self.where})"),
            F.expr(f"count_if(({self.where}) AND {self.is_skipped()})"),
            F.count_if(self.is_unexpected()),
        )


@dataclass(frozen=True)
class NotNull(RowCheck):
    """A check that counts nulls as unexpected instead of skipping them."""

    _: KW_ONLY
    dimension: str = "completeness"

    @property
    def rule(self) -> str:
        return f"{self.column} is not null"

    def is_broken(self) -> Column:
        return F.expr(f"{self.column} IS NULL")

    def is_skipped(self) -> str:
        return "false"


@dataclass(frozen=True)
class Between(RowCheck):
    """An inclusive range check; there is no upper bound if ``high`` is None."""

    low: float
    high: float | None

    @property
    def rule(self) -> str:
        if self.high is None:
            return f"{self.column} >= {self.low}"
        return f"{self.column} BETWEEN {self.low} AND {self.high}"

    def is_broken(self) -> Column:
        return F.expr(f"NOT ({self.rule})")


@dataclass(frozen=True)
class InSet(RowCheck):
    values: Sequence[str | int]

    @property
    def rule(self) -> str:
        return f"{self.column} is one of {list(self.values)}"

    def is_broken(self) -> Column:
        value = F.col(self.column)
        return ~value.isin(*self.values) if self.values else value.isNotNull()


@dataclass(frozen=True)
class InDictionary(RowCheck):
    """A check that values exist in a lookup table. Requires the flag added by ``with_dictionary_flag``."""

    _: KW_ONLY
    dimension: str = "completeness"

    @property
    def rule(self) -> str:
        return f"{self.column} is in its dictionary"

    def is_broken(self) -> Column:
        return F.expr(f"{self.column} IS NOT NULL AND {self.column}_listed IS NULL")


def with_dictionary_flag(
    df: DataFrame, column: str, lookup_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Flag rows whose ``column`` value is in ``lookup_df``, a single-column DataFrame of any size."""
    return lookup(
        df,
        {
            column: lookup_df.toDF(column)
            .distinct()
            .withColumn(f"{column}_listed", F.lit(True))
        },
        id_columns,
    )


@dataclass(frozen=True)
class NotInSet(RowCheck):
    values: Sequence[str | int]

    @property
    def rule(self) -> str:
        return f"{self.column} is none of {list(self.values)}"

    def is_broken(self) -> Column:
        return F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class MaxFlagRate(RowCheck):
    """An upper bound on the mean of a 0/1 flag: it must be 0 in at least ``required_pct`` percent of rows."""

    @property
    def rule(self) -> str:
        return f"the mean of {self.column} is at most {(100 - self.required_pct) / 100}"

    def is_broken(self) -> Column:
        return F.expr(f"{self.column} <> 0")


@dataclass(frozen=True)
class Unique(Check):
    """A uniqueness check. All rows that share a key count as unexpected, and nulls are treated as equal."""

    columns: Sequence[str]
    _: KW_ONLY
    dimension: str = "uniqueness"

    @property
    def rule(self) -> str:
        return f"({', '.join(self.columns)}) is unique"

    def key_counts(self, df: DataFrame, bucketed: Bucketed | None = None) -> DataFrame:
        """Return the row ``count`` for each key."""
        if bucketed and bucketed.layout.key in self.columns:
            return (
                bucketed.where(self.where)
                .map(lambda bucket_df: bucket_df.groupBy(*self.columns).count())
                .rows
            )
        duplicate_candidates, unique_keys = split_duplicate_candidates(
            df.where(self.where).select(*self.columns), self.columns
        )
        return (
            duplicate_candidates.groupBy(*self.columns)
            .count()
            .union(unique_keys.selectExpr("*", "1L AS count"))
        )

    def count(self, df: DataFrame, bucketed: Bucketed | None = None) -> DataFrame:
        element_count = F.expr("nvl(sum(count), 0)")
        duplicate_count = F.expr("nvl(sum(count) FILTER (WHERE count > 1), 0)")
        check_counts = F.array(self.tally(element_count, F.expr("0L"), duplicate_count))
        return self.key_counts(df, bucketed).agg(check_counts.alias("tallies"))


@dataclass(frozen=True)
class ColumnsMatchSet(Check):
    """A schema check that the table has exactly these columns, in any order."""

    columns: Sequence[str]
    _: KW_ONLY
    dimension: str = "completeness"

    @property
    def rule(self) -> str:
        return f"the columns are exactly {sorted(self.columns)}"

    def result(self, df: DataFrame) -> DataFrame:
        success = sorted(df.columns) == sorted(self.columns)
        return create_literal_df(
            df.sparkSession,
            [(self.check_id, self.severity, *[None] * 4, success)],
            RESULT_SCHEMA,
        )


def _build_check_results(check_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return check_counts.selectExpr(*by, "inline(tallies)").selectExpr(
        *by,
        "spec.check_id",
        "spec.severity",
        "elements AS element_count",
        "missing AS missing_count",
        "unexpected AS unexpected_count",
        "try_divide(100D * unexpected, elements - missing) AS unexpected_pct",
        "(elements - missing - unexpected) * 100 >= spec.required_pct * (elements - missing) AS success",
    )


def evaluate_row_checks(
    df: DataFrame, checks: Sequence[RowCheck], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result per check and ``by`` group, using a single aggregation so it also supports streaming."""
    return _build_check_results(
        df.groupBy(*by).agg(
            F.array(*[check.count() for check in checks]).alias("tallies")
        ),
        by,
    )


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], bucketed: Bucketed | None = None
) -> DataFrame:
    """Return one ``RESULT_SCHEMA`` row per check. ``bucketed`` is the bucketed version of ``df``, if available."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    results = [evaluate_row_checks(df, row_checks)] if row_checks else []
    results += [
        _build_check_results(check.count(df, bucketed))
        for check in checks
        if isinstance(check, Unique)
    ]
    results += [
        check.result(df) for check in checks if isinstance(check, ColumnsMatchSet)
    ]
    return union_all(results)


def find_unexpected_rows(
    df: DataFrame,
    checks: Sequence[RowCheck],
    order_by: Sequence[str],
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the first rows that fail each check, with ``check_id``, ``value`` as a string and ``sample_no``."""
    violation_exprs = [
        F.when(
            check.is_unexpected(),
            F.expr(
                f"struct('{check.check_id}' AS check_id, string({check.column}) AS value)"
            ),
        )
        for check in checks
    ]
    violations = df.select("*", F.inline(F.array(*violation_exprs))).where(
        "check_id IS NOT NULL"
    )
    return top_n_per_group(violations, ["check_id"], order_by, sample_size, "sample_no")


def sample_unexpected_rows(
    df: DataFrame, checks: Sequence[Check], id_columns: Sequence[str]
) -> DataFrame:
    """Return up to ``SAMPLE_SIZE`` failing rows or duplicate keys per check, each as a JSON ``sample``."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    samples = (
        [(find_unexpected_rows(df, row_checks, id_columns), [*id_columns, "value"])]
        if row_checks
        else []
    )
    for check in checks:
        if isinstance(check, Unique):
            duplicates = top_n_rows(
                check.key_counts(df).where("count > 1"),
                check.columns,
                SAMPLE_SIZE,
                "sample_no",
            )
            samples.append(
                (
                    duplicates.withColumn("check_id", F.lit(check.check_id)),
                    [*check.columns, "count"],
                )
            )
    return union_all(
        sample_df.select(
            "check_id",
            "sample_no",
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias(
                "sample"
            ),
        )
        for sample_df, columns in samples
    )
