"""Validate each delivered catalogue file independently, so that an invalid file does not block valid ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions.text import has_text
from laurelink.operators.lookup import lookup
from laurelink.quality.checks import CRITICAL, evaluate_row_checks
from laurelink.quality.rules import LISTING_CHECKS
from laurelink.sources.catalogue_files import file_contracts, parse_and_stage_records
from laurelink.sources.scratch import stage

ADMITTED_VERDICTS = ("passed", "warned")


@dataclass(frozen=True)
class GatedFiles:
    """Results of ``file_contracts``, ``parse_typed_records`` and ``compute_file_verdicts``, each computed once."""

    contracts: DataFrame
    records: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "GatedFiles":
        contracts = stage(file_contracts(lines))
        records = parse_and_stage_records(lines, contracts)
        return cls(
            contracts,
            records,
            stage(compute_file_verdicts(contracts, records.where("problem IS NULL"))),
        )

    def admitted(self) -> DataFrame:
        """Return the valid records from files whose verdict is 'passed' or 'warned'."""
        valid_records = self.records.where("problem IS NULL").drop(
            "problem", "line_text"
        )
        with_verdict = lookup(
            valid_records,
            {"file_name": self.verdicts.select("file_name", "verdict")},
            ["line_no"],
        )
        return with_verdict.where(F.col("verdict").isin(*ADMITTED_VERDICTS)).drop(
            "verdict"
        )


def gate_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``compute_file_verdicts`` result and the accepted records with non-blank ``artists``."""
    files = GatedFiles.of(lines)
    return files.verdicts, files.admitted().where(has_text(F.col("artists"))).drop(
        "line_id"
    )


def compute_file_verdicts(contracts: DataFrame, valid_records: DataFrame) -> DataFrame:
    """Return one row per file with its ``verdict`` and the supporting ``missing_columns`` and ``checks``.

    A file is 'rejected' if its header is invalid, 'blocked' if a critical check fails, 'warned' if
    any other check fails or it has malformed records, and otherwise 'passed'.
    """
    results = evaluate_row_checks(valid_records, LISTING_CHECKS, by=["file_name"])
    results_by_file = results.groupBy("file_name").agg(
        F.max("element_count").alias("good"),
        F.sort_array(F.collect_list(F.struct(*results.columns[1:]))).alias("checks"),
    )
    files = contracts.join(results_by_file, "file_name", "left").withColumns(
        {
            "good": F.expr("nvl(good, 0)"),
            "failed": F.expr("nvl(filter(checks, c -> NOT c.success), array())"),
        }
    )
    return files.selectExpr(
        "file_name",
        f"""CASE WHEN NOT accepted THEN 'rejected'
                 WHEN array_contains(failed.severity, '{CRITICAL}') THEN 'blocked'
                 WHEN size(failed) > 0 OR good < records THEN 'warned'
                 ELSE 'passed'
            END AS verdict""",
        "if(accepted, good, NULL) AS good_records",
        "if(accepted, records - good, NULL) AS bad_records",
        "if(accepted, failed.check_id, NULL) AS failed_checks",
        "missing_columns",
        "checks",
    )
