"""Run any job from the command line. Its options are the parameters of its function."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from laurelink.errors import DataError
from laurelink.plans import jobs
from laurelink.session import build_session, create_literal_df

logger = logging.getLogger(__name__)

# Predicates that identify failure rows, for jobs that report failures in a small result set instead of raising.
FAILURE_CONDITIONS = {
    "run_batch": "state = 'failed'",
    "resume_batch": "state = 'failed'",
    "deliveries_to_warehouse": "state = 'failed'",
    "load_star_schema": "NOT committed",
    "check_warehouse_constraints": "violations > 0",
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation in (str, str | None):
        parser.add_argument(flag, default=parameter.default)
    else:
        parser.add_argument(
            flag, default=parameter.default, type=json.loads, metavar="JSON"
        )


def build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="laurelink", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run one of the ``offered`` jobs (by default those in ``laurelink.plans``); return 1 on a data failure."""
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name, save_path, show_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("laurelink").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = offered[job_name](spark, **options)
    except DataError as error:
        logger.error("%s", error)
        return 1
    if job_name in FAILURE_CONDITIONS:
        result = create_literal_df(spark, result.collect(), result.schema)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(show_rows, truncate=60)
    return int(
        job_name in FAILURE_CONDITIONS
        and not result.where(FAILURE_CONDITIONS[job_name]).isEmpty()
    )
