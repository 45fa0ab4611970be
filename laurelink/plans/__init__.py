"""Job entry points.

Each job takes a SparkSession and ``data_dir``, the directory of input tables, and returns a DataFrame.
Jobs that write tables or reports also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_AREAS = (
    "batch",
    "extracts",
    "catalogue",
    "linking",
    "quality",
    "warehouse",
    "kpis",
    "profiles",
    "streams",
    "models",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``JOB_AREAS`` modules, keyed by name."""
    return discover_jobs(*[import_module(f"{__name__}.{area}") for area in JOB_AREAS])


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` that are annotated to return a DataFrame."""
    jobs_by_name = {}
    for module in modules:
        for name, member in vars(module).items():
            is_public_function = (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_public_function and member.__annotations__.get("return") is DataFrame:
                jobs_by_name[name] = member
    return jobs_by_name
