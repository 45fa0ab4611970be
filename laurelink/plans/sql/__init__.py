"""DuckDB reference queries used to independently verify the output of some jobs.

Jobs that normalize names have no reference query, because DuckDB lacks Unicode compatibility decomposition.
NaN is detected by string comparison, because DuckDB evaluates ``isnan`` from Parquet statistics, which omit NaN.
"""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the reference queries keyed by job name. The queries read the input tables as views."""
    sql_files = [
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    ]
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), entry.read_text(encoding="utf-8"))
            for entry in sql_files
        )
    )
