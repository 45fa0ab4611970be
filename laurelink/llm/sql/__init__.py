"""DuckDB reference queries for independently validating the corpus jobs that have no learned component."""

from importlib.resources import files


def get_sql_statement(name: str) -> str:
    """Load the named SQL statement. It expects the input tables to be registered as views."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
