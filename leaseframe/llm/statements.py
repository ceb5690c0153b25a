"""Brute-force DuckDB reference implementations of the corpus queries that SQL can express, for readers and tests."""

from importlib.resources import files


def statement(query_name: str) -> str:
    """Return the SQL for the named function in `queries`. It expects the corpus tables to be registered as views."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
