"""Structured Streaming jobs over the change files."""

from importlib.resources import files


def sql_statement(name: str) -> str:
    """The SQL statement stating what streaming job ``name`` returns once all files are read."""
    return (files(__package__) / f"{name}.sql").read_text()
