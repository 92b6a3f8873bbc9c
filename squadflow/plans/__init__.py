"""Roster jobs composed from the generic operators.

Every job is callable as ``job(spark, folder)`` where ``folder`` holds the
``roster_raw``, ``roster_deltas`` and ``formations`` Parquet tables.  Where a
job's answer can be stated in plain SQL, the statement sits beside the job as
``<job>.sql``: it names what the job computes over the same tables and is used
to test the Spark plan against an independent engine.
"""

from importlib.resources import files


def sql_statement(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    return (files(__package__) / f"{name}.sql").read_text()
