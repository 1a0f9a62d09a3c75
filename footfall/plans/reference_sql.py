"""Reference SQL, for DuckDB over the same tables registered as views under
their table names.  Each statement states what a job returns and serves as
an independent check of the Spark plan."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the reference statement ``name`` (a file in ``plans/sql``)."""
    return resources.files("footfall.plans").joinpath("sql", f"{name}.sql").read_text()
