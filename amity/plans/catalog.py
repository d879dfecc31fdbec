"""Lookup of the bundled DuckDB statements that state what a job returns.

Each ``sql/NAME.sql`` file is an independent statement of the job ``NAME`` over the raw
tables, registered as views under their table names.  The test suite runs both and
compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("amity.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (resources.files("amity.plans") / "sql" / f"{name}.sql").read_text()
