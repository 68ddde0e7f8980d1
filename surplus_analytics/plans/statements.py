"""Statements of what the jobs return, in DuckDB's SQL dialect.

Each ``sql/<name>.sql`` file states one job's result over tables registered under their own
names. The tests run them in DuckDB, an engine independent of Spark, and compare.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
