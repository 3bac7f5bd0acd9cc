"""Analyses and reports over the panel tables.

Functions in the topic modules take and return DataFrames. ``epiframe.plans.jobs``
wraps each of them as a job of ``(spark, data_dir)`` that reads the tables
from a data folder, and ``reference_sql`` returns the independent SQL used to
test a job's result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL stored beside the plans for ``name``, if any.

    The SQL is written for DuckDB over views named ``case_deaths``,
    ``vaccinations`` and ``case_death_updates``; tests run it and compare.
    """
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
