"""Declared schemas, readers and writers for the panel tables."""

from epiframe.sources.schemas import (
    CASE_DEATHS,
    CASE_DEATH_UPDATES,
    CASE_DEATHS_SCHEMA,
    CASE_DEATH_UPDATES_SCHEMA,
    VACCINATIONS,
    VACCINATIONS_SCHEMA,
)
from epiframe.sources.tables import (
    PanelSource,
    read_case_death_updates,
    read_case_deaths,
    read_table,
    read_vaccinations,
    table_path,
)

__all__ = [
    "CASE_DEATHS",
    "CASE_DEATH_UPDATES",
    "CASE_DEATHS_SCHEMA",
    "CASE_DEATH_UPDATES_SCHEMA",
    "VACCINATIONS",
    "VACCINATIONS_SCHEMA",
    "PanelSource",
    "read_case_death_updates",
    "read_case_deaths",
    "read_table",
    "read_vaccinations",
    "table_path",
]
