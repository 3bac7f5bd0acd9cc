"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of Parquet files as a stream under the declared
schema, processes what is available (``availableNow``) or runs continuously,
and keeps its result current in a Parquet folder. Progress is saved in a
checkpoint location after every micro-batch, so a stopped job resumes where
it left off without losing or repeating input rows.
"""

from epiframe.streaming.jobs import (
    arrival_monitor,
    case_death_updates,
    country_death_ranking,
    cumulative_vaccinations,
    global_daily_totals,
    ingest_case_deaths,
    latest_world_fatality,
    read_cumulative_vaccinations,
    read_stream,
    read_updated_case_deaths,
)

__all__ = [
    "arrival_monitor",
    "case_death_updates",
    "country_death_ranking",
    "cumulative_vaccinations",
    "global_daily_totals",
    "ingest_case_deaths",
    "latest_world_fatality",
    "read_cumulative_vaccinations",
    "read_stream",
    "read_updated_case_deaths",
]
