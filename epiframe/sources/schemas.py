"""Declared input schemas.

Columns and types are declared here, never inferred from the data. Every
column is nullable: the feeds are dirty and the jobs decide what a NULL means.
"""

from __future__ import annotations

from pyspark.sql import types as T

CASE_DEATHS = "case_deaths"
VACCINATIONS = "vaccinations"
CASE_DEATH_UPDATES = "case_death_updates"

_S, _D, _DT, _L, _TS = T.StringType(), T.DoubleType(), T.DateType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CASE_DEATHS_SCHEMA = _schema(
    ("iso_code", _S),
    ("continent", _S),
    ("location", _S),
    ("subregion", _S),
    ("date", _DT),
    ("population", _D),
    ("total_cases", _D),
    ("new_cases", _D),
    ("new_cases_smoothed", _D),
    ("total_deaths", _S),
    ("new_deaths", _S),
    ("reproduction_rate", _D),
    ("icu_patients", _D),
    ("loaded_at", _TS),
)

VACCINATIONS_SCHEMA = _schema(
    ("iso_code", _S),
    ("continent", _S),
    ("location", _S),
    ("date", _DT),
    ("total_tests", _D),
    ("new_tests", _D),
    ("positive_rate", _D),
    ("total_vaccinations", _S),
    ("people_vaccinated", _S),
    ("people_fully_vaccinated", _S),
    ("new_vaccinations", _S),
    ("loaded_at", _TS),
)

CASE_DEATH_UPDATES_SCHEMA = _schema(
    ("update_id", _L),
    ("batch_id", _L),
    ("loaded_at", _TS),
    ("iso_code", _S),
    ("continent", _S),
    ("location", _S),
    ("subregion", _S),
    ("date", _DT),
    ("population", _D),
    ("total_cases", _D),
    ("new_cases", _D),
    ("total_deaths", _S),
    ("new_deaths", _S),
)

SCHEMAS = {
    CASE_DEATHS: CASE_DEATHS_SCHEMA,
    VACCINATIONS: VACCINATIONS_SCHEMA,
    CASE_DEATH_UPDATES: CASE_DEATH_UPDATES_SCHEMA,
}

# Columns each analysis relies on; a loader refuses files that lack them or
# hold them under another type.
REQUIRED_COLUMNS = {
    CASE_DEATHS: (
        "location", "date", "continent", "population",
        "total_cases", "new_cases", "total_deaths", "new_deaths",
    ),
    VACCINATIONS: ("location", "date", "new_vaccinations"),
    CASE_DEATH_UPDATES: ("update_id", "loaded_at", "location", "subregion", "date"),
}

# Count columns held as text, per table.
COUNT_COLUMNS = {
    CASE_DEATHS: ("total_deaths", "new_deaths"),
    VACCINATIONS: ("total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "new_vaccinations"),
    CASE_DEATH_UPDATES: ("total_deaths", "new_deaths"),
}
