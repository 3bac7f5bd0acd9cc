"""A small hand-written panel with every awkward case the analyses must handle.

All locations and figures are made up for the tests. Days d1..d3 are
2021-01-01..2021-01-03.
"""

import datetime as dt

from epiframe.sources.schemas import CASE_DEATHS_SCHEMA, VACCINATIONS_SCHEMA

D0, D1, D2, D3 = (dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3))
LOADED = dt.datetime(2021, 1, 4, 12, 0)

# continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths
DEATH_ROWS = [
    ("North", "Alpha", D1, 1000.0, 0.0, 0.0, "0", "0"),          # zero divisor
    ("North", "Alpha", D2, 1000.0, 100.0, 100.0, "9", "9"),      # largest as text
    ("North", "Alpha", D3, 1000.0, 200.0, 100.0, " 10 ", "1"),   # largest as a number, padded
    ("South", "Beta", D1, 500.0, None, None, None, None),        # NULL measures
    ("South", "Beta", D2, 500.0, 150.0, 150.0, "6", "6"),        # peak
    ("South", "Beta", D3, 500.0, 100.0, -50.0, "4", "-2"),       # downward revision
    ("South", "Gamma", D3, None, 50.0, 50.0, None, ""),          # NULL population, blank count
    (None, "North", D3, 1000.0, 200.0, 100.0, "10", "1"),        # aggregate row
    (None, "South", D3, 500.0, 150.0, 0.0, "4", "-2"),           # aggregate below Beta's peak
    (None, "Bloc", D3, 700.0, 70.0, 10.0, "7", "1"),             # aggregate that is not a continent
    (None, "World", D2, 1500.0, 250.0, 250.0, "15", "15"),       # world row
    (None, "World", D3, 1500.0, 350.0, 100.0, "14", "-1"),       # latest world row
]

# location, date, new_vaccinations
VACCINATION_ROWS = [
    ("Alpha", D0, "999"),   # no case partner, never counted
    ("Alpha", D1, None),    # leading NULL
    ("Alpha", D2, "100"),   # first value
    ("Alpha", D3, None),    # total carries over
    ("Beta", D2, "400"),    # total restarts per location
    ("Beta", D3, "200"),    # passes 100 percent
    ("Gamma", D3, "5"),     # NULL population
    ("World", D3, "205"),   # joins, then fails the country filter
]


def deaths_df(spark, rows=DEATH_ROWS):
    full = [
        ("XX", c, loc, None, d, pop, tc, nc, None, td, nd, None, None, LOADED)
        for (c, loc, d, pop, tc, nc, td, nd) in rows
    ]
    return spark.createDataFrame(full, CASE_DEATHS_SCHEMA)


def vaccinations_df(spark, rows=VACCINATION_ROWS):
    full = [("XX", "North", loc, d, None, None, None, None, None, None, v, LOADED) for (loc, d, v) in rows]
    return spark.createDataFrame(full, VACCINATIONS_SCHEMA)
