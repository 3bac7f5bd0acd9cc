"""Every job that has reference SQL returns the same rows as DuckDB running it.

The SQL is written independently of the Spark code; rows are compared as
multisets with doubles rounded, over a clean and a deliberately dirty data
folder (NULLs, repeated rows and keys, padded and blank count text).
"""

import math

import duckdb
import pytest

from epiframe.plans import jobs, reference_sql, reference_sql_names

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ["case_deaths", "vaccinations", "case_death_updates"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, folder, duck, name):
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(reference_sql(name)).fetchall()), key=_key)
    assert len(got) == len(want)
    assert got == want
