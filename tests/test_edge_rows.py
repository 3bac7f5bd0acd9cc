"""Rows that are easy to get wrong: near-equal rows, odd text, sparse reporters. All rows are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from epiframe.functions import to_count, to_measure
from epiframe.operators.dedupe import distinct_rows
from epiframe.plans import jobs, totals
from epiframe.plans.quality import approx_reporting_locations
from epiframe.plans.transmission import reproduction_number_estimate
from epiframe.plans.waves import epidemic_wave_fit
from epiframe.sources.loaders import SchemaMismatch, load_table
from epiframe.sources.schemas import CASE_DEATHS_SCHEMA

NAMES = [f.name for f in CASE_DEATHS_SCHEMA.fields]


def panel(spark, rows):
    full = [{**dict.fromkeys(NAMES), "continent": "C", "location": "L", **r} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in NAMES) for r in full], CASE_DEATHS_SCHEMA)


def days(n):
    return [dt.date(2021, 1, 1) + dt.timedelta(days=k) for k in range(n)]


def test_rows_that_differ_in_which_column_is_null_stay_apart(spark):
    df = spark.createDataFrame([(1, "5", None), (1, None, "5"), (1, None, "5")], "k int, a string, b string")
    assert distinct_rows(df, ["k"]).count() == 2


def test_count_text_with_a_line_break_is_no_count(spark):
    df = spark.createDataFrame([("12\n",), (" 12 ",)], "t string")
    assert [r[0] for r in df.select(to_count("t", strict=False)).collect()] == [None, 12]


def test_empty_location_counts_as_a_location(spark):
    df = panel(spark, [{"location": name, "date": dt.date(2021, 1, 1)} for name in ("", "A")])
    assert approx_reporting_locations(df).first()["locations"] == 2


def test_steady_weekly_reporter_has_a_reproduction_number_near_one(spark):
    df = panel(spark, [{"date": d, "new_cases": 700.0} for d in days(140)[::7]])
    last = reproduction_number_estimate(df).orderBy(F.desc("date")).first()
    assert math.isclose(last["reproduction_number"], 1.0, rel_tol=0.05)


def test_small_country_has_a_reproduction_number(spark):
    df = panel(spark, [{"date": d, "new_cases": 0.5} for d in days(80)])
    assert reproduction_number_estimate(df).orderBy(F.desc("date")).first()["reproduction_number"] is not None


def test_short_and_flat_series_keep_their_wave(spark):
    short = [{"location": "S", "date": d, "new_cases": 5.0 + k} for k, d in enumerate(days(10))]
    flat = [{"location": "F", "date": d, "new_cases": 3.0} for d in days(60)]
    waves = epidemic_wave_fit(panel(spark, short + flat)).collect()
    assert sorted(w["location"] for w in waves) == ["F", "S"]
    for w in waves:
        assert w["peak_date"] is not None
        assert w["fitted_peak_date"] is None or w["start_date"] <= w["fitted_peak_date"] <= w["end_date"]


def test_views_over_two_folders_show_their_own_rows(spark, tmp_path):
    for folder, deaths in (("mnt/data", "7"), ("data", "9")):
        rows = [{"continent": None, "location": "Area", "date": dt.date(2021, 1, 1), "total_deaths": deaths}]
        panel(spark, rows).write.parquet(str(tmp_path / folder / "case_deaths.parquet"))
    first = jobs.region_death_view(spark, str(tmp_path / "mnt/data"), name="view_one")
    second = jobs.region_death_view(spark, str(tmp_path / "data"), name="view_two")
    assert [first.first()[1], second.first()[1], spark.table("view_one").first()[1]] == [7, 9, 7]


def test_measures_read_fractions_and_refuse_other_text(spark):
    df = spark.createDataFrame([("12.0",), (" 7 ",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(to_measure("t")).collect()] == [12.0, 7.0, 0.0, None]
    for text in ("NaN", "1,204", "12\n", "1e"):
        with pytest.raises(Exception, match="not a number"):
            spark.createDataFrame([(text,)], "t string").select(to_measure("t")).collect()


def test_first_population_change(spark):
    d = days(6)
    rows = [{"location": "A", "date": d[k], "population": p} for k, p in enumerate((5.0, 5.0, 6.0, 5.0, 7.0))]
    rows += [{"location": "B", "date": d[0], "population": p} for p in (1.0, 2.0)] + [{"location": "B", "date": d[3], "population": 3.0}]
    rows += [{"location": "C", "date": d[1], "population": 1.0}, {"location": "C", "population": 2.0}]
    found = {r["location"]: (r["population_values"], r["first_change_date"]) for r in totals.population_revision_report(panel(spark, rows)).collect()}
    assert found == {"A": (3, d[2]), "B": (3, None), "C": (2, None)}


def test_load_refuses_one_file_without_a_required_column(spark, tmp_path):
    path = str(tmp_path / "case_deaths.parquet")
    rows = panel(spark, [{"date": days(1)[0], "population": 1.0, "total_cases": 1.0, "new_cases": 1.0, "total_deaths": "1", "new_deaths": "1"}])
    rows.write.parquet(path)
    load_table(spark, str(tmp_path), "case_deaths", "load_with_whole_files")
    rows.drop("new_deaths").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="new_deaths"):
        load_table(spark, str(tmp_path), "case_deaths", "load_with_a_short_file")
    assert not spark.catalog.tableExists("load_with_a_short_file")


def test_rankings_read_a_table_with_merged_corrections(spark, data_root):
    folder = f"{data_root}/odd"
    merged = jobs.apply_case_death_updates(spark, folder, table="case_deaths_merged")
    tables = {"case_deaths": "case_deaths_merged"}
    want = {r[0]: r[1] for r in merged.where("continent IS NOT NULL").groupBy("location").agg(F.max(to_count("total_deaths"))).collect()}
    found = {r[0]: r[1] for r in jobs.country_death_ranking(spark, tables).collect()}
    assert found == want != {r[0]: r[1] for r in jobs.country_death_ranking(spark, folder).collect()}
