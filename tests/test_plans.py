"""Physical plans: filters reach the scan, columns are pruned, no Python in the
analyses, top-1 without a full sort, windows always partitioned."""

import re

import pytest

from epiframe.plans import analyses, jobs
from epiframe.sources import read_case_deaths, read_vaccinations


def plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def test_country_filter_pushed_and_columns_pruned(spark, sf, capsys):
    text = plan(jobs.country_death_ranking(spark, sf), capsys)
    assert "PushedFilters: [IsNotNull(continent)]" in text
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["continent", "location", "total_deaths"]


def test_location_equality_pushed(spark, sf, capsys):
    text = plan(jobs.case_fatality_series(spark, sf, "Somewhere"), capsys)
    assert "EqualTo(location,Somewhere)" in text


def test_latest_world_row_is_top_k(spark, sf, capsys):
    text = plan(jobs.latest_world_fatality(spark, sf), capsys)
    assert "TakeOrderedAndProject" in text
    assert "EqualTo(location,World)" in text


@pytest.mark.parametrize(
    "name",
    ["cumulative_vaccinations", "vaccination_coverage", "forward_filled_totals", "seven_day_average_new_cases",
     "running_vs_reported_totals", "global_daily_totals", "latest_row_per_location", "apply_case_death_updates"],
)
def test_no_python_and_partitioned_windows(spark, sf, capsys, name):
    df = getattr(jobs, name)(spark, sf)
    text = plan(df, capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert spec.strip(), "window without partition keys"


def test_running_total_window_runs_on_daily_rows(spark, sf, capsys):
    text = plan(jobs.cumulative_vaccinations(spark, sf), capsys)
    windows = re.findall(r"^\(\d+\) Window\n(?:.+\n)*", text, re.M)
    assert len(windows) == 1 and "day_doses" in windows[0] and "new_vaccinations" not in windows[0]
    days = analyses.daily_vaccination_totals(read_case_deaths(spark, sf), read_vaccinations(spark, sf))
    assert days.groupBy("location", "date").count().where("count > 1").isEmpty()
