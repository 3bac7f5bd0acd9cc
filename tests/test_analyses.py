"""The core analyses on the hand-written fixture, with results worked out by hand."""

import datetime as dt

import pytest

from epiframe.plans import analyses
from fixture import D1, D2, D3, deaths_df, vaccinations_df


@pytest.fixture(scope="module")
def deaths(spark):
    return deaths_df(spark)


@pytest.fixture(scope="module")
def vacc(spark):
    return vaccinations_df(spark)


def approx(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) < 1e-9


def test_country_timeline_order_and_columns(deaths):
    out = analyses.country_timeline(deaths)
    assert out.columns == ["location", "date", "total_cases", "new_cases", "total_deaths", "population"]
    rows = out.collect()
    assert [(r.location, r.date) for r in rows] == [
        ("Alpha", D1), ("Alpha", D2), ("Alpha", D3), ("Beta", D1), ("Beta", D2), ("Beta", D3), ("Gamma", D3)
    ]
    assert rows[2].total_deaths == " 10 "  # text passes through unchanged


def test_case_fatality_series(deaths):
    rows = analyses.case_fatality_series(deaths, "Alpha").collect()
    assert [r.date for r in rows] == [D1, D2, D3]
    assert [r.death_percentage for r in rows][0] is None
    assert approx(rows[1].death_percentage, 9.0) and approx(rows[2].death_percentage, 5.0)
    assert analyses.case_fatality_series(deaths, "alpha").count() == 0
    assert analyses.case_fatality_series(deaths, "World").count() == 0


def test_infection_rate_series(deaths):
    rows = analyses.infection_rate_series(deaths, "Alpha").collect()
    assert [r.population_infected_percentage for r in rows] == [0.0, 10.0, 20.0]


def test_peak_infection_ranking(deaths):
    rows = [tuple(r) for r in analyses.peak_infection_ranking(deaths).collect()]
    assert rows == [("Beta", 150.0, 500.0, 30.0), ("Alpha", 200.0, 1000.0, 20.0), ("Gamma", 50.0, None, None)]


def test_population_change_splits_peak_ranking(spark):
    rows = [
        ("North", "Delta", D1, 100.0, 10.0, 10.0, "1", "1"),
        ("North", "Delta", D2, 200.0, 20.0, 10.0, "1", "0"),
    ]
    assert analyses.peak_infection_ranking(deaths_df(spark, rows)).count() == 2


def test_country_death_ranking_compares_numbers(deaths):
    rows = [tuple(r) for r in analyses.country_death_ranking(deaths).collect()]
    assert rows == [("Alpha", 10), ("Beta", 6), ("Gamma", None)]


def test_ranking_ties_break_by_location(spark):
    rows = [("North", "Zed", D1, 1.0, 1.0, 1.0, "5", "5"), ("North", "Amy", D1, 1.0, 1.0, 1.0, "5", "5")]
    out = analyses.country_death_ranking(deaths_df(spark, rows)).collect()
    assert [r.location for r in out] == ["Amy", "Zed"]


def test_region_death_ranking_keeps_all_aggregates_but_world(deaths):
    rows = [tuple(r) for r in analyses.region_death_ranking(deaths).collect()]
    assert rows == [("North", 10), ("Bloc", 7), ("South", 4)]


def test_global_daily_totals(deaths):
    rows = [tuple(r) for r in analyses.global_daily_totals(deaths).collect()]
    assert rows == [(D1, 0.0, 0, None), (D2, 250.0, 15, 6.0), (D3, 100.0, -1, -1.0)]


def test_world_series_and_latest(deaths):
    series = sorted((r.date, r.global_death_percentage) for r in analyses.world_fatality_series(deaths).collect())
    assert series[0][0] == D2 and approx(series[0][1], 6.0)
    assert series[1][0] == D3 and approx(series[1][1], 4.0)
    latest = analyses.latest_world_fatality(deaths).collect()
    assert len(latest) == 1 and latest[0].date == D3 and approx(latest[0].global_death_percentage, 4.0)


def test_latest_world_fatality_ties_and_empty(spark):
    rows = [
        (None, "World", D3, 1.0, 10.0, 1.0, "1", "1"),
        (None, "World", D3, 1.0, 10.0, 1.0, "3", "1"),
        (None, "World", D3, 1.0, None, 1.0, "9", "1"),
        (None, "World", D2, 1.0, 99.0, 1.0, "9", "1"),
    ]
    out = analyses.latest_world_fatality(deaths_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].total_deaths == "3"
    none = [("North", "Alpha", D1, 1.0, 1.0, 1.0, "1", "1")]
    assert analyses.latest_world_fatality(deaths_df(spark, none)).count() == 0


EXPECTED_RUNNING = [
    ("Alpha", D1, None), ("Alpha", D2, 100), ("Alpha", D3, 100),
    ("Beta", D2, 400), ("Beta", D3, 600), ("Gamma", D3, 5),
]


def test_cumulative_vaccinations(deaths, vacc):
    out = analyses.cumulative_vaccinations(deaths, vacc)
    assert out.columns == ["continent", "location", "date", "population", "new_vaccinations", "rolling_total_vaccinations"]
    assert dict(out.dtypes)["rolling_total_vaccinations"] == "bigint"
    assert [(r.location, r.date, r.rolling_total_vaccinations) for r in out.collect()] == EXPECTED_RUNNING


def test_vaccination_coverage(deaths, vacc):
    rows = {(r.location, r.date): r.rolling_vaccination_percentage for r in analyses.vaccination_coverage(deaths, vacc).collect()}
    assert rows == {
        ("Alpha", D1): None, ("Alpha", D2): 10.0, ("Alpha", D3): 10.0,
        ("Beta", D2): 80.0, ("Beta", D3): 120.0, ("Gamma", D3): None,
    }


def test_running_total_shares_same_day_and_multiplies_repeats(spark):
    deaths = deaths_df(spark, [
        ("South", "Beta", D1, 500.0, 1.0, 1.0, "0", "0"),
        ("South", "Beta", D2, 500.0, 1.0, 1.0, "0", "0"),
        ("South", "Beta", D3, 500.0, 1.0, 1.0, "0", "0"),
    ])
    vacc = vaccinations_df(spark, [("Beta", D1, None), ("Beta", D2, "400"), ("Beta", D2, "400"), ("Beta", D3, "200")])
    out = sorted((r.date, r.rolling_total_vaccinations) for r in analyses.cumulative_vaccinations(deaths, vacc).collect())
    assert out == [(D1, None), (D2, 800), (D2, 800), (D3, 1000)]


def test_running_total_is_64_bit(spark):
    deaths = deaths_df(spark, [("N", "Big", D1, 1.0, 1.0, 1.0, "0", "0"), ("N", "Big", D2, 1.0, 1.0, 1.0, "0", "0")])
    vacc = vaccinations_df(spark, [("Big", D1, "2147483647"), ("Big", D2, "1")])
    out = [r.rolling_total_vaccinations for r in analyses.cumulative_vaccinations(deaths, vacc).collect()]
    assert out == [2147483647, 2147483648]
