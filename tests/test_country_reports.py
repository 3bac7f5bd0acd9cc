"""Hand-worked results of the reports on revisions, merged country figures and relations between series.

All locations and figures are made up for the tests.
"""

import datetime as dt

import numpy as np

from epiframe.functions import to_exact_count
from epiframe.plans import jobs, revisions
from epiframe.plans.country_panel import clean_country_panel, vaccination_doses_per_population_by_continent
from epiframe.plans.patterns import delay_adjusted_fatality, epidemic_pattern_clusters, monthly_profiles, vaccination_fatality_correlation
from epiframe.plans.revisions import first_vs_final_monthly_cases
from epiframe.sources import CASE_DEATH_UPDATES_SCHEMA, CASE_DEATHS_SCHEMA, VACCINATIONS_SCHEMA


def day(text):
    return dt.date.fromisoformat(text)


def cases(spark, *rows):
    """Case rows from (continent, location, date, population, new_cases, total_deaths, new_deaths, arrival[, subregion])."""
    full = [
        ("XX", c, loc, (*more, None)[0], day(d), pop, new, new, None, total, deaths, None, None, dt.datetime.fromisoformat(arrival))
        for c, loc, d, pop, new, total, deaths, arrival, *more in rows
    ]
    return spark.createDataFrame(full, CASE_DEATHS_SCHEMA)


def doses(spark, *rows):
    """Vaccination rows from (location, date, new_vaccinations, arrival)."""
    full = [("XX", None, loc, day(d), *[None] * 6, n, dt.datetime.fromisoformat(arrival)) for loc, d, n, arrival in rows]
    return spark.createDataFrame(full, VACCINATIONS_SCHEMA)


def updates(spark, *rows):
    """Deliveries from (update_id, arrival, location, date, new_cases, total_deaths, new_deaths)."""
    full = [
        (i, 1, dt.datetime.fromisoformat(arrival), "XX", "North", loc, None, day(d), 100.0, 1.0, new, total, deaths)
        for i, arrival, loc, d, new, total, deaths in rows
    ]
    return spark.createDataFrame(full, CASE_DEATH_UPDATES_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_exact_count_text(spark):
    texts = {
        "12.0": 12, "3e4": 30000, "+1.5E1": 15, "-120e-1": -12, "": 0, " 7 ": 7, "0.000": 0, "0e999999999999": 0,
        "9223372036854775807.0": 2**63 - 1, "-9223372036854775808e0": -(2**63), "9007199254740993.00": 9007199254740993,
        "12.7": None, "1,204": None, "NaN": None, "١٢": None, "9223372036854775808.0": None, "1e19": None,
        "1e999999999999": None, "5e-1": None, "12.": None, ".5": None, "1e": None, "12\n": None, None: None,
    }
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_exact_count("t").alias("n")).collect()
    assert {r.t: r.n for r in got} == texts


def test_ranking_moves_and_later_corrections_show_on_the_next_run(spark):
    cases(
        spark,
        ("North", "Alpha", "2021-01-01", 1.0, 1.0, "10", "0", "2021-01-02"),
        ("North", "Beta", "2021-01-01", 1.0, 1.0, "5", "0", "2021-01-02"),
    ).write.mode("overwrite").saveAsTable("impact_cases")
    updates(spark, (1, "2021-02-01", "Beta", "2021-01-01", 1.0, "20", "0"), (2, "2021-02-01", "Gamma", "2021-01-01", 1.0, None, "0"),
            (3, "2021-03-01", "Alpha", "2021-01-01", 1.0, "n/a", "0")).write.mode("overwrite").saveAsTable("impact_updates")
    source = {"case_deaths": "impact_cases", "case_death_updates": "impact_updates"}
    got = rows_of(jobs.correction_impact_report(spark, source, "impact_corrected"))
    assert got == [("Alpha", 10, 1, 10, 2), ("Beta", 5, 2, 20, 1), ("Gamma", None, None, None, 3)]

    updates(spark, (4, "2021-04-01", "Alpha", "2021-01-02", 1.0, "30", "0")).write.mode("overwrite").saveAsTable("impact_updates")
    jobs.apply_case_death_updates(spark, {**source, "case_deaths": "impact_corrected"}, "impact_corrected")
    got = rows_of(revisions.correction_impact_report(spark, "impact_cases", "impact_corrected"))
    assert got == [("Alpha", 10, 1, 30, 1), ("Beta", 5, 2, 20, 2), ("Gamma", None, None, None, 3)]


def test_panel_takes_the_latest_row_of_each_side(spark):
    c = cases(
        spark,
        ("North", "Alpha ", "2021-01-01", 200.0, 10.0, "1", "1", "2021-01-02"),
        ("North", "Alpha", "2021-01-01", 200.0, 20.0, " 2 ", "", "2021-01-03"),   # later delivery wins
        ("North", "Alpha", "2021-01-01", 200.0, 15.0, "9", "9", "2021-01-03"),    # same arrival, fewer cases
        ("North", "Alpha", "2021-01-01", 50.0, 99.0, "9", "9", "2021-01-09", "District"),
    )
    v = doses(spark, ("Alpha", "2021-01-01", None, "2021-01-02"), ("Alpha", "2021-01-02", "40", "2021-01-02"),
              ("Alpha ", "2021-01-02", "50", "2021-01-02"), ("Elsewhere", "2021-01-01", "7", "2021-01-02"))
    assert rows_of(clean_country_panel(c, v)) == [
        ("North", "Alpha", day("2021-01-01"), 200.0, 20.0, 20.0, 2, 0, None, None, 10.0, 10.0, None),
        (None, "Alpha", day("2021-01-02"), None, None, None, None, None, 50, 50, None, None, None),
    ]


def test_stored_panel_is_replaced(spark, data_root):
    first = jobs.clean_country_panel(spark, f"{data_root}/odd", "panel_twice").count()
    jobs.clean_country_panel(spark, f"{data_root}/sf0.001", "panel_twice")
    assert 0 < jobs.clean_country_panel(spark, f"{data_root}/odd", "panel_twice").count() == first == spark.table("panel_twice").count()


def test_first_and_final_monthly_cases(spark):
    c = cases(
        spark,
        ("North", "Alpha", "2021-01-01", 1.0, 10.0, "0", "0", "2021-01-02"),
        ("North", "Alpha", "2021-01-02", 1.0, 30.0, "0", "0", "2021-02-07T23:59:59"),
        ("North", "Alpha", "2021-01-03", 1.0, 5.0, "0", "0", "2021-02-08"),         # too late for the first figure
        ("North", "Beta", "2021-01-03", 1.0, 5.0, "0", "0", "2021-03-08"),
    )
    u = updates(spark, (1, "2021-05-01", "Alpha ", "2021-01-01", 18.0, "n/a", "0"), (2, "2021-05-01", "Alpha", "2021-01-02", None, "0", "0"))
    month = day("2021-01-01")
    assert rows_of(first_vs_final_monthly_cases(c, u)) == [
        ("Alpha", month, 40.0, 2, 23.0, 2, -42.5), ("Beta", month, None, 0, 5.0, 1, None)
    ]
    assert rows_of(first_vs_final_monthly_cases(c, u, grace=8))[0] == ("Alpha", month, 45.0, 3, 23.0, 2, -22.0 / 45 * 100)


def test_continent_population_is_constant_and_national(spark):
    c = cases(
        spark,
        ("North", "Alpha", "2021-01-01", 100.0, 1.0, "0", "0", "2021-01-02"),
        ("North", "Alpha", "2021-02-01", 150.0, 1.0, "0", "0", "2021-02-02"),
        ("North", "Alpha", "2021-03-01", None, 1.0, "0", "0", "2021-03-02"),
        ("North", "Alpha", "2021-03-01", 70.0, 1.0, "0", "0", "2021-03-02", "District"),
        ("North", "Beta", "2021-01-01", 50.0, 1.0, "0", "0", "2021-01-02"),          # never vaccinates
        ("", "Gamma", "2021-01-01", 1000.0, 1.0, "0", "0", "2021-01-02"),
    )
    v = doses(spark, ("Alpha", "2021-01-01", None, "2021-01-02"), ("Alpha", "2021-01-02", "20", "2021-01-03"),
              ("Alpha", "2021-01-02", "20", "2021-01-03"), ("Gamma", "2021-01-01", "5", "2021-01-02"))
    assert rows_of(vaccination_doses_per_population_by_continent(c, v)) == [
        ("North", day("2021-01-01"), 200.0, None, None), ("North", day("2021-01-02"), 200.0, 40, 20.0)
    ]


def test_deaths_that_follow_cases_by_two_days(spark):
    series = [(5.0, "0"), (20.0, "0"), (10.0, "1"), (40.0, "4"), (None, "2"), (7.0, None)]
    rows = [("North", "Alpha", f"2021-01-0{i + 1}", 1.0, new, "0", dead, "2021-02-01") for i, (new, dead) in enumerate(series)]
    rows.append(("North", "Alpha", "2021-01-01", 1.0, 2.0, "0", None, "2021-02-01"))  # a repeated day counts once, by its maximum
    got = {r.delay_days: r for r in delay_adjusted_fatality(cases(spark, *rows), longest_delay=3).collect()}
    assert (got[2].pairs, got[2].fatality_percentage, got[2].correlation) == (3, 20.0, 1.0)
    assert (got[3].pairs, got[3].correlation) == (2, -1.0)
    assert sorted(got) == [0, 1, 2, 3]


def test_correlation_is_null_for_a_constant_side(spark):
    rows = [("North", "Alpha", f"2021-01-0{i}", 1.0, 5.0, "0", str(i), "2021-02-01") for i in (1, 2, 3)]
    assert {r.correlation for r in delay_adjusted_fatality(cases(spark, *rows)).collect()} == {None}


def test_rank_correlation_shares_ranks_of_ties(spark):
    # Coverage before February: A 0, B 0, C 10, D 20 doses per 100; fatality: A .4, B .2, C .2, D .1.
    dead = {"A": "40", "B": "20", "C": "20", "D": "10"}
    c = cases(spark, *[("North", p, "2021-02-01", 100.0, 100.0, "0", n, "2021-03-01") for p, n in dead.items()],
              ("North", "E", "2021-02-01", None, 100.0, "0", "5", "2021-03-01"), ("North", "A", "2021-03-01", 100.0, 5.0, "0", "1", "2021-04-01"))
    v = doses(spark, ("C", "2021-01-31", "10", "2021-02-01"), ("D", "2021-01-05", "20", "2021-02-01"), ("A", "2021-02-01", "90", "2021-02-02"))
    expected = round(float(np.corrcoef([1.5, 1.5, 3, 4], [4, 2.5, 2.5, 1])[0, 1]), 6)
    assert rows_of(vaccination_fatality_correlation(c, v)) == [(day("2021-02-01"), 4, expected), (day("2021-03-01"), 1, None)]


def test_repaired_updates_can_be_merged(spark):
    updates(
        spark,
        (1, "2021-02-01", "Alpha", "2021-01-01", 1.0, "12.0", "3e1"),
        (2, "2021-02-01", "Alpha", "2021-01-02", 1.0, "12.7", "1.0"),
        (3, "2021-02-01", "Alpha", "2021-01-03", 1.0, "5", None),
        (4, "2021-01-15", "Alpha", "2021-01-03", 1.0, "3e4", None),     # repaired, but older than update 3
    ).write.mode("overwrite").saveAsTable("delivered")
    cases(spark, ("North", "Alpha", "2021-01-02", 1.0, 1.0, "1", "0", "2021-01-02")).write.mode("overwrite").saveAsTable("to_correct")
    source = {"case_deaths": "to_correct", "case_death_updates": "delivered"}
    got = rows_of(jobs.repair_quarantined_updates(spark, source, "delivered_repaired"))
    assert got == [(1, 12, 30, True), (2, None, 1, False), (4, 30000, None, True)]
    assert rows_of(spark.table("delivered_repaired_quarantine")) == [(2, "bad_total_deaths")]
    merged = jobs.apply_case_death_updates(spark, {**source, "case_death_updates": "delivered_repaired"}, "merged_repaired")
    assert rows_of(merged.select("date", "total_deaths")) == [
        (day("2021-01-01"), "12"), (day("2021-01-02"), "1"), (day("2021-01-03"), "5")
    ]


def clusters_of(spark, rows, k):
    found = {r.location: r.cluster for r in epidemic_pattern_clusters(spark, rows, k).collect()}
    profiles = {r.location: np.array(r.profile) for r in monthly_profiles(rows).collect()}
    assert set(found) == set(profiles)
    names = sorted(found)
    return np.array([found[n] for n in names]), np.array([profiles[n] for n in names])


def squared_distance(points, of):
    return sum(((points[of == c] - points[of == c].mean(0)) ** 2).sum() for c in set(of))


def test_clusters_are_tight_and_locations_in_place(spark, data_root):
    of, points = clusters_of(spark, jobs.read_case_deaths(spark, f"{data_root}/sf0.01"), 5)
    assert set(of) == {1, 2, 3, 4, 5}
    centres = np.array([points[of == c].mean(0) for c in range(1, 6)])
    nearest = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1) + 1
    assert (nearest != of).sum() <= max(1, len(of) // 100)
    random, costs = np.random.default_rng(0), []
    for _ in range(10):
        centre = points[random.choice(len(points), 5, replace=False)]
        for _ in range(100):
            own = ((points[:, None] - centre[None]) ** 2).sum(2).argmin(1)
            centre = np.array([points[own == c].mean(0) if (own == c).any() else centre[c] for c in range(5)])
        costs.append(squared_distance(points, own))
    assert squared_distance(points, of) <= 1.1 * min(costs)


def test_fewer_patterns_than_clusters(spark):
    rows = cases(spark, *[("North", p, f"2021-0{m}-01", 1.0, 5.0, "0", "0", "2021-09-01") for p, m in (("A", 1), ("B", 1), ("C", 4))],
                 ("North", "None", "2021-02-01", 1.0, -3.0, "0", "0", "2021-09-01"))
    found = {r.location: r.cluster for r in epidemic_pattern_clusters(spark, rows).collect()}
    assert set(found) == {"A", "B", "C"} and found["A"] == found["B"] != found["C"]
    assert epidemic_pattern_clusters(spark, rows.limit(0)).count() == 0


def test_cluster_steps_run_in_few_tasks_whatever_the_shuffle_setting(spark):
    rows = cases(spark, *[("North", f"P{p}", f"2021-0{1 + p % 5}-01", 1.0, 5.0, "0", "0", "2021-09-01") for p in range(20)])
    context, setting = spark.sparkContext, "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "67")
    context.setJobGroup("clusters", "")
    try:
        epidemic_pattern_clusters(spark, rows, k=2, starts=1)
    finally:
        spark.conf.set(setting, before)
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("clusters") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 67
