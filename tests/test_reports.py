"""Reports, merges, loads and exports: brute-force checks, round trips and edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from epiframe.functions import pct, to_count
from epiframe.operators import country_rows
from epiframe.plans import jobs, quality, series, totals, updates
from epiframe.sources import read_case_deaths, read_case_death_updates
from epiframe.sources.loaders import SchemaMismatch, load_table
from epiframe.sources.schemas import CASE_DEATH_UPDATES_SCHEMA
from fixture import D1, D2, D3, LOADED, deaths_df
from forecast_quality import forecast_error_ratio


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_approx_reporting_locations_within_tolerance(spark, odd):
    got = {r.date: (r.locations, r.series) for r in jobs.approx_reporting_locations(spark, odd).collect()}
    rows = country_rows(read_case_deaths(spark, odd)).filter(F.col("date").isNotNull())
    exact = {
        r.date: (r.l, r.s)
        for r in rows.groupBy("date")
        .agg(F.countDistinct("location").alias("l"), F.count_distinct(F.to_json(F.struct("location", "subregion"))).alias("s"))
        .collect()
    }
    assert set(got) == set(exact)
    for d, (el, es) in exact.items():
        gl, gs = got[d]
        for g, e in ((gl, el), (gs, es)):
            assert g == e if e < 100 else abs(g - e) <= 0.05 * e


def test_daily_fatality_percentiles_rank_rule(spark, odd):
    got = {r.date: r for r in jobs.daily_fatality_percentiles(spark, odd).collect()}
    values = (
        country_rows(read_case_deaths(spark, odd))
        .select("date", pct(to_count("total_deaths"), "total_cases").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("date")
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .collect()
    )
    assert len(values) == len(got)
    for r in values:
        vs, out = r.vs, got[r.date]
        assert out["values"] == len(vs)
        for q, reported in ((0.5, out.p50), (0.9, out.p90)):
            target = math.ceil(q * len(vs))
            slack = max(1, math.floor(0.01 * len(vs)))
            ranks = [i + 1 for i, v in enumerate(vs) if v == reported]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_gap_and_forward_fill_on_small_series(spark):
    rows = [
        ("N", "Alpha", D1, 1.0, 5.0, 5.0, "1", "1"),
        ("N", "Alpha", D3, 1.0, None, 1.0, "", "0"),
        ("N", "Alpha", dt.date(2021, 1, 6), 1.0, 9.0, 4.0, "3", "1"),
    ]
    d = deaths_df(spark, rows)
    gap = series.gap_days_report(d).first()
    assert (gap.reported_days, gap.missing_days, gap.longest_gap) == (3, 3, 2)
    ff = [(r.date.day, r.total_cases, r.total_deaths, r.filled) for r in series.forward_filled_totals(d).orderBy("date").collect()]
    assert ff == [(1, 5.0, 1, False), (2, 5.0, 1, True), (3, 5.0, 0, True), (4, 5.0, 0, True), (5, 5.0, 0, True), (6, 9.0, 3, False)]


def test_downward_revision_and_seven_day_average(spark):
    rows = [
        ("S", "Beta", D1, 1.0, 10.0, 7.0, "0", "0"),
        ("S", "Beta", D1, 1.0, 10.0, 7.0, "0", "0"),  # exact repeat, counts once
        ("S", "Beta", D2, 1.0, 4.0, 7.0, "0", "0"),
        ("S", "Beta", D3, 1.0, 6.0, None, "0", "0"),
    ]
    d = deaths_df(spark, rows)
    rev = [(r.date, r.previous_total_cases, r.drop) for r in series.downward_revision_report(d).collect()]
    assert rev == [(D2, 10.0, 6.0)]
    avg = {r.date: r.average_new_cases for r in series.seven_day_average_new_cases(d).collect()}
    assert avg == {D1: 1.0, D2: 2.0, D3: 2.0}


def test_running_vs_reported_keeps_every_row(spark):
    rows = [
        ("N", "Alpha", D1, 1.0, 1.0, 1.0, "0", "0"),
        ("N", "Alpha", D2, 1.0, 3.0, 2.0, "0", "0"),
        ("N", "Alpha", D2, 1.0, 3.0, 2.0, "0", "0"),
    ]
    out = sorted((r.date, r.running_new_cases, r.gap) for r in series.running_vs_reported_totals(deaths_df(spark, rows)).collect())
    assert out == [(D1, 1.0, 0.0), (D2, 5.0, -2.0), (D2, 5.0, -2.0)]


def test_top_countries_and_latest_rows(spark):
    rows = [("C", f"L{i}", D1, 1.0, 1.0, 1.0, str(i), "0") for i in range(7)] + [("C", "Lx", D1, 1.0, 1.0, 1.0, None, "0")]
    top = [(r.rank, r.location) for r in totals.top_countries_per_continent(deaths_df(spark, rows)).orderBy("rank").collect()]
    assert top == [(1, "L6"), (2, "L5"), (3, "L4"), (4, "L3"), (5, "L2")]
    latest = series.latest_row_per_location(deaths_df(spark, [
        ("C", "A", D2, 1.0, 5.0, 1.0, "1", "0"), ("C", "A", D2, 1.0, 5.0, 1.0, "2", "0"), ("C", "A", D1, 1.0, 9.0, 1.0, "9", "0"),
    ])).first()
    assert (latest.date, latest.total_deaths) == (D2, "2")


def _updates(spark, rows):
    full = [
        (uid, 1, loaded, "XX", "North", loc, None, d, 1.0, tc, 1.0, td, "1")
        for (uid, loaded, loc, d, tc, td) in rows
    ]
    return spark.createDataFrame(full, CASE_DEATH_UPDATES_SCHEMA)


def test_update_merge_newest_wins_and_is_idempotent(spark):
    later = LOADED + dt.timedelta(days=1)
    base = deaths_df(spark, [("North", "Alpha", D1, 1.0, 1.0, 1.0, "1", "1"), ("North", "Alpha", D1, 1.0, 1.0, 1.0, "1", "1"),
                             ("North", "Alpha", D2, 1.0, 2.0, 1.0, "1", "1")])
    # Made-up deliveries: two for one key, one bad, one new day.
    upd = _updates(spark, [
        (1, later, "Alpha", D1, 50.0, "5"),
        (2, LOADED, "Alpha", D1, 40.0, "4"),
        (3, later, "Alpha", D2, 99.0, "12.0"),
        (4, later, "Alpha", D3, 70.0, "7"),
        (5, later, None, D3, 70.0, "7"),
    ])
    assert sorted(tuple(r) for r in quality.quarantine_bad_updates(upd).collect()) == [(3, "bad_total_deaths"), (5, "missing_location")]
    once = updates.apply_updates(base, upd)
    twice = updates.apply_updates(once, upd)
    def view(df):
        return sorted((r.date, r.total_cases) for r in df.collect())

    assert view(once) == view(twice) == [(D1, 50.0), (D2, 2.0), (D3, 70.0)]


def test_apply_updates_job_rewrites_table_in_place(spark, odd):
    want = updates.apply_updates(read_case_deaths(spark, odd), read_case_death_updates(spark, odd))
    written = jobs.apply_case_death_updates(spark, odd)
    assert written.exceptAll(want).isEmpty() and want.exceptAll(written).isEmpty()
    delivered = f"{odd}/case_death_updates.parquet"
    spark.read.parquet(delivered).createOrReplaceTempView("delivered_again")
    again = jobs.apply_case_death_updates(spark, {"case_deaths": "case_deaths_current", "case_death_updates": "delivered_again"})
    assert again.exceptAll(want).isEmpty() and want.exceptAll(again).isEmpty()
    bad = spark.table("case_deaths_current_update_quarantine").count()
    assert bad == quality.quarantine_bad_updates(read_case_death_updates(spark, odd)).count()


def test_load_refuses_wrong_types(spark, scratch):
    path = f"{scratch}/bad_load"
    deaths_df(spark).withColumn("population", F.col("population").cast("string")).write.mode("overwrite").parquet(
        f"{path}/case_deaths.parquet"
    )
    with pytest.raises(SchemaMismatch):
        load_table(spark, path, "case_deaths", "never_written")
    assert not spark.catalog.tableExists("never_written")


def test_load_reports_bad_count_text(spark, odd):
    loaded = jobs.load_vaccinations(spark, odd)
    assert loaded.count() == spark.read.parquet(f"{odd}/vaccinations.parquet").count()
    assert spark.table("vaccinations_loaded_count_text_report").columns == [
        "source_table", "location", "date", "column_name", "raw_value"
    ]


def test_export_by_continent_keeps_empty_continent(spark, scratch, odd):
    out = f"{scratch}/export"
    got = jobs.export_country_timeline_by_continent(spark, odd, out)
    assert got.filter(F.col("continent") == "").count() > 0
    assert got.filter(F.col("continent").isNull()).count() == 0
    assert got.count() == country_rows(read_case_deaths(spark, odd)).count()


def test_export_vaccination_coverage_refreshes_only_chosen(spark, odd):
    full = jobs.export_vaccination_coverage(spark, odd, table="coverage_split_test")
    continents = [r[0] for r in full.select("continent").distinct().collect()]
    one = jobs.export_vaccination_coverage(spark, odd, continents=continents[:1], table="coverage_split_test")
    assert one.select("continent").distinct().count() == 1
    assert spark.table("coverage_split_test").count() == full.count()


def test_analysis_batch_manifest(spark, scratch, data_root):
    manifest = {r.analysis: r.row_count for r in jobs.analysis_batch(spark, f"{data_root}/sf0.001", f"{scratch}/batch").collect()}
    assert len(manifest) == 13 and all(v is not None for v in manifest.values())
    assert manifest["latest_world_fatality"] == 1


def test_analysis_batch_without_vaccinations_writes_the_rest(spark, scratch, caplog):
    folder = f"{scratch}/batch_deaths_only"
    deaths_df(spark).write.parquet(f"{folder}/case_deaths.parquet")
    manifest = {r.analysis: r.row_count for r in jobs.analysis_batch(spark, folder, f"{folder}/out").collect()}
    failed = {"cumulative_vaccinations", "vaccination_coverage", "vaccination_snapshot"}
    assert len(manifest) == 13 and {name for name, n in manifest.items() if n is None} == failed
    assert all(f"{name} was not written" in caplog.text for name in failed)


def test_location_name_anomalies_found(spark, odd):
    out = jobs.location_name_anomalies(spark, odd).collect()
    assert out and all(r.spellings >= 2 for r in out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_baseline(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    ratio, missing = forecast_error_ratio(read_case_deaths(spark, d), jobs.new_cases_forecast(spark, d))
    assert missing == 0 and ratio <= 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_death_forecast_beats_baseline(spark, data_root, folder):
    from forecast_quality import death_forecast_error_ratio

    d = f"{data_root}/{folder}"
    fc = jobs.death_forecast_from_cases(spark, d)
    assert fc.filter(F.col("forecast_new_deaths") < 0).count() == 0
    assert death_forecast_error_ratio(read_case_deaths(spark, d), fc) <= 0.9
