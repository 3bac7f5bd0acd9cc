"""Streaming jobs: results after all input equal the batch jobs, across a stop and restart."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epiframe import streaming
from epiframe.plans import analyses, updates
from epiframe.sources import CASE_DEATH_UPDATES_SCHEMA, read_case_death_updates, read_case_deaths, read_table, read_vaccinations
from epiframe.streaming.jobs import _running_doses
from fixture import deaths_df


def _split(spark, folder, table, target, parts=4):
    rows = read_table(spark, folder, table).withColumn("arrival_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    for p in range(1, parts + 1):
        rows.filter(F.col("arrival_part") == p).drop("arrival_part").write.mode("overwrite").parquet(f"{target}/part={p}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def _run_twice(spark, scratch, folder, table, name, start):
    """Feed half the arrivals, stop, add the rest, restart on the same checkpoint."""
    base = f"{scratch}/stream-{name}"
    _split(spark, folder, table, f"{base}/all")
    src = f"{base}/src"
    for p in (1, 2):
        spark.read.parquet(f"{base}/all/part={p}").write.mode("overwrite").parquet(f"{src}/part={p}")
    start(streaming.read_stream(spark, f"{src}/part=*", table, max_files_per_trigger=1), base)
    for p in (3, 4):
        spark.read.parquet(f"{base}/all/part={p}").write.mode("overwrite").parquet(f"{src}/part={p}")
    start(streaming.read_stream(spark, f"{src}/part=*", table, max_files_per_trigger=1), base)
    return base


def test_ingest_survives_restart(spark, scratch, folder):
    base = _run_twice(spark, scratch, folder, "case_deaths", "ingest",
                      lambda s, b: streaming.ingest_case_deaths(s, f"{b}/target", f"{b}/ckpt"))
    assert _rows(spark.read.parquet(f"{base}/target")) == _rows(read_case_deaths(spark, folder))


def test_global_totals_survive_restart(spark, scratch, folder):
    base = _run_twice(spark, scratch, folder, "case_deaths", "totals",
                      lambda s, b: streaming.global_daily_totals(s, f"{b}/result", f"{b}/ckpt"))
    want = analyses.global_daily_totals(read_case_deaths(spark, folder))
    assert _rows(spark.read.parquet(f"{base}/result").select(*want.columns)) == _rows(want)


def test_latest_world_survives_restart(spark, scratch, folder):
    base = _run_twice(spark, scratch, folder, "case_deaths", "world",
                      lambda s, b: streaming.latest_world_fatality(s, f"{b}/result", f"{b}/ckpt"))
    assert _rows(spark.read.parquet(f"{base}/result")) == _rows(analyses.latest_world_fatality(read_case_deaths(spark, folder)))


def test_vaccination_totals_survive_restart(spark, scratch, folder):
    deaths = read_case_deaths(spark, folder)
    base = _run_twice(spark, scratch, folder, "vaccinations", "vacc",
                      lambda s, b: streaming.cumulative_vaccinations(s, deaths, f"{b}/result", f"{b}/ckpt"))
    got = streaming.read_cumulative_vaccinations(spark, f"{base}/result")
    want = analyses.cumulative_vaccination_rows(deaths, read_vaccinations(spark, folder))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_update_merge_survives_restart(spark, scratch, folder):
    deaths = read_case_deaths(spark, folder)
    base = _run_twice(spark, scratch, folder, "case_death_updates", "upd",
                      lambda s, b: streaming.case_death_updates(s, deaths, f"{b}/result", f"{b}/quarantine", f"{b}/ckpt"))
    got = streaming.read_updated_case_deaths(spark, f"{base}/result")
    want = updates.apply_updates(deaths, read_case_death_updates(spark, folder))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_death_ranking_survives_restart(spark, scratch, folder):
    base = _run_twice(spark, scratch, folder, "case_deaths", "ranking",
                      lambda s, b: streaming.country_death_ranking(s, f"{b}/result", f"{b}/ckpt"))
    want = analyses.country_death_peaks(read_case_deaths(spark, folder))
    assert _rows(spark.read.parquet(f"{base}/result").select(*want.columns)) == _rows(want)


def test_arrival_monitor_survives_restart(spark, scratch, folder):
    base = _run_twice(spark, scratch, folder, "case_deaths", "arrivals",
                      lambda s, b: streaming.arrival_monitor(s, f"{b}/result", f"{b}/ckpt"))
    want = read_case_deaths(spark, folder).groupBy(F.to_date("loaded_at").alias("arrival_day")).agg(
        F.count("*").alias("rows"), F.count_if(F.datediff(F.to_date("loaded_at"), "date") > 7).alias("late_rows"), F.count_distinct("location").alias("locations")
    )
    assert _rows(spark.read.parquet(f"{base}/result").select(*want.columns)) == _rows(want)


def test_arrival_monitor_keeps_only_a_batch_s_own_locations(spark):
    base = tempfile.mkdtemp(prefix="epiframe-arrivals-")
    first, second = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    for part, rows in enumerate([[("A", first), ("B", first), (None, second)], [("B", second), ("C", second), ("B", second)], [("C", second)]]):
        cases = deaths_df(spark, [(None, place, day, None, None, None, None, None) for place, day in rows])
        arrived = cases.withColumn("loaded_at", F.col("date").cast(cases.schema["loaded_at"].dataType))
        arrived.coalesce(1).write.parquet(f"{base}/src/part={part}")
        stream = streaming.read_stream(spark, f"{base}/src/part=*", "case_deaths", max_files_per_trigger=1)
        streaming.arrival_monitor(stream, f"{base}/result", f"{base}/ckpt")
    assert _rows(spark.read.parquet(f"{base}/result")) == [(first, 2, 0, 2), (second, 5, 0, 2)]
    stored = spark.read.parquet(f"{base}/ckpt/arrivals/locations").groupBy("batch_id").count()
    assert _rows(stored) == [(0, 3), (1, 2), (2, 1)] and not os.path.exists(f"{base}/ckpt/state")


def test_running_doses_move_the_day_sums_once(spark):
    first, second = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    sums = [("A", second, 5), ("A", first, 1), ("A", first, 2), ("B", first, None), ("B", second, 7)]
    totals = _running_doses(spark.createDataFrame(sums, "location string, date date, doses long"))
    assert _rows(totals) == [("A", first, 3), ("A", second, 8), ("B", first, None), ("B", second, 7)]
    assert totals._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def _update_rows(spark, *rows):
    """Made-up corrections: (update_id, date, deaths), each newer than the one before."""
    full = [(i, 1, dt.datetime(2021, 6, 1, i), "XX", "North", "Alpha", None, day, 1.0, 1.0, 1.0, deaths, "0") for i, day, deaths in rows]
    return spark.createDataFrame(full, CASE_DEATH_UPDATES_SCHEMA)


def test_update_merge_touches_one_month_and_survives_a_half_written_change(spark):
    base = tempfile.mkdtemp(prefix="epiframe-merge-")
    days = [dt.date(2021, 1, 5), dt.date(2021, 2, 5)]
    deaths = deaths_df(spark, [("North", "Alpha", d, 1.0, 1.0, 1.0, "1", "0") for d in days])

    def run():
        stream = streaming.read_stream(spark, f"{base}/src/part=*", "case_death_updates", max_files_per_trigger=1)
        streaming.case_death_updates(stream, deaths, f"{base}/result", f"{base}/bad", f"{base}/checkpoint")
        return {(r.date, r.total_deaths) for r in streaming.read_updated_case_deaths(spark, f"{base}/result").collect()}

    def january():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{base}/result/rows/*/month=2021-01/*/*")}

    _update_rows(spark, (1, days[1], "7")).coalesce(1).write.parquet(f"{base}/src/part=1")
    assert run() == {(days[0], "1"), (days[1], "7")}
    before = january()
    assert len([f for f in before if f.endswith(".parquet")]) == 1

    # A change that stopped after writing some of its rows: its list of versions is missing.
    half = f"{base}/result/rows/version=1/month=2021-02/bucket=0"
    deaths.withColumn("update_id", F.lit(99).cast("bigint")).write.parquet(half)
    assert {(r.date, r.total_deaths) for r in streaming.read_updated_case_deaths(spark, f"{base}/result").collect()} == {(days[0], "1"), (days[1], "7")}
    _update_rows(spark, (2, days[1], "8")).coalesce(1).write.parquet(f"{base}/src/part=2")
    assert run() == {(days[0], "1"), (days[1], "8")}
    assert january() == before


def test_stored_parts_are_not_split_by_the_tasks_that_write_them(spark):
    base = tempfile.mkdtemp(prefix="epiframe-parts-")
    deaths = deaths_df(spark, [("North", "Alpha", dt.date(2021, m, d), 1.0, 1.0, 1.0, "1", "0") for m in (1, 2) for d in range(1, 25)])
    _update_rows(spark, (1, dt.date(2021, 2, 5), "7")).write.parquet(f"{base}/src/part=1")
    stream = streaming.read_stream(spark, f"{base}/src/part=*", "case_death_updates")
    streaming.case_death_updates(stream, deaths.repartition(6), f"{base}/result", f"{base}/bad", f"{base}/checkpoint")
    for month in ("2021-01", "2021-02"):
        assert len(glob.glob(f"{base}/result/rows/version=-1/month={month}/*/*.parquet")) == 1
