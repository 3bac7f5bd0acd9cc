"""Jobs: each analysis as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding ``case_deaths.parquet``,
``vaccinations.parquet`` and ``case_death_updates.parquet``, or a mapping from
these names (without ``.parquet``) to catalog tables; only loads need a folder.
Each job reads what it needs under the declared schemas and returns a DataFrame; only the
snapshot, view, load, export and batch jobs write anything.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from epiframe.plans import (
    analyses,
    country_panel,
    forecast,
    patterns,
    publish,
    quality,
    revisions,
    series,
    totals,
    transmission,
    updates,
    waves,
)
from epiframe.plans.batch import run_batch
from epiframe.sources import (
    CASE_DEATHS,
    VACCINATIONS,
    PanelSource,
    read_case_death_updates,
    read_case_deaths,
    read_vaccinations,
    table_path,
)
from epiframe.sources.catalog import qualified_path, register_files
from epiframe.sources.loaders import load_table
from epiframe.sources.scratch import ScratchTables
from epiframe.sources.writers import output_root, overwrite_splits, rewrite_table, write_split_folder, write_table

# Catalog name under which the region view finds its base table.
CASE_DEATHS_TABLE = "case_deaths"


def country_timeline(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return analyses.country_timeline(read_case_deaths(spark, data_dir))


def case_fatality_series(spark: SparkSession, data_dir: PanelSource, location: str = analyses.DEFAULT_COUNTRY) -> DataFrame:
    return analyses.case_fatality_series(read_case_deaths(spark, data_dir), location)


def infection_rate_series(spark: SparkSession, data_dir: PanelSource, location: str = analyses.DEFAULT_COUNTRY) -> DataFrame:
    return analyses.infection_rate_series(read_case_deaths(spark, data_dir), location)


def peak_infection_ranking(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return analyses.peak_infection_ranking(read_case_deaths(spark, data_dir))


def country_death_ranking(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return analyses.country_death_ranking(read_case_deaths(spark, data_dir))


def region_death_ranking(spark: SparkSession, data_dir: PanelSource, world: str = analyses.DEFAULT_WORLD) -> DataFrame:
    return analyses.region_death_ranking(read_case_deaths(spark, data_dir), world)


def global_daily_totals(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return analyses.global_daily_totals(read_case_deaths(spark, data_dir))


def world_fatality_series(spark: SparkSession, data_dir: PanelSource, world: str = analyses.DEFAULT_WORLD) -> DataFrame:
    return analyses.world_fatality_series(read_case_deaths(spark, data_dir), world)


def latest_world_fatality(spark: SparkSession, data_dir: PanelSource, world: str = analyses.DEFAULT_WORLD) -> DataFrame:
    return analyses.latest_world_fatality(read_case_deaths(spark, data_dir), world)


def cumulative_vaccinations(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return analyses.cumulative_vaccinations(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def vaccination_coverage(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return analyses.vaccination_coverage(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def vaccination_snapshot(spark: SparkSession, data_dir: PanelSource, name: str = publish.DEFAULT_SNAPSHOT) -> DataFrame:
    return publish.vaccination_snapshot(
        read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir), name
    )


def case_table_name(spark: SparkSession, data_dir: PanelSource) -> str:
    """Catalog name of the case table; a folder's files are named as a table, without a copy.

    Each folder's files get a table of their own, so views over other folders stay as they are.
    """
    if not isinstance(data_dir, str):
        return data_dir[CASE_DEATHS]
    path = table_path(data_dir, CASE_DEATHS)
    table = f"{CASE_DEATHS_TABLE}_{zlib.crc32(qualified_path(spark, path).encode()):08x}"
    return register_files(spark, table, path, CASE_DEATHS)


def region_death_view(
    spark: SparkSession,
    data_dir: PanelSource,
    name: str = publish.DEFAULT_VIEW,
    world: str = analyses.DEFAULT_WORLD,
) -> DataFrame:
    """Publish the view over the case table, so that each read sees its current rows."""
    return publish.region_death_view(spark, case_table_name(spark, data_dir), name, world)


# Reports over one or both tables -------------------------------------------------


def aggregate_area_timeline(spark: SparkSession, data_dir: PanelSource, world: str = analyses.DEFAULT_WORLD) -> DataFrame:
    return totals.aggregate_area_timeline(read_case_deaths(spark, data_dir), world)


def case_fatality_all_countries(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.case_fatality_all_countries(read_case_deaths(spark, data_dir))


def infection_rate_all_countries(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.infection_rate_all_countries(read_case_deaths(spark, data_dir))


def continent_daily_totals(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.continent_daily_totals(read_case_deaths(spark, data_dir))


def world_vs_country_totals(spark: SparkSession, data_dir: PanelSource, world: str = analyses.DEFAULT_WORLD) -> DataFrame:
    return totals.world_vs_country_totals(read_case_deaths(spark, data_dir), world)


def district_vs_national_totals(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.district_vs_national_totals(read_case_deaths(spark, data_dir))


def weekly_country_totals(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.weekly_country_totals(read_case_deaths(spark, data_dir))


def deaths_per_population_ranking(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.deaths_per_population_ranking(read_case_deaths(spark, data_dir))


def top_countries_per_continent(spark: SparkSession, data_dir: PanelSource, k: int = 5) -> DataFrame:
    return totals.top_countries_per_continent(read_case_deaths(spark, data_dir), k)


def population_revision_report(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.population_revision_report(read_case_deaths(spark, data_dir))


def continent_vaccination_totals(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.continent_vaccination_totals(read_vaccinations(spark, data_dir))


def latest_vaccination_coverage_ranking(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.latest_vaccination_coverage_ranking(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def vaccination_rollout_start(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return totals.vaccination_rollout_start(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def gap_days_report(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return series.gap_days_report(read_case_deaths(spark, data_dir))


def forward_filled_totals(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return series.forward_filled_totals(read_case_deaths(spark, data_dir))


def seven_day_average_new_cases(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return series.seven_day_average_new_cases(read_case_deaths(spark, data_dir))


def running_vs_reported_totals(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return series.running_vs_reported_totals(read_case_deaths(spark, data_dir))


def downward_revision_report(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return series.downward_revision_report(read_case_deaths(spark, data_dir))


def peak_new_cases_day(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return series.peak_new_cases_day(read_case_deaths(spark, data_dir))


def latest_row_per_location(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return series.latest_row_per_location(read_case_deaths(spark, data_dir))


def typed_case_deaths(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return quality.typed_case_deaths(read_case_deaths(spark, data_dir))


def typed_vaccinations(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return quality.typed_vaccinations(read_vaccinations(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return quality.duplicate_key_report(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return quality.late_arrival_profile(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def location_name_anomalies(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return quality.location_name_anomalies(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def join_coverage_by_location(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return quality.join_coverage_by_location(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def approx_reporting_locations(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return quality.approx_reporting_locations(read_case_deaths(spark, data_dir))


def daily_fatality_percentiles(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return quality.daily_fatality_percentiles(read_case_deaths(spark, data_dir))


def first_vs_final_monthly_cases(spark: SparkSession, data_dir: PanelSource, grace: int = 7) -> DataFrame:
    return revisions.first_vs_final_monthly_cases(
        read_case_deaths(spark, data_dir), read_case_death_updates(spark, data_dir), grace
    )


def vaccination_doses_per_population_by_continent(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return country_panel.vaccination_doses_per_population_by_continent(
        read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir)
    )


def delay_adjusted_fatality(spark: SparkSession, data_dir: PanelSource, longest_delay: int = 42) -> DataFrame:
    return patterns.delay_adjusted_fatality(read_case_deaths(spark, data_dir), longest_delay)


def vaccination_fatality_correlation(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return patterns.vaccination_fatality_correlation(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def epidemic_pattern_clusters(spark: SparkSession, data_dir: PanelSource, k: int = 5) -> DataFrame:
    return patterns.epidemic_pattern_clusters(spark, read_case_deaths(spark, data_dir), k)


# Jobs that write ------------------------------------------------------------------


def count_text_quarantine(spark: SparkSession, data_dir: PanelSource, table: str = "count_text_quarantine") -> DataFrame:
    """Write every non-numeric count value of the three tables to quarantine table ``table``."""
    bad = quality.count_text_quarantine(
        read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir), read_case_death_updates(spark, data_dir)
    )
    return write_table(bad, table)


def quarantine_bad_updates(spark: SparkSession, data_dir: PanelSource, table: str = "case_death_updates_quarantine") -> DataFrame:
    """Write the update rows that cannot be applied, with their reason, to table ``table``."""
    return write_table(quality.quarantine_bad_updates(read_case_death_updates(spark, data_dir)), table)


def apply_case_death_updates(spark: SparkSession, data_dir: PanelSource, table: str = "case_deaths_current") -> DataFrame:
    """Write the case rows with the good updates merged in as table ``table``.

    The case rows may come from that same table, which is then rewritten in
    place. Bad updates are written to the update quarantine table and never applied.
    """
    delivered = read_case_death_updates(spark, data_dir)
    write_table(quality.quarantine_bad_updates(delivered), f"{table}_update_quarantine")
    if not isinstance(data_dir, str) and data_dir[CASE_DEATHS] == table:
        return rewrite_table(spark, table, lambda current: updates.apply_updates(current, delivered))
    return write_table(updates.apply_updates(read_case_deaths(spark, data_dir), delivered), table)


def repair_quarantined_updates(spark: SparkSession, data_dir: PanelSource, table: str = "case_death_updates_repaired") -> DataFrame:
    """Write all deliveries, readable death counts repaired, as ``table``, and report each quarantined count.

    To merge the repaired updates, name ``table`` as the updates of
    ``apply_case_death_updates``. What is still unreadable is written to the
    table's quarantine and never applied.
    """
    delivered = read_case_death_updates(spark, data_dir)
    repaired = write_table(updates.with_repaired_counts(delivered), table)
    write_table(quality.quarantine_bad_updates(repaired), f"{table}_quarantine")
    return updates.repaired_counts(delivered)


def correction_impact_report(spark: SparkSession, data_dir: PanelSource, table: str = "case_deaths_corrected") -> DataFrame:
    """Merge the corrections into ``table`` and compare the death rankings of the case table and ``table``.

    Both rankings read catalog tables by name. After later merges into
    ``table``, ``revisions.correction_impact_report`` compares the two again.
    """
    before = case_table_name(spark, data_dir)
    if before == table:
        raise ValueError(f"{table} holds the original rows; name another table for the corrected ones")
    apply_case_death_updates(spark, data_dir, table)
    return revisions.correction_impact_report(spark, before, table)


def clean_country_panel(spark: SparkSession, data_dir: PanelSource, table: str = "country_panel") -> DataFrame:
    """Write one row per country and day from both tables as table ``table``, replacing an earlier one."""
    return write_table(country_panel.clean_country_panel(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir)), table)


def load_case_deaths(spark: SparkSession, data_dir: str, table: str = "case_deaths_loaded") -> DataFrame:
    return load_table(spark, data_dir, CASE_DEATHS, table)


def load_vaccinations(spark: SparkSession, data_dir: str, table: str = "vaccinations_loaded") -> DataFrame:
    return load_table(spark, data_dir, VACCINATIONS, table)


def export_country_timeline_by_continent(spark: SparkSession, data_dir: PanelSource, output_dir: str | None = None) -> DataFrame:
    """Write the country rows, continent added, as one folder per continent (whole output replaced)."""
    path = output_dir or f"{output_root(spark)}/country_timeline_by_continent"
    rows = totals.country_rows(read_case_deaths(spark, data_dir)).select(
        "continent", "location", "date", "total_cases", "new_cases", "total_deaths", "population"
    )
    return write_split_folder(rows, path, "continent")


def export_vaccination_coverage(
    spark: SparkSession,
    data_dir: PanelSource,
    continents: list[str] | None = None,
    table: str = "vaccination_coverage_by_continent",
) -> DataFrame:
    """Store coverage rows in a table split by continent, replacing only the continents refreshed."""
    rows = analyses.vaccination_coverage(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))
    return overwrite_splits(rows, table, "continent", continents)


def analysis_batch(spark: SparkSession, data_dir: PanelSource, output_dir: str | None = None) -> DataFrame:
    """Run the thirteen core analyses with default parameters, write each, and return the manifest.

    Three of them start from the running vaccination rows, by far the largest step.
    These rows are computed and stored once for all three; if that fails, each of the three has failed.
    """
    out = output_dir or f"{output_root(spark)}/analysis_batch"
    copies = ScratchTables(spark, "analysis_batch")

    def store_running() -> DataFrame:
        rows = analyses.cumulative_vaccination_rows(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir))
        return copies.save(rows, "running_vaccinations")

    def from_running(analysis: Callable[..., DataFrame]) -> DataFrame:
        stored = running.result()
        return analysis(read_case_deaths(spark, data_dir), read_vaccinations(spark, data_dir), running=stored)

    core = {
        "country_timeline": country_timeline,
        "case_fatality_series": case_fatality_series,
        "infection_rate_series": infection_rate_series,
        "peak_infection_ranking": peak_infection_ranking,
        "country_death_ranking": country_death_ranking,
        "region_death_ranking": region_death_ranking,
        "global_daily_totals": global_daily_totals,
        "world_fatality_series": world_fatality_series,
        "latest_world_fatality": latest_world_fatality,
        "region_death_view": region_death_view,
    }
    vaccination = {
        "cumulative_vaccinations": analyses.cumulative_vaccinations,
        "vaccination_coverage": analyses.vaccination_coverage,
        "vaccination_snapshot": publish.vaccination_snapshot,
    }
    runs = {name: (lambda f=f: f(spark, data_dir)) for name, f in core.items()}
    runs |= {name: (lambda f=f: from_running(f)) for name, f in vaccination.items()}
    with ThreadPoolExecutor(max_workers=1) as first:
        running = first.submit(store_running)
        manifest, _ = run_batch(spark, runs, out)
    if running.exception() is None:
        copies.drop("running_vaccinations")
    return manifest


def new_cases_forecast(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    """Forecast each country series' daily new cases for the last 28 days of the data."""
    return forecast.new_cases_forecast(read_case_deaths(spark, data_dir))


def reproduction_number_estimate(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    """Daily effective reproduction number per country series from its case series."""
    return transmission.reproduction_number_estimate(read_case_deaths(spark, data_dir))


def death_forecast_from_cases(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    """Forecast each country series' daily deaths for the last 28 days from lagged cases."""
    return forecast.death_forecast_from_cases(read_case_deaths(spark, data_dir))


def epidemic_wave_fit(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    """Waves of each country series with observed and fitted peak day and size."""
    return waves.epidemic_wave_fit(read_case_deaths(spark, data_dir))
