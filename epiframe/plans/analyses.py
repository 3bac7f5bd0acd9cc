"""The thirteen core analyses of the panel.

They cover: the country timeline; case fatality and infection rate for one
country; peak-infection, country-death and aggregate-area-death rankings;
global daily totals; the world fatality series and its latest value; and the
running vaccination total with its coverage percentage. Snapshots and views
of these results live in ``epiframe.sources.catalog``.

Conventions shared by all of them:

* Country rows are rows with a non-NULL continent (see ``country_rows``).
* ``total_*`` columns are cumulative and are reduced with MAX; ``new_*``
  columns are daily and are reduced with SUM.
* Count text is converted with the strict ``to_count``, or ``to_measure`` where
  it only enters a ratio; percentages use ``pct`` (NULL on a zero divisor).
* Pass-through columns keep their input type (``total_deaths`` stays text).
* Rankings break ties by their group keys, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import is_whole_count, pct, to_count, to_measure
from epiframe.operators import aggregate_rows, country_rows, location_rows, top_row
from epiframe.operators.joins import join_on_location_date
from epiframe.operators.running import daily_running_sum

DEFAULT_COUNTRY = "Ostravel Federation"
DEFAULT_WORLD = "World"


def country_timeline(deaths: DataFrame) -> DataFrame:
    """Every country row with its figures, by location then date (NULLs first)."""
    return (
        country_rows(deaths)
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


def case_fatality_series(deaths: DataFrame, location: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cumulative deaths as a percentage of cumulative cases for one country, by date."""
    rows = location_rows(country_rows(deaths), location)
    return rows.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        pct(to_measure("total_deaths"), "total_cases").alias("death_percentage"),
    ).orderBy("location", "date")


def infection_rate_series(deaths: DataFrame, location: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cumulative cases as a percentage of population for one country, by date."""
    rows = location_rows(country_rows(deaths), location)
    return rows.select(
        "location",
        "date",
        "population",
        "total_cases",
        pct("total_cases", "population").alias("population_infected_percentage"),
    ).orderBy("location", "date")


def peak_infection_ranking(deaths: DataFrame) -> DataFrame:
    """Peak cases and peak infected percentage per (country, population value).

    A country whose population changes yields one row per value. Highest
    percentage first, NULLs last, ties by location then population.
    """
    return (
        country_rows(deaths)
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("infection_count"),
            F.max(pct("total_cases", "population")).alias("sick_percentage"),
        )
        .select("location", "infection_count", "population", "sick_percentage")
        .orderBy(F.desc_nulls_last("sick_percentage"), "location", "population")
    )


def _death_peaks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("location").agg(F.max(to_count("total_deaths")).alias("total_death_count"))


def country_death_peaks(deaths: DataFrame) -> DataFrame:
    """Peak cumulative death count per country, unordered."""
    return _death_peaks(country_rows(deaths))


def country_death_ranking(deaths: DataFrame) -> DataFrame:
    """Peak cumulative death count per country, highest first (population is not used)."""
    return country_death_peaks(deaths).orderBy(F.desc_nulls_last("total_death_count"), "location")


def region_death_peaks(deaths: DataFrame, world: str = DEFAULT_WORLD) -> DataFrame:
    """Peak cumulative death count per aggregate area other than ``world``, unordered.

    Every aggregate counts, continent or not (income blocs included).
    """
    return _death_peaks(aggregate_rows(deaths, exclude=world))


def region_death_ranking(deaths: DataFrame, world: str = DEFAULT_WORLD) -> DataFrame:
    """Peak cumulative death count per aggregate area other than the world, highest first."""
    return region_death_peaks(deaths, world).orderBy(F.desc_nulls_last("total_death_count"), "location")


def global_daily_totals(deaths: DataFrame) -> DataFrame:
    """New cases and new deaths summed over country rows per date.

    ``global_daily_death_percentage`` divides the sums (not a mean of daily
    ratios). Aggregate rows never enter, so nothing is counted twice.
    """
    return (
        country_rows(deaths)
        .groupBy("date")
        .agg(
            F.sum("new_cases").alias("sum_new_cases"),
            F.sum(to_count("new_deaths")).alias("sum_new_deaths"),
        )
        .withColumn("global_daily_death_percentage", pct("sum_new_deaths", "sum_new_cases"))
        .orderBy("date")
    )


def world_fatality_series(deaths: DataFrame, world: str = DEFAULT_WORLD) -> DataFrame:
    """Cumulative fatality percentage on the supplied world rows (any continent), unordered."""
    return location_rows(deaths, world).select(
        "location",
        "date",
        "total_deaths",
        "total_cases",
        pct(to_measure("total_deaths"), "total_cases").alias("global_death_percentage"),
    )


def latest_world_fatality(deaths: DataFrame, world: str = DEFAULT_WORLD) -> DataFrame:
    """The world row with the latest date, even if its measures are NULL.

    Ties on the date go to the larger total_cases, then the larger numeric
    total_deaths, NULLs last. No rows without dated world rows.
    """
    series = world_fatality_series(deaths, world).filter(F.col("date").isNotNull())
    return top_row(
        series,
        [
            F.desc("date"),
            F.desc_nulls_last("total_cases"),
            F.desc_nulls_last(to_measure("total_deaths")),
        ],
    )


def vaccination_pairs(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country rows paired with vaccination rows of equal (location, date)."""
    left = country_rows(deaths).select("continent", "location", "date", "population")
    return join_on_location_date(left, vaccinations, ["new_vaccinations"])


def daily_vaccination_totals(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per (location, date) present in both tables: the converted doses summed
    over all pairs, and the running total of those sums per location.

    Computed from both sides reduced to one row per (location, date) first:
    the pairs of a day sum to (case rows that day) x (sum of that day's
    doses), so the large row-level join is not needed here. The window then
    runs on at most one row per location and calendar day. A value that is
    not a count fails the job only if its day has a case row, exactly as
    converting the paired rows would.
    """
    case_days = (
        country_rows(deaths)
        .filter(F.col("location").isNotNull() & F.col("date").isNotNull())
        .groupBy("location", "date")
        .agg(F.count(F.lit(1)).alias("case_rows"))
    )
    dose_days = vaccinations.groupBy("location", "date").agg(
        F.sum(to_count("new_vaccinations", strict=False)).alias("doses"),
        F.count(F.when(~is_whole_count("new_vaccinations"), F.lit(1))).alias("bad_values"),
    )
    message = F.concat(F.lit("new_vaccinations holds text that is not a whole-number count: "), "location", F.lit(" "), F.col("date").cast("string"))
    day = case_days.join(dose_days, on=["location", "date"], how="inner").select(
        "location",
        "date",
        F.when(F.col("bad_values") > 0, F.raise_error(message).cast("bigint"))
        .otherwise(F.col("case_rows") * F.col("doses"))
        .alias("day_doses"),
    )
    return daily_running_sum(day, ["location"], "date", "day_doses", "rolling_total_vaccinations")


def cumulative_vaccination_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running 64-bit total of daily vaccinations per country, unordered.

    Runs over the days present in both tables: the join comes first, so a
    vaccination day without a matching case row never enters the total.
    Pairs on one date share a total; it is NULL until the first value and
    then carries over days without one.
    """
    pairs = vaccination_pairs(deaths, vaccinations)
    totals = daily_vaccination_totals(deaths, vaccinations).select(
        "location", "date", "rolling_total_vaccinations"
    )
    return pairs.join(totals, on=["location", "date"], how="inner").select(
        "continent", "location", "date", "population", "new_vaccinations", "rolling_total_vaccinations"
    )


def cumulative_vaccinations(deaths: DataFrame, vaccinations: DataFrame, running: DataFrame | None = None) -> DataFrame:
    """Running total of daily vaccinations per country, by location then date.

    ``running`` gives the ``cumulative_vaccination_rows`` of these tables where they are stored already.
    """
    rows = cumulative_vaccination_rows(deaths, vaccinations) if running is None else running
    return rows.orderBy("location", "date")


def vaccination_coverage(deaths: DataFrame, vaccinations: DataFrame, running: DataFrame | None = None) -> DataFrame:
    """The running vaccination rows plus doses per 100 inhabitants (may pass 100), unordered.

    ``running`` is as in ``cumulative_vaccinations``.
    """
    rows = cumulative_vaccination_rows(deaths, vaccinations) if running is None else running
    return rows.select("*", pct("rolling_total_vaccinations", "population").alias("rolling_vaccination_percentage"))
