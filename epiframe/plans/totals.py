"""Totals and rankings beyond the core analyses.

Every aggregate here runs with a partial (map-side) phase, and two-level
aggregations first reduce to one row per key and day, so a location holding
a large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import pct, per_million, to_count, to_measure
from epiframe.operators import aggregate_rows, country_rows, national_rows, top_k_per_group
from epiframe.plans.analyses import DEFAULT_WORLD, vaccination_coverage
from epiframe.operators.running import daily_running_sum
from epiframe.operators.selection import latest_per_group


def aggregate_area_timeline(deaths: DataFrame, world: str = DEFAULT_WORLD) -> DataFrame:
    """Every aggregate-area row except the world, with counts converted, by area then date."""
    return (
        aggregate_rows(deaths, exclude=world)
        .select(
            "location",
            "date",
            "population",
            "total_cases",
            "new_cases",
            to_count("total_deaths").alias("total_deaths"),
            to_count("new_deaths").alias("new_deaths"),
        )
        .orderBy("location", "date")
    )


def case_fatality_all_countries(deaths: DataFrame) -> DataFrame:
    """Deaths as a percentage of cases for every country row at once, unordered."""
    return country_rows(deaths).select(
        "location",
        "subregion",
        "date",
        "total_cases",
        "total_deaths",
        pct(to_measure("total_deaths"), "total_cases").alias("death_percentage"),
    )


def infection_rate_all_countries(deaths: DataFrame) -> DataFrame:
    """Cases as a percentage of population for every country row at once, unordered."""
    return country_rows(deaths).select(
        "location",
        "subregion",
        "date",
        "population",
        "total_cases",
        pct("total_cases", "population").alias("population_infected_percentage"),
    )


def continent_daily_totals(deaths: DataFrame) -> DataFrame:
    """New cases and deaths over the country rows of each continent per date."""
    return (
        country_rows(deaths)
        .groupBy("continent", "date")
        .agg(
            F.sum("new_cases").alias("sum_new_cases"),
            F.sum(to_count("new_deaths")).alias("sum_new_deaths"),
        )
        .withColumn("death_percentage", pct("sum_new_deaths", "sum_new_cases"))
    )


def world_vs_country_totals(deaths: DataFrame, world: str = DEFAULT_WORLD) -> DataFrame:
    """Supplied world new cases against the sum over country rows, per date.

    One scan: each row feeds the country sum, the world sum, or both.
    """
    is_country = F.col("continent").isNotNull()
    is_world = F.col("location") == F.lit(world)
    rows = deaths.filter(F.col("date").isNotNull() & (is_country | is_world))
    out = rows.groupBy("date").agg(
        F.sum(F.when(is_country, F.col("new_cases"))).alias("country_new_cases"),
        F.sum(F.when(is_world, F.col("new_cases"))).alias("world_new_cases"),
    )
    return out.withColumn("difference", F.col("world_new_cases") - F.col("country_new_cases"))


def district_vs_national_totals(deaths: DataFrame) -> DataFrame:
    """A federation's national daily new cases against the sum over its districts.

    Only locations that report districts appear. Rows are first summed per
    (location, date, subregion), so the district count needs no distinct
    aggregate and a hot federation is spread over days and districts.
    """
    per_district = deaths.groupBy("location", "date", "subregion").agg(F.sum("new_cases").alias("__sum"))
    federations = per_district.filter(F.col("subregion").isNotNull()).select("location").distinct()
    per_district = per_district.filter(F.col("date").isNotNull()).join(federations, on="location", how="left_semi")
    national = F.col("subregion").isNull()
    out = per_district.groupBy("location", "date").agg(
        F.sum(F.when(national, F.col("__sum"))).alias("national_new_cases"),
        F.sum(F.when(~national, F.col("__sum"))).alias("district_new_cases"),
        F.count("subregion").alias("districts"),
    )
    return out.withColumn("difference", F.col("national_new_cases") - F.col("district_new_cases"))


def weekly_country_totals(deaths: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) new cases, new deaths and reporting days per country."""
    per_day = (
        country_rows(deaths)
        .filter(F.col("date").isNotNull())
        .groupBy("location", "date")
        .agg(F.sum("new_cases").alias("__cases"), F.sum(to_count("new_deaths")).alias("__deaths"))
    )
    return (
        per_day.withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
        .groupBy("location", "week_start")
        .agg(
            F.sum("__cases").alias("new_cases"),
            F.sum("__deaths").alias("new_deaths"),
            F.count(F.lit(1)).alias("reporting_days"),
        )
    )


def deaths_per_population_ranking(deaths: DataFrame) -> DataFrame:
    """Countries by peak cumulative deaths per million inhabitants (national rows only)."""
    out = (
        national_rows(country_rows(deaths))
        .groupBy("location")
        .agg(
            F.max(to_count("total_deaths")).alias("total_death_count"),
            F.max("population").alias("population"),
        )
        .withColumn("deaths_per_million", per_million("total_death_count", "population"))
    )
    return out.orderBy(F.desc_nulls_last("deaths_per_million"), "location")


def top_countries_per_continent(deaths: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries with the highest peak death count in each continent.

    Peaks are computed per (continent, location) first, so the ranking window
    sees one row per country.
    """
    peaks = (
        country_rows(deaths)
        .groupBy("continent", "location")
        .agg(F.max(to_count("total_deaths")).alias("total_death_count"))
    )
    ranked = top_k_per_group(peaks, ["continent"], [F.desc_nulls_last("total_death_count"), F.col("location")], k)
    return ranked.select("continent", F.col("rank").cast("int").alias("rank"), "location", "total_death_count")


def population_revision_report(deaths: DataFrame) -> DataFrame:
    """Countries whose national rows carry more than one population value.

    ``first_change_date`` is the earliest day whose population differs from
    the one on the country's earliest dated row with a population; NULL when
    that first day itself holds several values.

    Rows are reduced to each value's first day. The earliest of these days
    belongs to the first value, the next one to the first change.
    """
    values = (
        national_rows(country_rows(deaths))
        .filter(F.col("population").isNotNull())
        .groupBy("location", "population")
        .agg(F.min("date").alias("__first"))
    )
    firsts = F.array_sort("__firsts")
    start, change = F.get(firsts, F.lit(0)), F.get(firsts, F.lit(1))
    return (
        values.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("population_values"),
            F.min("population").alias("min_population"),
            F.max("population").alias("max_population"),
            F.collect_list("__first").alias("__firsts"),
        )
        .filter(F.col("population_values") >= 2)
        .select(
            "location",
            "population_values",
            F.when(start < change, change).alias("first_change_date"),
            "min_population",
            "max_population",
        )
    )


def continent_vaccination_totals(vaccinations: DataFrame) -> DataFrame:
    """Daily and running doses per continent, from the vaccination table's own labels."""
    per_day = (
        vaccinations.filter(F.col("continent").isNotNull() & F.col("date").isNotNull())
        .groupBy("continent", "date")
        .agg(F.sum(to_count("new_vaccinations")).alias("new_vaccinations"))
    )
    return daily_running_sum(per_day, ["continent"], "date", "new_vaccinations", "running_vaccinations")


def latest_vaccination_coverage_ranking(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Countries ranked by running doses per 100 inhabitants on their latest day."""
    per_day = (
        vaccination_coverage(deaths, vaccinations)
        .groupBy("location", "date")
        .agg(
            F.max("rolling_total_vaccinations").alias("rolling_total_vaccinations"),
            F.max("rolling_vaccination_percentage").alias("rolling_vaccination_percentage"),
        )
    )
    latest = latest_per_group(
        per_day,
        ["location"],
        [F.col("date")],
        ["date", "rolling_total_vaccinations", "rolling_vaccination_percentage"],
    )
    return latest.select(
        "location",
        F.col("date").alias("latest_date"),
        "rolling_total_vaccinations",
        "rolling_vaccination_percentage",
    ).orderBy(F.desc_nulls_last("rolling_vaccination_percentage"), "location")


def vaccination_rollout_start(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """First day with doses per location, and doses per 100 inhabitants in its first year.

    The year runs from the rollout day to 364 days later. Population is the
    largest value on the location's national case rows.
    """
    doses = to_count("new_vaccinations")
    per_day = (
        vaccinations.filter(F.col("date").isNotNull())
        .groupBy("location", "date")
        .agg(F.sum(doses).alias("__doses"), F.max(doses).alias("__max"))
    )
    starts = (
        per_day.filter(F.col("__max") > 0)
        .groupBy("location")
        .agg(F.min("date").alias("rollout_date"))
    )
    first_year = (
        per_day.join(starts, on="location")
        .filter((F.col("date") >= F.col("rollout_date")) & (F.col("date") <= F.date_add("rollout_date", 364)))
        .groupBy("location", "rollout_date")
        .agg(F.sum("__doses").alias("doses_first_year"))
    )
    population = national_rows(deaths).groupBy("location").agg(F.max("population").alias("population"))
    return first_year.join(population, on="location", how="left").select(
        "location",
        "rollout_date",
        "doses_first_year",
        "population",
        pct("doses_first_year", "population").alias("doses_per_100"),
    )
