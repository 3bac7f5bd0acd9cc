"""Country figures from both tables together, one row per country (or continent) and day.

Only national rows count: district figures are part of them. Trailing spaces
in a location are ignored, so a padded name does not split its country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import pct, to_count
from epiframe.operators import country_rows, latest_per_group, national_rows
from epiframe.operators.running import daily_running_sum


def trimmed_names(rows: DataFrame) -> DataFrame:
    """``rows`` with trailing spaces cut from ``location``."""
    return rows.withColumn("location", F.rtrim("location"))


def national_figures(deaths: DataFrame) -> DataFrame:
    """Countries' own rows, without districts and aggregate areas, under their trimmed names."""
    return trimmed_names(national_rows(country_rows(deaths)))


def clean_country_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cases, deaths and vaccinations of each country and day in one row.

    Of repeated rows the latest delivery counts, then the greater figures. A day
    found in one table only keeps NULLs for the other; locations without
    national case rows are left out. The running total and the check for case
    rows share one window, which runs over at most one row per location and day.
    """
    figures = ["continent", "population", "total_cases", "new_cases", "total_deaths", "new_deaths"]
    cases = national_figures(deaths).withColumns({c: to_count(c) for c in ("total_deaths", "new_deaths")})
    cases = latest_per_group(cases, ["location", "date"], [F.col("loaded_at")], figures).withColumn("__national", F.lit(True))
    doses = trimmed_names(vaccinations).withColumn("new_vaccinations", to_count("new_vaccinations"))
    doses = latest_per_group(doses, ["location", "date"], [F.col("loaded_at")], ["new_vaccinations"])
    days = daily_running_sum(
        cases.join(doses, ["location", "date"], "full"), ["location"], "date", "new_vaccinations", "running_vaccinations"
    )
    country = F.max("__national").over(Window.partitionBy("location"))
    return days.withColumn("__country", country).filter("__country").select(
        "continent", "location", "date", *figures[1:], "new_vaccinations", "running_vaccinations",
        pct("total_deaths", "total_cases").alias("death_percentage"),
        pct("total_cases", "population").alias("infected_percentage"),
        pct("running_vaccinations", "population").alias("doses_per_100"),
    )


def vaccination_doses_per_population_by_continent(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccine doses per 100 inhabitants of each continent and day.

    A location's continent and population are those of its latest national row
    that has both. The continent's population sums them over all its
    locations, vaccinating or not, and so is the same on every date.
    """
    known = national_figures(deaths).filter((F.trim("continent") != "") & (F.col("population") > 0))
    places = latest_per_group(known, ["location"], [F.col("date"), F.col("loaded_at")], ["population", "continent"])
    people = places.groupBy("continent").agg(F.sum("population").alias("population"))
    reported = trimmed_names(vaccinations).filter(F.col("date").isNotNull()).groupBy("location", "date").agg(
        F.sum(to_count("new_vaccinations")).alias("doses")
    )
    days = reported.join(places.select("location", "continent"), "location").groupBy("continent", "date").agg(
        F.sum("doses").alias("doses")
    )
    running = daily_running_sum(days, ["continent"], "date", "doses", "running_vaccinations")
    return running.join(people, "continent").select(
        "continent", "date", "population", "running_vaccinations",
        pct("running_vaccinations", "population").alias("doses_per_100"),
    )
