"""Relations between series: deaths against earlier cases, vaccination against fatality, and shared epidemic patterns.

All three use countries' own rows (districts are part of them) with trailing
spaces in names ignored, first reduced to one row per location and day or month.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions import pct, to_count
from epiframe.plans.country_panel import national_figures, trimmed_names
from epiframe.sources.scratch import ScratchTables


def correlation(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation to 6 decimals, NULL with under two pairs or a constant side."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.round(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), 6))


def delay_adjusted_fatality(deaths: DataFrame, longest_delay: int = 42) -> DataFrame:
    """Case fatality per country for every delay between case and death, and how well the series match.

    Each day's cases are paired with the deaths ``delay_days`` later. A window
    over daily rows brings the following days' deaths to each day, so the pairs
    of all delays are made and summed without another shuffle.
    """
    days = national_figures(deaths).filter(F.col("date").isNotNull()).groupBy("location", "date").agg(
        F.max("new_cases").alias("cases"), F.max(to_count("new_deaths")).alias("deaths")
    )
    day = F.unix_date("date")
    ahead = Window.partitionBy("location").orderBy(day).rangeBetween(0, longest_delay)
    later = F.collect_list(F.when(F.col("deaths").isNotNull(), F.struct(day.alias("day"), "deaths"))).over(ahead)
    pairs = (
        days.withColumn("later", later)
        .filter(F.col("cases").isNotNull())
        .select("location", day.alias("day"), "cases", F.explode("later").alias("death"))
        .select("location", (F.col("death.day") - F.col("day")).alias("delay_days"), "cases", "death.deaths")
    )
    return pairs.groupBy("location", "delay_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        pct(F.sum("deaths"), F.sum("cases")).alias("fatality_percentage"),
        correlation("cases", "deaths").alias("correlation"),
    )


def _mean_rank(value: str, group: str) -> Column:
    """Rank of ``value`` within ``group``; equal values share the mean of their ranks."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(group, value))
    return F.rank().over(Window.partitionBy(group).orderBy(value)) + (ties - 1) / 2


def vaccination_fatality_correlation(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per month, the rank correlation of earlier vaccine doses per inhabitant and case fatality across countries.

    Coverage counts the doses given before the month. Both tables are summed per
    location and month before they meet, so the windows run on months only.
    """
    month = F.trunc("date", "month").alias("month")
    cases = national_figures(deaths).groupBy("location", month).agg(
        F.sum("new_cases").alias("cases"),
        F.sum(to_count("new_deaths")).alias("deaths"),
        F.max("population").alias("population"),
    )
    doses = trimmed_names(vaccinations).groupBy("location", month).agg(F.sum(to_count("new_vaccinations")).alias("doses"))
    place = Window.partitionBy("location")
    earlier = place.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = cases.join(doses, ["location", "month"], "full").select(
        "month", "cases", "deaths",
        F.coalesce(F.sum("doses").over(earlier), F.lit(0)).alias("doses"),
        F.max("population").over(place).alias("population"),
    )
    entered = months.filter((F.col("cases") > 0) & (F.col("population") > 0) & F.col("deaths").isNotNull()).select(
        "month", (F.col("doses") / F.col("population")).alias("coverage"), (F.col("deaths") / F.col("cases")).alias("fatality")
    )
    ranked = entered.select(
        "month", _mean_rank("coverage", "month").alias("coverage"), _mean_rank("fatality", "month").alias("fatality")
    )
    return ranked.groupBy("month").agg(
        F.count(F.lit(1)).alias("countries"), correlation("coverage", "fatality").alias("correlation")
    )


def monthly_profiles(deaths: DataFrame) -> DataFrame:
    """Per country, the share of its new cases that fell in each calendar month of the table.

    Months whose sum is negative or missing count as 0; countries without cases are left out.
    """
    rows = national_figures(deaths).filter(F.col("date").isNotNull())
    number = (F.year("date") * 12 + F.month("date")).alias("month")
    months = rows.groupBy("location", number).agg(F.greatest(F.coalesce(F.sum("new_cases"), F.lit(0.0)), F.lit(0.0)).alias("cases"))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    shares = months.groupBy("location").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "cases"))).alias("cases"), F.sum("cases").alias("total")
    ).filter("total > 0")
    share = F.transform(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int")), lambda m: F.coalesce(F.try_element_at("cases", m), F.lit(0.0)) / F.col("total"))
    return shares.select("location", share.alias("profile"))


def epidemic_pattern_clusters(spark: SparkSession, deaths: DataFrame, k: int = 5, starts: int = 12) -> DataFrame:
    """Group countries whose epidemics rose and fell in the same months.

    k-means on the distinct monthly profiles, weighted by their countries, from
    ``starts`` random starting points; the result with the least squared distance
    stays. Clusters are numbered from 1; there are fewer than ``k`` only if there
    are fewer distinct profiles. Every step of k-means is a job over all distinct
    profiles, so they are stored first: read back, they lie in as few partitions
    as their size asks for.
    """
    scratch = ScratchTables(spark, "epidemic-patterns")
    profiles = scratch.save(monthly_profiles(deaths), "profiles")
    distinct = scratch.save(profiles.groupBy("profile").agg(F.count("*").cast("double").alias("count")), "distinct")
    points = distinct.select(array_to_vector("profile").alias("features"), "count").persist()
    k = min(k, points.count())
    if k < 2:
        return profiles.select("location", F.lit(1).alias("cluster"))
    trial = KMeans(k=k, initMode="random", maxIter=200, tol=0.0, weightCol="count")
    runs = [trial.copy({trial.seed: seed}).fit(points) for seed in range(starts)]
    best = min(runs, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    points.unpersist()
    placed = best.transform(profiles.select("location", array_to_vector("profile").alias("features")))
    return placed.select("location", (F.col("prediction") + 1).alias("cluster"))
