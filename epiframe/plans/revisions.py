"""How published figures move once corrections arrive.

Both reports compare two states of the case table: before and after the
delivered corrections, or as known soon after a month and as known today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions import pct
from epiframe.operators import number_rows
from epiframe.plans.analyses import country_death_ranking
from epiframe.plans.country_panel import national_figures


def correction_impact_report(spark: SparkSession, before: str, after: str) -> DataFrame:
    """The country death ranking of two stored case tables side by side.

    ``before`` and ``after`` are catalog tables; each is read anew on every
    call, so corrections merged into one of them later show on the next run.
    Ranks count 1, 2, 3 without sharing. One row per location that either
    table ranks, with NULLs on the side that does not rank it.
    """
    old = number_rows(country_death_ranking(spark.table(before)), "rank_before")
    new = number_rows(country_death_ranking(spark.table(after)), "rank_after")
    old = old.select(F.col("location").alias("__old"), F.col("total_death_count").alias("deaths_before"), "rank_before")
    new = new.select(F.col("location").alias("__new"), F.col("total_death_count").alias("deaths_after"), "rank_after")
    return old.join(new, F.col("__old").eqNullSafe(F.col("__new")), "full").select(
        F.coalesce("__old", "__new").alias("location"), "deaths_before", "rank_before", "deaths_after", "rank_after"
    )


def first_vs_final_monthly_cases(deaths: DataFrame, updates: DataFrame, grace: int = 7) -> DataFrame:
    """New cases per country and month as first known and as known after all deliveries.

    A day's figure at a moment is that of its latest delivery before the
    moment, even if that delivery left it NULL. The first figure is the one
    known ``grace`` days after the month's end. Both come from one grouping per
    location and day, whose ``max`` over a struct is reduced before the shuffle.
    """
    columns = ["continent", "location", "subregion", "date", "new_cases", "loaded_at"]
    delivered = national_figures(deaths.select(*columns).unionByName(updates.select(*columns)))
    delivered = delivered.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
    month = F.trunc("date", "month")
    cutoff = F.date_add(F.add_months(month, 1), grace).cast("timestamp_ntz")
    figure = F.struct("loaded_at", "new_cases")
    days = delivered.groupBy("location", "date").agg(
        F.max(F.when(F.col("loaded_at") < cutoff, figure))["new_cases"].alias("first"),
        F.max(figure)["new_cases"].alias("final"),
    )
    months = days.groupBy("location", month.alias("month")).agg(
        F.sum("first").alias("first_cases"),
        F.count("first").alias("first_days"),
        F.sum("final").alias("final_cases"),
        F.count("final").alias("final_days"),
    )
    change = pct(F.col("final_cases") - F.col("first_cases"), "first_cases")
    return months.withColumn("revision_percentage", change)
