"""Held-out quality of the new-cases forecast against the 7-day-mean baseline."""

import datetime as dt

from pyspark.sql import functions as F

from epiframe.operators import country_rows


def forecast_error_ratio(deaths, forecast, horizon=28):
    """MAE of ``forecast`` over the last ``horizon`` days divided by the baseline's MAE.

    Actuals: per series and day the largest new_cases among country rows.
    Baseline: the series' mean new_cases over the 7 days before the window
    (0 if none), repeated for every window day.
    """
    end = deaths.agg(F.max("date")).first()[0]
    start = end - dt.timedelta(days=horizon - 1)
    rows = country_rows(deaths).filter(F.col("date").isNotNull()).dropDuplicates()
    actual = (
        rows.filter((F.col("date") >= F.lit(start)) & F.col("new_cases").isNotNull())
        .groupBy("location", "subregion", "date")
        .agg(F.max("new_cases").alias("y"))
    )
    base = (
        rows.filter((F.col("date") < F.lit(start)) & (F.col("date") >= F.lit(start - dt.timedelta(days=7))))
        .groupBy("location", "subregion")
        .agg(F.avg("new_cases").alias("b"))
    )
    known = rows.filter(F.col("date") < F.lit(start)).select("location", "subregion").distinct()
    key = [
        F.col("a.location") == F.col("k.location"),
        F.col("a.subregion").eqNullSafe(F.col("k.subregion")),
    ]
    scored = (
        actual.alias("a")
        .join(known.alias("k"), on=key, how="left_semi")
        .alias("a")
        .join(base.alias("k"), on=key, how="left")
        .select("a.location", "a.subregion", "a.date", "a.y", F.coalesce("k.b", F.lit(0.0)).alias("b"))
        .alias("a")
        .join(
            forecast.alias("f"),
            on=[
                F.col("a.location") == F.col("f.location"),
                F.col("a.subregion").eqNullSafe(F.col("f.subregion")),
                F.col("a.date") == F.col("f.date"),
            ],
            how="left",
        )
    )
    row = scored.agg(
        F.avg(F.abs(F.col("y") - F.col("forecast_new_cases"))).alias("m"),
        F.avg(F.abs(F.col("y") - F.col("b"))).alias("base"),
        F.count(F.when(F.col("forecast_new_cases").isNull(), 1)).alias("missing"),
    ).first()
    return row["m"] / row["base"], row["missing"]


def death_forecast_error_ratio(deaths, forecast, horizon=28):
    """MAE of a death forecast over the last ``horizon`` days divided by the 7-day-mean baseline's MAE."""
    from epiframe.functions import to_count

    end = deaths.agg(F.max("date")).first()[0]
    start = end - dt.timedelta(days=horizon - 1)
    rows = country_rows(deaths).filter(F.col("date").isNotNull()).dropDuplicates()
    actual = (
        rows.filter(F.col("date") >= F.lit(start))
        .groupBy("location", "subregion", "date")
        .agg(F.max(to_count("new_deaths")).alias("y"))
        .filter(F.col("y").isNotNull())
    )
    base = (
        rows.filter((F.col("date") < F.lit(start)) & (F.col("date") >= F.lit(start - dt.timedelta(days=7))))
        .groupBy("location", "subregion")
        .agg(F.avg(to_count("new_deaths")).alias("b"))
    )
    f = forecast.withColumnRenamed("location", "fl").withColumnRenamed("subregion", "fs").withColumnRenamed("date", "fd")
    scored = actual.join(
        f,
        on=(F.col("location") == F.col("fl")) & F.col("subregion").eqNullSafe(F.col("fs")) & (F.col("date") == F.col("fd")),
        how="inner",
    )
    b = base.withColumnRenamed("location", "bl").withColumnRenamed("subregion", "bs")
    scored = scored.join(b, on=(F.col("location") == F.col("bl")) & F.col("subregion").eqNullSafe(F.col("bs")), how="left")
    row = scored.agg(
        F.avg(F.abs(F.col("y") - F.col("forecast_new_deaths"))).alias("m"),
        F.avg(F.abs(F.col("y") - F.coalesce(F.col("b"), F.lit(0.0)))).alias("base"),
    ).first()
    return row["m"] / row["base"]
