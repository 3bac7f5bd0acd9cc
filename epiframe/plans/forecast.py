"""Short-term forecast of daily new cases per country series.

Model: a damped weekly-growth extrapolation of the recent level. For a
forecast origin (the first day to forecast) each series gets

* ``level``  mean daily new cases over the 7 days before the origin,
* ``growth`` ratio of that mean to the mean of the 7 days before those,
  clamped to [0.5, 2.0] (1 when either week has no value),

and the forecast ``h`` days after the origin (h = 0, 1, ...) is
``max(0, level * growth ** (damping * (h + 4) / 7))``.

The damping is chosen from a small grid by held-out accuracy: the same model
is fitted at an origin one horizon earlier, scored against the days between
that origin and the real one (all of them before the forecast window), and
the damping with the lowest mean absolute error wins. Only that single number
reaches the driver.

All features are conditional aggregates per series (map-side partial
aggregation), so no series' history is gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import to_count
from epiframe.operators import country_rows, join_null_safe

SERIES = ["location", "subregion"]
HORIZON = 28
DAMPING_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)
GROWTH_BOUNDS = (0.5, 2.0)


def daily_new_cases(deaths: DataFrame) -> DataFrame:
    """One row per country series and day: the largest new_cases."""
    rows = country_rows(deaths).filter(F.col("date").isNotNull())
    return rows.groupBy(*SERIES, "date").agg(F.max("new_cases").alias("new_cases"))


def series_features(daily: DataFrame, origin: dt.date) -> DataFrame:
    """Level and clamped weekly growth per series from the days before ``origin``.

    Every series with a row before ``origin`` appears; level is 0 without values.
    """
    o = F.lit(origin)
    before = daily.filter(F.col("date") < o)
    last = F.col("date") >= F.date_sub(o, 7)
    prev = (F.col("date") >= F.date_sub(o, 14)) & ~last
    feats = before.groupBy(*SERIES).agg(
        F.avg(F.when(last, F.col("new_cases"))).alias("__last"),
        F.avg(F.when(prev, F.col("new_cases"))).alias("__prev"),
    )
    lo, hi = GROWTH_BOUNDS
    growth = F.when(
        F.col("__last").isNotNull() & (F.col("__prev") > 0),
        F.least(F.greatest(F.col("__last") / F.col("__prev"), F.lit(lo)), F.lit(hi)),
    ).otherwise(F.lit(1.0))
    return feats.select(*SERIES, F.coalesce(F.col("__last"), F.lit(0.0)).alias("level"), growth.alias("growth"))


def forecast_from(features: DataFrame, origin: dt.date, damping: float, horizon: int = HORIZON) -> DataFrame:
    """``horizon`` daily forecasts per series starting at ``origin``."""
    h = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h")
    steps = features.select(*SERIES, "level", "growth", h)
    value = F.col("level") * F.pow(F.col("growth"), F.lit(damping) * (F.col("h") + F.lit(4.0)) / F.lit(7.0))
    return steps.select(
        *SERIES,
        F.date_add(F.lit(origin), F.col("h")).alias("date"),
        F.greatest(value, F.lit(0.0)).alias("forecast_new_cases"),
    )


def choose_damping(daily: DataFrame, origin: dt.date, horizon: int = HORIZON) -> float:
    """Damping with the lowest held-out error, fitted ``horizon`` days before ``origin``."""
    val_origin = origin - dt.timedelta(days=horizon)
    feats = series_features(daily, val_origin)
    actual = daily.filter(
        (F.col("date") >= F.lit(val_origin)) & (F.col("date") < F.lit(origin)) & F.col("new_cases").isNotNull()
    )
    h = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h")
    steps = feats.select(*SERIES, "level", "growth", h).withColumn("date", F.date_add(F.lit(val_origin), F.col("h")))
    joined = steps.join(
        actual.withColumnRenamed("location", "__l").withColumnRenamed("subregion", "__s").withColumnRenamed("date", "__d"),
        on=(F.col("location") == F.col("__l")) & F.col("subregion").eqNullSafe(F.col("__s")) & (F.col("date") == F.col("__d")),
        how="inner",
    )
    errors = []
    for d in DAMPING_GRID:
        pred = F.greatest(
            F.col("level") * F.pow(F.col("growth"), F.lit(d) * (F.col("h") + F.lit(4.0)) / F.lit(7.0)), F.lit(0.0)
        )
        errors.append(F.avg(F.abs(F.col("new_cases") - pred)))
    row = joined.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)]).first()
    scores = [row[f"e{i}"] for i in range(len(DAMPING_GRID))]
    if all(s is None for s in scores):
        return 0.0
    best = min((s, i) for i, s in enumerate(scores) if s is not None)[1]
    return DAMPING_GRID[best]


def new_cases_forecast(deaths: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast daily new cases of every country series for the last ``horizon`` days of the data.

    The window ends on the latest date in the table; only rows dated before
    the window are used. Series with a row before the window get one
    forecast per window day.
    """
    end = deaths.agg(F.max("date")).first()[0]
    if end is None:
        return daily_new_cases(deaths).select(*SERIES, "date", F.col("new_cases").alias("forecast_new_cases")).limit(0)
    origin = end - dt.timedelta(days=horizon - 1)
    daily = daily_new_cases(deaths.filter(F.col("date") < F.lit(origin)))
    damping = choose_damping(daily, origin, horizon)
    return forecast_from(series_features(daily, origin), origin, damping, horizon)


DEATH_LAG = 14


def daily_cases_and_deaths(deaths: DataFrame) -> DataFrame:
    """One row per country series and day: largest new_cases and largest new_deaths count."""
    rows = country_rows(deaths).filter(F.col("date").isNotNull())
    return rows.groupBy(*SERIES, "date").agg(
        F.max("new_cases").alias("new_cases"), F.max(to_count("new_deaths")).alias("new_deaths")
    )


def death_forecast_from_cases(deaths: DataFrame, horizon: int = HORIZON, lag: int = DEATH_LAG) -> DataFrame:
    """Forecast daily deaths per country series for the last ``horizon`` days of the data.

    deaths(t) = cfr * smoothed cases(t - lag), where ``cfr`` is the series'
    deaths over the 28 days before the window divided by its cases over the
    28 days ``lag`` days earlier, and the case path is the observed 7-day
    mean before the window and the case forecast inside it. A series without
    cases in that period falls back to its recent mean daily deaths.
    """
    end = deaths.agg(F.max("date")).first()[0]
    if end is None:
        return daily_new_cases(deaths).select(*SERIES, "date", F.col("new_cases").alias("forecast_new_deaths")).limit(0)
    origin = end - dt.timedelta(days=horizon - 1)
    o = F.lit(origin)
    daily = daily_cases_and_deaths(deaths.filter(F.col("date") < o))
    cases_daily = daily.select(*SERIES, "date", "new_cases")
    damping = choose_damping(cases_daily, origin, horizon)
    future = forecast_from(series_features(cases_daily, origin), origin, damping, horizon).select(
        *SERIES, "date", F.col("forecast_new_cases").alias("new_cases")
    )
    path = cases_daily.unionByName(future)
    week = Window.partitionBy(*SERIES).orderBy(F.unix_date("date")).rangeBetween(-3, 3)
    smooth = path.select(*SERIES, "date", F.avg("new_cases").over(week).alias("cases"))
    recent = F.col("date") >= F.date_sub(o, 28)
    lagged = (F.col("date") >= F.date_sub(o, 28 + lag)) & (F.col("date") < F.date_sub(o, lag))
    ratio = daily.groupBy(*SERIES).agg(
        F.sum(F.when(recent, F.col("new_deaths"))).alias("__d"),
        F.sum(F.when(lagged, F.col("new_cases"))).alias("__c"),
        F.avg(F.when(F.col("date") >= F.date_sub(o, 7), F.col("new_deaths"))).alias("__level"),
    ).select(
        *SERIES,
        F.when(F.col("__c") > 0, F.greatest(F.coalesce(F.col("__d"), F.lit(0)), F.lit(0)) / F.col("__c")).alias("cfr"),
        F.coalesce(F.col("__level"), F.lit(0.0)).alias("level"),
    )
    shifted = smooth.select(*SERIES, F.date_add("date", lag).alias("date"), "cases").filter(
        (F.col("date") >= o) & (F.col("date") <= F.lit(end))
    )
    days = ratio.select(*SERIES, "cfr", "level", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    days = days.select(*SERIES, "cfr", "level", F.date_add(o, F.col("h")).alias("date"))
    joined = join_null_safe(days, shifted, [*SERIES, "date"], how="left")
    value = F.when(F.col("cfr").isNotNull() & F.col("cases").isNotNull(), F.col("cfr") * F.col("cases")).otherwise(
        F.col("level")
    )
    return joined.select(*SERIES, "date", F.greatest(value, F.lit(0.0)).alias("forecast_new_deaths"))
