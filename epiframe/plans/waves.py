"""Epidemic waves per country series and a growth-and-decline fit of each.

Waves: the 7-day centred mean of daily new cases is computed per series and
day; a day is a trough when it is the lowest value within ``trough_radius``
days on both sides, and each stretch of troughs starts one new wave, unless
the series ends there. A series' waves are numbered from 1 in order of their first day.

Fit: within a wave, ``log(1 + mean cases)`` is fitted by least squares with a
quadratic in the day number, i.e. a Gaussian-shaped rise and fall. The fit
needs only seven moment sums per wave, which Spark aggregates map-side; the
3x3 normal equations are then solved per wave with Cramer's rule in column
expressions. A wave of at least ``min_days`` days whose fitted curve peaks
within the wave reports the curve's peak day and height; otherwise those are NULL. The observed peak (day and
height of the largest mean) is reported either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators import country_rows

SERIES = ["location", "subregion"]
TROUGH_RADIUS = 14
MIN_WAVE_DAYS = 21


def _det3(m: list[list[Column]]) -> Column:
    return (
        m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
        - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
        + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
    )


def epidemic_wave_fit(deaths: DataFrame, trough_radius: int = TROUGH_RADIUS, min_days: int = MIN_WAVE_DAYS) -> DataFrame:
    """One row per wave of each country series: span, observed and fitted peak, cases."""
    rows = country_rows(deaths).filter(F.col("date").isNotNull())
    daily = rows.groupBy(*SERIES, "date").agg(F.max("new_cases").alias("cases"))
    day = F.unix_date("date")
    week = Window.partitionBy(*SERIES).orderBy(day).rangeBetween(-3, 3)
    smooth = daily.withColumn("mean", F.avg("cases").over(week))
    around = Window.partitionBy(*SERIES).orderBy(day).rangeBetween(-trough_radius, trough_radius)
    running = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low = F.coalesce(F.col("mean") == F.min("mean").over(around), F.lit(False))
    marked = smooth.withColumn("__low", low)
    in_order = Window.partitionBy(*SERIES).orderBy("date")
    begins = F.col("__low") & ~F.lag("__low", 1, False).over(in_order) & F.lead("date").over(in_order).isNotNull()
    marked = marked.withColumn("__trough", begins.cast("int"))
    waved = marked.withColumn("wave", F.sum("__trough").over(running).cast("int"))
    start = Window.partitionBy(*SERIES, "wave")
    t = (day - F.min(day).over(start)).cast("double")
    y = F.log1p(F.greatest(F.col("mean"), F.lit(0.0)))
    pts = waved.filter(F.col("mean").isNotNull()).select(*SERIES, "wave", "date", "mean", "cases", t.alias("t"), y.alias("y"))
    sums = pts.groupBy(*SERIES, "wave").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum(F.col("t") ** 2).alias("st2"),
        F.sum(F.col("t") ** 3).alias("st3"),
        F.sum(F.col("t") ** 4).alias("st4"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") ** 2 * F.col("y")).alias("st2y"),
        F.max(F.struct(F.col("mean"), (-F.unix_date("date")).alias("d"))).alias("__peak"),
        F.sum("cases").alias("wave_cases"),
    )
    in_series = Window.partitionBy(*SERIES).orderBy("start_date")
    sums = sums.withColumn("wave", F.row_number().over(in_series))
    c = {k: F.col(k) for k in ["n", "st", "st2", "st3", "st4", "sy", "sty", "st2y"]}
    m = [[c["n"], c["st"], c["st2"]], [c["st"], c["st2"], c["st3"]], [c["st2"], c["st3"], c["st4"]]]
    v = [c["sy"], c["sty"], c["st2y"]]

    def replace(col: int) -> list[list[Column]]:
        return [[v[r] if j == col else m[r][j] for j in range(3)] for r in range(3)]

    det = _det3(m)
    det = F.when((F.col("n") >= min_days) & (det != 0), det)
    fit = sums.select(
        *SERIES,
        "wave",
        "start_date",
        "end_date",
        F.date_from_unix_date(-F.col("__peak.d")).alias("peak_date"),
        F.col("__peak.mean").alias("peak_mean_cases"),
        "wave_cases",
        (_det3(replace(0)) / det).alias("__a"),
        (_det3(replace(1)) / det).alias("__b"),
        (_det3(replace(2)) / det).alias("__c"),
    )
    curve = F.when(F.col("__c") < 0, F.col("__c"))
    vertex = -F.col("__b") / (F.lit(2.0) * curve)
    has_peak = (vertex >= 0) & (vertex <= F.datediff("end_date", "start_date"))
    return fit.select(
        *SERIES,
        "wave",
        "start_date",
        "end_date",
        "peak_date",
        "peak_mean_cases",
        F.when(has_peak, F.date_add("start_date", F.round(vertex).cast("int"))).alias("fitted_peak_date"),
        F.when(has_peak, F.expm1(F.col("__a") + F.col("__b") * vertex + F.col("__c") * vertex * vertex)).alias(
            "fitted_peak_cases"
        ),
        F.col("__c").alias("curvature"),
        "wave_cases",
    )
