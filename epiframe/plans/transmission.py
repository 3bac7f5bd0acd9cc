"""Effective reproduction number per country series.

Renewal-equation estimate: for day t, R_t is the number of new cases over
the 7 days ending on t divided by the infection pressure over the same days,
where the pressure on day s is ``sum_k w_k * I_(s-k)``: earlier incidence
weighted by the serial-interval distribution ``w`` (a gamma distribution
discretised on days 1..``max_lag``).

The pressure of a whole week is itself a weighted sum of earlier incidence, so
one window over rows already reduced to one per series and day gives both sums.
Its partitions are bounded by the calendar, not by how many rows a location holds.
Days without a report count as days without new cases. Days without any
pressure, and the first ``max_lag`` days of a series (whose earlier incidence is
unknown), give NULL. The pressure is returned too: a ratio of small sums is noisy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators import country_rows

SERIES = ["location", "subregion"]
# Serial interval of the gamma family used for weighting, in days.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
MAX_LAG = 14


def serial_interval_weights(mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD,
                            max_lag: int = MAX_LAG) -> list[float]:
    """Gamma density at days 1..max_lag, normalised to sum to 1."""
    shape = (mean / sd) ** 2
    scale = sd * sd / mean
    dens = [k ** (shape - 1) * math.exp(-k / scale) / (math.gamma(shape) * scale**shape) for k in range(1, max_lag + 1)]
    total = sum(dens)
    return [d / total for d in dens]


def reproduction_number_estimate(deaths: DataFrame, weights: list[float] | None = None) -> DataFrame:
    """Daily R_t per country series, with the 7-day incidence it rests on."""
    w = weights or serial_interval_weights()
    rows = country_rows(deaths).filter(F.col("date").isNotNull())
    daily = rows.groupBy(*SERIES, "date").agg(
        F.greatest(F.coalesce(F.max("new_cases"), F.lit(0.0)), F.lit(0.0)).alias("incidence")
    )
    series = Window.partitionBy(*SERIES).orderBy(F.unix_date("date"))
    # incidence m days ago presses on each of the last 7 days that lies 1..len(w) days after it
    weekly = [sum(w[max(m - 7, 0) : m]) for m in range(1, len(w) + 7)]
    earlier = [F.coalesce(F.sum("incidence").over(series.rangeBetween(-m, -m)), F.lit(0.0)) * wm for m, wm in enumerate(weekly, 1)]
    sums = daily.select(
        *SERIES,
        "date",
        F.sum("incidence").over(series.rangeBetween(-6, 0)).alias("incidence_7d"),
        sum(earlier[1:], earlier[0]).alias("pressure_7d"),
        F.min("date").over(series.rangeBetween(Window.unboundedPreceding, 0)).alias("__start"),
    )
    usable = (F.col("pressure_7d") > 0) & (
        F.col("date") >= F.date_add("__start", len(w) + 6)
    )
    return sums.select(
        *SERIES,
        "date",
        "incidence_7d",
        "pressure_7d",
        F.when(usable, F.col("incidence_7d") / F.col("pressure_7d")).alias("reproduction_number"),
    )
