"""Per-series reports: gaps, forward fill, smoothing, revisions, peaks.

A series is one ``(location, subregion)`` pair; a NULL subregion is the
national series. Windows in this module partition by series and run on rows
reduced to one per series and day, so their size is bounded by the calendar
and not by how many rows a hot location holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import pct, to_count
from epiframe.operators import country_rows, join_null_safe, latest_per_group, running_total
from epiframe.operators.dedupe import distinct_rows

SERIES = ["location", "subregion"]


def _day_number(c: str = "date"):
    return F.unix_date(F.col(c))


def gap_days_report(deaths: DataFrame) -> DataFrame:
    """Per series: first and last day, reported days, missing days, longest gap."""
    days = deaths.filter(F.col("date").isNotNull()).select(*SERIES, "date").distinct()
    w = Window.partitionBy(*SERIES).orderBy("date")
    gaps = days.withColumn("__gap", F.datediff(F.col("date"), F.lag("date").over(w)) - F.lit(1))
    return gaps.groupBy(*SERIES).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("reported_days"),
        F.coalesce(F.max("__gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    ).select(
        *SERIES,
        "first_date",
        "last_date",
        "reported_days",
        (F.datediff("last_date", "first_date") + F.lit(1) - F.col("reported_days")).cast("bigint").alias("missing_days"),
        "longest_gap",
    )


def forward_filled_totals(deaths: DataFrame) -> DataFrame:
    """A complete daily series of cumulative cases and deaths per series.

    Every calendar day from the series' first to last dated row gets a row.
    A day's value is the largest non-NULL value among its rows, else the last
    known value of an earlier day, else NULL; cases and deaths carry
    independently. ``filled`` marks days with no non-NULL total_cases.
    """
    per_day = (
        deaths.filter(F.col("date").isNotNull())
        .groupBy(*SERIES, "date")
        .agg(
            F.max("total_cases").alias("__cases"),
            F.max(to_count("total_deaths")).alias("__deaths"),
        )
    )
    spans = per_day.groupBy(*SERIES).agg(F.min("date").alias("__first"), F.max("date").alias("__last"))
    spine = spans.select(*SERIES, F.explode(F.sequence("__first", "__last")).alias("date"))
    filled = join_null_safe(spine, per_day, [*SERIES, "date"], how="left")
    w = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        *SERIES,
        "date",
        F.last("__cases", ignorenulls=True).over(w).alias("total_cases"),
        F.last("__deaths", ignorenulls=True).over(w).alias("total_deaths"),
        F.col("__cases").isNull().alias("filled"),
    )


def seven_day_average_new_cases(deaths: DataFrame) -> DataFrame:
    """Trailing seven-day mean of new cases per series and day, against the published value.

    Exact repeats count once. Missing days and NULLs add 0; the mean is NULL
    when no row in the seven days has a value.
    """
    rows = distinct_rows(
        deaths.filter(F.col("date").isNotNull()), [*SERIES, "date", "new_cases", "new_cases_smoothed"]
    )
    per_day = rows.groupBy(*SERIES, "date").agg(
        F.sum("new_cases").alias("__day"),
        F.max("new_cases_smoothed").alias("published"),
    )
    w = Window.partitionBy(*SERIES).orderBy(_day_number()).rangeBetween(-6, 0)
    avg = per_day.withColumn("average_new_cases", F.sum("__day").over(w) / F.lit(7.0))
    return avg.select(
        *SERIES,
        "date",
        "average_new_cases",
        "published",
        (F.col("published") - F.col("average_new_cases")).alias("difference"),
    )


def running_vs_reported_totals(deaths: DataFrame) -> DataFrame:
    """Running sum of daily new cases against reported cumulative cases, per row.

    Every dated row is kept (repeats too); rows of one series and day share
    the running value.
    """
    rows = deaths.filter(F.col("date").isNotNull()).select(*SERIES, "date", "total_cases", "new_cases")
    with_total = running_total(rows, SERIES, "date", F.col("new_cases"), "running_new_cases")
    return with_total.select(
        *SERIES,
        "date",
        "total_cases",
        "running_new_cases",
        (F.col("total_cases") - F.col("running_new_cases")).alias("gap"),
    )


def downward_revision_report(deaths: DataFrame) -> DataFrame:
    """Days on which a series' cumulative cases fall below its previous reported day.

    Exact repeats count once. The previous value is the largest total_cases
    on the latest earlier day of the series.
    """
    rows = _distinct_case_rows(deaths)
    per_day = rows.groupBy(*SERIES, "date").agg(F.max("total_cases").alias("__day_max"))
    w = Window.partitionBy(*SERIES).orderBy("date")
    prev = per_day.select(
        *SERIES,
        "date",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("__day_max").over(w).alias("previous_total_cases"),
    )
    joined = join_null_safe(rows, prev, [*SERIES, "date"], how="inner")
    return joined.filter(F.col("total_cases") < F.col("previous_total_cases")).select(
        *SERIES,
        "date",
        "previous_date",
        "previous_total_cases",
        "total_cases",
        (F.col("previous_total_cases") - F.col("total_cases")).alias("drop"),
    )


def _distinct_case_rows(deaths: DataFrame) -> DataFrame:
    """Dated rows with a total_cases value, exact repeats once, keyed by a row hash."""
    from epiframe.operators.dedupe import row_hash

    kept = deaths.filter(F.col("date").isNotNull() & F.col("total_cases").isNotNull())
    return (
        kept.select(*SERIES, "date", "total_cases", row_hash(deaths).alias("__row"))
        .distinct()
        .drop("__row")
    )


def peak_new_cases_day(deaths: DataFrame) -> DataFrame:
    """For each country series, the earliest day holding its largest new_cases."""
    rows = country_rows(deaths).filter(F.col("new_cases").isNotNull() & F.col("date").isNotNull())
    best = rows.groupBy(*SERIES).agg(
        F.max(F.struct(F.col("new_cases").alias("v"), (-_day_number()).alias("d"))).alias("__best")
    )
    return best.select(
        *SERIES,
        F.date_from_unix_date(-F.col("__best.d")).alias("peak_date"),
        F.col("__best.v").alias("peak_new_cases"),
    )


def latest_row_per_location(deaths: DataFrame) -> DataFrame:
    """The most recent row of every country series, with its case fatality.

    Ties on the latest day go to the larger total_cases, then the larger
    numeric total_deaths (NULLs last).
    """
    rows = country_rows(deaths).filter(F.col("date").isNotNull())
    latest = latest_per_group(
        rows,
        SERIES,
        [F.col("date"), F.col("total_cases"), to_count("total_deaths")],
        ["date", "total_cases", "total_deaths"],
    )
    return latest.select(
        *SERIES,
        "date",
        "total_cases",
        "total_deaths",
        pct(to_count("total_deaths"), "total_cases").alias("death_percentage"),
    )
