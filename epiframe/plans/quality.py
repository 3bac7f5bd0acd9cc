"""Data-quality reports and typed copies of the panel tables.

These jobs make the feeds' faults visible before the analyses run: count
text that is not a number, repeated keys, late rows, split location names,
join coverage, and delivered updates that cannot be applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import is_whole_count, pct, to_count
from epiframe.functions.names import normal_name
from epiframe.operators import country_rows
from epiframe.operators.dedupe import row_hash
from epiframe.sources.schemas import CASE_DEATH_UPDATES, CASE_DEATHS, COUNT_COLUMNS, VACCINATIONS


def typed_case_deaths(deaths: DataFrame) -> DataFrame:
    """Case rows with ``total_deaths`` and ``new_deaths`` as strict 64-bit counts."""
    return deaths.withColumns({c: to_count(c) for c in COUNT_COLUMNS[CASE_DEATHS]})


def typed_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """Vaccination rows with the four dose and people counts as strict 64-bit counts."""
    return vaccinations.withColumns({c: to_count(c) for c in COUNT_COLUMNS[VACCINATIONS]})


def bad_count_text(df: DataFrame, source_table: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per (row, count column) whose non-NULL text is not a whole number.

    A single scan: rows with any bad value are kept, then their bad columns
    are unpivoted. ``raw_value`` keeps the text unchanged, spaces included.
    """
    any_bad = None
    for c in columns:
        b = ~is_whole_count(c)
        any_bad = b if any_bad is None else (any_bad | b)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")) for c in columns])
    )
    return (
        df.filter(F.coalesce(any_bad, F.lit(False)))
        .select(F.lit(source_table).alias("source_table"), "location", "date", cells.alias("__cell"))
        .select("source_table", "location", "date", "__cell.column_name", "__cell.raw_value")
        .filter(~is_whole_count("raw_value"))
    )


def count_text_quarantine(deaths: DataFrame, vaccinations: DataFrame, updates: DataFrame) -> DataFrame:
    """Every count value held as text that cannot be read as a whole number."""
    return (
        bad_count_text(deaths, CASE_DEATHS, COUNT_COLUMNS[CASE_DEATHS])
        .unionByName(bad_count_text(vaccinations, VACCINATIONS, COUNT_COLUMNS[VACCINATIONS]))
        .unionByName(bad_count_text(updates, CASE_DEATH_UPDATES, COUNT_COLUMNS[CASE_DEATH_UPDATES]))
    )


def update_problem(updates: DataFrame):
    """Column naming why an update cannot be applied, NULL for a good update."""
    return (
        F.when(F.col("location").isNull(), F.lit("missing_location"))
        .when(F.col("date").isNull(), F.lit("missing_date"))
        .when(~is_whole_count("total_deaths"), F.lit("bad_total_deaths"))
        .when(~is_whole_count("new_deaths"), F.lit("bad_new_deaths"))
    )


def quarantine_bad_updates(updates: DataFrame) -> DataFrame:
    """Delivered update rows that cannot be applied, with the first reason that applies."""
    return updates.select("update_id", update_problem(updates).alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_key_report(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Keys occurring on more than one row, with row and distinct-row counts.

    Rows are reduced to (key, 64-bit hash of the full row) before the
    shuffle, so duplicate detection never moves whole rows.
    """
    def report(df: DataFrame, source: str, with_subregion: bool) -> DataFrame:
        sub = F.col("subregion") if with_subregion else F.lit(None).cast("string")
        keyed = df.select("location", sub.alias("subregion"), "date", row_hash(df).alias("__row"))
        per_row = keyed.groupBy("location", "subregion", "date", "__row").agg(F.count(F.lit(1)).alias("__n"))
        return (
            per_row.groupBy("location", "subregion", "date")
            .agg(F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(source).alias("source_table"), "location", "subregion", "date", "row_count", "distinct_rows")
        )

    return report(deaths, CASE_DEATHS, True).unionByName(report(vaccinations, VACCINATIONS, False))


def late_arrival_profile(deaths: DataFrame, vaccinations: DataFrame, late_days: int = 7) -> DataFrame:
    """Per table and location: rows, rows arriving more than ``late_days`` late, and the largest lag."""
    def lags(df: DataFrame, source: str) -> DataFrame:
        return df.filter(F.col("location").isNotNull() & F.col("date").isNotNull()).select(
            F.lit(source).alias("source_table"),
            "location",
            F.datediff(F.to_date("loaded_at"), F.col("date")).alias("__lag"),
        )

    both = lags(deaths, CASE_DEATHS).unionByName(lags(vaccinations, VACCINATIONS))
    return both.groupBy("source_table", "location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("__lag") > late_days, F.lit(1))).alias("late_rows"),
        F.max("__lag").cast("int").alias("max_lag_days"),
    )


def location_name_anomalies(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Normal forms of location names that have two or more raw spellings.

    Rows are first counted per raw name (partial aggregation), so the
    Unicode normalisation runs once per distinct name.
    """
    names = (
        deaths.select("location")
        .unionByName(vaccinations.select("location"))
        .filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    return (
        names.withColumn("normal_name", normal_name("location"))
        .groupBy("normal_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("__rows").alias("rows"))
        .filter(F.col("spellings") >= 2)
    )


def join_coverage_by_location(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per location: case and vaccination rows, and how many find a partner on (location, date).

    Both sides are counted per (location, date) first and only those counts
    are joined, so no row-level join is needed.
    """
    cases = (
        country_rows(deaths)
        .filter(F.col("location").isNotNull())
        .groupBy("location", "date")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    vacc = (
        vaccinations.filter(F.col("location").isNotNull())
        .groupBy("location", "date")
        .agg(F.count(F.lit(1)).alias("__v"))
    )
    both = cases.join(vacc, on=["location", "date"], how="full_outer")
    matched = F.col("__c").isNotNull() & F.col("__v").isNotNull()
    return both.groupBy("location").agg(
        F.coalesce(F.sum("__c"), F.lit(0)).alias("case_rows"),
        F.coalesce(F.sum("__v"), F.lit(0)).alias("vaccination_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("__c"))), F.lit(0)).alias("matched_case_rows"),
        F.coalesce(F.sum(F.when(~matched, F.col("__c"))), F.lit(0)).alias("unmatched_case_rows"),
        F.coalesce(F.sum(F.when(~matched, F.col("__v"))), F.lit(0)).alias("unmatched_vaccination_rows"),
    )


def approx_reporting_locations(deaths: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct country locations and series reporting on each date.

    Uses mergeable HLL sketches (``hll_sketch_agg``): they aggregate map-side,
    stay small per date whatever the data size, and count exactly while a
    sketch is still in its small-set mode. ``lg_config_k=12`` keeps the
    relative error near 1.6%.
    """
    rows = country_rows(deaths).filter(F.col("date").isNotNull())
    series = F.to_json(F.struct("location", "subregion"))
    return rows.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "location"), lg_config_k)).alias("locations"),
        F.hll_sketch_estimate(F.hll_sketch_agg(series, lg_config_k)).alias("series"),
    )


def daily_fatality_percentiles(deaths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: how many country case-fatality values exist, and their approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded summary per date, merged map-side;
    its rank error is at most ``values / accuracy``.
    """
    rows = country_rows(deaths).select(
        "date", pct(to_count("total_deaths"), "total_cases").alias("__dp")
    ).filter(F.col("__dp").isNotNull())
    out = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("__dp", [0.5, 0.9], accuracy).alias("__q"),
    )
    return out.select("date", "values", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
