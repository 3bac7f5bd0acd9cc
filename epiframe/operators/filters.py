"""Row filters for the three geographic levels that share one table.

Country rows carry a continent (the empty string counts; district rows
count). Aggregate rows (continents, income blocs, the world) have a NULL
continent and name the area in ``location``. Figures of aggregate rows are
supplied, not derived, so a sum that forgets the country filter counts every
case once per level.

All filters are plain column predicates, so Spark pushes them into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def country_rows(df: DataFrame) -> DataFrame:
    """Rows of countries and their districts: ``continent IS NOT NULL``."""
    return df.filter(F.col("continent").isNotNull())


def aggregate_rows(df: DataFrame, exclude: str | None = None) -> DataFrame:
    """Aggregate-area rows (``continent IS NULL``) with a location.

    ``exclude`` drops one area by exact name, typically the world. Rows with a
    NULL location are dropped either way, as ``location <> exclude`` would.
    """
    cond = F.col("continent").isNull() & F.col("location").isNotNull()
    if exclude is not None:
        cond = cond & (F.col("location") != F.lit(exclude))
    return df.filter(cond)


def location_rows(df: DataFrame, location: str) -> DataFrame:
    """Rows whose location equals ``location`` exactly (case, spaces, Unicode form)."""
    return df.filter(F.col("location") == F.lit(location))


def national_rows(df: DataFrame) -> DataFrame:
    """Rows that are not district rows (``subregion IS NULL``)."""
    return df.filter(F.col("subregion").isNull())
