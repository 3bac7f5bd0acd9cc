"""Counting exact repeats once without shuffling whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of every column of ``df`` and of which columns are NULL (the hash itself skips those)."""
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])


def distinct_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per distinct full row of ``df``, projected to ``keep``.

    Exact repeats collapse to one row; rows that differ in any column stay
    apart even if they agree on ``keep``. The shuffle carries only ``keep``
    and a 64-bit hash of the full row instead of every column. Two different
    rows that share all of ``keep`` and also collide in 64 bits would merge;
    within one series and day the chance is negligible.
    """
    return (
        df.select(*keep, row_hash(df).alias("__row"))
        .distinct()
        .drop("__row")
    )
