"""Choosing rows by an ordering: latest row, top row, top-k per group.

``latest_per_group`` uses ``max`` over a struct, an ordinary aggregate with a
partial (map-side) phase, so a group of any size reduces to one row per task
before the shuffle. Struct comparison puts NULL fields lowest, which gives
"descending, NULLs last" tie-breaks for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.sources.catalog import ensure_checkpoint_dir


def latest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` is compared left to right with NULLs lowest; ``carry`` columns
    come from the winning row. Remaining ties are broken by the carried
    values, so the result is deterministic. NULL keys form their own group.
    """
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*order_fields, *[F.col(c) for c in carry])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in carry])


def top_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row under ``order`` (at most one row; none for empty input).

    Planned as ``TakeOrderedAndProject``: each task keeps its best row and
    only those are merged, so there is no full sort.
    """
    return df.orderBy(*order).limit(1)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group under ``order`` (row_number ranks).

    Meant for inputs already reduced to one row per entity (for example one
    row per country), so each window partition is bounded by the number of
    entities in a group, not by the number of raw rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.filter(F.col(rank_name) <= F.lit(k))


def number_rows(ordered: DataFrame, name: str) -> DataFrame:
    """Number the rows of a sorted DataFrame 1, 2, 3, ... in their order.

    The sorted rows are checkpointed with their place within their partition,
    and each partition's numbers begin after the rows of those before it. No
    task sees more than its partition, unlike a window over all rows.
    """
    ensure_checkpoint_dir(ordered.sparkSession)
    placed = ordered.withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__place", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part.alias("__part")).count().select(
        "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")
    )
    within = F.col("__place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("__part", part).join(offsets, "__part").select(
        *ordered.columns, (F.col("__offset") + within + 1).alias(name)
    )
