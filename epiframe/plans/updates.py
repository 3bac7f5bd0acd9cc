"""Merging delivered corrections into the case table.

Updates correct existing (location, subregion, date) keys or add days after
a series stopped. Several updates may target one key; the newest delivery
(latest ``loaded_at``, then largest ``update_id``) wins and replaces every
earlier row of that key. Updates that cannot be applied (no location or
date, or count text that is not a whole number) are quarantined instead.

Applying the same updates twice gives the same table: winners are chosen per
key, and a winner replaces all rows of its key, including itself from an
earlier application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import is_whole_count, to_exact_count
from epiframe.operators import join_null_safe
from epiframe.plans.quality import update_problem
from epiframe.sources.schemas import CASE_DEATHS_SCHEMA

KEY = ["location", "subregion", "date"]
# Columns an update carries into the case table; the rest become NULL.
UPDATE_COLUMNS = [
    "iso_code", "continent", "location", "subregion", "date", "population",
    "total_cases", "new_cases", "total_deaths", "new_deaths", "loaded_at",
]


def good_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(update_problem(updates).isNull())


def repaired_counts(updates: DataFrame) -> DataFrame:
    """Updates quarantined for their death counts, with the counts that are still readable as numbers.

    ``repaired`` tells whether neither count is unreadable; only then can the update be merged.
    """
    bad = updates.filter(update_problem(updates).isin("bad_total_deaths", "bad_new_deaths"))
    counts = bad.select(
        "update_id", "total_deaths", "new_deaths", *[to_exact_count(c).alias(f"__{c}") for c in ("total_deaths", "new_deaths")]
    )
    unreadable = [F.col(c).isNotNull() & F.col(f"__{c}").isNull() for c in ("total_deaths", "new_deaths")]
    return counts.select(
        "update_id",
        F.col("__total_deaths").alias("total_deaths"),
        F.col("__new_deaths").alias("new_deaths"),
        (~(unreadable[0] | unreadable[1])).alias("repaired"),
    )


def with_repaired_counts(updates: DataFrame) -> DataFrame:
    """All deliveries, with the readable counts of repairable updates rewritten as whole-number text.

    The merge accepts the result as it is. It has to see repaired and good
    updates together, as the newest delivery of a key wins among both. Updates
    that stay unreadable keep their text and so stay in quarantine.
    """
    counts = {c: F.col(c).isNull() | to_exact_count(c).isNotNull() for c in ("total_deaths", "new_deaths")}
    mend = ~(is_whole_count("total_deaths") & is_whole_count("new_deaths")) & counts["total_deaths"] & counts["new_deaths"]
    mend = F.coalesce(mend, F.lit(False))
    return updates.withColumns({c: F.when(mend, to_exact_count(c).cast("string")).otherwise(F.col(c)) for c in counts})


def winning_updates(updates: DataFrame, keep_update_id: bool = False) -> DataFrame:
    """One row per key among good updates: the newest delivery, as a case row.

    ``max`` over a struct ordered by (loaded_at, update_id) is an ordinary
    aggregate with a map-side phase, so many updates to one key never gather
    in one task before they are reduced. With ``keep_update_id`` the
    winner's ``update_id`` is kept as a last column.
    """
    carry = [c for c in UPDATE_COLUMNS if c not in KEY]
    best = (
        good_updates(updates)
        .groupBy(*KEY)
        .agg(F.max(F.struct("loaded_at", "update_id", *[F.col(c).alias(f"__{c}") for c in carry])).alias("__w"))
    )
    cols = []
    for field in CASE_DEATHS_SCHEMA.fields:
        if field.name in KEY:
            cols.append(F.col(field.name))
        elif field.name in carry:
            cols.append(F.col(f"__w.__{field.name}").alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_update_id:
        cols.append(F.col("__w.update_id").alias("update_id"))
    return best.select(*cols)


def apply_updates(deaths: DataFrame, updates: DataFrame) -> DataFrame:
    """The case table with good updates merged in, newest delivery winning per key.

    Case rows whose key has no good update stay unchanged, repeats included.
    """
    winners = winning_updates(updates)
    kept = join_null_safe(deaths, winners.select(*KEY), KEY, how="left_anti")
    names = [f.name for f in CASE_DEATHS_SCHEMA.fields]
    return kept.select(*names).unionByName(winners.select(*names))
