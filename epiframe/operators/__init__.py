"""Relational building blocks shared by the analyses.

Each operator is written for skewed panels: one location may hold a large
share of all rows, so nothing here sends a whole location's rows to one task.
Windows run on pre-aggregated (key, day) rows, whose size is bounded by the
calendar, and per-group selections use partial aggregation.
"""

from epiframe.operators.filters import aggregate_rows, country_rows, location_rows, national_rows
from epiframe.operators.selection import latest_per_group, number_rows, top_k_per_group, top_row

__all__ = [
    "aggregate_rows",
    "country_rows",
    "location_rows",
    "national_rows",
    "latest_per_group",
    "number_rows",
    "top_k_per_group",
    "top_row",
]
