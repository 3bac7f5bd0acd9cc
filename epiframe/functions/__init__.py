"""Column expressions shared by all analyses."""

from epiframe.functions.counts import (
    WHOLE_NUMBER_PATTERN,
    count_sql,
    is_whole_count,
    to_count,
    to_exact_count,
    to_measure,
)
from epiframe.functions.rates import pct, per_million

__all__ = [
    "WHOLE_NUMBER_PATTERN",
    "count_sql",
    "is_whole_count",
    "to_count",
    "to_exact_count",
    "to_measure",
    "pct",
    "per_million",
]
