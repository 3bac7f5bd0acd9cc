"""Conversion of count columns that arrive as text.

Deaths and vaccinations are published as text. A count is read as follows:
surrounding spaces are trimmed; empty text is 0; an optional sign followed by
ASCII digits is its 64-bit value; NULL stays NULL. Anything else ('12.0',
'1,204', 'NaN', non-ASCII digits, free text) is not a count. The strict
conversion fails the job on such a value, so a bad feed never silently turns
into wrong totals; ``is_whole_count`` lets quality jobs find those values first.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text after trimming spaces: optional sign, then ASCII digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# The same with an optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Sign, whole digits, fraction and exponent of a decimal number.
DECIMAL_PATTERN = r"^([+-]?)([0-9]+)(?:[.]([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_count(c: Column | str) -> Column:
    """True when a non-NULL text value reads as a 64-bit count, NULL for NULL.

    Empty or all-space text is a valid count (0). A digit string that does not
    fit in 64 bits is not.
    """
    c = _as_col(c)
    t = F.trim(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        (t == F.lit(""))
        | (t.rlike(WHOLE_NUMBER_PATTERN) & t.try_cast("bigint").isNotNull())
    )


def to_count(c: Column | str, *, strict: bool = True) -> Column:
    """Convert count text to ``bigint``.

    With ``strict`` (the default) a value that is not a count raises
    ``USER_RAISED_EXCEPTION`` and fails the job; otherwise it becomes NULL.
    Numeric input columns are cast directly (fractions truncate toward 0).
    """
    c = _as_col(c)
    t = F.trim(c.cast("string"))
    value = t.try_cast("bigint")
    ok = t.rlike(WHOLE_NUMBER_PATTERN) & value.isNotNull()
    bad = (
        F.raise_error(F.concat(F.lit("not a whole-number count: '"), c.cast("string"), F.lit("'"))).cast("bigint")
        if strict
        else F.lit(None).cast("bigint")
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(t == F.lit(""), F.lit(0).cast("bigint"))
        .when(ok, value)
        .otherwise(bad)
    )


def to_exact_count(c: Column | str) -> Column:
    """Read decimal text whose value is a whole number as ``bigint``; NULL where it is not.

    '12.0' is 12 and '3e4' is 30000; '12.7', '1,204' and 'NaN' are NULL, as is a
    value beyond 64 bits. Empty text is 0. The digits are shifted as text, so no
    value passes through ``double`` and none is rounded.
    """
    t = F.trim(_as_col(c))

    def part(group: int) -> Column:
        return F.regexp_extract(t, DECIMAL_PATTERN, group)

    digits = F.ltrim(F.concat(part(2), part(3)), F.lit("0"))
    significant = F.rtrim(digits, F.lit("0"))
    exponent = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("int")).cast("bigint")
    zeros = exponent - F.length(part(3)) + F.length(digits) - F.length(significant)
    shifted = F.concat(part(1), significant, F.repeat(F.lit("0"), F.least(zeros, F.lit(20)).cast("int")))
    return (
        F.when(t == "", F.lit(0).cast("bigint"))
        .when(~t.rlike(DECIMAL_PATTERN), F.lit(None))
        .when(digits == "", F.lit(0))
        .when(zeros >= 0, shifted.try_cast("bigint"))
    )


def to_measure(c: Column | str) -> Column:
    """Read number text as ``double``, fractions included; blank text is 0, NULL stays NULL.

    Ratios use this: '12.0' deaths divide like 12. Text that is not a number
    (names such as 'NaN' too) raises ``USER_RAISED_EXCEPTION`` and fails the job.
    """
    c = _as_col(c)
    t = F.trim(c.cast("string"))
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(t == F.lit(""), F.lit(0.0))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("not a number: '"), c.cast("string"), F.lit("'"))).cast("double"))
    )


def count_sql(column: str) -> str:
    """The strict count conversion as Spark SQL text, for stored views.

    A permanent view is stored as SQL text, so it cannot hold a DataFrame
    expression; this renders the same rule as ``to_count``.
    """
    t = f"trim({column})"
    pattern = WHOLE_NUMBER_PATTERN.replace("\\", "\\\\")
    return (
        f"CASE WHEN {column} IS NULL THEN CAST(NULL AS BIGINT) "
        f"WHEN {t} = '' THEN CAST(0 AS BIGINT) "
        f"WHEN {t} RLIKE '{pattern}' AND try_cast({t} AS BIGINT) IS NOT NULL "
        f"THEN try_cast({t} AS BIGINT) "
        f"ELSE CAST(raise_error(concat('not a whole-number count: ''', {column}, '''')) AS BIGINT) END"
    )
