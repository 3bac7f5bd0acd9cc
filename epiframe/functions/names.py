"""Normal form of location names.

Names that differ only in surrounding or repeated white space, letter case
or Unicode composition split one place into several groups. The normal form
is: Unicode NFC, leading and trailing white space removed, inner runs of
white space made one space, then lower case.

Spark has no built-in Unicode normalisation, so this is a vectorised pandas
UDF; callers apply it to distinct names only, never to every row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normal_name_value(name: str | None) -> str | None:
    """The normal form of one name (plain Python, for tests and small inputs)."""
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name).strip()).lower()


def _make_normal_name_udf():
    # Self-contained so that executors need not import this package.
    def normalise(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        spaces = _re.compile(r"\s+")
        return names.map(
            lambda n: spaces.sub(" ", _ud.normalize("NFC", n).strip()).lower(), na_action="ignore"
        )

    return F.pandas_udf(normalise, T.StringType())


def normal_name(c: Column | str) -> Column:
    """Column expression giving the normal form of a location name."""
    return _make_normal_name_udf()(F.col(c) if isinstance(c, str) else c)
