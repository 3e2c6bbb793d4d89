"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Handling tiers whose revenue counts as premium cargo.
PREMIUM_TIERS = ["Premium", "Specialist"]


def lane(origin: str | Column = "origin_iata", destination: str | Column = "destination_iata") -> Column:
    """``origin-destination``; NULL when either code is NULL (plain concat)."""
    return F.concat(_col(origin), F.lit("-"), _col(destination))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date, as DATE."""
    return F.trunc(_col(c), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date, as DATE."""
    return F.trunc(_col(c), "week")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as DOUBLE, NULL when the divisor is 0 or NULL (no ANSI error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den``, 0 when the divisor is 0 or NULL."""
    d = _col(den)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(_col(num).cast("double") / d.cast("double"))


def is_premium(tier: str | Column = "handling_tier") -> Column:
    return _col(tier).isin(PREMIUM_TIERS)


def strip_space(c: str | Column) -> Column:
    """The text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalised_name(c: str | Column) -> Column:
    """Stripped, lower-cased name (competitor names arrive in several spellings)."""
    return F.lower(strip_space(c))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
