"""Data-anchored "today".

Trailing windows (30, 90, 180, 365 days) are anchored to the newest flight
date in the data rather than the wall clock, so a rerun over the same tables
gives the same answer. The anchor is a scalar subquery: Spark runs it once,
before the main plan, and reuses any shuffle it shares with the main plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MONTH_COLUMN = "flight_month_start"


def as_of(df: DataFrame, column: str = "flight_date", as_of_date: str | dt.date | None = None) -> Column:
    """The anchor date as a column: an explicit date, or ``max(column)`` of ``df``."""
    if as_of_date is not None:
        return F.lit(as_of_date).cast("date")
    return df.agg(F.max(column)).scalar()


def trailing(df: DataFrame, anchor: Column, days: int, column: str = "flight_date") -> DataFrame:
    """Rows of ``df`` with ``column >= anchor - days``.

    Silver tables are stored by month of flight; the month is filtered too,
    so older months are not read.
    """
    since = F.date_sub(anchor, days)
    rows = df.filter(F.col(column) >= since)
    if column == "flight_date" and MONTH_COLUMN in df.columns:
        rows = rows.filter(F.col(MONTH_COLUMN) >= F.trunc(since, "month"))
    return rows
