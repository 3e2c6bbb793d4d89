"""Joining small dimension tables.

A side is broadcast only behind a row-count check: ``bounded_broadcast``
counts at most ``max_rows + 1`` rows of the side (a tiny job over a
dimension) and returns a broadcast hint only when the bound holds. Beyond
the bound the plain DataFrame is returned, and Spark picks a shuffle join
(or adaptive execution broadcasts it at run time if it proves small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.memo import remembered

DIMENSION_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    small = remembered(f"rows<={max_rows}", [df], lambda: df.limit(max_rows + 1).count() <= max_rows)
    return F.broadcast(df) if small else df


def forwarder_dim(forwarders: DataFrame) -> DataFrame:
    """One row per exact forwarder_name: the attributes of its smallest forwarder_id.

    A name registered under two ids would otherwise fan out every waybill
    joined on the name.
    """
    best = F.min(F.struct("forwarder_id", "account_tier", "negotiation_strength")).alias("f")
    return (
        forwarders.filter(F.col("forwarder_name").isNotNull())
        .groupBy("forwarder_name")
        .agg(best)
        .select("forwarder_name", "f.account_tier", "f.negotiation_strength")
    )


def commodity_dim(commodities: DataFrame) -> DataFrame:
    return commodities.select(
        "commodity_code", "commodity_name", "handling_tier", "rate_multiplier", "temp_controlled",
        "requires_certification",
    )
