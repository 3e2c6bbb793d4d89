"""Checks of recommended rates against the written rate rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Premium cargo that is never discounted.
NEVER_DISCOUNTED = ["PHX", "LVS", "VLU", "ACP"]
#: Discounts are for flights below this load in their last days.
DISCOUNT_BELOW_LOAD, DISCOUNT_LAST_DAYS = 0.50, 7
#: From this load on, rates carry at least this premium.
PREMIUM_ABOVE_LOAD, LEAST_PREMIUM_PCT = 0.80, 10


def rate_rule_breaches(priced: DataFrame, today: Column) -> DataFrame:
    """Requests whose capacity premium or discount breaks a rule, the first that applies, and what mending it brings.

    ``priced`` are requests with the columns of the capacity and rate steps.
    """
    pct, load = F.col("capacity_premium_pct"), F.col("projected_load_factor")
    days = F.datediff("flight_date", today)
    due = F.coalesce((load < DISCOUNT_BELOW_LOAD) & days.between(0, DISCOUNT_LAST_DAYS), F.lit(False))
    breach = (
        F.when((pct < 0) & F.col("commodity_code").isin(NEVER_DISCOUNTED), "premium_discounted")
        .when((pct < 0) & ~due, "discount_not_due")
        .when((load > PREMIUM_ABOVE_LOAD) & (pct < LEAST_PREMIUM_PCT), "premium_too_low")
    )
    right = F.when(F.col("breach") == "premium_too_low", LEAST_PREMIUM_PCT).otherwise(0)
    change = F.col("base_rate") * (F.col("rule_pct") - pct) / 100 * F.coalesce("requested_weight_kg", F.lit(0))
    return priced.withColumn("breach", breach).filter("breach IS NOT NULL").withColumn("rule_pct", right.cast("int")).select(
        "rfq_id", "breach", pct.alias("applied_pct"), "rule_pct", change.alias("revenue_change_gbp"))
