"""Past quotes against the pricing rule, with what was known on the day of the request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.columns import ratio, ratio_or_zero
from freightlens.operators.market import RATE_KEY
from freightlens.operators.quote import (DEFAULT_BASE_RATE, DEFAULT_RATE_STD, capacity_premium, limited_rate,
                                         tightness_band)

HISTORY_DAYS = 90
LANE_KEY = ["origin_iata", "destination_iata"]


def sums_before(daily: DataFrame, asked: DataFrame, keys: list[str], sums: dict[str, Column],
                days: int | None = None) -> DataFrame:
    """For every (keys, ``day``) in ``asked``, aggregates over the ``daily`` rows of the ``days`` before it.

    ``daily`` has one row per key and day, so a window over a key holds its days, however
    many rows stood behind them, and no request meets the rows of its history one by one.
    """
    since = Window.unboundedPreceding if days is None else -days
    before = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(since, -1)
    points = asked.select(*keys, "day").distinct().withColumn("asked", F.lit(True))
    rows = daily.unionByName(points, allowMissingColumns=True)
    return rows.withColumns({k: v.over(before) for k, v in sums.items()}).filter("asked").select(*keys, "day", *sums)


def _history(enriched: DataFrame, asked: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    rate = F.col("rate_gbp_per_kg")
    daily = enriched.groupBy(*keys, F.col("flight_date").alias("day")).agg(
        F.count(rate).alias("n"), F.sum(rate).alias("total"), F.sum(rate * rate).alias("squares"),
        F.min(rate).alias("low"), F.max(rate).alias("high"))
    found = sums_before(daily, asked, keys, {
        "n_": F.sum("n"), "total_": F.sum("total"), "squares_": F.sum("squares"), "low_": F.min("low"), "high_": F.max("high")},
        HISTORY_DAYS)
    spread = F.greatest(F.lit(0.0), F.col("squares_") - F.col("total_") * F.col("total_") / F.col("n_"))
    std = F.when(F.col("low_") == F.col("high_"), 0.0).otherwise(F.sqrt(spread / (F.col("n_") - 1)))
    return found.filter("n_ > 0").select(
        *keys, "day", (F.col("total_") / F.col("n_")).alias(f"{prefix}_avg"), F.when(F.col("n_") > 1, std).alias(f"{prefix}_std"))


def pricing_backtest(closed_rfqs: DataFrame, links: DataFrame, enriched: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per past quote: the rate that the rule gives for its day, and how far the quote was from it.

    History covers flights of the 90 days before the request, and bookings those made
    before it. Corrections that came later count, as the tables keep the latest message.
    """
    quotes = closed_rfqs.filter(F.col("quoted_rate_gbp_per_kg").isNotNull()).select(
        "rfq_id", "flight_id", *RATE_KEY, "requested_weight_kg", "quoted_rate_gbp_per_kg", F.to_date("received_at").alias("day"))
    bookings = enriched.filter(F.col("booking_date").isNotNull()).groupBy("flight_id", F.col("booking_date").alias("day")).agg(
        F.sum("chargeable_weight_kg").alias("kg"))
    booked = sums_before(bookings, quotes, ["flight_id"], {"booked": F.sum("kg")})
    capacity = flights.select("flight_id", F.col("cargo_capacity_kg").alias("capacity"), F.lit(True).alias("known"))
    rows = (
        quotes.join(_history(enriched, quotes, RATE_KEY, "own"), [*RATE_KEY, "day"], "left")
        .join(_history(enriched, quotes, LANE_KEY, "lane"), [*LANE_KEY, "day"], "left")
        .join(booked, ["flight_id", "day"], "left")
        .join(capacity, "flight_id", "left")
        .join(links.select("rfq_id", F.lit(True).alias("linked")).distinct(), "rfq_id", "left")
    )
    own, lane = F.col("own_avg").isNotNull(), F.col("lane_avg").isNotNull()
    requested = F.coalesce(F.col("requested_weight_kg"), F.lit(0))
    std = F.coalesce(F.when(own, F.col("own_std")).when(lane, F.col("lane_std")), F.lit(DEFAULT_RATE_STD))
    return (
        rows.withColumn("source", F.when(own, "lane_commodity").when(lane, "lane").otherwise("default"))
        .withColumn("base_rate", F.coalesce("own_avg", "lane_avg", F.lit(DEFAULT_BASE_RATE)))
        .withColumn("booked_kg", F.coalesce("booked", F.lit(0)).cast("long"))
        .withColumn("tightness", F.when(F.col("known"), tightness_band(ratio_or_zero(F.col("booked_kg") + requested, "capacity"))))
        .withColumn("rule_rate", limited_rate(F.col("base_rate"), capacity_premium(), std))
        .select("rfq_id", "source", "base_rate", "booked_kg", "tightness", "rule_rate",
                ratio("quoted_rate_gbp_per_kg", "rule_rate").alias("price_ratio"), F.coalesce("linked", F.lit(False)).alias("booked"))
    )
