"""What became of quotes and flights: conversion, billing, price cuts, booking pace and acceptance."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.columns import normalised_name, ratio, strip_space
from freightlens.operators.market import RATE_KEY

LEAST_CUT_GBP = 0.3


def forwarder_quote_conversion(closed_rfqs: DataFrame, links: DataFrame, awb_raw: DataFrame) -> DataFrame:
    """Per forwarder, how many quoted RFQs led to a waybill on the quoted flight.

    Spellings that differ in case or outer white space are one forwarder.
    """
    quoted = closed_rfqs.filter(F.col("quoted_at").isNotNull())
    flown = links.select("rfq_id", "awb_number").distinct().join(awb_raw.select("awb_number", "flight_id").distinct(), "awb_number")
    converted = flown.select("rfq_id", "flight_id").distinct().withColumn("converted", F.lit(1))
    return (
        quoted.join(converted, ["rfq_id", "flight_id"], "left")
        .groupBy(F.upper(strip_space(F.col("forwarder_name"))).alias("forwarder"))
        .agg(F.count(F.lit(1)).alias("quoted_rfqs"), F.count("converted").alias("converted_rfqs"))
        .withColumn("conversion_rate", F.col("converted_rfqs") / F.col("quoted_rfqs"))
    )


def quote_accuracy(closed_rfqs: DataFrame, links: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per booked quote, billed weight, revenue and rate against what was quoted."""
    quoted = closed_rfqs.filter(F.col("quoted_rate_gbp_per_kg").isNotNull()).select(
        "rfq_id", F.col("flight_id").alias("quoted_flight"), "quoted_rate_gbp_per_kg", "quoted_weight_kg")
    waybills = links.select("rfq_id", "awb_number").distinct().join(
        enriched.select("awb_number", "flight_id", "chargeable_weight_kg", "revenue_gbp"), "awb_number")
    keys = ["rfq_id", "quoted_rate_gbp_per_kg", "quoted_weight_kg"]
    billed = quoted.join(waybills, "rfq_id").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("waybills"),
        F.sum(F.coalesce("chargeable_weight_kg", F.lit(0))).alias("billed_kg"),
        F.sum(F.coalesce("revenue_gbp", F.lit(0.0))).alias("billed_revenue_gbp"),
        F.max(~F.col("flight_id").eqNullSafe(F.col("quoted_flight"))).alias("flight_changed"))
    return (
        billed.withColumn("billed_rate", ratio("billed_revenue_gbp", "billed_kg"))
        .withColumn("quoted_revenue_gbp", F.col("quoted_rate_gbp_per_kg") * F.col("quoted_weight_kg"))
        .withColumn("rate_ratio", ratio("billed_rate", "quoted_rate_gbp_per_kg"))
        .withColumn("revenue_ratio", ratio("billed_revenue_gbp", "quoted_revenue_gbp"))
        .select("rfq_id", "waybills", "billed_kg", "billed_revenue_gbp", "billed_rate", "quoted_revenue_gbp", "rate_ratio",
                "revenue_ratio", "flight_changed")
    )


def competitor_price_cuts(competitor_rates: DataFrame, least_cut: float = LEAST_CUT_GBP) -> DataFrame:
    """Days on which a competitor's lowest rate fell by at least ``least_cut`` since its last day with a rate."""
    keys = ["competitor", *RATE_KEY]
    days = competitor_rates.filter(F.col("rate_gbp_per_kg") > 0).groupBy(
        normalised_name("competitor").alias("competitor"), *RATE_KEY, F.to_date("scrape_timestamp").alias("cut_date")
    ).agg(F.min("rate_gbp_per_kg").alias("day_rate"))
    earlier = Window.partitionBy(*keys).orderBy("cut_date")
    return (
        days.withColumn("previous_date", F.lag("cut_date").over(earlier))
        .withColumn("previous_rate", F.lag("day_rate").over(earlier))
        .withColumn("cut_gbp", F.round(F.col("previous_rate") - F.col("day_rate"), 3))
        .filter(F.col("cut_gbp") >= least_cut)
        .select(*keys, "cut_date", "day_rate", "previous_date", "previous_rate", "cut_gbp")
    )


def booking_curve(enriched: DataFrame) -> DataFrame:
    """Per lane and days before departure, the weight booked by then and its share of the lane's total.

    Weights are summed per lane and day first, so the running total of even
    the busiest lane runs over its distinct days only.
    """
    days = enriched.filter(F.col("lane").isNotNull() & F.col("lead_time_days").isNotNull()).groupBy(
        "lane", F.greatest("lead_time_days", F.lit(0)).alias("days_before")).agg(F.sum("chargeable_weight_kg").alias("kg"))
    lane = Window.partitionBy("lane")
    return days.select(
        "lane", "days_before", F.sum("kg").over(lane.orderBy(F.desc("days_before"))).alias("booked_kg"),
        F.sum("kg").over(lane).alias("total")).select(
        "lane", "days_before", "booked_kg", (F.col("booked_kg") / F.col("total")).alias("booked_share"))


def _accept(flights: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walks each flight's requests in turn; the room left is carried from one batch to the next."""
    flight, room = None, 0.0
    for batch in flights:
        accepted, left = [], []
        for name, free, asked in zip(batch["flight_id"], batch["available_kg"], batch["requested_kg"]):
            if name != flight:
                flight, room = name, free
            taken = asked <= room
            room -= asked if taken else 0.0
            accepted.append(taken)
            left.append(room)
        yield batch.drop(columns="available_kg").assign(accepted=accepted, room_left_kg=left)


def flight_acceptance_plan(priced: DataFrame, flights: DataFrame, today: Column) -> DataFrame:
    """Which pending RFQs each flight scheduled from ``today`` on takes, the better paid first.

    ``priced`` holds pending RFQs with capacity and rate columns. A flight's
    requests are sorted in one partition and streamed, so no flight is ever
    held in memory.
    """
    upcoming = flights.filter((F.col("status") == "scheduled") & (F.col("flight_date") >= today)).select("flight_id")
    order = Window.partitionBy("flight_id").orderBy(F.desc(F.round("base_rate", 9)), "received_at", "rfq_id")
    ranked = priced.join(upcoming, "flight_id", "left_semi").select(
        "rfq_id", "flight_id", F.row_number().over(order).cast("long").alias("turn"), "base_rate", "requested_kg",
        F.coalesce("available_kg", F.lit(0.0)).alias("available_kg"))
    return ranked.repartition("flight_id").sortWithinPartitions("flight_id", "turn").mapInPandas(
        _accept, "rfq_id string, flight_id string, turn long, base_rate double, requested_kg double, accepted boolean, "
                 "room_left_kg double")
