"""Data audits on raw waybills and dimensions: corrections, lateness, quarantine, key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.columns import month_start
from freightlens.functions.dims import bounded_broadcast
from freightlens.operators.silver import FLIGHT_UTILIZATION_SQL


def awb_corrections(awb_raw: DataFrame) -> DataFrame:
    """AWBs re-sent with changed content: first and latest weight and rate, revenue change.

    Identical messages are first collapsed to one row with their count, then
    aggregated per AWB; both steps combine map-side, so an AWB with a flood
    of messages never gathers them in one task.
    """
    versions = awb_raw.groupBy(*awb_raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Earliest and latest message; among equal ingested_at the greater weight, then rate, then
    # revenue (NULL counts as smallest), so the reported values never depend on row order.
    tie = ["chargeable_weight_kg", "rate_gbp_per_kg", "revenue_gbp"]
    first_key = F.struct(F.col("ingested_at"), *[x for c in tie for x in (F.col(c).isNull(), -F.col(c))])
    last_key = F.struct(F.col("ingested_at"), *[F.col(c) for c in tie])
    vals = F.struct(*tie)
    return (
        versions.groupBy("awb_number")
        .agg(
            F.sum("_copies").alias("messages"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min_by(vals, first_key).alias("_first"),
            F.max_by(vals, last_key).alias("_last"),
        )
        .filter(F.col("distinct_versions") > 1)
        .select(
            "awb_number", "messages", "distinct_versions",
            F.col("_first.chargeable_weight_kg").alias("first_weight_kg"),
            F.col("_last.chargeable_weight_kg").alias("last_weight_kg"),
            F.col("_first.rate_gbp_per_kg").alias("first_rate"),
            F.col("_last.rate_gbp_per_kg").alias("last_rate"),
            (F.col("_last.revenue_gbp") - F.col("_first.revenue_gbp")).alias("revenue_change_gbp"),
        )
    )


def late_waybill_audit(awb_raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per flight month: messages, messages arriving over a week after the flight, worst delay."""
    delay = F.datediff(F.to_date("ingested_at"), F.col("flight_date"))
    return (
        awb_raw.select(month_start("flight_date").alias("flight_month"), delay.alias("delay_days"))
        .groupBy("flight_month")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("delay_days") > late_after_days).alias("late_messages"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_messages") / F.col("messages"))
        .select("flight_month", "messages", "late_messages", "late_share", "max_delay_days")
    )


def awb_quarantine(awb_raw: DataFrame, forwarders: DataFrame, flight_schedule: DataFrame) -> DataFrame:
    """Raw waybill rows the silver build does not keep as delivered, with every reason.

    Built from aggregates only, so a hot AWB number is combined map-side
    instead of landing in one task: identical rows are counted once with
    their multiplicity (all copies but one are repeats), and "superseded"
    compares each row with its AWB's newest ingested_at.
    """
    cols = awb_raw.columns
    copies = awb_raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    newest = awb_raw.groupBy("awb_number").agg(F.max("ingested_at").alias("_newest"))
    names = bounded_broadcast(forwarders.select("forwarder_name").distinct()).withColumn("_fwd", F.lit(True))
    flights = flight_schedule.select("flight_id").distinct().withColumn("_flt", F.lit(True))
    r = (
        copies.join(newest, "awb_number")
        .join(names, "forwarder_name", "left")
        .join(flights, "flight_id", "left")
    )
    checks = [
        ("bad_rate", F.coalesce(F.col("rate_gbp_per_kg") <= 0, F.lit(True))),
        ("bad_weight", F.coalesce(F.col("chargeable_weight_kg") <= 0, F.lit(True))),
        ("no_commodity", F.col("commodity_code").isNull()),
        ("no_forwarder", F.col("forwarder_name").isNull()),
        ("no_lane", F.col("origin_iata").isNull() | F.col("destination_iata").isNull()),
        ("repeat", F.col("_repeat")),
        ("superseded", F.col("_newest") > F.col("ingested_at")),
        ("unknown_flight", F.col("_flt").isNull()),
        ("unknown_forwarder", F.col("forwarder_name").isNotNull() & F.col("_fwd").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    # One output row per delivered copy: the first copy without "repeat", the others with it.
    per_copy = F.concat(F.array(F.lit(False)), F.array_repeat(F.lit(True), (F.col("_copies") - 1).cast("int")))
    return (
        r.select("awb_number", "flight_id", "ingested_at", "rate_gbp_per_kg", "chargeable_weight_kg",
                 "commodity_code", "forwarder_name", "origin_iata", "destination_iata", "_newest", "_fwd", "_flt",
                 F.explode(per_copy).alias("_repeat"))
        .select("awb_number", "flight_id", "ingested_at", reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def dimension_key_check(forwarders: DataFrame, flight_schedule: DataFrame, awb_raw: DataFrame,
                        commodities: DataFrame) -> DataFrame:
    """Join keys that fan out (repeated names, conflicting flights) or match no dimension row."""
    dup_names = (
        forwarders.filter(F.col("forwarder_name").isNotNull())
        .groupBy("forwarder_name").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("duplicate_forwarder_name").alias("kind"), F.col("forwarder_name").alias("key_value"), "n")
    )
    conflicting = (
        flight_schedule.distinct().groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("conflicting_flight").alias("kind"), F.col("flight_id").alias("key_value"), "n")
    )

    def unmatched(column: str, dim: DataFrame, kind: str) -> DataFrame:
        used = awb_raw.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        known = bounded_broadcast(dim.select(column).distinct())
        return used.join(known, column, "left_anti").select(F.lit(kind).alias("kind"),
                                                           F.col(column).alias("key_value"), "n")

    return (
        dup_names.unionByName(conflicting)
        .unionByName(unmatched("forwarder_name", forwarders, "unmatched_forwarder"))
        .unionByName(unmatched("commodity_code", commodities, "unmatched_commodity"))
    )


# The same results of the audits stated as DuckDB SQL; the test suite compares the operators with it.

AWB_CORRECTIONS_SQL = """
WITH v AS (SELECT awb_number, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM awb_raw) GROUP BY awb_number),
r AS (SELECT *,
        row_number() OVER (PARTITION BY awb_number ORDER BY ingested_at ASC, chargeable_weight_kg DESC NULLS LAST,
                           rate_gbp_per_kg DESC NULLS LAST, revenue_gbp DESC NULLS LAST) AS rf,
        row_number() OVER (PARTITION BY awb_number ORDER BY ingested_at DESC, chargeable_weight_kg DESC NULLS LAST,
                           rate_gbp_per_kg DESC NULLS LAST, revenue_gbp DESC NULLS LAST) AS rl,
        count(*) OVER (PARTITION BY awb_number) AS messages
      FROM awb_raw)
SELECT f.awb_number, f.messages, v.distinct_versions, f.chargeable_weight_kg AS first_weight_kg,
       l.chargeable_weight_kg AS last_weight_kg, f.rate_gbp_per_kg AS first_rate, l.rate_gbp_per_kg AS last_rate,
       l.revenue_gbp - f.revenue_gbp AS revenue_change_gbp
FROM r f JOIN r l ON f.awb_number = l.awb_number AND f.rf = 1 AND l.rl = 1
JOIN v ON v.awb_number = f.awb_number
WHERE v.distinct_versions > 1
"""

LATE_WAYBILL_AUDIT_SQL = """
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS flight_month, count(*) AS messages,
       count(*) FILTER (WHERE date_diff('day', flight_date, CAST(ingested_at AS DATE)) > 7) AS late_messages,
       count(*) FILTER (WHERE date_diff('day', flight_date, CAST(ingested_at AS DATE)) > 7) / count(*) AS late_share,
       CAST(max(date_diff('day', flight_date, CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM awb_raw GROUP BY 1
"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'duplicate_forwarder_name' AS kind, forwarder_name AS key_value, count(*) AS n
FROM forwarders WHERE forwarder_name IS NOT NULL GROUP BY forwarder_name HAVING count(*) > 1
UNION ALL
SELECT 'conflicting_flight', flight_id, count(*) FROM (SELECT DISTINCT * FROM flight_schedule)
GROUP BY flight_id HAVING count(*) > 1
UNION ALL
SELECT 'unmatched_forwarder', forwarder_name, count(*) FROM awb_raw
WHERE forwarder_name IS NOT NULL AND forwarder_name NOT IN (SELECT forwarder_name FROM forwarders)
GROUP BY forwarder_name
UNION ALL
SELECT 'unmatched_commodity', commodity_code, count(*) FROM awb_raw
WHERE commodity_code IS NOT NULL AND commodity_code NOT IN (SELECT commodity_code FROM commodities)
GROUP BY commodity_code
"""

AWB_QUARANTINE_SQL = """
WITH a AS (
  SELECT *,
         row_number() OVER (PARTITION BY awb_number, flight_id, flight_date, booking_date, origin_iata,
                            destination_iata, forwarder_name, commodity_code, chargeable_weight_kg, volume_m3,
                            rate_gbp_per_kg, revenue_gbp, special_handling, temp_controlled, pieces,
                            goods_description, status, offload_reason, ingested_at) AS copy_no,
         max(ingested_at) OVER (PARTITION BY awb_number) AS newest
  FROM awb_raw),
r AS (
  SELECT awb_number, flight_id, ingested_at, list_filter([
           CASE WHEN coalesce(rate_gbp_per_kg <= 0, true) THEN 'bad_rate' END,
           CASE WHEN coalesce(chargeable_weight_kg <= 0, true) THEN 'bad_weight' END,
           CASE WHEN commodity_code IS NULL THEN 'no_commodity' END,
           CASE WHEN forwarder_name IS NULL THEN 'no_forwarder' END,
           CASE WHEN origin_iata IS NULL OR destination_iata IS NULL THEN 'no_lane' END,
           CASE WHEN copy_no > 1 THEN 'repeat' END,
           CASE WHEN newest > ingested_at THEN 'superseded' END,
           CASE WHEN flight_id NOT IN (SELECT flight_id FROM flight_schedule) THEN 'unknown_flight' END,
           CASE WHEN forwarder_name IS NOT NULL AND forwarder_name NOT IN (SELECT forwarder_name FROM forwarders)
                THEN 'unknown_forwarder' END], lambda x: x IS NOT NULL) AS reasons
  FROM a)
SELECT * FROM r WHERE len(reasons) > 0
"""


def overbooked_flights(utilization: DataFrame, tolerance_pct: float = 0.0) -> DataFrame:
    """Per lane and month: operated flights booked above capacity and the excess weight.

    A flight counts when booked_kg exceeds cargo_capacity_kg by more than
    ``tolerance_pct`` percent (0 = any excess); flights with unknown or zero
    capacity are left out. Sizes offload risk and the overbooking margin.
    """
    cap = F.col("cargo_capacity_kg")
    over = F.col("booked_kg") > cap * (1 + tolerance_pct / 100.0)
    rows = utilization.filter(cap.isNotNull() & (cap > 0))
    return (
        rows.groupBy(month_start("flight_date").alias("month"), "lane")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(over).alias("overbooked_flights"),
            F.coalesce(F.sum(F.when(over, F.col("booked_kg") - cap)), F.lit(0)).cast("long").alias("excess_kg"),
            F.max(F.col("load_factor")).alias("max_load_factor"),
        )
        .withColumn("overbooked_share", F.col("overbooked_flights") / F.col("flights"))
    )


OVERBOOKED_FLIGHTS_SQL = f"""
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, lane, count(*) AS flights,
       count(*) FILTER (WHERE booked_kg > cargo_capacity_kg) AS overbooked_flights,
       CAST(coalesce(sum(booked_kg - cargo_capacity_kg) FILTER (WHERE booked_kg > cargo_capacity_kg), 0) AS BIGINT)
         AS excess_kg,
       max(load_factor) AS max_load_factor,
       count(*) FILTER (WHERE booked_kg > cargo_capacity_kg) / count(*) AS overbooked_share
FROM ({FLIGHT_UTILIZATION_SQL})
WHERE cargo_capacity_kg IS NOT NULL AND cargo_capacity_kg > 0
GROUP BY 1, 2
"""
