"""Silver layer: clean flight schedule, enriched waybills, flight utilisation.

Waybill messages can repeat, arrive late and be corrected by a later message
for the same AWB number. ``awb_enriched`` keeps the latest message per AWB,
drops it when its weight or rate is invalid, and joins forwarder, commodity
and flight attributes. ``flight_utilization`` instead counts every raw
message on operated flights, as the published utilisation figures do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.columns import lane, month_start, ratio, ratio_or_zero, week_start
from freightlens.functions.dims import bounded_broadcast, commodity_dim, forwarder_dim
from freightlens.operators.expectations import Expectation, enforce, expectation_report

AWB_ENRICHED_COLUMNS = [
    "awb_number", "flight_id", "flight_date", "booking_date", "lead_time_days", "origin_iata",
    "destination_iata", "lane", "forwarder_name", "account_tier", "negotiation_strength",
    "commodity_code", "commodity_name", "handling_tier", "rate_multiplier", "temp_controlled",
    "chargeable_weight_kg", "volume_m3", "pieces", "rate_gbp_per_kg", "revenue_gbp",
    "special_handling", "status", "flight_capacity_kg", "aircraft_type", "flight_year",
    "flight_month", "flight_month_start", "flight_week_start",
]

# Internal columns carried by the stored silver table so later batches can be merged.
MERGE_COLUMNS = ["ingested_at", "message_hash"]

FLIGHT_UTILIZATION_COLUMNS = [
    "flight_id", "flight_date", "origin_iata", "destination_iata", "lane", "aircraft_type",
    "cargo_capacity_kg", "booked_kg", "load_factor", "total_revenue_gbp", "avg_yield_gbp_per_kg",
    "awb_count",
]


def awb_expectations() -> list[Expectation]:
    """The four expectations on silver waybills, in report order."""
    return [
        Expectation("valid_weight", F.col("chargeable_weight_kg") > 0, "drop"),
        Expectation("valid_rate", F.col("rate_gbp_per_kg") > 0, "drop"),
        Expectation("known_forwarder", F.col("forwarder_name").isNotNull(), "warn"),
        Expectation("known_commodity", F.col("commodity_code").isNotNull(), "warn"),
    ]


def flight_schedule_clean(flight_schedule: DataFrame) -> DataFrame:
    """One row per flight_id; the schedule delivers some flights twice, as identical rows."""
    return flight_schedule.dropDuplicates(["flight_id"])


# Raw waybill columns that reach silver; the tie-break hash covers exactly these,
# so two messages tied on ingested_at that differ only elsewhere give the same silver
# row, and queries never have to read the free-text columns.
SILVER_RAW_COLUMNS = [
    "awb_number", "flight_id", "flight_date", "booking_date", "origin_iata", "destination_iata",
    "forwarder_name", "commodity_code", "chargeable_weight_kg", "volume_m3", "pieces", "rate_gbp_per_kg",
    "revenue_gbp", "special_handling", "status",
]


def with_message_hash(awb_raw: DataFrame) -> DataFrame:
    """Add a hash of the message's silver columns: a deterministic tie-break between messages."""
    return awb_raw.withColumn("message_hash", F.xxhash64(*SILVER_RAW_COLUMNS))


def latest_messages(awb_raw: DataFrame) -> DataFrame:
    """The newest message per awb_number (ties on ingested_at broken by message hash)."""
    w = Window.partitionBy("awb_number").orderBy(F.col("ingested_at").desc(), F.col("message_hash").desc())
    return (
        with_message_hash(awb_raw)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def enrich(messages: DataFrame, forwarders: DataFrame, commodities: DataFrame, flights: DataFrame) -> DataFrame:
    """Join waybill messages with their forwarder, commodity and flight attributes.

    Forwarders and commodities are dimension tables of bounded size and are
    broadcast after a size check. The flight schedule grows with the data and
    is joined by key; adaptive execution broadcasts it only when it is small.
    """
    fwd = bounded_broadcast(forwarder_dim(forwarders))
    com = bounded_broadcast(commodity_dim(commodities).drop("requires_certification").dropDuplicates(["commodity_code"]))
    flt = flights.select(
        "flight_id",
        F.col("cargo_capacity_kg").alias("flight_capacity_kg"),
        "aircraft_type",
    )
    m = messages.drop("temp_controlled")
    return (
        m.join(fwd, "forwarder_name", "left")
        .join(com, "commodity_code", "left")
        .join(flt, "flight_id", "left")
        .withColumn("lead_time_days", F.datediff("flight_date", "booking_date"))
        .withColumn("lane", lane())
        .withColumn("flight_year", F.year("flight_date"))
        .withColumn("flight_month", F.month("flight_date"))
        .withColumn("flight_month_start", month_start("flight_date"))
        .withColumn("flight_week_start", week_start("flight_date"))
    )


def awb_enriched_unfiltered(awb_raw: DataFrame, forwarders: DataFrame, commodities: DataFrame,
                            flight_schedule: DataFrame) -> DataFrame:
    """Latest message per AWB, enriched, before the drop expectations (internal columns kept)."""
    flights = flight_schedule_clean(flight_schedule)
    return enrich(latest_messages(awb_raw), forwarders, commodities, flights)


def awb_latest(awb_raw: DataFrame, forwarders: DataFrame, commodities: DataFrame,
               flight_schedule: DataFrame) -> DataFrame:
    """The latest message per AWB, enriched, with the merge columns and ``valid``: whether silver shows it."""
    rows = awb_enriched_unfiltered(awb_raw, forwarders, commodities, flight_schedule)
    valid = F.lit(True)
    for e in awb_expectations():
        if e.action == "drop":
            valid = valid & e.holds()
    return rows.select(*AWB_ENRICHED_COLUMNS, *MERGE_COLUMNS, valid.alias("valid"))


def awb_enriched(awb_raw: DataFrame, forwarders: DataFrame, commodities: DataFrame,
                 flight_schedule: DataFrame) -> DataFrame:
    """Silver waybills: one row per AWB number from its latest valid message."""
    rows = awb_enriched_unfiltered(awb_raw, forwarders, commodities, flight_schedule)
    return enforce(rows, awb_expectations()).select(*AWB_ENRICHED_COLUMNS)


def awb_enriched_dropped(awb_raw: DataFrame, forwarders: DataFrame, commodities: DataFrame,
                         flight_schedule: DataFrame) -> DataFrame:
    """Passed and failed counts of each silver expectation, evaluated before any drop."""
    rows = awb_enriched_unfiltered(awb_raw, forwarders, commodities, flight_schedule)
    return expectation_report(rows, awb_expectations())


def flight_utilization(flight_schedule: DataFrame, awb_raw: DataFrame) -> DataFrame:
    """Booked weight, revenue, load factor and yield per operated flight.

    Waybills are aggregated per flight_id first (partial aggregation on the
    map side), so the join sees one row per flight instead of every waybill.
    """
    totals = awb_raw.groupBy("flight_id").agg(
        F.sum("chargeable_weight_kg").alias("_kg"),
        F.sum("revenue_gbp").alias("_rev"),
        F.count(F.lit(1)).alias("_n"),
    )
    return utilization_from_totals(flight_schedule, totals)


def utilization_from_totals(flight_schedule: DataFrame, totals: DataFrame) -> DataFrame:
    """Utilisation of operated flights from per-flight totals (flight_id, _kg, _rev, _n)."""
    flights = flight_schedule_clean(flight_schedule.filter(F.col("status") == "operated"))
    j = flights.join(totals.select("flight_id", "_kg", "_rev", "_n"), "flight_id", "left")
    return (
        j.withColumn("booked_kg", F.coalesce(F.col("_kg"), F.lit(0)).cast("long"))
        .withColumn("total_revenue_gbp", F.coalesce(F.col("_rev"), F.lit(0.0)))
        .withColumn("awb_count", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
        .withColumn("load_factor", ratio_or_zero("booked_kg", "cargo_capacity_kg"))
        .withColumn("avg_yield_gbp_per_kg", ratio("total_revenue_gbp", "booked_kg"))
        .withColumn("lane", lane())
        .select(*FLIGHT_UTILIZATION_COLUMNS)
    )


def utilization_expectations() -> list[Expectation]:
    return [
        Expectation("load_factor_in_range",
                    (F.col("load_factor") >= 0) & (F.col("load_factor") <= 1.5), "warn"),
    ]


def merge_awb_batch(existing: DataFrame, batch_raw: DataFrame, forwarders: DataFrame, commodities: DataFrame,
                    flight_schedule: DataFrame) -> DataFrame:
    """Merge newly arrived waybill messages into the latest messages stored before.

    ``existing`` holds ``awb_latest`` rows. Per AWB the message with the
    latest ingested_at wins, whether stored or new, valid or not: an AWB whose
    latest message is invalid stays in the table, flagged, so an older batch
    delivered again cannot bring it back. Only AWBs of the batch are resolved;
    all others pass through.
    """
    incoming = awb_latest(batch_raw, forwarders, commodities, flight_schedule)
    named = incoming.select("awb_number")
    candidates = existing.join(named, "awb_number", "left_semi").unionByName(incoming)
    newest = Window.partitionBy("awb_number").orderBy(F.col("ingested_at").desc(), F.col("message_hash").desc())
    resolved = candidates.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn")
    return existing.join(named, "awb_number", "left_anti").unionByName(resolved)


# The same results stated as DuckDB SQL (over views named after the raw tables): what
# the silver tables hold; the test suite compares the operators with it.

LATEST_AWB_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY awb_number ORDER BY ingested_at DESC) AS rn FROM awb_raw
) WHERE rn = 1
"""

AWB_ENRICHED_UNFILTERED_SQL = f"""
SELECT a.awb_number, a.flight_id, a.flight_date, a.booking_date,
       CAST(date_diff('day', a.booking_date, a.flight_date) AS INTEGER) AS lead_time_days,
       a.origin_iata, a.destination_iata, a.origin_iata || '-' || a.destination_iata AS lane,
       a.forwarder_name, f.account_tier, f.negotiation_strength,
       a.commodity_code, c.commodity_name, c.handling_tier, c.rate_multiplier, c.temp_controlled,
       a.chargeable_weight_kg, a.volume_m3, a.pieces, a.rate_gbp_per_kg, a.revenue_gbp, a.special_handling,
       a.status, s.cargo_capacity_kg AS flight_capacity_kg, s.aircraft_type,
       CAST(year(a.flight_date) AS INTEGER) AS flight_year, CAST(month(a.flight_date) AS INTEGER) AS flight_month,
       CAST(date_trunc('month', a.flight_date) AS DATE) AS flight_month_start,
       CAST(date_trunc('week', a.flight_date) AS DATE) AS flight_week_start
FROM ({LATEST_AWB_SQL}) a
LEFT JOIN (SELECT forwarder_name, account_tier, negotiation_strength FROM (
             SELECT *, row_number() OVER (PARTITION BY forwarder_name ORDER BY forwarder_id) AS rn FROM forwarders)
           WHERE rn = 1) f ON a.forwarder_name = f.forwarder_name
LEFT JOIN commodities c ON a.commodity_code = c.commodity_code
LEFT JOIN (SELECT DISTINCT * FROM flight_schedule) s ON a.flight_id = s.flight_id
"""

AWB_ENRICHED_SQL = f"""
SELECT * FROM ({AWB_ENRICHED_UNFILTERED_SQL}) WHERE chargeable_weight_kg > 0 AND rate_gbp_per_kg > 0
"""

AWB_ENRICHED_DROPPED_SQL = f"""
WITH r AS ({AWB_ENRICHED_UNFILTERED_SQL}),
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE NOT coalesce(chargeable_weight_kg > 0, false)) AS f_weight,
         count(*) FILTER (WHERE NOT coalesce(rate_gbp_per_kg > 0, false)) AS f_rate,
         count(*) FILTER (WHERE forwarder_name IS NULL) AS f_fwd,
         count(*) FILTER (WHERE commodity_code IS NULL) AS f_com
  FROM r)
SELECT 'valid_weight' AS expectation, 'drop' AS action, n - f_weight AS passed, f_weight AS failed FROM c
UNION ALL SELECT 'valid_rate', 'drop', n - f_rate, f_rate FROM c
UNION ALL SELECT 'known_forwarder', 'warn', n - f_fwd, f_fwd FROM c
UNION ALL SELECT 'known_commodity', 'warn', n - f_com, f_com FROM c
"""

FLIGHT_SCHEDULE_CLEAN_SQL = "SELECT DISTINCT * FROM flight_schedule"

FLIGHT_UTILIZATION_SQL = """
SELECT s.flight_id, s.flight_date, s.origin_iata, s.destination_iata,
       s.origin_iata || '-' || s.destination_iata AS lane, s.aircraft_type, s.cargo_capacity_kg,
       CAST(coalesce(b.kg, 0) AS BIGINT) AS booked_kg,
       CASE WHEN s.cargo_capacity_kg IS NULL OR s.cargo_capacity_kg = 0 THEN 0.0
            ELSE coalesce(b.kg, 0) / s.cargo_capacity_kg END AS load_factor,
       coalesce(b.rev, 0.0) AS total_revenue_gbp,
       CASE WHEN coalesce(b.kg, 0) = 0 THEN NULL ELSE coalesce(b.rev, 0.0) / b.kg END AS avg_yield_gbp_per_kg,
       CAST(coalesce(b.n, 0) AS BIGINT) AS awb_count
FROM (SELECT DISTINCT * FROM flight_schedule WHERE status = 'operated') s
LEFT JOIN (SELECT flight_id, sum(chargeable_weight_kg) AS kg, sum(revenue_gbp) AS rev, count(*) AS n
           FROM awb_raw GROUP BY flight_id) b ON s.flight_id = b.flight_id
"""
