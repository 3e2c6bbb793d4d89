"""The streams: silver waybills, flight utilisation, triage, competitor rates, quotes, deadline alarms.

Every ``start_*`` function takes a streaming DataFrame of the raw table,
the static tables it joins, a checkpoint folder and the folder of its table,
and returns the running ``StreamingQuery``. ``*_state`` functions read the
current table. Results do not depend on how the input
is cut into micro-batches: each stream's state is an order-insensitive
aggregate (latest by timestamp, sums, first by timestamp).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.columns import normalised_name
from freightlens.operators import inbox, silver
from freightlens.operators.expectations import expectation_report
from freightlens.operators.market import RATE_KEY
from freightlens.streaming.batches import newest_rows, write_batch


# Silver waybills as the stream stores them.
AWB_STATE = (
    "awb_number string, flight_id string, flight_date date, booking_date date, lead_time_days int, origin_iata string, "
    "destination_iata string, lane string, forwarder_name string, account_tier string, negotiation_strength double, "
    "commodity_code string, commodity_name string, handling_tier string, rate_multiplier double, temp_controlled boolean, "
    "chargeable_weight_kg long, volume_m3 double, pieces long, rate_gbp_per_kg double, revenue_gbp double, "
    "special_handling boolean, status string, flight_capacity_kg long, aircraft_type string, flight_year int, "
    "flight_month int, flight_month_start date, flight_week_start date, ingested_at timestamp_ntz, message_hash long, "
    "_valid boolean")


def _start(updates: DataFrame, handle, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


# ---------------------------------------------------------------- silver waybills


def start_awb_enrich(stream: DataFrame, forwarders: DataFrame, commodities: DataFrame, flight_schedule: DataFrame,
                     checkpoint: str, table: str, metrics: str, trigger: dict | None = None) -> StreamingQuery:
    """Latest message per AWB kept in state; each batch enriches and checks the AWBs it changed.

    The state holds only the message columns that reach silver (plus arrival
    time and tie-break hash), never the free-text ones.
    """
    carried = [c for c in silver.SILVER_RAW_COLUMNS if c != "awb_number"]
    latest = (
        silver.with_message_hash(stream)
        .groupBy("awb_number")
        .agg(F.max(F.struct("ingested_at", "message_hash", *carried)).alias("m"))
        .select("awb_number", "m.*")
    )
    flights = silver.flight_schedule_clean(flight_schedule)
    checks = silver.awb_expectations()

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = silver.enrich(batch, forwarders, commodities, flights).persist()
        try:
            valid = F.lit(True)
            for e in checks:
                if e.action == "drop":
                    valid = valid & e.holds()
            write_batch(rows.select(*silver.AWB_ENRICHED_COLUMNS, *silver.MERGE_COLUMNS, valid.alias("_valid")),
                        batch_id, table)
            write_batch(expectation_report(rows, checks), batch_id, metrics)
        finally:
            rows.unpersist()

    return _start(latest, handle, checkpoint, trigger or {"availableNow": True}, "awb_stream_enrich")


def awb_enrich_state(spark: SparkSession, table: str) -> DataFrame:
    state = newest_rows(spark, table, ["awb_number"], AWB_STATE)
    return state.filter(F.col("_valid")).select(*silver.AWB_ENRICHED_COLUMNS)


# ---------------------------------------------------------------- flight utilisation


def start_flight_totals(stream: DataFrame, checkpoint: str, table: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running booked weight, revenue and message count per flight."""
    totals = stream.groupBy("flight_id").agg(
        F.sum("chargeable_weight_kg").alias("_kg"),
        F.sum("revenue_gbp").alias("_rev"),
        F.count(F.lit(1)).alias("_n"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)

    return _start(totals, handle, checkpoint, trigger or {"availableNow": True}, "flight_utilization_stream")


def flight_utilization_state(spark: SparkSession, table: str, flight_schedule: DataFrame) -> DataFrame:
    """Utilisation of operated flights from the streamed per-flight totals."""
    totals = newest_rows(spark, table, ["flight_id"], "flight_id string, _kg long, _rev double, _n long")
    return silver.utilization_from_totals(flight_schedule, totals)


# ---------------------------------------------------------------- triage


def start_triage(stream: DataFrame, checkpoint: str, table: str, trigger: dict | None = None) -> StreamingQuery:
    """First usable classifier reply per RFQ (earliest replied_at, then smallest text)."""
    parsed = stream.select("rfq_id", "replied_at", "reply", *inbox.parse_reply())
    usable = parsed.filter(F.col("parse_ok") & F.col("priority").isNotNull())
    first = usable.groupBy("rfq_id").agg(F.min(F.struct("replied_at", "reply", "priority", "confidence")).alias("f"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("rfq_id", "f.priority", "f.confidence", "f.replied_at"), batch_id, table)

    return _start(first, handle, checkpoint, trigger or {"availableNow": True}, "rfq_stream_triage")


def triage_state(spark: SparkSession, table: str, rfqs: DataFrame) -> DataFrame:
    state = newest_rows(spark, table, ["rfq_id"],
                          "rfq_id string, priority string, confidence double, replied_at timestamp_ntz")
    return state.join(rfqs.select("rfq_id"), "rfq_id", "left_semi").select("rfq_id", "priority", "confidence",
                                                                            "replied_at")


# ---------------------------------------------------------------- competitor rates


def start_competitor_rates(stream: DataFrame, checkpoint: str, table: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Latest usable rate and observation count per normalised competitor, lane and commodity."""
    usable = stream.filter(F.col("rate_gbp_per_kg") > 0).withColumn("competitor", normalised_name("competitor"))
    latest = usable.groupBy("competitor", *RATE_KEY).agg(
        F.max(F.struct("scrape_timestamp", "rate_gbp_per_kg", "min_weight_kg", "source")).alias("l"),
        F.count(F.lit(1)).alias("observations"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("competitor", *RATE_KEY, "l.rate_gbp_per_kg", "l.min_weight_kg", "l.source",
                                 "l.scrape_timestamp", "observations"), batch_id, table)

    return _start(latest, handle, checkpoint, trigger or {"availableNow": True}, "competitor_rate_stream")


def competitor_rates_state(spark: SparkSession, table: str) -> DataFrame:
    return newest_rows(
        spark, table, ["competitor", *RATE_KEY],
        "competitor string, origin_iata string, destination_iata string, commodity_code string, rate_gbp_per_kg double, "
        "min_weight_kg long, source string, scrape_timestamp timestamp_ntz, observations long")


# ---------------------------------------------------------------- quotes


def start_quotes(stream: DataFrame, checkpoint: str, table: str, trigger: dict | None = None) -> StreamingQuery:
    """Each quote once (redeliveries collapse), so no state row grows with an RFQ's quotes."""
    quotes = stream.groupBy("rfq_id", "quote_id").agg(F.max(F.struct("submitted_at", "rate_gbp_per_kg")).alias("q"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("rfq_id", "quote_id", "q.*"), batch_id, table)

    return _start(quotes, handle, checkpoint, trigger or {"availableNow": True}, "quote_stream_apply")


def quotes_state(spark: SparkSession, table: str, rfqs: DataFrame) -> DataFrame:
    """Status of every RFQ with the number of its quotes and the latest one."""
    quotes = newest_rows(spark, table, ["rfq_id", "quote_id"],
                         "rfq_id string, quote_id string, submitted_at timestamp_ntz, rate_gbp_per_kg double")
    q = quotes.groupBy("rfq_id").agg(F.count(F.lit(1)).alias("quote_count"),
                                     F.max(F.struct("submitted_at", "quote_id", "rate_gbp_per_kg")).alias("_last"))
    return (
        rfqs.select("rfq_id", "status")
        .join(q, "rfq_id", "left")
        .select(
            "rfq_id",
            F.when(F.col("quote_count").isNotNull(), F.lit("quoted")).otherwise(F.col("status")).alias("status"),
            F.coalesce(F.col("quote_count"), F.lit(0)).cast("long").alias("quote_count"),
            F.col("_last.rate_gbp_per_kg").alias("last_quote_rate"),
            F.col("_last.submitted_at").alias("last_quoted_at"),
        )
    )


# ---------------------------------------------------------------- quote deadlines


def start_deadline_watch(rfqs: DataFrame, quotes: DataFrame, checkpoint: str, table: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Arrival, first quote and newest event of every RFQ, whichever of the two streams is ahead."""
    never = F.lit(None).cast("timestamp_ntz")
    events = rfqs.select("rfq_id", "received_at", never.alias("submitted_at")).unionByName(
        quotes.select("rfq_id", never.alias("received_at"), "submitted_at"))
    watched = events.groupBy("rfq_id").agg(
        F.min("received_at").alias("received_at"), F.min("submitted_at").alias("answered_at"),
        F.max(F.coalesce("received_at", "submitted_at")).alias("last_event_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)

    return _start(watched, handle, checkpoint, trigger or {"availableNow": True}, "quote_deadline_alarms")


def deadline_alarms(spark: SparkSession, table: str, minutes: int = 30) -> DataFrame:
    """One alarm per RFQ that had no quote ``minutes`` after it arrived.

    Time is that of the newest event of any RFQ, so an alarm is up as soon as
    anything later has been seen. A late quote fills ``answered_at`` and leaves the alarm.
    """
    watched = newest_rows(spark, table, ["rfq_id"],
                          "rfq_id string, received_at timestamp_ntz, answered_at timestamp_ntz, last_event_at timestamp_ntz")
    now = watched.agg(F.max("last_event_at")).scalar()
    deadline = F.col("received_at") + F.make_dt_interval(mins=F.lit(minutes))
    due = watched.withColumn("deadline_at", deadline).filter(F.col("deadline_at") < now)
    return due.filter(F.col("answered_at").isNull() | (F.col("answered_at") > F.col("deadline_at"))).select(
        "rfq_id", "received_at", "deadline_at", "answered_at")
