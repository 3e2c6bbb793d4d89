"""Runnable streaming jobs over a table root.

Each job runs its stream until the input present now is consumed
(``availableNow``), then returns the current table.
Checkpoint and table live under the warehouse folder, so a second run
over the same input resumes from the checkpoint, finds nothing new and
returns the same table; a run stopped midway resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.sources.storage import table_location
from freightlens.sources.tables import RawTables, read_raw_stream
from freightlens.streaming import streams


# Layout version of stream state and tables: a checkpoint written by another
# state layout is never resumed; a new layout starts its own folders.
STATE_LAYOUT = "v4"
# A backlog is read in batches of this many files, so no batch grows with the pause before it.
FILES_PER_BATCH = 500


def _folders(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = table_location(spark, root, "streams", f"{STATE_LAYOUT}/{name}")
    return f"{base}/_checkpoint", f"{base}/table"


def awb_stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    r = RawTables(spark, root)
    ckpt, table = _folders(spark, root, "awb_stream_enrich")
    metrics = table_location(spark, root, "streams", f"{STATE_LAYOUT}/awb_stream_enrich_expectations")
    q = streams.start_awb_enrich(read_raw_stream(spark, root, "awb_raw", FILES_PER_BATCH), r.forwarders, r.commodities,
                                 r.flight_schedule, ckpt, table, metrics)
    q.awaitTermination()
    return streams.awb_enrich_state(spark, table)


def flight_utilization_stream(spark: SparkSession, root: str) -> DataFrame:
    r = RawTables(spark, root)
    ckpt, table = _folders(spark, root, "flight_utilization_stream")
    streams.start_flight_totals(read_raw_stream(spark, root, "awb_raw", FILES_PER_BATCH), ckpt, table).awaitTermination()
    return streams.flight_utilization_state(spark, table, r.flight_schedule)


def rfq_stream_triage(spark: SparkSession, root: str) -> DataFrame:
    r = RawTables(spark, root)
    ckpt, table = _folders(spark, root, "rfq_stream_triage")
    streams.start_triage(read_raw_stream(spark, root, "triage_replies", FILES_PER_BATCH), ckpt, table).awaitTermination()
    return streams.triage_state(spark, table, r.rfq_inbox)


def competitor_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    ckpt, table = _folders(spark, root, "competitor_rate_stream")
    streams.start_competitor_rates(read_raw_stream(spark, root, "competitor_rates", FILES_PER_BATCH), ckpt, table).awaitTermination()
    return streams.competitor_rates_state(spark, table)


def quote_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    r = RawTables(spark, root)
    ckpt, table = _folders(spark, root, "quote_stream_apply")
    streams.start_quotes(read_raw_stream(spark, root, "quote_submissions", FILES_PER_BATCH), ckpt, table).awaitTermination()
    return streams.quotes_state(spark, table, r.rfq_inbox)


def quote_deadline_alarms(spark: SparkSession, root: str) -> DataFrame:
    ckpt, table = _folders(spark, root, "quote_deadline_alarms")
    streams.start_deadline_watch(read_raw_stream(spark, root, "rfq_inbox", FILES_PER_BATCH),
                                 read_raw_stream(spark, root, "quote_submissions", FILES_PER_BATCH), ckpt, table).awaitTermination()
    return streams.deadline_alarms(spark, table)
