"""Declared schemas of the ten raw input tables.

Every raw table is read with these types; a file whose columns are missing
or typed differently is rejected at ingestion instead of being inferred.
"""

from pyspark.sql import types as T

S, D, L, DB, B = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS_NTZ, TS = T.TimestampNTZType(), T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AWB_RAW = _schema(
    ("awb_number", S), ("flight_id", S), ("flight_date", D), ("booking_date", D),
    ("origin_iata", S), ("destination_iata", S), ("forwarder_name", S), ("commodity_code", S),
    ("chargeable_weight_kg", L), ("volume_m3", DB), ("rate_gbp_per_kg", DB), ("revenue_gbp", DB),
    ("special_handling", B), ("temp_controlled", B), ("pieces", L), ("goods_description", S),
    ("status", S), ("offload_reason", S), ("ingested_at", TS_NTZ),
)

FLIGHT_SCHEDULE = _schema(
    ("flight_id", S), ("flight_date", D), ("origin_iata", S), ("destination_iata", S),
    ("aircraft_type", S), ("scheduled_departure_utc", TS_NTZ), ("cargo_capacity_kg", L),
    ("cargo_volume_m3", L), ("status", S),
)

FORWARDERS = _schema(
    ("forwarder_id", S), ("forwarder_name", S), ("account_tier", S), ("annual_volume_share", DB),
    ("negotiation_strength", DB), ("base_discount_pct", L), ("credit_terms_days", L),
    ("primary_contact_email", S),
)

COMMODITIES = _schema(
    ("commodity_code", S), ("commodity_name", S), ("handling_tier", S), ("rate_multiplier", DB),
    ("weight_share_pct", L), ("requires_certification", B), ("temp_controlled", B),
)

COMPETITOR_RATES = _schema(
    ("scrape_timestamp", TS_NTZ), ("competitor", S), ("origin_iata", S), ("destination_iata", S),
    ("commodity_code", S), ("rate_gbp_per_kg", DB), ("min_weight_kg", L), ("source", S),
)

RFQ_INBOX = _schema(
    ("rfq_id", S), ("received_at", TS_NTZ), ("flight_id", S), ("flight_date", D),
    ("origin_iata", S), ("destination_iata", S), ("forwarder_name", S), ("commodity_code", S),
    ("requested_weight_kg", L), ("requested_pieces", L), ("ready_date", D),
    ("special_handling", B), ("temp_controlled", B), ("status", S),
    ("customer_max_rate_gbp_per_kg", DB), ("notes", S),
)

QUOTE_SUBMISSIONS = _schema(
    ("quote_id", S), ("rfq_id", S), ("rate_gbp_per_kg", DB), ("weight_kg", DB),
    ("submitted_by", S), ("notes", S), ("submitted_at", TS_NTZ),
)

KNOWLEDGE_BASE = _schema(
    ("doc_id", S), ("category", S), ("title", S), ("content", S), ("source", S),
    ("tags", T.ArrayType(S, True)), ("last_updated", TS),
)

KB_INDEX = _schema(
    ("doc_id", S), ("category", S), ("title", S), ("content", S),
    ("embedding", T.ArrayType(T.FloatType(), True)), ("synced_at", TS),
)

TRIAGE_REPLIES = _schema(("rfq_id", S), ("replied_at", TS_NTZ), ("reply", S))

RAW_SCHEMAS = {
    "awb_raw": AWB_RAW,
    "flight_schedule": FLIGHT_SCHEDULE,
    "forwarders": FORWARDERS,
    "commodities": COMMODITIES,
    "competitor_rates": COMPETITOR_RATES,
    "rfq_inbox": RFQ_INBOX,
    "quote_submissions": QUOTE_SUBMISSIONS,
    "knowledge_base": KNOWLEDGE_BASE,
    "kb_index": KB_INDEX,
    "triage_replies": TRIAGE_REPLIES,
}


# Requests whose flight has left, and the waybills they led to. Delivered for analysis, not part of the bronze load.
CLOSED_RFQS = _schema(
    ("rfq_id", S), ("received_at", TS_NTZ), ("flight_id", S), ("flight_date", D), ("origin_iata", S), ("destination_iata", S),
    ("forwarder_name", S), ("commodity_code", S), ("requested_weight_kg", L), ("quoted_rate_gbp_per_kg", DB),
    ("quoted_weight_kg", DB), ("quoted_at", TS_NTZ),
)
AWB_RFQ_LINKS = _schema(("awb_number", S), ("rfq_id", S), ("linked_at", TS_NTZ))

READABLE_SCHEMAS = RAW_SCHEMAS | {"closed_rfqs": CLOSED_RFQS, "awb_rfq_links": AWB_RFQ_LINKS}


def mismatched_columns(declared: T.StructType, actual: T.StructType) -> list[str]:
    """Declared columns that are absent from ``actual`` or carry another type."""
    found = {f.name: f.dataType for f in actual.fields}
    return [f.name for f in declared.fields if found.get(f.name) != f.dataType]
