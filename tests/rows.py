"""Building small raw tables in a test's own folder."""

from __future__ import annotations

import datetime as dt
import tempfile

from freightlens.sources.schemas import RAW_SCHEMAS, READABLE_SCHEMAS


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of raw table ``name`` from dicts; missing columns are NULL."""
    schema = READABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def write_root(spark, tables: dict[str, list[dict]]) -> str:
    """A fresh table root holding the given raw tables (absent tables are written empty)."""
    root = tempfile.mkdtemp(prefix="freightlens-rows-")
    for name in [*RAW_SCHEMAS, *(tables.keys() - RAW_SCHEMAS.keys())]:
        frame(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def awb(n: int, **kw) -> dict:
    base = dict(awb_number=f"618-{n:08d}", flight_id="F1", flight_date=D("2026-06-01"), booking_date=D("2026-05-25"),
                origin_iata="KVR", destination_iata="NQA", forwarder_name="Acme", commodity_code="GNL",
                chargeable_weight_kg=100, volume_m3=1.0, rate_gbp_per_kg=3.0, revenue_gbp=300.0,
                special_handling=False, temp_controlled=False, pieces=1, goods_description="boxes",
                status="uplifted", offload_reason=None, ingested_at=T("2026-06-01 10:00:00"))
    base.update(kw)
    return base


FORWARDERS = [
    dict(forwarder_id="FWD0002", forwarder_name="Acme", account_tier="Gold", negotiation_strength=0.5),
    dict(forwarder_id="FWD0001", forwarder_name="Acme", account_tier="Silver", negotiation_strength=0.4),
    dict(forwarder_id="FWD0003", forwarder_name="Bolt", account_tier="Platinum", negotiation_strength=0.9),
]
COMMODITIES = [
    dict(commodity_code="GNL", commodity_name="General", handling_tier="Standard", rate_multiplier=1.0,
         weight_share_pct=50, requires_certification=False, temp_controlled=False),
    dict(commodity_code="PHX", commodity_name="Pharma", handling_tier="Premium", rate_multiplier=1.6,
         weight_share_pct=10, requires_certification=True, temp_controlled=True),
]


def flight(fid: str, **kw) -> dict:
    base = dict(flight_id=fid, flight_date=D("2026-06-01"), origin_iata="KVR", destination_iata="NQA",
                aircraft_type="B789", scheduled_departure_utc=T("2026-06-01 22:00:00"), cargo_capacity_kg=1000,
                cargo_volume_m3=50, status="operated")
    base.update(kw)
    return base
