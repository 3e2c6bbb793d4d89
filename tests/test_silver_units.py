"""Silver and gold operators on hand-built rows, including odd ones."""

from __future__ import annotations

from freightlens.operators import silver
from tests.rows import COMMODITIES, FORWARDERS, D, T, awb, flight, frame


def _silver(spark, awbs, flights=None):
    return silver.awb_enriched(frame(spark, "awb_raw", awbs), frame(spark, "forwarders", FORWARDERS),
                               frame(spark, "commodities", COMMODITIES),
                               frame(spark, "flight_schedule", flights or [flight("F1")]))


def test_latest_message_wins_and_invalid_latest_drops_awb(spark):
    rows = [
        awb(1, chargeable_weight_kg=100, ingested_at=T("2026-06-01 10:00:00")),
        awb(1, chargeable_weight_kg=120, ingested_at=T("2026-06-02 10:00:00")),   # correction wins
        awb(2, chargeable_weight_kg=50, ingested_at=T("2026-06-01 10:00:00")),
        awb(2, rate_gbp_per_kg=-1.0, ingested_at=T("2026-06-03 10:00:00")),       # invalid latest: AWB dropped
        awb(3, rate_gbp_per_kg=None),                                             # NULL rate fails
        awb(4), awb(4),                                                           # exact repeat counts once
    ]
    out = {r["awb_number"]: r for r in _silver(spark, rows).collect()}
    assert sorted(out) == ["618-00000001", "618-00000004"]
    assert out["618-00000001"]["chargeable_weight_kg"] == 120


def test_enrichment_uses_smallest_forwarder_id_and_exact_names(spark):
    rows = [awb(1), awb(2, forwarder_name="acme"), awb(3, forwarder_name=" Acme"), awb(4, origin_iata=None)]
    out = {r["awb_number"]: r for r in _silver(spark, rows).collect()}
    assert out["618-00000001"]["account_tier"] == "Silver"   # FWD0001 beats FWD0002
    assert out["618-00000002"]["account_tier"] is None       # case counts
    assert out["618-00000003"]["account_tier"] is None       # spaces count
    assert out["618-00000004"]["lane"] is None               # NULL code gives NULL lane
    assert out["618-00000001"]["flight_week_start"] == D("2026-06-01")   # a Monday
    assert out["618-00000001"]["lead_time_days"] == 7


def test_dropped_report_counts_null_as_failure(spark):
    rows = [awb(1), awb(2, chargeable_weight_kg=0, rate_gbp_per_kg=None), awb(3, forwarder_name=None)]
    report = silver.awb_enriched_dropped(frame(spark, "awb_raw", rows), frame(spark, "forwarders", FORWARDERS),
                                         frame(spark, "commodities", COMMODITIES),
                                         frame(spark, "flight_schedule", [flight("F1")]))
    got = {r["expectation"]: (r["passed"], r["failed"], r["action"]) for r in report.collect()}
    assert got == {"valid_weight": (2, 1, "drop"), "valid_rate": (2, 1, "drop"),
                   "known_forwarder": (2, 1, "warn"), "known_commodity": (3, 0, "warn")}


def test_utilization_zero_capacity_empty_flight_and_copies(spark):
    flights = [flight("F1"), flight("F1"), flight("F2", cargo_capacity_kg=0), flight("F3"),
               flight("F4", status="cancelled")]
    rows = [awb(1, flight_id="F1", chargeable_weight_kg=400, revenue_gbp=1200.0),
            awb(2, flight_id="F1", chargeable_weight_kg=-5, revenue_gbp=None),   # bad rows still count
            awb(3, flight_id="F2", chargeable_weight_kg=10, revenue_gbp=30.0)]
    util = {r["flight_id"]: r for r in silver.flight_utilization(frame(spark, "flight_schedule", flights),
                                                                  frame(spark, "awb_raw", rows)).collect()}
    assert sorted(util) == ["F1", "F2", "F3"]
    assert util["F1"]["booked_kg"] == 395 and util["F1"]["awb_count"] == 2
    assert abs(util["F1"]["load_factor"] - 0.395) < 1e-12
    assert util["F2"]["load_factor"] == 0.0
    assert util["F3"]["booked_kg"] == 0 and util["F3"]["avg_yield_gbp_per_kg"] is None


def test_merge_batch_replay_is_a_no_op(spark):
    early = [awb(1, ingested_at=T("2026-05-01 00:00:00")), awb(2, ingested_at=T("2026-05-01 00:00:00"))]
    late = [awb(1, chargeable_weight_kg=999, ingested_at=T("2026-06-05 00:00:00")),
            awb(2, rate_gbp_per_kg=0.0, ingested_at=T("2026-06-05 00:00:00")),
            awb(3, ingested_at=T("2026-06-05 00:00:00"))]
    dims = (frame(spark, "forwarders", FORWARDERS), frame(spark, "commodities", COMMODITIES),
            frame(spark, "flight_schedule", [flight("F1")]))
    existing = silver.awb_latest(frame(spark, "awb_raw", early), *dims)
    batch = frame(spark, "awb_raw", late)
    once = silver.merge_awb_batch(existing, batch, *dims)
    twice = silver.merge_awb_batch(once, batch, *dims)
    late_again = silver.merge_awb_batch(once, frame(spark, "awb_raw", early), *dims)   # an older batch comes again
    whole = silver.awb_latest(frame(spark, "awb_raw", early + late), *dims)

    def rows_of(df):
        return sorted((tuple(r) for r in df.select(*silver.AWB_ENRICHED_COLUMNS, "valid").collect()), key=repr)

    assert rows_of(once) == rows_of(twice) == rows_of(late_again) == rows_of(whole)
    once = once.filter("valid")
    assert [r["awb_number"] for r in once.orderBy("awb_number").collect()] == ["618-00000001", "618-00000003"]
