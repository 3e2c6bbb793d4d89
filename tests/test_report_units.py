"""Gold tables and reports on hand-built waybills; every expected value is worked out by hand."""

from __future__ import annotations

import pytest

from freightlens.plans import jobs
from tests.rows import COMMODITIES, FORWARDERS, D, T, awb, flight, write_root


@pytest.fixture(scope="module")
def root(spark):
    """Five valid waybills over two months, two lanes and two forwarders; the newest flight is on 15 June."""
    june, may = D("2026-06-15"), D("2026-05-04")
    awbs = [
        awb(1, flight_date=june, chargeable_weight_kg=1000, rate_gbp_per_kg=3.0, revenue_gbp=3000.0),
        awb(2, flight_date=june, chargeable_weight_kg=500, rate_gbp_per_kg=5.0, revenue_gbp=2500.0, commodity_code="PHX"),
        awb(3, flight_date=june, chargeable_weight_kg=260, rate_gbp_per_kg=2.0, revenue_gbp=520.0, forwarder_name="Bolt",
            destination_iata="WSK", flight_id="F2"),
        awb(4, flight_date=may, chargeable_weight_kg=100, rate_gbp_per_kg=4.0, revenue_gbp=400.0, flight_id="F3"),
        awb(5, flight_date=may, chargeable_weight_kg=100, rate_gbp_per_kg=4.0, revenue_gbp=400.0, flight_id="F3", destination_iata=None),
        awb(6, flight_date=D("2026-08-01"), rate_gbp_per_kg=-1.0),  # invalid: counts nowhere and moves no date
    ]
    flights = [flight("F1", flight_date=june, cargo_capacity_kg=2000), flight("F2", flight_date=june, destination_iata="WSK"),
               flight("F3", flight_date=may)]
    rates = [dict(scrape_timestamp=T("2026-06-01 00:00:00"), competitor=" Rival", origin_iata="KVR", destination_iata="NQA",
                  commodity_code=code, rate_gbp_per_kg=rate) for code, rate in (("PHX", 6.0), ("PHX", 4.0), ("GNL", None), ("XXX", 1.0))]
    return write_root(spark, {"awb_raw": awbs, "flight_schedule": flights, "forwarders": FORWARDERS, "commodities": COMMODITIES,
                              "competitor_rates": rates})


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_lanes_by_month_and_week(spark, root):
    assert rows(jobs.lane_monthly_summary(spark, root), "month", "lane", "tonnage_tonnes", "revenue_gbp", "avg_yield_gbp_per_kg",
                "awb_count", "forwarder_count") == sorted([
        (D("2026-05-01"), "KVR-NQA", 0.1, 400.0, 4.0, 1, 1), (D("2026-05-01"), None, 0.1, 400.0, 4.0, 1, 1),
        (D("2026-06-01"), "KVR-NQA", 1.5, 5500.0, 4.0, 2, 1), (D("2026-06-01"), "KVR-WSK", 0.3, 520.0, 2.0, 1, 1)], key=repr)
    assert (D("2026-06-15"), "KVR-NQA", 1500, 1, 2) in rows(
        jobs.lane_weekly_summary(spark, root), "week", "lane", "tonnage_kg", "flights", "awb_count")
    assert rows(jobs.top_lanes(spark, root), "lane", "revenue_gbp") == [("KVR-NQA", 5900.0), ("KVR-WSK", 520.0), (None, 400.0)]


def test_forwarders_and_commodities(spark, root):
    ranked = rows(jobs.forwarder_ranking(spark, root), "rank", "forwarder_name", "awb_count", "total_revenue_gbp", "premium_revenue_share_pct")
    assert ranked == [(1, "Acme", 4, 6300.0, 39.7), (2, "Bolt", 1, 520.0, 0.0)]
    assert rows(jobs.nlq_top_forwarders(spark, root), "forwarder_name", "premium_revenue_share_pct") == [("Acme", 39.7), ("Bolt", 0.0)]
    assert rows(jobs.commodity_mix(spark, root), "commodity_code", "total_kg", "avg_yield_gbp_per_kg", "awb_count") == [
        ("GNL", 1460, 3.25, 4), ("PHX", 500, 5.0, 1)]


def test_months(spark, root):
    assert rows(jobs.monthly_trend(spark, root), "month", "revenue_gbp", "tonnage") == [
        (D("2026-05-01"), 800.0, 0.2), (D("2026-06-01"), 6020.0, 1.76)]
    assert rows(jobs.nlq_revenue_by_month(spark, root), "month", "total_revenue_gbp") == [(D("2026-05-01"), 800.0), (D("2026-06-01"), 6020.0)]
    # Utilisation counts every message, the invalid one included: 1,600 of 2,000 kg.
    assert (D("2026-06-01"), "KVR-NQA", 1, 0.8, 2000) in rows(
        jobs.load_factor_trends(spark, root), "month", "lane", "flight_count", "avg_load_factor", "total_capacity_kg")
    kpi = jobs.kpi_summary(spark, root).first()
    assert (kpi["rev_30d"], kpi["awbs_30d"], kpi["rev_prior_30d"]) == (6020.0, 3, 800.0)


def test_competitors(spark, root):
    assert rows(jobs.competitor_benchmark(spark, root), "commodity_code", "competitor_rate", "our_avg_rate", "gap_pct") == sorted([
        ("PHX", 6.0, 5.0, 20.0), ("PHX", 4.0, 5.0, -20.0), ("GNL", None, 3.5, None), ("XXX", 1.0, None, None)], key=repr)
    assert rows(jobs.nlq_lane_position(spark, root), "competitor", "observations", "avg_rate", "gap_pct") == [("rival", 2, 5.0, 0.0)]


def test_audits(spark, root):
    assert rows(jobs.late_waybill_audit(spark, root), "flight_month") == [(D("2026-05-01"),), (D("2026-06-01"),), (D("2026-08-01"),)]
    assert all(r["passed"] for r in jobs.quality_gates(spark, root).collect())
