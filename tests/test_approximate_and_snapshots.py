"""Approximate reports against exact answers; operational snapshots as exact copies."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from freightlens.plans import jobs
from freightlens.plans.context import FreightData
from freightlens.sources.storage import read_table, table_location
from freightlens.sources.tables import read_raw


def test_lane_month_estimates_within_tolerance(spark, sf001):
    approx = {(r["month"], r["origin_iata"], r["destination_iata"]): r
              for r in jobs.lane_monthly_approx(spark, sf001).collect()}
    exact = {(r["month"], r["origin_iata"], r["destination_iata"]): r
             for r in jobs.lane_monthly_summary(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert abs(a["revenue_gbp"] - e["revenue_gbp"]) <= 1e-6 * max(1.0, abs(e["revenue_gbp"]))
        for est, true in ((a["approx_awb_count"], e["awb_count"]), (a["approx_forwarder_count"], e["forwarder_count"])):
            assert (abs(est - true) <= 2 if true < 40 else abs(est - true) <= 0.05 * true)
            assert true == 0 or est > 0


def test_rate_percentiles_within_one_percent_of_position(spark, sf001):
    d = FreightData(spark, sf001)
    got = jobs.rate_percentiles_approx(spark, sf001).collect()
    recent = d.enriched.filter(F.col("flight_date") >= F.date_sub(d.anchor, 90)).filter(
        F.col("lane").isNotNull() & F.col("commodity_code").isNotNull())
    rates = {}
    for r in recent.select("lane", "commodity_code", "rate_gbp_per_kg").collect():
        rates.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(rates)
    for r in got:
        values = sorted(rates[(r["lane"], r["commodity_code"])])
        n = len(values)
        assert r["n"] == n and r["p10_rate"] <= r["p50_rate"] <= r["p90_rate"]
        for p, v in ((10, r["p10_rate"]), (50, r["p50_rate"]), (90, r["p90_rate"])):
            target = math.ceil(p / 100 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(pos - target) <= max(1, 0.01 * n) for pos in positions)


def test_operational_snapshots_copy_their_sources(spark, sf0001):
    report = {r["table_name"]: r["rows_written"] for r in jobs.publish_operational(spark, sf0001).collect()}
    inbox = read_table(spark, table_location(spark, sf0001, "ops", "ops_rfq_inbox"))
    com = read_table(spark, table_location(spark, sf0001, "ops", "ops_commodities"))
    src = read_raw(spark, sf0001, "rfq_inbox")
    assert inbox.schema == src.schema and inbox.exceptAll(src).count() == 0 and src.exceptAll(inbox).count() == 0
    assert report == {"ops_rfq_inbox": src.count(), "ops_commodities": read_raw(spark, sf0001, "commodities").count()}
    assert com.columns == ["commodity_code", "commodity_name", "handling_tier", "rate_multiplier", "temp_controlled"]
    assert dict(com.dtypes)["rate_multiplier"] == "double"
    again = {r["table_name"]: r["rows_written"] for r in jobs.publish_operational(spark, sf0001).collect()}
    assert again == report
