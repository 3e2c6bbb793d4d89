"""Laws the silver and gold tables obey, checked on the odd-rows tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightlens.plans import jobs
from freightlens.plans.context import FreightData


def test_expectation_counts_add_up(spark, odd):
    rows = {r["expectation"]: r for r in jobs.awb_enriched_dropped(spark, odd).collect()}
    totals = {r["passed"] + r["failed"] for r in rows.values()}
    assert len(totals) == 1
    evaluated = totals.pop()
    d = FreightData(spark, odd)
    raw = d.raw.awb_raw
    assert evaluated == raw.select("awb_number").distinct().count()
    enriched = d.enriched.count()
    assert enriched <= evaluated - max(rows["valid_weight"]["failed"], rows["valid_rate"]["failed"])
    assert enriched >= evaluated - rows["valid_weight"]["failed"] - rows["valid_rate"]["failed"]


def test_one_row_per_awb(spark, odd):
    e = jobs.awb_enriched(spark, odd)
    assert e.count() == e.select("awb_number").distinct().count()
    bad = e.filter(~(F.col("chargeable_weight_kg") > 0) | ~(F.col("rate_gbp_per_kg") > 0)).count()
    assert bad == 0


def test_revenue_equal_across_gold(spark, odd):
    d = FreightData(spark, odd)
    total = d.enriched.agg(F.sum("revenue_gbp")).first()[0]
    for g in (d.lane_monthly, d.forwarder_performance):
        col = "revenue_gbp" if "revenue_gbp" in g.columns else "total_revenue_gbp"
        assert abs(g.agg(F.sum(col)).first()[0] - total) < 1e-6 * abs(total)


def test_booked_weight_law(spark, odd):
    d = FreightData(spark, odd)
    booked = d.utilization.agg(F.sum("booked_kg")).first()[0]
    operated = d.raw.flight_schedule.filter(F.col("status") == "operated").select("flight_id").distinct()
    weight = d.raw.awb_raw.join(operated, "flight_id", "left_semi").agg(F.sum("chargeable_weight_kg")).first()[0]
    assert booked == weight


def test_forwarder_ranks_have_no_gaps(spark, odd):
    ranks = [r["rank"] for r in jobs.forwarder_ranking(spark, odd).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_benchmark_keeps_every_scrape(spark, odd):
    assert jobs.competitor_benchmark(spark, odd).count() == FreightData(spark, odd).raw.competitor_rates.count()
