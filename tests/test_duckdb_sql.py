"""Each job's result equals its DuckDB SQL statement run over the same tables."""

from __future__ import annotations

import pytest

from freightlens.operators import analytics, silver
from freightlens.plans import jobs
from tests.compare import assert_matches

CASES = {
    "flight_schedule_clean": (jobs.flight_schedule_clean, silver.FLIGHT_SCHEDULE_CLEAN_SQL, ["flight_id"], {}),
    "awb_enriched": (jobs.awb_enriched, silver.AWB_ENRICHED_SQL, ["awb_number"], {}),
    "awb_enriched_dropped": (jobs.awb_enriched_dropped, silver.AWB_ENRICHED_DROPPED_SQL, ["expectation"], {}),
    "flight_utilization": (jobs.flight_utilization, silver.FLIGHT_UTILIZATION_SQL, ["flight_id"], {}),
    "kpi_summary": (jobs.kpi_summary, analytics.KPI_SUMMARY_SQL, None, {}),
    "nlq_soft_lanes": (jobs.nlq_soft_lanes, analytics.NLQ_SOFT_LANES_SQL, ["lane"], {}),
    "nlq_yield_by_tier": (jobs.nlq_yield_by_tier, analytics.NLQ_YIELD_BY_TIER_SQL, ["month", "handling_tier"], {}),
    "nlq_premium_growth": (jobs.nlq_premium_growth, analytics.NLQ_PREMIUM_GROWTH_SQL, ["forwarder_name"], {}),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, sf001, name):
    job, sql, keys, rounded = CASES[name]
    assert_matches(job(spark, sf001), sf001, sql, keys, rounded)


# Odd rows include AWBs whose newest messages share one ingested_at, where
# either message may be kept; only jobs that do not depend on that choice
# are compared row for row there (the laws in test_laws cover the rest).
@pytest.mark.parametrize("name", ["flight_schedule_clean", "flight_utilization"])
def test_odd_rows_match_duckdb_sql(spark, odd, name):
    job, sql, keys, rounded = CASES[name]
    assert_matches(job(spark, odd), odd, sql, keys, rounded)


ODD_SAFE = ["overbooked_flights", "awb_quarantine", "awb_corrections", "late_waybill_audit", "dimension_key_check",
            "competitor_latest_rates", "parsed_triage", "apply_quotes", "capture_quotes", "quote_turnaround",
            "capacity_check", "booking_effect", "pending_demand_by_lane", "kb_tags", "kb_sync",
            "rules_retrieval_fallback", "similar_documents", "rfq_detail", "rfq_inbox_triaged"]
