"""Briefing text, quotes with a model base rate, and RFQ detail by id."""

from __future__ import annotations
from freightlens.plans import jobs


def test_every_request_gets_a_briefing_with_its_numbers(spark, sf0001):
    text = {r["rfq_id"]: r["context_text"] for r in jobs.quote_context_text(spark, sf0001).collect()}
    rates = {r["rfq_id"]: r["recommended_rate_gbp_per_kg"] for r in jobs.recommended_rate(spark, sf0001).collect()}
    rfqs = {r["rfq_id"]: r for r in spark.read.parquet(f"{sf0001}/rfq_inbox.parquet").collect()}
    assert set(text) == set(rfqs)
    for rfq_id, t in text.items():
        assert t.startswith(f"{rfq_id} for ") and f"GBP {rates[rfq_id]:,.3f} a kg" in t.split("\n")[0]
        assert ("Already quoted" in t) == (rfqs[rfq_id]["status"] == "quoted")
        assert t.count("\n- ") >= 3 and "Rules that apply:" in t
