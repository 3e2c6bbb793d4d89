"""Inbox parsing, priorities, quote capture and rule documents on hand-built rows."""

from __future__ import annotations

import math

import numpy as np

from freightlens.operators import knowledge
from freightlens.operators.relevance import relevant_rules, specific_matches
from freightlens.plans import jobs
from tests.rows import  T, frame, write_root


def test_quote_capture_rounds_exactly_and_replays_once(spark):
    subs = [dict(quote_id="Q1", rfq_id="R1", rate_gbp_per_kg=2.345, weight_kg=100.5, submitted_by="a@x",
                 notes="", submitted_at=T("2026-06-01 10:00:00"))]
    subs += [dict(subs[0])]                                   # double submission: identical rows
    subs += [dict(quote_id="Q2", rfq_id="UNKNOWN", rate_gbp_per_kg=1.005, weight_kg=1.0, submitted_by="b@x",
                  notes=None, submitted_at=T("2026-06-01 11:00:00"))]
    root = write_root(spark, {"quote_submissions": subs,
                              "rfq_inbox": [dict(rfq_id="R1", received_at=T("2026-06-01 09:00:00"),
                                                 status="pending_quote")]})
    first = sorted(tuple(r) for r in jobs.capture_quotes(spark, root).collect())
    again = sorted(tuple(r) for r in jobs.capture_quotes(spark, root).collect())
    assert first == again and len(first) == 2
    q1 = [r for r in first if r[0] == "Q1"][0]
    assert str(q1[4]) == "235.67" and q1[6] == "" and q1[7] == "fired_to_forwarder"   # 235.6725 rounds up
    q2 = [r for r in first if r[0] == "Q2"][0]
    assert str(q2[4]) == "1.01" and q2[6] is None and q2[9] is False                  # 1.005 half away from zero
    status = {r["rfq_id"]: r for r in jobs.apply_quotes(spark, root).collect()}
    assert status["R1"]["status"] == "quoted" and status["R1"]["quote_count"] == 1


def test_kb_tags_count_exact_tags_once_per_document(spark):
    docs = [dict(doc_id="D1", tags=["pricing", "Pricing", " pricing", "pricing", None]),
            dict(doc_id="D2", tags=[]), dict(doc_id="D3", tags=None), dict(doc_id="D4", tags=["pricing"])]
    got = {r["tag"]: r["doc_count"] for r in knowledge.kb_tags(frame(spark, "knowledge_base", docs)).collect()}
    assert got == {"pricing": 2, "Pricing": 1, " pricing": 1}


def _docs():
    kb = [dict(doc_id="D1", category="lanes", title="KVR lanes", content="KVR NQA pharma handling"),
          dict(doc_id="D2", category="pricing_strategy", title=None, content=""),
          dict(doc_id="D3", category="special_cargo", title="Live animals", content="AVI rules"),
          dict(doc_id="D4", category="operations", title="New", content="brand new document")]
    index = [dict(doc_id="D1", category="lanes", title="KVR lanes", content="KVR NQA pharma handling",
                  embedding=[1.0] + [0.0] * 23, synced_at=None),
             dict(doc_id="D2", category="pricing_strategy", title=None, content="old text",
                  embedding=[0.0, 1.0] + [0.0] * 22, synced_at=None),
             dict(doc_id="D3", category="lanes", title="Live animals", content="AVI rules",
                  embedding=[0.0, 0.0, 1.0] + [0.0] * 21, synced_at=None),
             dict(doc_id="D9", category="lanes", title="Retired", content="gone",
                  embedding=[0.5] * 24, synced_at=None)]
    return kb, index


def test_index_refresh_round_trip(spark):
    kb, index = _docs()
    kbf, ixf = frame(spark, "knowledge_base", kb), frame(spark, "kb_index", index)
    changes = {r["doc_id"]: r["change"] for r in knowledge.kb_sync(kbf, ixf).collect()}
    assert changes == {"D1": "unchanged", "D2": "update", "D3": "update", "D4": "insert", "D9": "delete"}
    refreshed = knowledge.kb_index_refresh(kbf, ixf)
    again = {r["change"] for r in knowledge.kb_sync(kbf, refreshed).collect()}
    assert again == {"unchanged"}
    rows = {r["doc_id"]: r for r in refreshed.collect()}
    assert sorted(rows) == ["D1", "D2", "D3", "D4"]
    assert list(rows["D1"]["embedding"]) == [1.0] + [0.0] * 23          # kept
    for d in ("D2", "D3", "D4"):
        v = np.array(rows[d]["embedding"], dtype=float)
        assert len(v) == 24 and math.isclose(float(np.linalg.norm(v)), 1.0, rel_tol=1e-5)
        assert rows[d]["synced_at"] is not None


def test_rules_for_the_lane_and_the_cargo_come_first(spark):
    docs = [dict(doc_id="D1", title="Pharmaceuticals", content="Keep PHX cool.", category="a"),
            dict(doc_id="D2", title="Lane note (KVR-NQA)", content="Night departures. " * 40, category="b"),
            dict(doc_id="D3", title=None, content="Handling and pricing of rates: pricing, handling.", category="c"),
            dict(doc_id="D4", title="KVR-ZZZ", content="Another lane", category="d"),
            dict(doc_id="D5", title="Empty", content="", category="e"),
            dict(doc_id="D6", title="Empty", content=None, category="f")]
    rfqs = [dict(rfq_id="R1", commodity_code="PHX", origin_iata="KVR", destination_iata="NQA"),
            dict(rfq_id="R2", commodity_code="PHX", origin_iata="KVR", destination_iata="NQA"),
            dict(rfq_id="R3", commodity_code=None, origin_iata=None, destination_iata="NQA")]
    commodities = [dict(commodity_code="PHX", commodity_name="Pharmaceuticals, cold chain")]
    got = relevant_rules(frame(spark, "rfq_inbox", rfqs), frame(spark, "commodities", commodities),
                         frame(spark, "knowledge_base", docs)).collect()
    ranked = {q: [r["doc_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["rfq_id"] == q] for q in ("R1", "R2", "R3")}
    assert set(ranked["R1"][:3]) == {"D1", "D2", "D3"} and ranked["R1"][3] == "D4"
    assert ranked["R1"] == ranked["R2"] and ranked["R3"] == ["D3", "D1", "D2", "D4"]


def test_lanes_do_not_multiply_the_documents_of_a_cargo(spark):
    lanes = [f"AA{c}-BBB" for c in "ABCDEFGHIJ"]
    topics = spark.createDataFrame([(("GEN", "Fresh fish", x), "fish") for x in lanes],
                                   "topic struct<commodity_code string, commodity_name string, lane string>, cargo string")
    terms = spark.createDataFrame([("fish", "fish")], "cargo string, word string")
    worth = [("fish", i, 1.0 + i / 100) for i in range(50)] + [(x, 7, 3.0) for x in lanes[:2]]
    general = spark.createDataFrame([(i, 0.0) for i in [*range(50), 49]], "doc_id long, general double")
    found = specific_matches(topics, terms, spark.createDataFrame(worth, "word string, doc_id long, worth double"), general, k=4)
    got = sorted((r["topic"]["lane"], r["doc_id"], round(r["score"], 6)) for r in found.collect())
    best = [(x, i, 1.0 + i / 100) for x in lanes for i in range(46, 50)]
    assert got == sorted([*best, *((x, 7, 4.07) for x in lanes[:2])])


def test_a_rule_naming_the_lane_is_found_for_nearly_every_request(spark, sf0001):
    found = jobs.rules_after_sync(spark, sf0001).toPandas()
    kb = spark.read.parquet(f"{sf0001}/knowledge_base.parquet").toPandas()
    rfqs = spark.read.parquet(f"{sf0001}/rfq_inbox.parquet").toPandas().set_index("rfq_id")
    text = dict(zip(kb["doc_id"], kb["title"].fillna("") + " " + kb["content"].fillna("")))
    hits = []
    for rfq_id, docs in found.groupby("rfq_id")["doc_id"]:
        lane = f"{rfqs.loc[rfq_id, 'origin_iata']}-{rfqs.loc[rfq_id, 'destination_iata']}"
        if any(lane in t for t in text.values()):
            hits.append(any(lane in text[d] for d in docs))
    assert hits and sum(hits) >= 0.95 * len(hits)
    again = jobs.rules_after_sync(spark, sf0001).toPandas()
    assert sorted(map(tuple, again[["rfq_id", "rank", "doc_id"]].to_numpy())) == sorted(map(tuple, found[["rfq_id", "rank", "doc_id"]].to_numpy()))
