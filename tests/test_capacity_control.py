"""Backtest, protection, overbooking, offloading and rate rules against brute force."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from freightlens.plans import jobs
from tests.rows import COMMODITIES, FORWARDERS, D, T, awb, flight, write_root


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_backtest_equals_the_rule_on_each_quotes_own_day(spark):
    r = random.Random(1)
    start = D("2026-01-01")
    flights = [flight(f"F{i}", flight_date=start + dt.timedelta(3 * i), origin_iata="KVR", destination_iata=r.choice(["NQA", "ZIR"]),
                      cargo_capacity_kg=r.choice([0, 900, 3000]), status=r.choice(["operated", "scheduled"])) for i in range(50)]
    awbs = []
    for n in range(400):
        f = r.choice(flights)
        awbs.append(awb(n, flight_id=f["flight_id"], flight_date=f["flight_date"], destination_iata=f["destination_iata"],
                        booking_date=r.choice([None, f["flight_date"] - dt.timedelta(r.randrange(30))]),
                        commodity_code=r.choice(["GNL", "PHX", None]), chargeable_weight_kg=r.randint(1, 300), rate_gbp_per_kg=r.choice([2.5, 3.1, 4.7])))
    closed = []
    for i in range(150):
        f = r.choice(flights)
        closed.append(dict(rfq_id=f"R{i}", flight_id=r.choice([f["flight_id"], "unknown"]), flight_date=f["flight_date"], origin_iata="KVR",
                           destination_iata=r.choice([f["destination_iata"], "XXX"]), commodity_code=r.choice(["GNL", "PHX", None]),
                           received_at=T(f"{start + dt.timedelta(r.randrange(150))} 13:00:00"), requested_weight_kg=r.choice([None, 200]),
                           quoted_rate_gbp_per_kg=r.choice([None, 3.0])))
    links = [dict(awb_number="618-00000001", rfq_id="R1"), dict(awb_number="618-00000002", rfq_id="R1")]
    root = write_root(spark, {"awb_raw": awbs, "flight_schedule": flights, "closed_rfqs": closed, "awb_rfq_links": links,
                              "forwarders": FORWARDERS, "commodities": COMMODITIES})
    found = by(jobs.pricing_backtest(spark, root), "rfq_id")
    quoted = [q for q in closed if q["quoted_rate_gbp_per_kg"]]
    assert set(found) == {q["rfq_id"] for q in quoted}
    capacities = {f["flight_id"]: f["cargo_capacity_kg"] for f in flights}
    for q in quoted:
        day = q["received_at"].date()
        lane = [a for a in awbs if a["destination_iata"] == q["destination_iata"] and day - dt.timedelta(90) <= a["flight_date"] < day]
        own = [a for a in lane if a["commodity_code"] == q["commodity_code"] is not None]
        rates = [a["rate_gbp_per_kg"] for a in own or lane]
        source = "lane_commodity" if own else "lane" if lane else "default"
        base, std = statistics.mean(rates) if rates else 2.5, statistics.stdev(rates) if len(rates) > 1 else 0.2
        booked = sum(a["chargeable_weight_kg"] for a in awbs if a["flight_id"] == q["flight_id"] and a["booking_date"] and a["booking_date"] < day)
        cap = capacities.get(q["flight_id"])
        load = (booked + (q["requested_weight_kg"] or 0)) / cap if cap else 0
        tightness = None if cap is None else "tight" if load > 0.85 else "balanced" if load > 0.65 else "soft"
        raw = base * (1 + {"tight": 12, "soft": -5}.get(tightness, 3) / 100)
        rate = max(base - 1.5 * std, min(raw, base + 2 * std))
        got = found[q["rfq_id"]]
        assert (got["source"], got["booked_kg"], got["tightness"], got["booked"]) == (source, booked, tightness, q["rfq_id"] == "R1")
        assert (got["base_rate"], got["rule_rate"], got["price_ratio"]) == pytest.approx((base, rate, 3.0 / rate), rel=1e-9)


def test_offload_plan_serves_classes_in_order(spark):
    rows = [awb(1, commodity_code="acp", chargeable_weight_kg=600, revenue_gbp=1.0), awb(2, commodity_code="PHX", chargeable_weight_kg=500),
            awb(3, commodity_code="PHX", chargeable_weight_kg=300, revenue_gbp=299.0), awb(4, commodity_code=None, chargeable_weight_kg=90, revenue_gbp=None),
            awb(5, chargeable_weight_kg=80, revenue_gbp=5.0), awb(6, chargeable_weight_kg=80, revenue_gbp=7.0),
            awb(7, flight_id="F2", chargeable_weight_kg=10), awb(8, flight_id="F3"), awb(9, flight_id="F4")]
    flights = [flight("F1"), flight("F2"), flight("F3", cargo_capacity_kg=None), flight("F4", cargo_capacity_kg=-5)]
    root = write_root(spark, {"awb_raw": rows, "flight_schedule": flights, "forwarders": FORWARDERS, "commodities": COMMODITIES})
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in jobs.offload_plan(spark, root).collect())
    assert [(a[-1], *rest) for a, *rest in found] == [
        ("1", 1, True, 600, 1.0), ("2", 2, False, 300, 299.0), ("3", 2, True, 300, 299.0), ("4", 6, False, 80, 7.0),
        ("5", 6, False, 80, 7.0), ("6", 6, True, 80, 7.0), ("9", 6, False, 0, 0.0)]


def test_premium_protection_equals_its_definition(spark):
    r = random.Random(3)
    flights = [flight(f"F{i}", destination_iata=r.choice(["NQA", "ZIR", None])) for i in range(60)]
    awbs = [awb(n, flight_id=f"F{r.randrange(60)}", commodity_code=r.choice(["GNL", "PHX", "???"]), chargeable_weight_kg=r.randint(1, 9) * 100,
                revenue_gbp=r.uniform(100, 3000)) for n in range(200)]
    root = write_root(spark, {"awb_raw": awbs, "flight_schedule": flights, "forwarders": FORWARDERS, "commodities": COMMODITIES})
    found = by(jobs.premium_protection(spark, root), "lane")
    lanes = defaultdict(list)
    for f in flights:
        if f["destination_iata"]:
            lanes[f"KVR-{f['destination_iata']}"].append([a for a in awbs if a["flight_id"] == f["flight_id"]])
    assert set(found) == set(lanes)
    for lane, own in lanes.items():
        rate = {}
        for premium in (True, False):
            part = [a for x in own for a in x if (a["commodity_code"] == "PHX") == premium]
            rate[premium] = sum(a["revenue_gbp"] for a in part) / sum(a["chargeable_weight_kg"] for a in part)
        demand = [sum(a["chargeable_weight_kg"] for a in x if a["commodity_code"] == "PHX") for x in own]
        fits = [w for w in [0, *demand] if sum(d > w for d in demand) / len(own) <= rate[False] / rate[True]]
        assert found[lane]["protected_kg"] == (min(fits) if rate[True] > rate[False] else 0)
        assert (found[lane]["flights"], found[lane]["premium_rate"]) == (len(own), pytest.approx(rate[True]))


def test_rate_rules_name_the_first_breach(spark):
    def rfq(n, **kw):
        return dict(rfq_id=f"R{n}", status="pending_quote", flight_id="F1", flight_date=D("2026-06-10"), commodity_code="GNL", origin_iata="KVR",
                    destination_iata="NQA", requested_weight_kg=100, received_at=T("2026-06-05 10:00:00")) | kw

    rfqs = [rfq(1), rfq(2, commodity_code="PHX"), rfq(3, flight_id="F2"), rfq(4, flight_id="F3"), rfq(5, flight_date=D("2026-06-20")),
            rfq(6, flight_id="none"), rfq(7, status="quoted", commodity_code="PHX")]
    flights = [flight("F1"), flight("F2", cargo_capacity_kg=110), flight("F3", cargo_capacity_kg=170)]
    awbs = [awb(1, flight_id="F3", chargeable_weight_kg=40), awb(2, flight_id="F9")]
    root = write_root(spark, {"awb_raw": awbs, "flight_schedule": flights, "rfq_inbox": rfqs, "forwarders": FORWARDERS, "commodities": COMMODITIES})
    found = {r["rfq_id"]: tuple(r)[1:4] for r in jobs.rate_rule_breaches(spark, root).collect()}
    assert found == {"R2": ("premium_discounted", -5, 0), "R4": ("premium_too_low", 3, 10), "R5": ("discount_not_due", -5, 0)}


@pytest.mark.parametrize("rows", [[], [awb(1, chargeable_weight_kg=0)]])
def test_every_report_runs_without_valid_waybills(spark, rows):
    rfq = dict(rfq_id="R1", status="pending_quote", flight_id="F1", commodity_code="GNL", origin_iata="KVR", destination_iata="NQA",
               requested_weight_kg=100, received_at=T("2026-06-05 10:00:00"))
    root = write_root(spark, {"awb_raw": rows, "flight_schedule": [flight("F1")], "rfq_inbox": [rfq], "forwarders": FORWARDERS,
                              "commodities": COMMODITIES})
    assert jobs.quote_rfqs(spark, root).first()["base_rate"] == 2.5
    assert jobs.kpi_summary(spark, root).count() == 1
    for job in (jobs.lane_monthly_summary, jobs.top_lanes, jobs.forwarder_ranking, jobs.monthly_trend, jobs.nlq_soft_lanes, jobs.competitor_benchmark,
                jobs.nlq_premium_growth, jobs.offload_plan, jobs.booking_curve, jobs.rate_percentiles_approx, jobs.yield_features):
        assert job(spark, root).count() == 0
    with pytest.raises(Exception, match="gate"):
        jobs.quality_gates(spark, root).collect()
