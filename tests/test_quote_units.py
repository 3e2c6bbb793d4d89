"""Quote steps and market statistics on hand-built rows, checked against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from freightlens.operators import market
from tests.rows import  D


def rfq(i: int, **kw) -> dict:
    base = dict(rfq_id=f"R{i}", received_at=None, flight_id="F1", flight_date=D("2026-06-20"), origin_iata="KVR",
                destination_iata="NQA", forwarder_name="Acme", commodity_code="GNL", requested_weight_kg=100,
                status="pending_quote")
    base.update(kw)
    return base


def _brute_stats(rows):
    by = {}
    for o, d, c, comp, r in rows:
        if r is not None:
            by.setdefault((o, d, c), []).append((comp, r))
    out = {}
    for k, v in by.items():
        rates = sorted(r for _, r in v)
        top = sorted(v, key=lambda x: (-x[1], x[0]))[:5]
        out[k] = (len(rates), rates[0], rates[len(rates) // 2], rates[-1], [(c, r) for c, r in top])
    return out


def test_approximate_median_and_percentiles_within_tolerance(spark):
    rng = random.Random(3)
    rows = [("A", "B", "GNL", "c", float(rng.randint(100, 900)) / 100) for _ in range(3000)]
    rows += [("A", "B", "PHX", "c", 2.0)]
    df = spark.createDataFrame(rows, "origin_iata string, destination_iata string, commodity_code string, "
                                     "competitor string, rate_gbp_per_kg double")
    for r in market.competitor_median_approx(df).collect():
        rates = sorted(x[4] for x in rows if x[2] == r["commodity_code"])
        n = len(rates)
        target = n // 2 + 1
        positions = [i + 1 for i, v in enumerate(rates) if v == r["approx_median_rate"]]
        assert r["n"] == n and r["min_rate"] == rates[0] and r["max_rate"] == rates[-1]
        assert any(abs(p - target) <= max(1, 0.01 * n) for p in positions)


def test_position_helper_matches_sorting(spark, monkeypatch):
    from freightlens.functions import ordering
    from freightlens.functions.ordering import with_position
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 50)       # several ranges for 500 rows
    rng = random.Random(5)
    rows = [(i, rng.choice([None, "a", "b", "c"]), float(rng.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, name string, v double").repartition(7)
    ranked = with_position(df, [F.col("v").desc(), F.col("name").asc_nulls_last(), F.col("id").asc()])
    got = [r["id"] for r in ranked.orderBy("position").collect()]
    positions = sorted(r["position"] for r in ranked.collect())
    expect = [r[0] for r in sorted(rows, key=lambda r: (-r[2], r[1] is None, r[1] or "", r[0]))]
    assert got == expect and positions == list(range(1, 501))


def test_positions_of_millions_of_rows_have_no_gap(spark):
    from freightlens.functions.ordering import with_position
    n = 3_200_000
    df = spark.range(n).select("id", F.xxhash64("id").alias("v"))
    got = with_position(df, [F.col("v").desc(), F.col("id").asc()])
    assert tuple(got.agg(F.count("position"), F.min("position"), F.max("position"), F.count_distinct("position")).first()) == (n, 1, n, n)


def test_competitor_names_are_stripped_and_lower_cased(spark):
    # Scrapes made up for the test: one competitor in four spellings, a zero and a NULL rate.
    rows = [(f"2026-06-0{i} 10:00:00", name, "KVR", "NQA", "GNL", rate, 100, "api")
            for i, (name, rate) in enumerate([("Aero Cargo", 2.0), ("AERO CARGO ", 2.5), ("\taero cargo", 3.0),
                                              ("Aero Cargo", 0.0), ("aero cargo", None)], start=1)]
    df = spark.createDataFrame(rows, "scrape_timestamp string, competitor string, origin_iata string, "
                                     "destination_iata string, commodity_code string, rate_gbp_per_kg double, "
                                     "min_weight_kg bigint, source string").withColumn(
        "scrape_timestamp", F.col("scrape_timestamp").cast("timestamp_ntz"))
    got = market.competitor_latest_rates(df).collect()
    assert [(r["competitor"], r["rate_gbp_per_kg"], r["observations"]) for r in got] == [("aero cargo", 3.0, 3)]
