"""Reports on what became of quotes and flights, and key-checked loads, on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightlens.operators import outcomes
from freightlens.plans import jobs
from freightlens.plans.keyed import KeyViolationError, load_with_keys
from freightlens.sources.storage import read_table, table_location
from tests.rows import COMMODITIES, D, T, awb, flight, frame, write_root


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


def test_conversion_and_accuracy(spark):
    closed = [dict(rfq_id=f"R{i}", flight_id="F1", forwarder_name=n, quoted_rate_gbp_per_kg=2.0, quoted_weight_kg=w, quoted_at=q)
              for i, (n, w, q) in enumerate([("Acme", 100.0, T("2026-05-01 00:00:00")), (" acme", None, T("2026-05-01 00:00:00")),
                                             (None, 10.0, T("2026-05-01 00:00:00")), ("Bolt", 10.0, None)])]
    links = [dict(awb_number=f"618-{n:08d}", rfq_id=r) for n, r in ((1, "R0"), (1, "R0"), (2, "R0"), (3, "R1"), (9, "R2"), (1, "R9"))]
    awbs = [awb(1, revenue_gbp=150.0), awb(1, revenue_gbp=150.0), awb(2, revenue_gbp=None), awb(3, flight_id="F2", revenue_gbp=300.0)]
    root = write_root(spark, {"closed_rfqs": closed, "awb_rfq_links": links, "awb_raw": awbs, "flight_schedule": [flight("F1")]})
    assert rows(jobs.forwarder_quote_conversion(spark, root)) == [("ACME", 2, 1, 0.5), (None, 1, 0, 0.0)]
    assert rows(jobs.quote_accuracy(spark, root)) == [
        ("R0", 2, 200, 150.0, 0.75, 200.0, 0.375, 0.75, False), ("R1", 1, 100, 300.0, 3.0, None, 1.5, None, True)]


def test_price_cuts_compare_with_the_last_day_that_has_a_rate(spark):
    seen = [("2026-06-01 09:00:00", "Rival", 3.0), ("2026-06-01 10:00:00", "RIVAL ", 2.9), ("2026-06-02 09:00:00", "rival", None),
            ("2026-06-05 09:00:00", "rival", 2.6), ("2026-06-06 09:00:00", "rival", 2.5), ("2026-06-07 09:00:00", "rival", 0.0)]
    rates = [dict(scrape_timestamp=T(t), competitor=c, origin_iata="KVR", destination_iata="NQA", commodity_code="GNL", rate_gbp_per_kg=r)
             for t, c, r in seen]
    got = outcomes.competitor_price_cuts(frame(spark, "competitor_rates", rates))
    assert rows(got, "competitor", "cut_date", "previous_date", "cut_gbp") == [("rival", D("2026-06-05"), D("2026-06-01"), 0.3)]


def test_booking_curve(spark):
    df = spark.createDataFrame([("A", 9, 10), ("A", 3, 20), ("A", 3, 10), ("A", -2, 60), (None, 3, 5), ("A", None, 5)],
                               "lane string, lead_time_days int, chargeable_weight_kg long")
    assert rows(outcomes.booking_curve(df)) == [("A", 0, 100, 1.0), ("A", 3, 40, 0.4), ("A", 9, 10, 0.1)]


def test_acceptance_gives_room_to_the_better_paid_first(spark):
    priced = [("R1", "F1", 3.0, 60.0, 100.0), ("R2", "F1", 2.0, 50.0, 100.0), ("R3", "F1", 1.0, 40.0, 100.0),
              ("R4", "F2", 1.0, 0.0, None), ("R5", "F3", 9.0, 1.0, 5.0)]
    df = spark.createDataFrame(priced, "rfq_id string, flight_id string, base_rate double, requested_kg double, available_kg double")
    flights = frame(spark, "flight_schedule", [flight("F1", status="scheduled"), flight("F2", status="scheduled"), flight("F3")])
    got = outcomes.flight_acceptance_plan(df.withColumn("received_at", F.lit("x")), flights, F.lit("2026-06-01").cast("date"))
    assert rows(got, "rfq_id", "turn", "accepted", "room_left_kg") == [
        ("R1", 1, True, 40.0), ("R2", 2, False, 40.0), ("R3", 3, True, 0.0), ("R4", 1, True, 0.0)]


def test_a_violated_key_keeps_the_old_table(spark):
    quotes = [dict(quote_id="Q1", rfq_id="R1")] * 2
    root = write_root(spark, {"commodities": COMMODITIES, "quote_submissions": quotes})
    first = {r["table_name"]: r for r in jobs.load_with_keys(spark, root).collect()}
    assert (first["quote_submissions"]["rows_read"], first["quote_submissions"]["rows_loaded"]) == (2, 1)
    changed = COMMODITIES + [dict(COMMODITIES[0], commodity_name="Other"), dict(commodity_name="No code")]
    frame(spark, "commodities", changed).write.mode("overwrite").parquet(f"{root}/commodities.parquet")
    with pytest.raises(KeyViolationError, match=r"commodities \(commodity_code\)") as error:
        load_with_keys(spark, root)
    assert ("commodities", "commodity_code", 4, 1, 1, False, 0) in error.value.report
    assert read_table(spark, table_location(spark, root, "keyed", "commodities")).count() == 2
