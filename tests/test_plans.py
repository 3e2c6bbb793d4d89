"""Batch build, bronze load, gates, streams and the yield model, end to end."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from freightlens.operators.gates import QualityGateError, enforce_gates, quality_gates
from freightlens.plans import jobs, medallion, stream_jobs
from freightlens.plans.publish import expectation_counts
from freightlens.plans.context import FreightData
from freightlens.sources.schemas import RAW_SCHEMAS
from freightlens.sources.storage import read_table, table_location
from freightlens.sources.tables import read_raw
from freightlens.streaming import streams
from tests.rows import awb, flight, frame, write_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_load_replaces_and_reports(spark, sf0001):
    first = {r["table_name"]: r for r in medallion.ingest_bronze(spark, sf0001).collect()}
    second = {r["table_name"]: r for r in medallion.ingest_bronze(spark, sf0001).collect()}
    assert set(first) == set(RAW_SCHEMAS)
    for name, r in second.items():
        raw = spark.read.parquet(f"{sf0001}/{name}.parquet").count()
        assert r["rows_read"] == r["rows_written"] == raw == first[name]["rows_written"]
        assert r["columns_mismatched"] == 0
        written = read_table(spark, table_location(spark, sf0001, "bronze", name))
        assert written.schema == RAW_SCHEMAS[name]


def test_bronze_load_rejects_mistyped_input(spark):
    root = write_root(spark, {})
    bad = spark.createDataFrame([("F1", "2026-06-01")], "flight_id string, flight_date string")
    shutil.rmtree(f"{root}/flight_schedule.parquet")
    bad.write.parquet(f"{root}/flight_schedule.parquet")
    with pytest.raises(medallion.SchemaMismatchError):
        medallion.ingest_bronze(spark, root, ["flight_schedule"])


def test_medallion_rerun_gives_same_tables(spark, sf0001):
    report = _rows(medallion.medallion_build(spark, sf0001))
    gold = _rows(read_table(spark, table_location(spark, sf0001, "gold", "lane_monthly_summary")))
    again = _rows(medallion.medallion_build(spark, sf0001))
    assert report == again
    assert gold == _rows(read_table(spark, table_location(spark, sf0001, "gold", "lane_monthly_summary")))
    written = dict(((r[0], r[1]), r[2]) for r in report)
    assert sorted(written) == sorted([("bronze", t) for t in RAW_SCHEMAS]
                                     + [("silver", "awb_enriched"), ("silver", "flight_utilization")]
                                     + [("gold", t) for t in ("lane_monthly_summary", "forwarder_performance",
                                                              "commodity_mix", "load_factor_trends",
                                                              "competitor_benchmark")])
    assert written[("silver", "awb_enriched")] == jobs.awb_enriched(spark, sf0001).count()
    assert written[("bronze", "awb_raw")] == read_raw(spark, sf0001, "awb_raw").count()
    expectations = expectation_counts(spark, sf0001, "silver", "awb_enriched")
    assert _rows(expectations) == _rows(jobs.awb_enriched_dropped(spark, sf0001))


def test_gates_report_every_failure(spark, sf0001):
    d = FreightData(spark, sf0001)
    empty = d.enriched.limit(0)
    gates = quality_gates(empty, d.lane_monthly.limit(0), d.forwarder_performance, d.benchmark.limit(0))
    rows = {r["check"]: (r["n"], r["passed"]) for r in gates.collect()}
    assert rows["awb_count > 0"] == (0, False) and rows["at least 10 distinct forwarders"][1] is True
    strict = quality_gates(empty, d.lane_monthly, d.forwarder_performance, d.benchmark, least_forwarders=10_000)
    assert not {r["check"]: r["passed"] for r in strict.collect()}["at least 10 distinct forwarders"]
    with pytest.raises(QualityGateError) as err:
        enforce_gates(gates)
    for name in ("awb_count > 0", "gold lane_monthly_summary not empty", "at least 1 month of recent revenue",
                 "competitor benchmark populated"):
        assert name in str(err.value)
    assert all(r["passed"] for r in jobs.quality_gates(spark, sf0001).collect())


def _split_copy(src_root: str, name: str, parts: int) -> str:
    """A table root whose ``name`` table is a folder of ``parts`` files (other tables linked)."""
    root = tempfile.mkdtemp(prefix="freightlens-stream-")
    for t in RAW_SCHEMAS:
        if t != name:
            os.symlink(f"{src_root}/{t}.parquet", f"{root}/{t}.parquet")
    table = pq.read_table(f"{src_root}/{name}.parquet")
    os.makedirs(f"{root}/{name}.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{root}/{name}.parquet/part-{i:03d}.parquet")
    return root


def test_awb_stream_survives_a_stop_and_matches_batch(spark, sf0001):
    root = _split_copy(sf0001, "awb_raw", 4)
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    log = f"{ckpt}/table"
    r = FreightData(spark, root).raw
    src = spark.readStream.schema(RAW_SCHEMAS["awb_raw"]).option("maxFilesPerTrigger", 1).parquet(
        f"{root}/awb_raw.parquet")
    first = streams.start_awb_enrich(src, r.forwarders, r.commodities, r.flight_schedule, f"{ckpt}/cp", log,
                                     f"{ckpt}/m", trigger={"processingTime": "0 seconds"})
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        first.awaitTermination(0.5)
    first.stop()                                           # stopped part-way through the input
    again = streams.start_awb_enrich(src, r.forwarders, r.commodities, r.flight_schedule, f"{ckpt}/cp", log,
                                     f"{ckpt}/m")
    again.awaitTermination()
    assert _rows(streams.awb_enrich_state(spark, log)) == _rows(jobs.awb_enriched(spark, sf0001))


def test_stream_jobs_match_batch_and_rerun(spark, sf0001):
    pairs = [(stream_jobs.flight_utilization_stream, jobs.flight_utilization),
             (stream_jobs.competitor_rate_stream, jobs.competitor_latest_rates),
             (stream_jobs.quote_stream_apply, jobs.apply_quotes)]
    for stream_job, batch_job in pairs:
        once = _rows(stream_job(spark, sf0001))
        assert once == _rows(batch_job(spark, sf0001))
        assert _rows(stream_job(spark, sf0001)) == once       # rerun: nothing new, nothing doubled


def test_yield_model_meets_hold_out_accuracy_and_scores_every_pending_rfq(spark, sf001):
    metrics = jobs.train_yield_model(spark, sf001).first()
    features = jobs.yield_features(spark, sf001).count()
    assert metrics["train_rows"] + metrics["test_rows"] == features
    assert 0.19 <= metrics["test_rows"] / features <= 0.21
    assert metrics["mape"] < 0.12 and metrics["r2"] > 0.7
    scores = jobs.score_yield(spark, sf001)
    pending = read_raw(spark, sf001, "rfq_inbox").filter(F.col("status") == "pending_quote")
    assert scores.count() == pending.count() and scores.filter(F.col("predicted_rate").isNull()).count() == 0
    lo, hi = jobs.yield_features(spark, sf001).agg(F.min("rate_gbp_per_kg"), F.max("rate_gbp_per_kg")).first()
    span = hi - lo
    p_lo, p_hi, p_mean = scores.agg(F.min("predicted_rate"), F.max("predicted_rate"), F.avg("predicted_rate")).first()
    assert lo - 0.1 * span <= p_lo and p_hi <= hi + 0.1 * span
    hist = jobs.yield_history(spark, sf001).join(pending.select("rfq_id"), "rfq_id").agg(F.avg("hist_base_rate"))
    assert abs(p_mean - hist.first()[0]) <= 0.15 * hist.first()[0]


def test_a_repeated_batch_replaces_its_rows(spark):
    from freightlens.streaming.batches import newest_rows, write_batch
    path = tempfile.mkdtemp(prefix="batches-") + "/table"
    assert newest_rows(spark, path, ["k"], "k string, v int").count() == 0
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5), ("d", None)]]
    for i, rows in enumerate(batches):
        for _ in range(2 if i == 3 else 1):
            write_batch(spark.createDataFrame(rows, "k string, v int"), i, path)
    assert {r["k"]: r["v"] for r in newest_rows(spark, path, ["k"], "k string, v int").collect()} == {
        "a": 5, "b": 4, "c": 3, "d": None, None: 1}
    assert spark.read.parquet(path).count() == 8


def test_deadline_alarms_do_not_depend_on_batches_or_stops(spark):
    rng = random.Random(11)
    start = dt.datetime(2026, 6, 1)
    rfqs = [dict(rfq_id=f"R{i}", received_at=start + dt.timedelta(minutes=7 * i), status=rng.choice(["quoted", "pending_quote"]))
            for i in range(60)]
    quotes = [dict(quote_id=f"Q{i}", rfq_id=f"R{rng.randrange(80)}", submitted_at=start + dt.timedelta(minutes=rng.randrange(440)))
              for i in range(70)] + [dict(quote_id="N", submitted_at=start)]
    quotes += [dict(quote_id=f"E{m}", rfq_id="R3", submitted_at=start + dt.timedelta(minutes=21 + m)) for m in (30, 31)]
    quotes.sort(key=lambda q: q["submitted_at"])
    end = max([r["received_at"] for r in rfqs] + [q["submitted_at"] for q in quotes])
    want = set()
    for r in rfqs:
        answers = [q["submitted_at"] for q in quotes if q.get("rfq_id") == r["rfq_id"]]
        due = r["received_at"] + dt.timedelta(minutes=30)
        if due < end and not any(a <= due for a in answers):
            want.add((r["rfq_id"], r["received_at"], due, min(answers, default=None)))
    assert {w[3] is None for w in want} == {True, False}

    root = write_root(spark, {})
    for upto in (0.3, 0.7, 1.0):                           # each run resumes where the last one stopped
        for name, rows, share in (("rfq_inbox", rfqs, upto), ("quote_submissions", quotes, upto ** 3)):
            done = int(len(rows) * (0 if upto == 0.3 else {0.7: 0.3, 1.0: 0.7}[upto] ** (1 if name == "rfq_inbox" else 3)))
            frame(spark, name, rows[done:int(len(rows) * share)]).repartition(2).write.mode("append").parquet(f"{root}/{name}.parquet")
        got = [tuple(r) for r in stream_jobs.quote_deadline_alarms(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {tuple(r) for r in stream_jobs.quote_deadline_alarms(spark, root).collect()} == want


def test_catalog_database_as_table_root(spark, sf0001):
    for name in RAW_SCHEMAS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").createOrReplaceGlobalTempView(name)
    from_catalog = _rows(jobs.lane_monthly_summary(spark, "catalog:global_temp"))
    assert from_catalog == _rows(jobs.lane_monthly_summary(spark, sf0001))
    report = {r["table_name"]: r["rows_written"] for r in medallion.ingest_bronze(spark, "catalog:global_temp",
                                                                                  ["commodities"]).collect()}
    assert report == {"commodities": spark.read.parquet(f"{sf0001}/commodities.parquet").count()}


def test_written_tables_record_warning_counts(spark, odd):
    util = jobs.flight_utilization(spark, odd)
    counts = expectation_counts(spark, odd, "silver", "flight_utilization").first()
    outside = util.filter(~((F.col("load_factor") >= 0) & (F.col("load_factor") <= 1.5))).count()
    assert (counts["expectation"], counts["failed"], counts["passed"] + counts["failed"]) == \
        ("load_factor_in_range", outside, util.count())
    trends = jobs.load_factor_trends(spark, odd)
    lanes = expectation_counts(spark, odd, "gold", "load_factor_trends").first()
    assert lanes["failed"] == trends.filter(F.col("lane").isNull()).count()
    jobs.awb_enriched(spark, odd)
    silver_counts = expectation_counts(spark, odd, "silver", "awb_enriched")
    assert _rows(silver_counts) == _rows(jobs.awb_enriched_dropped(spark, odd))


def test_reports_share_stored_silver_and_notice_a_replaced_file(spark):
    old = [awb(i, revenue_gbp=100.0) for i in range(3)]
    root = write_root(spark, {"awb_raw": old, "flight_schedule": [flight("F1")]})
    assert jobs.kpi_summary(spark, root).first()["awbs_30d"] == 3
    trend = jobs.monthly_trend(spark, root)
    assert trend.inputFiles() and all("waybills_by_month" in f for f in trend.inputFiles())
    assert "PartitionFilters: [isnotnull(flight_month_start" in trend._jdf.queryExecution().toString()
    shutil.rmtree(f"{root}/awb_raw.parquet")
    frame(spark, "awb_raw", old + [awb(9)]).write.parquet(f"{root}/awb_raw.parquet")
    assert jobs.kpi_summary(spark, root).first()["awbs_30d"] == 4


def test_streams_before_any_input(spark):
    root = write_root(spark, {"flight_schedule": [flight("F1")], "rfq_inbox": [dict(rfq_id="R1", status="pending_quote")]})
    assert [tuple(r)[:3] for r in stream_jobs.quote_stream_apply(spark, root).collect()] == [("R1", "pending_quote", 0)]
    assert stream_jobs.flight_utilization_stream(spark, root).first()["booked_kg"] == 0
    for job in (stream_jobs.awb_stream_enrich, stream_jobs.rfq_stream_triage, stream_jobs.competitor_rate_stream):
        assert job(spark, root).count() == 0


def test_kb_sync_applies_its_changes_to_the_index(spark, sf0001):
    from freightlens.operators import knowledge
    changes = {r["change"] for r in jobs.kb_sync(spark, sf0001).collect()}
    assert changes - {"unchanged"}                       # the sample has work to do
    index = read_table(spark, table_location(spark, sf0001, "ai", "kb_index"))
    kb = read_raw(spark, sf0001, "knowledge_base")
    assert {r["change"] for r in knowledge.kb_sync(kb, index).collect()} == {"unchanged"}
