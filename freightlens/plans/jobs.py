"""One function per job, each taking ``(spark, root)``.

``root`` is a table root (a folder with one parquet file per raw table, or
``catalog:<database>``). Every job returns a DataFrame. Jobs whose result is
a maintained table (silver and gold tables, clean schedule, quarantine,
latest rates, merged silver, quotes, inbox status, snapshots, index, model,
quote drafts) write it as a new committed version under the session's
warehouse folder (see ``freightlens.sources.storage``) and return the
written table; the bronze load and the medallion build return a report of
what they wrote.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import (analytics, audits, backtest, capacity, gold, inbox, knowledge, market, model, names, outcomes,
                                   quote, rate_ranges as ranges, rate_rules, routes, silver)
from freightlens.operators.relevance import relevant_rules
from freightlens.plans import keyed, medallion, operational
from freightlens.plans.context import FreightData
from freightlens.plans.nightly import NightlyTables
from freightlens.plans.publish import publish, publish_awb_silver
from freightlens.sources.storage import commit_version, new_version, read_table, table_exists, table_location, version_of
from freightlens.sources.tables import input_identity, read_raw

# Cut-off between the stored silver table and the newly arrived batch in awb_upsert.
UPSERT_CUTOFF = "2026-06-01 00:00:00"


# ---------------------------------------------------------------- silver


def flight_schedule_clean(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the schedule with one row per flight_id."""
    return publish(spark, root, "silver", "flight_schedule_clean", FreightData(spark, root).flights)


def awb_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver waybills (with expectation counts) and return them."""
    r = FreightData(spark, root).raw
    written, _ = publish_awb_silver(spark, root, r.awb_raw, r.forwarders, r.commodities, r.flight_schedule)
    return written.select(*silver.AWB_ENRICHED_COLUMNS)


def awb_enriched_dropped(spark: SparkSession, root: str) -> DataFrame:
    r = FreightData(spark, root).raw
    return silver.awb_enriched_dropped(r.awb_raw, r.forwarders, r.commodities, r.flight_schedule)


def flight_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-flight utilisation (counting load factors outside 0..1.5) and return it."""
    return publish(spark, root, "silver", "flight_utilization", FreightData(spark, root).utilization,
                    silver.utilization_expectations())


# ---------------------------------------------------------------- gold


def lane_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "gold", "lane_monthly_summary", FreightData(spark, root).lane_monthly)


def forwarder_performance(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "gold", "forwarder_performance", FreightData(spark, root).forwarder_performance)


def commodity_mix(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "gold", "commodity_mix", gold.commodity_mix(FreightData(spark, root).enriched))


def load_factor_trends(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly load-factor table (counting rows without a lane) and return it."""
    trends = gold.load_factor_trends(FreightData(spark, root).utilization)
    return publish(spark, root, "gold", "load_factor_trends", trends,
                    gold.load_factor_expectations())


def competitor_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "gold", "competitor_benchmark", FreightData(spark, root).benchmark)


def lane_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    return gold.lane_weekly_summary(FreightData(spark, root).enriched)


# ---------------------------------------------------------------- reports


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return analytics.kpi_summary(d.enriched, d.utilization, d.anchor)


def top_lanes(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return analytics.top_lanes(d.lane_monthly, d.anchor)


def forwarder_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forwarder_ranking(FreightData(spark, root).forwarder_performance)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return analytics.monthly_trend(d.enriched, d.anchor)


def nlq_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return analytics.nlq_revenue_by_month(d.lane_monthly, d.anchor)


def nlq_top_forwarders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.nlq_top_forwarders(FreightData(spark, root).forwarder_performance)


def nlq_lane_position(spark: SparkSession, root: str, origin: str = "KVR", destination: str = "NQA",
                      commodity: str = "PHX") -> DataFrame:
    return analytics.nlq_lane_position(FreightData(spark, root).benchmark, origin, destination, commodity)


def nlq_soft_lanes(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return analytics.nlq_soft_lanes(d.utilization, d.anchor)


def nlq_yield_by_tier(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return analytics.nlq_yield_by_tier(d.enriched, d.anchor)


def nlq_premium_growth(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return analytics.nlq_premium_growth(d.enriched, d.anchor)


def competitor_latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Write the latest-rate table (replacing the previous one) and return it."""
    latest = market.competitor_latest_rates(read_raw(spark, root, "competitor_rates"))
    return publish(spark, root, "gold", "competitor_latest_rates", latest)


def lane_monthly_approx(spark: SparkSession, root: str) -> DataFrame:
    return market.lane_monthly_approx(FreightData(spark, root).enriched)


def competitor_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return market.competitor_median_approx(read_raw(spark, root, "competitor_rates"))


def competitor_price_index(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return market.competitor_price_index(d.raw.competitor_rates, d.enriched)


def overbooked_flights(spark: SparkSession, root: str) -> DataFrame:
    return audits.overbooked_flights(FreightData(spark, root).utilization)


def rate_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return market.rate_percentiles_approx(d.enriched, d.anchor)


# ---------------------------------------------------------------- data audits


def awb_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table (raw rows not kept as delivered, with reasons) and return it."""
    r = FreightData(spark, root).raw
    return publish(spark, root, "silver", "awb_quarantine",
                    audits.awb_quarantine(r.awb_raw, r.forwarders, r.flight_schedule))


def dimension_key_check(spark: SparkSession, root: str) -> DataFrame:
    r = FreightData(spark, root).raw
    return audits.dimension_key_check(r.forwarders, r.flight_schedule, r.awb_raw, r.commodities)


def awb_corrections(spark: SparkSession, root: str) -> DataFrame:
    return audits.awb_corrections(read_raw(spark, root, "awb_raw"))


def late_waybill_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_waybill_audit(read_raw(spark, root, "awb_raw"))


def awb_upsert(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Latest messages stored from before ``cutoff``, then the later messages merged in; returns the valid ones.

    The stored table and the merged result are written as separate tables
    (a table is never overwritten while it is being read).
    """
    r = FreightData(spark, root).raw
    before = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    stored = publish(spark, root, "silver", "awb_enriched_before_cutoff",
                      silver.awb_latest(r.awb_raw.filter(before), r.forwarders, r.commodities, r.flight_schedule))
    merged = silver.merge_awb_batch(stored, r.awb_raw.filter(~before), r.forwarders, r.commodities,
                                    r.flight_schedule)
    merged = publish(spark, root, "silver", "awb_enriched_merged", merged)
    return merged.filter("valid").select(*silver.AWB_ENRICHED_COLUMNS)


# ---------------------------------------------------------------- batch build


def ingest_bronze(spark: SparkSession, root: str) -> DataFrame:
    return medallion.ingest_bronze(spark, root)


def load_with_keys(spark: SparkSession, root: str) -> DataFrame:
    return keyed.load_with_keys(spark, root)


def medallion_build(spark: SparkSession, root: str) -> DataFrame:
    return medallion.medallion_build(spark, root)


def quality_gates(spark: SparkSession, root: str) -> DataFrame:
    from freightlens.operators.gates import enforce_gates, quality_gates as gates
    d = FreightData(spark, root)
    return enforce_gates(gates(d.enriched, d.lane_monthly, d.forwarder_performance, d.benchmark))


def nightly_update(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Tables from the messages before ``cutoff``, brought up to date with all later ones; one row per gold table and month."""
    tables = NightlyTables(spark, root, f"until-{new_version()}")
    messages = tables.raw.awb_raw
    before = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    tables.start(messages.filter(before))
    return tables.report(tables.apply(messages.filter(~before), messages))


# ---------------------------------------------------------------- inbox and quotes


def parsed_triage(spark: SparkSession, root: str) -> DataFrame:
    return inbox.parsed_triage(read_raw(spark, root, "triage_replies"))


def rfq_inbox_triaged(spark: SparkSession, root: str, status: str = "pending_quote", limit: int = 50) -> DataFrame:
    r = FreightData(spark, root).raw
    return inbox.rfq_inbox_triaged(r.rfq_inbox, r.commodities, r.triage_replies, status, limit)


def open_inbox(spark: SparkSession, root: str) -> DataFrame:
    """All RFQs that still await a quote after the submitted ones are applied."""
    r = FreightData(spark, root).raw
    return inbox.open_inbox(r.rfq_inbox, r.commodities, r.triage_replies, r.quote_submissions)


def rfq_detail(spark: SparkSession, root: str, rfq_ids: list[str] | None = None) -> DataFrame:
    r = FreightData(spark, root).raw
    return inbox.rfq_detail(r.rfq_inbox, r.commodities, rfq_ids)


def rfq_priority(spark: SparkSession, root: str) -> DataFrame:
    r = FreightData(spark, root).raw
    return inbox.rfq_priority(r.rfq_inbox, r.commodities, r.forwarders)


def capture_quotes(spark: SparkSession, root: str) -> DataFrame:
    return operational.capture_quotes(spark, root)


def apply_quotes(spark: SparkSession, root: str) -> DataFrame:
    return operational.apply_quotes(spark, root)


def publish_operational(spark: SparkSession, root: str) -> DataFrame:
    return operational.publish_operational(spark, root)


def quote_turnaround(spark: SparkSession, root: str) -> DataFrame:
    r = FreightData(spark, root).raw
    return inbox.quote_turnaround(r.rfq_inbox, r.quote_submissions)


def capacity_check(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return quote.capacity_check(d.raw.rfq_inbox, d.flights, d.raw.awb_raw)


def yield_history(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return quote.yield_history(d.raw.rfq_inbox, d.enriched, d.anchor)


def recommended_rate(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    priced = quote.priced_rfqs(d.raw.rfq_inbox, d.flights, d.raw.awb_raw, d.enriched, d.anchor)
    return priced.select(*quote.RATE_COLUMNS)


def competitive_check(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    priced = quote.priced_rfqs(d.raw.rfq_inbox, d.flights, d.raw.awb_raw, d.enriched, d.anchor,
                               d.raw.competitor_rates)
    return priced.select(*quote.COMPETITION_COLUMNS)


def quote_rfqs(spark: SparkSession, root: str, yield_model: PipelineModel | None = None) -> DataFrame:
    """Price every pending RFQ and write the quote drafts table (replaced per run)."""
    d = FreightData(spark, root)
    predictions = None
    if yield_model is not None:
        predictions = _rfq_predictions(d, yield_model)
    quotes = quote.quote_rfqs(d.raw.rfq_inbox, d.flights, d.raw.awb_raw, d.enriched, d.anchor,
                              d.raw.competitor_rates, predictions)
    return publish(spark, root, "gold", "quote_drafts", quotes)


def model_quote_run(spark: SparkSession, root: str) -> DataFrame:
    """Price every RFQ still open after the submitted quotes from the trained yield model; write the quotes.

    The quotes of a run replace those of the run before, so each open RFQ has one.
    """
    d = FreightData(spark, root)
    r = d.raw
    waiting = inbox.apply_quotes(r.rfq_inbox, r.quote_submissions).filter(F.col("status") == "pending_quote")
    rfqs = r.rfq_inbox.join(waiting.select("rfq_id"), "rfq_id", "left_semi")
    predictions = _rfq_predictions(d, load_yield_model(spark, root), rfqs)
    priced = quote.priced_rfqs(rfqs, d.flights, r.awb_raw, d.enriched, d.anchor, r.competitor_rates, predictions)
    quotes = priced.join(predictions, "rfq_id", "left").select(*quote.MODEL_QUOTE_COLUMNS)
    return publish(spark, root, "gold", "model_quotes", quotes)


def quote_context_text(spark: SparkSession, root: str) -> DataFrame:
    from freightlens.operators.briefing import quote_context_text as briefing
    d = FreightData(spark, root)
    priced = quote.priced_rfqs(d.raw.rfq_inbox, d.flights, d.raw.awb_raw, d.enriched, d.anchor,
                               d.raw.competitor_rates)
    rules = relevant_rules(d.raw.rfq_inbox, d.raw.commodities, d.raw.knowledge_base)
    return briefing(priced, rules)


def booking_effect(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return quote.booking_effect(d.raw.quote_submissions, d.raw.rfq_inbox, d.flights, d.utilization)


def pending_demand_by_lane(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return quote.pending_demand_by_lane(d.flights, d.raw.rfq_inbox)


def flight_acceptance_plan(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    pending = d.raw.rfq_inbox.filter(F.col("status") == "pending_quote")
    priced = quote.priced_rfqs(pending, d.flights, d.raw.awb_raw, d.enriched, d.anchor)
    today = d.raw.rfq_inbox.agg(F.max(F.to_date("received_at"))).scalar()
    return outcomes.flight_acceptance_plan(priced, d.flights, today)


def forwarder_quote_conversion(spark: SparkSession, root: str) -> DataFrame:
    closed, links = read_raw(spark, root, "closed_rfqs"), read_raw(spark, root, "awb_rfq_links")
    return outcomes.forwarder_quote_conversion(closed, links, read_raw(spark, root, "awb_raw"))


def quote_accuracy(spark: SparkSession, root: str) -> DataFrame:
    closed, links = read_raw(spark, root, "closed_rfqs"), read_raw(spark, root, "awb_rfq_links")
    return outcomes.quote_accuracy(closed, links, FreightData(spark, root).enriched)


def competitor_price_cuts(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.competitor_price_cuts(read_raw(spark, root, "competitor_rates"))


def booking_curve(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.booking_curve(FreightData(spark, root).enriched)


# ---------------------------------------------------------------- rule documents


def kb_tags(spark: SparkSession, root: str) -> DataFrame:
    return knowledge.kb_tags(read_raw(spark, root, "knowledge_base"))


def kb_sync(spark: SparkSession, root: str) -> DataFrame:
    """The index changes; applying them writes the refreshed index (see kb_index_refresh)."""
    kb, index = read_raw(spark, root, "knowledge_base"), read_raw(spark, root, "kb_index")
    changes = publish(spark, root, "ai", "kb_changes", knowledge.kb_sync(kb, index))
    kb_index_refresh(spark, root)
    return changes


def kb_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Apply the sync to the index: write the refreshed index table and return it."""
    refreshed = knowledge.kb_index_refresh(read_raw(spark, root, "knowledge_base"), read_raw(spark, root, "kb_index"))
    return publish(spark, root, "ai", "kb_index", refreshed)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    return knowledge.similar_documents(read_raw(spark, root, "kb_index"))


def rules_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """The rules most relevant to each pending RFQ, from the delivered index."""
    r = FreightData(spark, root).raw
    pending = r.rfq_inbox.filter(F.col("status") == "pending_quote")
    return relevant_rules(pending, r.commodities, r.kb_index)


def rules_after_sync(spark: SparkSession, root: str) -> DataFrame:
    """Sync the index with the rule corpus, then find the rules for each pending RFQ in the index just written.

    The sync starts from the index of the last run where there is one, so
    only documents that changed since are embedded.
    """
    r = FreightData(spark, root).raw
    path = table_location(spark, root, "ai", "current_index")
    before = read_table(spark, path) if table_exists(spark, path) else r.kb_index
    index = publish(spark, root, "ai", "current_index", knowledge.kb_index_refresh(r.knowledge_base, before))
    pending = r.rfq_inbox.filter(F.col("status") == "pending_quote")
    return relevant_rules(pending, r.commodities, index).select("rfq_id", "rank", "doc_id", "title", "category", "excerpt")


def rules_retrieval_fallback(spark: SparkSession, root: str) -> DataFrame:
    return knowledge.rules_retrieval_fallback(read_raw(spark, root, "knowledge_base"))


# ---------------------------------------------------------------- capacity and rate control


def pricing_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every past quote beside the rate that the pricing rule gives for its day."""
    d = FreightData(spark, root)
    return backtest.pricing_backtest(read_raw(spark, root, "closed_rfqs"), read_raw(spark, root, "awb_rfq_links"), d.enriched, d.flights)


def rate_rule_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Pending requests whose recommended premium or discount breaks the written rate rules."""
    d = FreightData(spark, root)
    r = d.raw
    pending = r.rfq_inbox.filter(F.col("status") == "pending_quote")
    today = r.rfq_inbox.agg(F.max(F.to_date("received_at"))).scalar()
    return rate_rules.rate_rule_breaches(quote.priced_rfqs(pending, d.flights, r.awb_raw, d.enriched, d.anchor), today)


def premium_protection(spark: SparkSession, root: str) -> DataFrame:
    """Per lane, how much room to keep for premium cargo."""
    d = FreightData(spark, root)
    return capacity.premium_protection(d.enriched, d.utilization)


def overbooking_limits(spark: SparkSession, root: str) -> DataFrame:
    """Per lane, how far above capacity flights may be booked."""
    d = FreightData(spark, root)
    return capacity.overbooking_limits(d.raw.awb_raw, d.flights)


def offload_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which waybills of overfull flights fly and which stay behind."""
    return capacity.offload_plan(FreightData(spark, root).enriched)


def refused_rfq_routes(spark: SparkSession, root: str) -> DataFrame:
    """The soonest other way for every pending request that its own flight cannot carry."""
    d = FreightData(spark, root)
    return routes.refused_rfq_routes(d.raw.rfq_inbox, d.flights)


def forwarder_name_match(spark: SparkSession, root: str) -> DataFrame:
    """The account of every delivered forwarder name, despite case, spacing and typing errors."""
    r = FreightData(spark, root).raw
    return names.forwarder_name_match(r.awb_raw, [r.rfq_inbox, r.closed_rfqs], r.forwarders)


# ---------------------------------------------------------------- yield model


def yield_features(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return model.yield_features(d.enriched, d.utilization)


def training_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    d = FreightData(spark, root)
    return model.training_diagnostics(d.enriched, model.yield_features(d.enriched, d.utilization))


# Feature layout version of the saved model: a model saved with other features is never loaded.
MODEL_LAYOUT = "v1"


def _model_path(spark: SparkSession, root: str) -> str:
    return table_location(spark, root, "models", f"yield_model_{MODEL_LAYOUT}")


def _training_set(spark: SparkSession, root: str) -> DataFrame:
    """Yield features written once per run (cuts lineage for the many GBT passes)."""
    d = FreightData(spark, root)
    return publish(spark, root, "silver", "yield_features", model.yield_features(d.enriched, d.utilization))


def train_yield_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the GBT rate model, save it for scoring, and report hold-out error."""
    features = _training_set(spark, root)
    fitted = model.fit_yield_model(features)
    _save_model(spark, root, fitted)
    metrics = model.holdout_metrics(fitted, features)
    written = publish(spark, root, "models", "yield_model_metrics",
                      metrics.withColumn("params", F.lit(str(model.GBT_PARAMS))))
    return written.drop("params")


def _save_model(spark: SparkSession, root: str, fitted: PipelineModel) -> None:
    """Save under a new version folder, then commit it (earlier models stay untouched)."""
    base = _model_path(spark, root)
    version = new_version()
    fitted.write().save(f"{base}/data/{version}")
    commit_version(spark, base, version, _training_input(spark, root), metrics={"params": model.GBT_PARAMS})


def _training_input(spark: SparkSession, root: str) -> str:
    return input_identity(spark, root, ["awb_raw", "forwarders", "commodities", "flight_schedule"])


def load_yield_model(spark: SparkSession, root: str) -> PipelineModel:
    """The newest model trained on the current input of this root, trained first when there is none."""
    base = _model_path(spark, root)
    trained_on = _training_input(spark, root)
    if version_of(spark, base, trained_on) is None:
        train_yield_model(spark, root)
    return PipelineModel.load(f"{base}/data/{version_of(spark, base, trained_on)}")


def _rfq_predictions(d: FreightData, fitted: PipelineModel, rfqs: DataFrame | None = None) -> DataFrame:
    """Model rates of ``rfqs``, by default those with status pending."""
    r = d.raw
    pending = r.rfq_inbox.filter(F.col("status") == "pending_quote") if rfqs is None else rfqs
    cap = quote.capacity_check(pending, d.flights, r.awb_raw)
    feats = model.rfq_features(pending, r.forwarders, r.commodities, cap, d.anchor)
    return model.score_yield(fitted, feats)


def score_yield(spark: SparkSession, root: str) -> DataFrame:
    return _rfq_predictions(FreightData(spark, root), load_yield_model(spark, root))


def rate_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges around the model's rates for the newest waybills; those of pending RFQs are written as ``rfq_rate_ranges``."""
    d = FreightData(spark, root)
    r = d.raw
    rows = model.yield_features(d.enriched, d.utilization, carried=["flight_date"])
    features = publish(spark, root, "silver", "dated_yield_features", rows)
    learned, newest = ranges.split_by_age(features, d.anchor)
    pending = r.rfq_inbox.filter(F.col("status") == "pending_quote")
    requests = model.rfq_features(pending, r.forwarders, r.commodities, quote.capacity_check(pending, d.flights, r.awb_raw), d.anchor)
    fitted = ranges.fit_rate_ranges(learned)
    publish(spark, root, "gold", "rfq_rate_ranges", fitted.of(requests).select("rfq_id", *ranges.RANGE_COLUMNS))
    return publish(spark, root, "gold", "rate_ranges", fitted.of(newest).select("awb_number", model.TARGET, *ranges.RANGE_COLUMNS))
