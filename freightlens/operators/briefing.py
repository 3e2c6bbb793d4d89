"""Briefing text for drafting a quote: what to offer, and why, for every RFQ.

The text reads in the order of the analyst's decision: the offer first, then
whether the flight can take the cargo, how the offer stands to the customer's
limit and to the market, how far the rate history can be trusted, and the
handling rules that apply. What is not known is left out or said in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_IN_BRIEFING = 3
# Fewer past shipments than this make a rate history thin.
SOLID_HISTORY = 20

MARKET_WORDS = {
    "below_market": "cheaper than every competitor seen", "competitive": "in the cheaper half of the market",
    "premium": "in the dearer half of the market", "above_market": "dearer than every competitor seen",
}


def _money(amount: str, digits: int = 2) -> Column:
    return F.concat(F.lit("GBP "), F.format_number(F.col(amount), digits))


def _weight(kg: str | Column) -> Column:
    return F.concat(F.format_number(F.col(kg) if isinstance(kg, str) else kg, 0), F.lit(" kg"))


def _offer() -> Column:
    cargo = F.concat_ws(" ", _weight("requested_kg"), F.lit("of"), F.coalesce("commodity_code", F.lit("unnamed cargo")))
    trip = F.concat_ws(" ", F.lit("from"), "origin_iata", F.lit("to"), "destination_iata", F.lit("on"), "flight_date")
    offer = F.concat_ws(" ", _money("recommended_rate_gbp_per_kg", 3), F.lit("a kg, together"), _money("expected_revenue_gbp"))
    advice = (
        F.when(F.col("status") == "quoted", F.concat(F.lit("Already quoted; today's offer would be "), offer))
        .when(~F.col("found"), F.concat(F.lit("Clarify the flight before quoting; a first idea is "), offer))
        .when(~F.col("fits"), F.concat(F.lit("Offer another flight or a smaller part; for this one the rate would be "), offer))
        .otherwise(F.concat(F.lit("Quote "), offer)))
    asked = F.concat_ws(" ", F.col("rfq_id"), F.concat(F.lit("for "), F.coalesce("forwarder_name", F.lit("an unknown forwarder")), F.lit(":")))
    return F.concat(asked, F.lit(" "), advice, F.lit(". It covers "), cargo, F.lit(" "), trip, F.lit("."))


def _room() -> Column:
    after = F.concat(F.format_number(F.col("projected_load_factor") * 100, 0), F.lit(" % full with this cargo"))
    free = F.when(F.col("available_kg") > 0, F.concat(_weight("available_kg"), F.lit(" are free"))).otherwise(F.lit("nothing is free"))
    return F.when(F.col("found"), F.concat(
        F.lit("On flight "), F.col("flight_id"), F.lit(" "), free, F.lit("; it would be "), after,
        F.when(F.col("capacity_premium_pct") > 0, F.concat(F.lit(", which adds "), F.col("capacity_premium_pct"), F.lit(" % to the rate")))
        .otherwise(F.concat(F.lit(", which takes "), -F.col("capacity_premium_pct"), F.lit(" % off the rate"))), F.lit("."))
    ).otherwise(F.lit("The flight named is not in the schedule, so its room is unknown."))


def _limits() -> Column:
    limit, rate = F.col("customer_max_rate_gbp_per_kg"), F.col("recommended_rate_gbp_per_kg")
    customer = F.when(limit.isNotNull(), F.concat(
        F.lit("The customer pays up to "), _money("customer_max_rate_gbp_per_kg", 3),
        F.when(rate > limit, F.lit(" a kg, less than this offer.")).otherwise(F.lit(" a kg, so the offer is within reach."))))
    words = F.create_map(*[F.lit(x) for pair in MARKET_WORDS.items() for x in pair])
    market = F.when(F.col("competitors_observed") > 0, F.concat(
        F.lit("The offer is "), words[F.col("our_position")], F.lit(" (middle rate "), _money("median_competitor_rate", 3),
        F.lit(" in "), F.col("competitors_observed"), F.lit(" sightings)."))
    ).otherwise(F.lit("No competitor rate is known for this lane and commodity."))
    return F.concat_ws(" ", customer, market)


def _history() -> Column:
    n, scope = F.col("sample_size"), F.when(F.col("source") == "lane", "this lane, all commodities").otherwise("this lane and commodity")
    trust = F.when(n >= SOLID_HISTORY, "a solid base").otherwise("a thin base")
    known = F.concat(F.lit("The last 90 days hold "), n, F.lit(" shipments on "), scope, F.lit(" at "), _money("hist_avg_rate", 3),
                     F.lit(" on average, "), trust, F.lit(" for the rate."))
    own = F.concat(F.lit("This forwarder paid "), _money("forwarder_avg_rate", 3), F.lit("."))
    return F.concat_ws(" ", F.when(n > 0, known).otherwise(F.lit("There is no recent history; the rate starts from the default.")), own)


def quote_context_text(priced: DataFrame, rules: DataFrame) -> DataFrame:
    """(rfq_id, context_text) for every RFQ of ``priced``.

    ``priced`` carries the columns of every quote step; ``rules`` is a
    retrieval result (rfq_id, rank, title, excerpt).
    """
    applying = rules.filter(F.col("rank") <= RULES_IN_BRIEFING).groupBy("rfq_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title", "excerpt"))).alias("applying"))
    rule = F.transform("applying", lambda r: F.concat(
        F.lit("- "), F.coalesce(r["title"], F.lit("Untitled rule")), F.lit(": "), F.coalesce(r["excerpt"], F.lit(""))))
    handling = F.coalesce(F.concat(F.lit("Rules that apply:\n"), F.array_join(rule, "\n")), F.lit("No handling rule was found."))
    wishes = F.nullif(F.trim("notes"), F.lit(""))
    asked = F.when(wishes.isNotNull(), F.concat(F.lit("The customer writes: "), wishes))
    text = F.concat_ws("\n", _offer(), _room(), _limits(), _history(), asked, handling)
    return priced.join(applying, "rfq_id", "left").select("rfq_id", text.alias("context_text"))
