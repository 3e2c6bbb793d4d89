"""Commercial reports over silver and gold: KPIs, lanes, forwarders, trends.

Each report is anchored to ``as_of`` (a date column, normally the newest
flight date of silver waybills) and reads only the rows its window needs.
The ``nlq_*`` reports answer the sample questions of the analysts' chat
surface as fixed, reviewable queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.anchors import trailing
from freightlens.functions.columns import is_premium, normalised_name, ratio
from freightlens.functions.ordering import with_position
from freightlens.operators.silver import AWB_ENRICHED_SQL, FLIGHT_UTILIZATION_SQL


def kpi_summary(enriched: DataFrame, utilization: DataFrame, anchor: Column) -> DataFrame:
    """Last-30-day revenue, weight, waybills and yield against the prior 30 days; one row.

    Both windows come from one pass over silver with conditional aggregates;
    the load factor is a scalar subquery over utilisation.
    """
    d = F.col("flight_date")
    cur = d >= F.date_sub(anchor, 30)
    prior = (d >= F.date_sub(anchor, 60)) & (d < F.date_sub(anchor, 30))
    lf = trailing(utilization, anchor, 30).agg(F.avg("load_factor")).scalar()
    window_rows = trailing(enriched, anchor, 60)
    return (
        window_rows.agg(
            F.sum(F.when(cur, F.col("revenue_gbp"))).alias("rev_30d"),
            F.sum(F.when(cur, F.col("chargeable_weight_kg"))).alias("kg_30d"),
            F.count_if(cur).alias("awbs_30d"),
            F.avg(F.when(cur, F.col("rate_gbp_per_kg"))).alias("avg_yield_30d"),
            F.sum(F.when(prior, F.col("revenue_gbp"))).alias("rev_prior_30d"),
        )
        .withColumn("rev_growth_pct", ratio(F.col("rev_30d") - F.col("rev_prior_30d"), "rev_prior_30d"))
        .withColumn("avg_load_factor", lf)
    )


def top_lanes(lane_monthly: DataFrame, anchor: Column, n: int = 20, days: int = 180) -> DataFrame:
    """The ``n`` lanes with the highest revenue over the trailing window of whole months."""
    return (
        lane_monthly.filter(F.col("month") >= F.date_sub(anchor, days))
        .groupBy("lane", "origin_iata", "destination_iata")
        .agg(
            F.sum("tonnage_tonnes").alias("tonnage_tonnes"),
            F.sum("revenue_gbp").alias("revenue_gbp"),
            F.avg("avg_yield_gbp_per_kg").alias("avg_yield"),
        )
        .orderBy(F.col("revenue_gbp").desc_nulls_last(), F.col("lane").asc_nulls_last(),
                 F.col("origin_iata").asc_nulls_last(), F.col("destination_iata").asc_nulls_last())
        .limit(n)
    )


def forwarder_ranking(performance: DataFrame) -> DataFrame:
    """Every forwarder_performance row with its 1-based revenue rank."""
    order = [
        F.col("total_revenue_gbp").desc_nulls_last(),
        F.col("forwarder_name").asc_nulls_last(),
        F.col("account_tier").asc_nulls_last(),
    ]
    ranked = with_position(performance, order, "rank")
    return ranked.select(
        "rank", "forwarder_name", "account_tier", "awb_count", "total_kg", "total_revenue_gbp",
        "avg_yield_gbp_per_kg", "premium_revenue_share_pct",
    )


def monthly_trend(enriched: DataFrame, anchor: Column, days: int = 365) -> DataFrame:
    """Revenue, tonnage and mean yield per month over the trailing window."""
    return (
        trailing(enriched, anchor, days)
        .groupBy(F.col("flight_month_start").alias("month"))
        .agg(
            F.sum("revenue_gbp").alias("revenue_gbp"),
            (F.sum("chargeable_weight_kg") / 1000.0).alias("tonnage"),
            F.avg("rate_gbp_per_kg").alias("avg_yield"),
        )
    )


def nlq_revenue_by_month(lane_monthly: DataFrame, anchor: Column, months: int = 6) -> DataFrame:
    """Revenue and tonnage per calendar month for the last ``months`` months up to ``as_of``."""
    first = F.trunc(F.add_months(anchor, -(months - 1)), "month")
    end = F.add_months(F.trunc(anchor, "month"), 1)
    return (
        lane_monthly.filter(F.col("month").isNotNull() & (F.col("month") >= first) & (F.col("month") < end))
        .groupBy("month")
        .agg(
            F.sum("revenue_gbp").alias("total_revenue_gbp"),
            F.sum("tonnage_tonnes").alias("total_tonnage_tonnes"),
        )
    )


def nlq_top_forwarders(performance: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` forwarders with the highest revenue and their premium cargo share."""
    return (
        performance.orderBy(F.col("total_revenue_gbp").desc_nulls_last(),
                            F.col("forwarder_name").asc_nulls_last(),
                            F.col("account_tier").asc_nulls_last())
        .limit(n)
        .select("forwarder_name", "account_tier", "total_revenue_gbp", "premium_revenue_share_pct")
    )


def nlq_lane_position(benchmark: DataFrame, origin: str = "KVR", destination: str = "NQA",
                      commodity: str = "PHX") -> DataFrame:
    """Per competitor on one lane and commodity: observed rates beside our 90-day mean."""
    rows = benchmark.filter(
        (F.col("origin_iata") == origin) & (F.col("destination_iata") == destination)
        & (F.col("commodity_code") == commodity) & (F.col("competitor_rate") > 0)
    )
    return (
        rows.groupBy(normalised_name("competitor").alias("competitor"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("competitor_rate").alias("min_rate"),
            F.avg("competitor_rate").alias("avg_rate"),
            F.max("competitor_rate").alias("max_rate"),
            F.max("our_avg_rate").alias("our_avg_rate"),
        )
        .withColumn("gap_pct", ratio(F.col("avg_rate") - F.col("our_avg_rate"), "our_avg_rate") * 100.0)
    )


def nlq_soft_lanes(utilization: DataFrame, anchor: Column, soft_threshold: float = 0.65,
                   days: int = 90) -> DataFrame:
    """Lanes whose mean load factor is soft while their yield beats the network's."""
    recent = trailing(utilization, anchor, days).filter(F.col("lane").isNotNull())
    network = recent.agg(ratio(F.sum("total_revenue_gbp"), F.sum("booked_kg"))).scalar()
    return (
        recent.groupBy("lane")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("load_factor").alias("avg_load_factor"),
            ratio(F.sum("total_revenue_gbp"), F.sum("booked_kg")).alias("lane_yield"),
        )
        .withColumn("network_yield", network)
        .filter((F.col("avg_load_factor") <= soft_threshold) & (F.col("lane_yield") > F.col("network_yield")))
    )


def nlq_yield_by_tier(enriched: DataFrame, anchor: Column, days: int = 365) -> DataFrame:
    """Monthly revenue, weight and mean yield per handling tier over the trailing window."""
    return (
        trailing(enriched, anchor, days)
        .groupBy(F.col("flight_month_start").alias("month"), "handling_tier")
        .agg(
            F.sum("revenue_gbp").alias("revenue_gbp"),
            F.sum("chargeable_weight_kg").alias("total_kg"),
            F.avg("rate_gbp_per_kg").alias("avg_yield"),
        )
    )


def nlq_premium_growth(enriched: DataFrame, anchor: Column, n: int = 10) -> DataFrame:
    """Forwarders with the largest premium revenue growth, this quarter against the last."""
    q_start = F.trunc(anchor, "quarter")
    prev_start = F.add_months(q_start, -3)
    d = F.col("flight_date")
    cur = (d >= q_start) & (d <= anchor)
    prev = (d >= prev_start) & (d < q_start)
    rows = enriched.filter(is_premium() & F.col("forwarder_name").isNotNull() & (d >= prev_start) & (d <= anchor))
    return (
        rows.groupBy("forwarder_name")
        .agg(
            F.coalesce(F.sum(F.when(cur, F.col("revenue_gbp"))), F.lit(0.0)).alias("premium_rev_current"),
            F.coalesce(F.sum(F.when(prev, F.col("revenue_gbp"))), F.lit(0.0)).alias("premium_rev_previous"),
        )
        .withColumn("growth_gbp", F.col("premium_rev_current") - F.col("premium_rev_previous"))
        .withColumn("growth_pct", ratio("growth_gbp", "premium_rev_previous") * 100.0)
        .orderBy(F.col("growth_gbp").desc_nulls_last(), F.col("forwarder_name").asc())
        .limit(n)
    )


# The same results of the reports stated as DuckDB SQL; the test suite compares the operators with it.

_E = f"e AS ({AWB_ENRICHED_SQL}), anchor AS (SELECT max(flight_date) AS d FROM e)"

KPI_SUMMARY_SQL = f"""
WITH {_E}, u AS ({FLIGHT_UTILIZATION_SQL})
SELECT sum(revenue_gbp) FILTER (WHERE flight_date >= (SELECT d FROM anchor) - 30) AS rev_30d,
       CAST(sum(chargeable_weight_kg) FILTER (WHERE flight_date >= (SELECT d FROM anchor) - 30) AS BIGINT) AS kg_30d,
       count(*) FILTER (WHERE flight_date >= (SELECT d FROM anchor) - 30) AS awbs_30d,
       avg(rate_gbp_per_kg) FILTER (WHERE flight_date >= (SELECT d FROM anchor) - 30) AS avg_yield_30d,
       sum(revenue_gbp) FILTER (WHERE flight_date >= (SELECT d FROM anchor) - 60
                                AND flight_date < (SELECT d FROM anchor) - 30) AS rev_prior_30d,
       CASE WHEN rev_prior_30d = 0 THEN NULL ELSE (rev_30d - rev_prior_30d) / rev_prior_30d END AS rev_growth_pct,
       (SELECT avg(load_factor) FROM u WHERE flight_date >= (SELECT d FROM anchor) - 30) AS avg_load_factor
FROM e
"""

NLQ_SOFT_LANES_SQL = f"""
WITH {_E}, u AS ({FLIGHT_UTILIZATION_SQL}),
r AS (SELECT * FROM u WHERE flight_date >= (SELECT d FROM anchor) - 90 AND lane IS NOT NULL),
n AS (SELECT CASE WHEN sum(booked_kg) = 0 THEN NULL ELSE sum(total_revenue_gbp) / sum(booked_kg) END AS y FROM r),
l AS (SELECT lane, count(*) AS flights, avg(load_factor) AS avg_load_factor,
             CASE WHEN sum(booked_kg) = 0 THEN NULL ELSE sum(total_revenue_gbp) / sum(booked_kg) END AS lane_yield
      FROM r GROUP BY lane)
SELECT lane, flights, avg_load_factor, lane_yield, (SELECT y FROM n) AS network_yield FROM l
WHERE avg_load_factor <= 0.65 AND lane_yield > (SELECT y FROM n)
"""

NLQ_YIELD_BY_TIER_SQL = f"""
WITH {_E}
SELECT flight_month_start AS month, handling_tier, sum(revenue_gbp) AS revenue_gbp,
       CAST(sum(chargeable_weight_kg) AS BIGINT) AS total_kg, avg(rate_gbp_per_kg) AS avg_yield
FROM e WHERE flight_date >= (SELECT d FROM anchor) - 365 GROUP BY ALL
"""

NLQ_PREMIUM_GROWTH_SQL = f"""
WITH {_E},
q AS (SELECT d, CAST(date_trunc('quarter', d) AS DATE) AS qs,
             CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE) AS ps FROM anchor),
p AS (SELECT forwarder_name,
             coalesce(sum(revenue_gbp) FILTER (WHERE flight_date >= (SELECT qs FROM q)
                                               AND flight_date <= (SELECT d FROM q)), 0) AS premium_rev_current,
             coalesce(sum(revenue_gbp) FILTER (WHERE flight_date >= (SELECT ps FROM q)
                                               AND flight_date < (SELECT qs FROM q)), 0) AS premium_rev_previous
      FROM e
      WHERE handling_tier IN ('Premium', 'Specialist') AND forwarder_name IS NOT NULL
        AND flight_date >= (SELECT ps FROM q) AND flight_date <= (SELECT d FROM q)
      GROUP BY forwarder_name)
SELECT forwarder_name, premium_rev_current, premium_rev_previous,
       premium_rev_current - premium_rev_previous AS growth_gbp,
       CASE WHEN premium_rev_previous = 0 THEN NULL
            ELSE (premium_rev_current - premium_rev_previous) / premium_rev_previous * 100 END AS growth_pct
FROM p ORDER BY growth_gbp DESC, forwarder_name ASC LIMIT 10
"""
