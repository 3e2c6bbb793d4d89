"""Competitor market intelligence: latest rates, exact and approximate rate statistics.

Rate distributions are summarised without gathering a group's rows in one
place. Exact order statistics (the upper median, the top five rates) work on
*distinct* (key, rate) pairs with their multiplicities: scraped rates carry
three decimals, so a key holds at most a few thousand distinct rates however
many scrapes it has, and a running count over them finds any position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.anchors import trailing
from freightlens.functions.columns import normalised_name
from freightlens.operators.silver import AWB_ENRICHED_SQL

RATE_KEY = ["origin_iata", "destination_iata", "commodity_code"]


def competitor_latest_rates(competitor_rates: DataFrame) -> DataFrame:
    """Latest usable scraped rate per normalised competitor, lane and commodity."""
    usable = competitor_rates.filter(F.col("rate_gbp_per_kg") > 0).withColumn(
        "competitor", normalised_name("competitor"))
    latest = F.max(F.struct("scrape_timestamp", "rate_gbp_per_kg", "min_weight_kg", "source")).alias("l")
    return (
        usable.groupBy("competitor", *RATE_KEY)
        .agg(latest, F.count(F.lit(1)).alias("observations"))
        .select("competitor", *RATE_KEY, "l.rate_gbp_per_kg", "l.min_weight_kg", "l.source",
                "l.scrape_timestamp", "observations")
    )


def rate_multiplicities(rows: DataFrame, keys: list[str], rate: str) -> DataFrame:
    """Distinct (key, rate) pairs with their row counts ``_c`` (map-side combined)."""
    return rows.groupBy(*keys, rate).agg(F.count(F.lit(1)).alias("_c"))


def upper_median_from_counts(counts: DataFrame, keys: list[str], rate: str, name: str = "median") -> DataFrame:
    """Exact upper median per key from (key, rate, _c) multiplicities: the value at 0-based
    position floor(n/2) in ascending order."""
    running = Window.partitionBy(*keys).orderBy(rate).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    pos = F.floor(F.col("_n") / 2)
    return (
        counts.withColumn("_cum", F.sum("_c").over(running))
        .withColumn("_n", F.sum("_c").over(whole))
        .filter((F.col("_cum") - F.col("_c") <= pos) & (pos < F.col("_cum")))
        .select(*keys, F.col(rate).alias(name))
    )


def upper_median(rows: DataFrame, keys: list[str], rate: str, name: str = "median") -> DataFrame:
    """Exact upper median per key: the value at 0-based position floor(n/2) in ascending order."""
    return upper_median_from_counts(rate_multiplicities(rows, keys, rate), keys, rate, name)


def top_rates_from_counts(counts: DataFrame, keys: list[str], rate: str, label: str, k: int = 5,
                          name: str = "top_rates") -> DataFrame:
    """Per key, the ``k`` highest rates (repeats included) with their labels, as an ordered array.

    ``counts`` holds (key, rate, label, _c) multiplicities. Equal rates are
    ordered by label ascending. Only the first ``k`` distinct (rate, label)
    pairs per key can contribute, so the window keeps at most ``k`` rows per
    key after a per-partition group limit.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(rate).desc(), F.col(label).asc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        counts.withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") <= k)
        .withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .filter(F.col("_before") < k)
        .withColumn("_take", F.least(F.col("_c"), F.lit(k) - F.col("_before")).cast("int"))
    )
    item = F.struct(F.col("_rn").alias("_rn"), F.col(label).alias(label), F.col(rate).alias("rate"))
    expanded = firsts.select(*keys, F.explode(F.array_repeat(item, F.col("_take"))).alias("_it"))
    collected = expanded.groupBy(*keys).agg(F.array_sort(F.collect_list("_it")).alias("_items"))
    return collected.select(
        *keys,
        F.transform("_items", lambda x: F.struct(x[label].alias(label), x["rate"].alias("rate"))).alias(name),
    )


def top_rates(rows: DataFrame, keys: list[str], rate: str, label: str, k: int = 5,
              name: str = "top_rates") -> DataFrame:
    """Per key, the ``k`` highest rates (repeats included) with their labels, as an ordered array."""
    counts = rows.groupBy(*keys, rate, label).agg(F.count(F.lit(1)).alias("_c"))
    return top_rates_from_counts(counts, keys, rate, label, k, name)


def competitor_median_approx(competitor_rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median competitor rate per lane and commodity; n, min, max exact."""
    usable = competitor_rates.filter(F.col("rate_gbp_per_kg") > 0)
    return usable.groupBy(*RATE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rate_gbp_per_kg").alias("min_rate"),
        F.max("rate_gbp_per_kg").alias("max_rate"),
        F.percentile_approx("rate_gbp_per_kg", 0.5, accuracy).alias("approx_median_rate"),
    )


def rate_percentiles_approx(enriched: DataFrame, anchor: Column, days: int = 90,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of our rates per lane and commodity."""
    recent = trailing(enriched, anchor, days).filter(
        F.col("lane").isNotNull() & F.col("commodity_code").isNotNull())
    p = F.percentile_approx("rate_gbp_per_kg", [0.1, 0.5, 0.9], accuracy)
    return (
        recent.groupBy("lane", "commodity_code")
        .agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
        .select("lane", "commodity_code", "n", F.col("_p")[0].alias("p10_rate"),
                F.col("_p")[1].alias("p50_rate"), F.col("_p")[2].alias("p90_rate"))
    )


def lane_monthly_approx(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lane-month revenue with HyperLogLog++ estimates of distinct waybills and forwarders."""
    return enriched.groupBy(F.col("flight_month_start").alias("month"), "origin_iata", "destination_iata").agg(
        F.sum("revenue_gbp").alias("revenue_gbp"),
        F.approx_count_distinct("awb_number", rsd).alias("approx_awb_count"),
        F.approx_count_distinct("forwarder_name", rsd).alias("approx_forwarder_count"),
    )


# The same results stated as DuckDB SQL; the test suite compares the operators with it.

COMPETITOR_LATEST_RATES_SQL = """
WITH u AS (
  SELECT lower(regexp_replace(competitor, '^\\s+|\\s+$', '', 'g')) AS competitor,
         origin_iata, destination_iata, commodity_code, rate_gbp_per_kg,
         min_weight_kg, source, scrape_timestamp
  FROM competitor_rates WHERE rate_gbp_per_kg > 0),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY competitor, origin_iata, destination_iata, commodity_code
                            ORDER BY scrape_timestamp DESC, rate_gbp_per_kg DESC, min_weight_kg DESC NULLS LAST,
                                     source DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY competitor, origin_iata, destination_iata, commodity_code) AS observations
  FROM u)
SELECT competitor, origin_iata, destination_iata, commodity_code, rate_gbp_per_kg, min_weight_kg, source,
       scrape_timestamp, observations
FROM r WHERE rn = 1
"""


def competitor_price_index(competitor_rates: DataFrame, enriched: DataFrame) -> DataFrame:
    """Monthly market price index per lane and commodity: competitors' mean rate against ours.

    Competitor side: usable scrapes (rate > 0) by scrape month. Our side:
    silver waybills by flight month. index = 100 x competitor mean / our mean
    (NULL when either side has no rows that month). One row per (month, lane,
    commodity) present on either side with both codes known.
    """
    theirs = (
        competitor_rates.filter(F.col("rate_gbp_per_kg") > 0)
        .groupBy(F.trunc(F.to_date("scrape_timestamp"), "month").alias("month"), *RATE_KEY)
        .agg(F.avg("rate_gbp_per_kg").alias("competitor_avg_rate"), F.count(F.lit(1)).alias("scrapes"))
    )
    ours = (
        enriched.filter(F.col("origin_iata").isNotNull() & F.col("destination_iata").isNotNull()
                        & F.col("commodity_code").isNotNull())
        .groupBy(F.col("flight_month_start").alias("month"), *RATE_KEY)
        .agg(F.avg("rate_gbp_per_kg").alias("our_avg_rate"), F.count(F.lit(1)).alias("waybills"))
    )
    return (
        theirs.join(ours, ["month", *RATE_KEY], "full_outer")
        .select(
            "month",
            F.concat(F.col("origin_iata"), F.lit("-"), F.col("destination_iata")).alias("lane"),
            *RATE_KEY,
            "competitor_avg_rate",
            F.coalesce(F.col("scrapes"), F.lit(0)).alias("scrapes"),
            "our_avg_rate",
            F.coalesce(F.col("waybills"), F.lit(0)).alias("waybills"),
            (F.try_divide(F.col("competitor_avg_rate"), F.col("our_avg_rate")) * 100.0).alias("price_index"),
        )
    )


COMPETITOR_PRICE_INDEX_SQL = f"""
WITH t AS (
  SELECT CAST(date_trunc('month', CAST(scrape_timestamp AS DATE)) AS DATE) AS month, origin_iata, destination_iata,
         commodity_code, avg(rate_gbp_per_kg) AS competitor_avg_rate, count(*) AS scrapes
  FROM competitor_rates WHERE rate_gbp_per_kg > 0 GROUP BY ALL),
o AS (
  SELECT flight_month_start AS month, origin_iata, destination_iata, commodity_code,
         avg(rate_gbp_per_kg) AS our_avg_rate, count(*) AS waybills
  FROM ({AWB_ENRICHED_SQL})
  WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL AND commodity_code IS NOT NULL GROUP BY ALL)
SELECT coalesce(t.month, o.month) AS month,
       coalesce(t.origin_iata, o.origin_iata) || '-' || coalesce(t.destination_iata, o.destination_iata) AS lane,
       coalesce(t.origin_iata, o.origin_iata) AS origin_iata,
       coalesce(t.destination_iata, o.destination_iata) AS destination_iata,
       coalesce(t.commodity_code, o.commodity_code) AS commodity_code,
       t.competitor_avg_rate, coalesce(t.scrapes, 0) AS scrapes, o.our_avg_rate, coalesce(o.waybills, 0) AS waybills,
       CASE WHEN o.our_avg_rate = 0 THEN NULL ELSE t.competitor_avg_rate / o.our_avg_rate * 100 END AS price_index
FROM t FULL OUTER JOIN o ON t.month = o.month AND t.origin_iata = o.origin_iata
  AND t.destination_iata = o.destination_iata AND t.commodity_code = o.commodity_code
"""
