"""The batch build: bronze load, silver, gold, expectations and gates.

Every table is replaced as a whole by a new committed version (never
appended to, never half-visible), so a run stopped at any point and started
again ends with the same tables as one uninterrupted run. Gold tables are built from the *written* silver tables,
which cuts the lineage and lets four gold tables share one silver scan
instead of recomputing the latest-message window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import gold, silver
from freightlens.operators.gates import enforce_gates, quality_gates
from freightlens.plans.publish import publish_awb_silver, publish_counted
from freightlens.sources.schemas import RAW_SCHEMAS, mismatched_columns
from freightlens.sources.storage import read_table, table_location
from freightlens.sources.tables import catalog_database, read_raw, table_path

REPORT_SCHEMA = "layer string, table_name string, rows_written bigint"


class SchemaMismatchError(ValueError):
    """A raw input lacks a declared column or carries it with another type."""


def ingest_bronze(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Load each raw table with its declared schema into bronze, replacing earlier loads.

    Returns one row per table: table_name, rows_read, rows_written,
    columns_mismatched. A mismatched input stops the load before anything
    is written for it.
    """
    report = []
    for name in tables or list(RAW_SCHEMAS):
        declared = RAW_SCHEMAS[name]
        db = catalog_database(root)
        found = spark.read.table(f"{db}.{name}") if db else spark.read.parquet(table_path(root, name))
        bad = mismatched_columns(declared, found.schema)
        if bad:
            raise SchemaMismatchError(f"{name}: missing or mistyped columns {bad}")
        seen = Observation(f"bronze_{name}_read")
        read = read_raw(spark, root, name).observe(seen, F.count(F.lit(1)).alias("n"))
        _, written = publish_counted(spark, root, "bronze", name, read)
        report.append((name, seen.get["n"], written, len(bad)))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, columns_mismatched bigint")


def _bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_location(spark, root, "bronze", name))


def build_silver(spark: SparkSession, root: str) -> list[tuple[str, str, int]]:
    """Write silver waybills and flight utilisation, each with its expectation counts."""
    b = {n: _bronze(spark, root, n) for n in ("awb_raw", "forwarders", "commodities", "flight_schedule")}
    _, awbs = publish_awb_silver(spark, root, b["awb_raw"], b["forwarders"], b["commodities"], b["flight_schedule"])
    _, flights = publish_counted(spark, root, "silver", "flight_utilization",
                                 silver.flight_utilization(b["flight_schedule"], b["awb_raw"]),
                                 silver.utilization_expectations())
    return [("silver", "awb_enriched", awbs), ("silver", "flight_utilization", flights)]


def silver_awb(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_location(spark, root, "silver", "awb_enriched")).select(*silver.AWB_ENRICHED_COLUMNS)


def build_gold(spark: SparkSession, root: str) -> list[tuple[str, str, int]]:
    enriched = silver_awb(spark, root)
    util = read_table(spark, table_location(spark, root, "silver", "flight_utilization"))
    anchor = F.lit(enriched.agg(F.max("flight_date")).first()[0]).cast("date")
    tables = {
        "lane_monthly_summary": gold.lane_monthly_summary(enriched),
        "forwarder_performance": gold.forwarder_performance(enriched),
        "commodity_mix": gold.commodity_mix(enriched),
        "load_factor_trends": gold.load_factor_trends(util),
        "competitor_benchmark": gold.competitor_benchmark(_bronze(spark, root, "competitor_rates"), enriched, anchor),
    }
    checks = {"load_factor_trends": gold.load_factor_expectations()}
    return [("gold", name, publish_counted(spark, root, "gold", name, df, checks.get(name))[1])
            for name, df in tables.items()]


def gold_gates(spark: SparkSession, root: str) -> DataFrame:
    g = {n: read_table(spark, table_location(spark, root, "gold", n))
         for n in ("lane_monthly_summary", "forwarder_performance", "competitor_benchmark")}
    return quality_gates(silver_awb(spark, root), g["lane_monthly_summary"], g["forwarder_performance"],
                         g["competitor_benchmark"])


def medallion_build(spark: SparkSession, root: str) -> DataFrame:
    """Bronze -> silver -> gold, then the quality gates; one report row per written table."""
    bronze = ingest_bronze(spark, root).collect()
    report = [("bronze", r["table_name"], r["rows_written"]) for r in bronze]
    report += build_silver(spark, root)
    report += build_gold(spark, root)
    enforce_gates(gold_gates(spark, root))
    return spark.createDataFrame(report, REPORT_SCHEMA)

