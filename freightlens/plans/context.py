"""Builds the shared silver inputs of a job from one table root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.anchors import MONTH_COLUMN, as_of
from freightlens.operators import gold, silver
from freightlens.plans.publish import built_once
from freightlens.sources.tables import RawTables


class FreightData:
    """Raw tables of a root plus the silver and gold frames derived from them.

    The silver frames are built and stored by the first job that needs them;
    later jobs over the same input files, in this or another session, scan the
    stored tables. A changed input is built anew. Gold frames are lazy.
    ``as_of_date`` pins the anchor; by default it is the newest flight date of
    silver waybills.
    """

    def __init__(self, spark: SparkSession, root: str, as_of_date=None):
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root)
        self.as_of_date = as_of_date

    @cached_property
    def flights(self) -> DataFrame:
        return silver.flight_schedule_clean(self.raw.flight_schedule)

    @cached_property
    def enriched(self) -> DataFrame:
        """Silver waybills, stored by month of flight."""
        r = self.raw
        rows = built_once(
            self.spark, self.root, "waybills_by_month", ["awb_raw", "forwarders", "commodities", "flight_schedule"],
            lambda: silver.awb_enriched(r.awb_raw, r.forwarders, r.commodities, r.flight_schedule), MONTH_COLUMN)
        return rows.select(*silver.AWB_ENRICHED_COLUMNS)

    @cached_property
    def utilization(self) -> DataFrame:
        r = self.raw
        return built_once(self.spark, self.root, "utilization", ["flight_schedule", "awb_raw"],
                          lambda: silver.flight_utilization(r.flight_schedule, r.awb_raw))

    @cached_property
    def anchor(self) -> Column:
        """The anchor date as a literal (resolved once, so filters on it reach the parquet scans)."""
        if self.as_of_date is not None:
            return as_of(self.enriched, "flight_date", self.as_of_date)
        return F.lit(self.enriched.agg(F.max("flight_date")).first()[0]).cast("date")

    @cached_property
    def lane_monthly(self) -> DataFrame:
        return gold.lane_monthly_summary(self.enriched)

    @cached_property
    def forwarder_performance(self) -> DataFrame:
        return gold.forwarder_performance(self.enriched)

    @cached_property
    def benchmark(self) -> DataFrame:
        return gold.competitor_benchmark(self.raw.competitor_rates, self.enriched, self.anchor)
