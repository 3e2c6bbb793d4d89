"""The nightly job: newly arrived waybill messages reach silver and gold, month by month.

The tables that grow with history are kept by month. A run finds the months that its
messages touch, computes those anew and commits them; all other months stay as they were
stored. Applying the same messages again finds nothing changed. Tables without a month
are small and replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.anchors import MONTH_COLUMN
from freightlens.functions.columns import month_start
from freightlens.operators import gold, silver
from freightlens.operators.gates import enforce_gates, quality_gates
from freightlens.plans.publish import publish
from freightlens.sources.storage import commit_keys, committed_versions, new_version, table_location
from freightlens.sources.tables import RawTables

#: In place of a folder, for a month that has no rows any more.
NO_ROWS = "no-rows"
MONTHLY_GOLD = ["lane_monthly_summary", "load_factor_trends"]


class MonthlyTable:
    """A table of which single months can be replaced; a commit makes all months of a run visible at once."""

    def __init__(self, spark: SparkSession, root: str, state: str, name: str):
        self.spark, self.path = spark, table_location(spark, root, f"nightly/{state}", name)

    def _folders(self) -> dict[str, str]:
        return {month: v for v, month in committed_versions(self.spark, self.path) if month}

    def replace(self, rows: DataFrame, month: Column, months: list[str] | None = None) -> None:
        """Store ``rows``; of ``months`` (all, by default) those without a row become empty."""
        version = new_version()
        folder = f"{self.path}/data/{version}"
        part = F.coalesce(F.date_format(month, "yyyy-MM"), F.lit("unknown"))
        rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        written = {r["part"] for r in rows.sparkSession.read.schema(f"{rows.schema.toDDL()}, part string").parquet(folder)
                   .select("part").distinct().collect()}
        keys = {m: f"{version}/part={m}" for m in written} | {m: f"{version}/{NO_ROWS}" for m in set(months or []) - written}
        if not self._folders() and not keys:
            keys = {"unknown": f"{version}/{NO_ROWS}"}
        commit_keys(self.spark, self.path, keys)

    def read(self, schema, months: list[str] | None = None) -> DataFrame:
        folders = [f"{self.path}/data/{v}" for m, v in sorted(self._folders().items()) if not v.endswith(NO_ROWS) and (months is None or m in months)]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)


def _month_names(dates: DataFrame) -> list[str]:
    """The distinct months in a column of dates, a few hundred at most."""
    month = F.coalesce(F.date_format(dates.columns[0], "yyyy-MM"), F.lit("unknown"))
    return sorted(r[0] for r in dates.select(month).distinct().collect())


class NightlyTables:
    """Silver and gold tables of one ``state`` (a name chosen by the caller), kept up to date batch by batch."""

    def __init__(self, spark: SparkSession, root: str, state: str):
        self.spark, self.root, self.raw, self.state = spark, root, RawTables(spark, root), state
        self.awbs, self.flights, self.lanes, self.loads = (
            MonthlyTable(spark, root, state, n) for n in ("awb_enriched", "flight_utilization", *MONTHLY_GOLD))
        latest = silver.awb_latest(*self._sources(self.raw.awb_raw))
        self.awb_schema = latest.schema
        self.flight_schema = silver.flight_utilization(self.raw.flight_schedule, self.raw.awb_raw).schema
        visible = latest.select(*silver.AWB_ENRICHED_COLUMNS)
        self.gold_schemas = {"lane_monthly_summary": gold.lane_monthly_summary(visible).schema,
                             "load_factor_trends": gold.load_factor_trends(self.spark.createDataFrame([], self.flight_schema)).schema}

    def _sources(self, messages: DataFrame) -> tuple[DataFrame, ...]:
        return messages, self.raw.forwarders, self.raw.commodities, self.raw.flight_schedule

    def waybills(self, months: list[str] | None = None) -> DataFrame:
        """Silver waybills: the latest message of each, where it is valid."""
        return self.awbs.read(self.awb_schema, months).filter("valid").select(*silver.AWB_ENRICHED_COLUMNS)

    def gold_table(self, name: str) -> DataFrame:
        return {"lane_monthly_summary": self.lanes, "load_factor_trends": self.loads}[name].read(self.gold_schemas[name])

    def start(self, messages: DataFrame) -> None:
        """All tables from the ``messages`` that have arrived so far."""
        self.awbs.replace(silver.awb_latest(*self._sources(messages)), F.col("flight_date"))
        self.flights.replace(silver.flight_utilization(self.raw.flight_schedule, messages), F.col("flight_date"))
        self.lanes.replace(gold.lane_monthly_summary(self.waybills()), F.col("month"))
        self.loads.replace(gold.load_factor_trends(self.flights.read(self.flight_schema)), F.col("month"))
        self._whole_tables()

    def apply(self, batch: DataFrame, messages: DataFrame) -> dict[str, list[str]]:
        """Bring all tables up to date with ``batch``; returns the months of each monthly gold table that it touched.

        ``messages`` are all that have arrived, the batch included: the totals of a
        flight are counted anew from them, so a batch applied twice isn't counted twice.
        """
        touched = {"lane_monthly_summary": self._merge_waybills(batch), "load_factor_trends": self._recount_flights(batch, messages)}
        if months := touched["lane_monthly_summary"]:
            self.lanes.replace(gold.lane_monthly_summary(self.waybills(months)), F.col("month"), months)
        if months := touched["load_factor_trends"]:
            self.loads.replace(gold.load_factor_trends(self.flights.read(self.flight_schema, months)), F.col("month"), months)
        benchmark = self._whole_tables()
        enforce_gates(quality_gates(self.waybills(), self.gold_table("lane_monthly_summary"), self.forwarders, benchmark))
        return touched

    def _merge_waybills(self, batch: DataFrame) -> list[str]:
        """Merge by waybill number, the latest message winning; the months in which a valid waybill changed."""
        new = silver.awb_latest(*self._sources(batch))
        stored = self.awbs.read(self.awb_schema)
        old = stored.join(new.select("awb_number"), "awb_number", "left_semi")
        newest = Window.partitionBy("awb_number").orderBy(F.desc("ingested_at"), F.desc("message_hash"), "arrived")
        both = old.withColumn("arrived", F.lit(0)).unionByName(new.withColumn("arrived", F.lit(1)))
        last = both.withColumns({"place": F.row_number().over(newest), "before": F.max(F.when(F.col("arrived") == 0, F.struct(
            "flight_date", "valid", "message_hash"))).over(Window.partitionBy("awb_number"))})
        last = publish(self.spark, self.root, f"nightly/{self.state}", "changes", last.filter("place = 1 AND arrived = 1").drop("place", "arrived"))
        rewritten = _month_names(last.select("flight_date").union(last.filter("before IS NOT NULL").select("before.flight_date")))
        if not rewritten:
            return []
        # A message sent again unchanged is newer, but the waybill stays as it was.
        same = F.coalesce(F.col("before.message_hash") == F.col("message_hash"), F.lit(False))
        changed = last.filter(~same)
        months = _month_names(changed.filter("valid").select("flight_date").union(
            changed.filter("before.valid").select("before.flight_date")))
        kept = self.awbs.read(self.awb_schema, rewritten).join(last.select("awb_number"), "awb_number", "left_anti")
        self.awbs.replace(kept.unionByName(last.drop("before")), F.col("flight_date"), rewritten)
        return months

    def _recount_flights(self, batch: DataFrame, messages: DataFrame) -> list[str]:
        """Count the batch's operated flights anew; the months they flew in."""
        named = batch.select("flight_id").distinct()
        schedule = self.raw.flight_schedule.join(named, "flight_id", "left_semi")
        counted = silver.flight_utilization(schedule, messages.join(named, "flight_id", "left_semi"))
        counted = publish(self.spark, self.root, f"nightly/{self.state}", "recounted", counted)
        months = _month_names(counted.select("flight_date"))
        if months:
            kept = self.flights.read(self.flight_schema, months).join(counted.select("flight_id"), "flight_id", "left_anti")
            self.flights.replace(kept.unionByName(counted), F.col("flight_date"), months)
        return months

    def _whole_tables(self) -> DataFrame:
        """Replace the gold tables that have no month of their own; returns the competitor benchmark."""
        enriched = self.waybills()
        anchor = F.lit(enriched.agg(F.max("flight_date")).first()[0]).cast("date")
        layer = f"nightly/{self.state}"
        self.forwarders = publish(self.spark, self.root, layer, "forwarder_performance", gold.forwarder_performance(enriched))
        publish(self.spark, self.root, layer, "commodity_mix", gold.commodity_mix(enriched))
        return publish(self.spark, self.root, layer, "competitor_benchmark",
                       gold.competitor_benchmark(self.raw.competitor_rates, enriched, anchor))

    def report(self, touched: dict[str, list[str]]) -> DataFrame:
        """Rows and revenue per monthly gold table and month, and whether the last batch touched it."""
        def months(name: str, revenue: str) -> DataFrame:
            refreshed = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("unknown")).isin(touched[name])
            return self.gold_table(name).groupBy("month").agg(F.count(F.lit(1)).alias("row_count"), F.sum(revenue).alias("revenue_gbp")).select(
                F.lit(name).alias("gold_table"), "month", "row_count", "revenue_gbp", refreshed.alias("refreshed"))

        return months("lane_monthly_summary", "revenue_gbp").unionByName(months("load_factor_trends", "total_revenue_gbp"))
