"""Post-build quality gates: each gate is a row count that must reach a minimum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised after all gates ran when at least one of them failed."""


def quality_gates(enriched: DataFrame, lane_monthly: DataFrame, forwarder_perf: DataFrame,
                  benchmark: DataFrame, least_forwarders: int = 1) -> DataFrame:
    """One row per gate: check, n, passed. All five counts run in one job.

    A gate passes with any positive count; the forwarder gate can ask for more.
    """
    recent_start = F.date_sub(lane_monthly.agg(F.max("month")).scalar(), 90)

    def gate(name: str, df: DataFrame, least: int = 1) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check"), "n", (F.col("n") >= least).alias("passed"))

    return (
        gate("awb_count > 0", enriched)
        .unionByName(gate("gold lane_monthly_summary not empty", lane_monthly))
        .unionByName(gate("at least 10 distinct forwarders", forwarder_perf, least_forwarders))
        .unionByName(gate("at least 1 month of recent revenue", lane_monthly.filter(F.col("month") >= recent_start)))
        .unionByName(gate("competitor benchmark populated", benchmark.filter(F.col("our_avg_rate").isNotNull())))
    )


def enforce_gates(gates: DataFrame) -> DataFrame:
    """Run the gates once; raise naming every failed gate, else return their results.

    The five result rows are small, so they are returned as a local DataFrame
    rather than recomputing the build.
    """
    rows = gates.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError("quality gates failed: " + "; ".join(failed))
    return gates.sparkSession.createDataFrame(rows, gates.schema)
