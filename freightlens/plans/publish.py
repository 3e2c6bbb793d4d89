"""Writing job results as tables: replace, record counts with the commit, read back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import silver
from freightlens.operators.expectations import Expectation, enforce, observed
from freightlens.sources.storage import commit_metrics, read_version, table_location, version_of, write_version
from freightlens.sources.tables import input_identity

#: Raised when the columns or rules of shared silver tables change, so that tables built before are not read.
SHARED_LAYOUT = "2"
EXPECTATION_SCHEMA = "expectation string, action string, passed bigint, failed bigint"


def publish_counted(spark: SparkSession, root: str, layer: str, name: str, df: DataFrame,
                    checks: list[Expectation] | None = None) -> tuple[DataFrame, int]:
    """Replace table ``layer/name`` with ``df``; return the written table and its row count.

    The row count and, with ``checks``, the passed/failed counts of each
    check come from the same write (no second pass over the data) and are
    stored with the version's commit; ``drop`` checks also remove failing
    rows (counts are taken before the drop).
    """
    path = table_location(spark, root, layer, name)
    checks = checks or []
    df, evaluated = observed(df, checks, f"{layer}_{name}")
    written = Observation(f"{layer}_{name}_written")
    kept = enforce(df, checks).observe(written, F.count(F.lit(1)).alias("rows"))

    def facts() -> dict:
        m = evaluated.get
        return {
            "rows_written": written.get["rows"],
            "expectations": [[e.name, e.action, m["rows"] - m[e.name], m[e.name]] for e in checks],
        }

    version = write_version(kept, path, metrics=facts)
    return read_version(spark, path, version), written.get["rows"]


def publish(spark: SparkSession, root: str, layer: str, name: str, df: DataFrame,
            checks: list[Expectation] | None = None) -> DataFrame:
    """Replace table ``layer/name`` with ``df`` and return the written table."""
    return publish_counted(spark, root, layer, name, df, checks)[0]


def built_once(spark: SparkSession, root: str, name: str, inputs: list[str], build: Callable[[], DataFrame],
               partition_by: str | None = None) -> DataFrame:
    """The silver table ``shared/name`` for the current files of the raw tables ``inputs``.

    Built and committed by the first caller and read by all later ones; the
    commit names the input files, so a replaced file leads to a new build.
    """
    path = table_location(spark, root, "shared", name)
    identity = f"{SHARED_LAYOUT}-{input_identity(spark, root, inputs)}"
    version = version_of(spark, path, identity)
    if version is None:
        rows = build()
        version = write_version(rows.hint("rebalance", partition_by) if partition_by else rows, path, identity,
                                partition_by=partition_by)
    return read_version(spark, path, version)


def expectation_counts(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Passed and failed counts of the checks recorded with the current version of a table."""
    rows = commit_metrics(spark, table_location(spark, root, layer, name)).get("expectations", [])
    return spark.createDataFrame([tuple(r) for r in rows], EXPECTATION_SCHEMA)


def publish_awb_silver(spark: SparkSession, root: str, awb_raw: DataFrame, forwarders: DataFrame,
                       commodities: DataFrame, flight_schedule: DataFrame) -> tuple[DataFrame, int]:
    """Write silver waybills (latest valid message per AWB, with merge columns) with the counts
    of their expectations, evaluated before the drop; returns the written table and its rows."""
    rows = silver.awb_enriched_unfiltered(awb_raw, forwarders, commodities, flight_schedule)
    rows = rows.select(*silver.AWB_ENRICHED_COLUMNS, *silver.MERGE_COLUMNS)
    return publish_counted(spark, root, "silver", "awb_enriched", rows, silver.awb_expectations())
