"""Tables the operational side maintains: quotes, RFQ status, snapshots, quote drafts.

Each writer is idempotent: replaying the same input leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import inbox
from freightlens.sources.storage import read_appended, read_table, table_location, write_table, write_version
from freightlens.sources.tables import read_raw

OPS_COMMODITY_COLUMNS = ["commodity_code", "commodity_name", "handling_tier", "rate_multiplier", "temp_controlled"]


def publish_operational(spark: SparkSession, root: str) -> DataFrame:
    """Replace the operational snapshots of the inbox and the commodity table."""
    rfqs = read_raw(spark, root, "rfq_inbox")
    com = read_raw(spark, root, "commodities").select(
        "commodity_code", "commodity_name", "handling_tier", F.col("rate_multiplier").cast("double"),
        "temp_controlled")
    out = []
    for name, df in (("ops_rfq_inbox", rfqs), ("ops_commodities", com)):
        path = table_location(spark, root, "ops", name)
        write_table(df, path)
        out.append((name, read_table(spark, path).count()))
    return spark.createDataFrame(out, "table_name string, rows_written bigint")


def append_new_quotes(spark: SparkSession, captured: DataFrame, path: str) -> DataFrame:
    """Append captured quotes whose quote_id is not yet stored; returns the whole quotes table.

    Each capture adds one committed version holding only new quote ids, so
    replaying the same submissions adds nothing.
    """
    stored = read_appended(spark, path)
    new = captured if stored is None else captured.join(stored.select("quote_id"), "quote_id", "left_anti")
    write_version(new, path)
    return read_appended(spark, path)


def capture_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Record submitted quotes once each in the quotes table; returns the table."""
    captured = inbox.capture_quotes(read_raw(spark, root, "quote_submissions"), read_raw(spark, root, "rfq_inbox"))
    return append_new_quotes(spark, captured, table_location(spark, root, "ops", "quotes"))


def apply_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Write the inbox status table after quotes (full replace) and return it."""
    status = inbox.apply_quotes(read_raw(spark, root, "rfq_inbox"), read_raw(spark, root, "quote_submissions"))
    path = table_location(spark, root, "ops", "rfq_status")
    write_table(status, path)
    return read_table(spark, path)
