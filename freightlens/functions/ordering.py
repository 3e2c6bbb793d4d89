"""Global 1-based positions without funnelling rows through one task.

``Window.orderBy`` with no partition moves every row into a single task.
``with_position`` instead range-partitions the rows on the sort keys, numbers
rows inside each partition, and adds the row counts of all earlier
partitions (one small aggregate, one row per partition). The numbered rows
are checkpointed, so partition sizes and result come from the same ranges,
and the number of ranges follows the row count (about ``ROWS_PER_RANGE`` rows
each) rather than the cluster size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.lineage import cut

ROWS_PER_RANGE = 1_000_000


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` (a total order)."""
    rows = cut(df)
    parts = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_RANGE)))
    # The numbered rows are kept: ranges come from a sample of the rows, so computing them
    # once for the sizes and once more for the result could cut them at different places.
    ranged = cut(
        rows.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id = (partition id << 33) + row index in the partition.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )
