"""Tables that streams keep up to date: one Parquet partition per micro-batch.

Each micro-batch writes the rows it changed to its own partition. A batch that is
repeated after a stop replaces its partition, so nothing is doubled. Readers take
the row of the newest batch for each key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


def write_batch(changed: DataFrame, batch_id: int, path: str) -> None:
    rows = changed.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    rows.write.partitionBy(BATCH_COLUMN).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def newest_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row per key, with the columns of ``schema``; empty before the first batch."""
    try:
        rows = spark.read.schema(f"{schema}, {BATCH_COLUMN} long").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    columns = [c for c in rows.columns if c != BATCH_COLUMN]
    rest = [c for c in columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *rest)).alias("_row"))
    return newest.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])
