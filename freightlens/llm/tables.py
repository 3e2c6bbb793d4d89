"""Reading the text tables of a folder and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from freightlens.sources.storage import shared_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet into the shared folder and read back.

    Cuts lineage, so a lost executor costs a reread and never the work
    before it, and several readers share one computation.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
