"""Reading raw tables from a folder of parquet files or from a catalog database.

A *table root* is either a folder holding one ``<name>.parquet`` file (or
folder) per raw table, or ``catalog:<database>`` naming a database whose
tables carry the raw table names. Parquet reads apply the declared schema,
so column pruning and filter pushdown reach the scan and types never drift
with the data; catalog tables are checked against it and rejected when a
declared column is missing or typed differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.sources.schemas import READABLE_SCHEMAS, mismatched_columns


CATALOG_PREFIX = "catalog:"


def catalog_database(root: str) -> str | None:
    return root[len(CATALOG_PREFIX):] if root.startswith(CATALOG_PREFIX) else None


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _declared_columns(df: DataFrame, name: str) -> DataFrame:
    declared = READABLE_SCHEMAS[name]
    bad = mismatched_columns(declared, df.schema)
    if bad:
        raise ValueError(f"{name}: missing or mistyped columns {bad}")
    return df.select(*declared.fieldNames())


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table under ``root`` read with its declared schema."""
    db = catalog_database(root)
    if db is not None:
        return _declared_columns(spark.read.table(f"{db}.{name}"), name)
    return spark.read.schema(READABLE_SCHEMAS[name]).parquet(table_path(root, name))


def input_identity(spark: SparkSession, root: str, names: list[str]) -> str:
    """A text that changes when a file of the named tables is added, removed or replaced.

    A Spark job reduces each file's path, length and modification time to one
    hash per table; file contents are not read.
    """
    parts = []
    for name in names:
        db = catalog_database(root)
        paths = spark.read.table(f"{db}.{name}").inputFiles() if db else [table_path(root, name)]
        if not paths:
            parts.append("empty")
            continue
        files = spark.read.format("binaryFile").load(paths).select(
            F.xxhash64("path", "length", "modificationTime").alias("h"))
        found = files.agg(F.count("h").alias("n"), F.bit_xor("h").alias("h")).first()
        parts.append(f"{found['n']}-{(found['h'] or 0) & (2**64 - 1):016x}")
    return "/".join(parts)


def read_raw_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw table (a parquet file or a folder of them) read as a file stream."""
    db = catalog_database(root)
    if db is not None:
        return _declared_columns(spark.readStream.table(f"{db}.{name}"), name)
    reader = spark.readStream.schema(READABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob (here one that matches exactly this name) accepts a single file as well as a folder.
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")


class RawTables:
    """Lazy accessor for the raw tables of one table root.

    ``tables.awb_raw`` returns the DataFrame of ``awb_raw``; nothing is read
    until an action runs, and each attribute is built once per instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in READABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]
