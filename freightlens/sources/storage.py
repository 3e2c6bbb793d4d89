"""Where jobs write tables, and how.

Written tables live under one *warehouse* folder. It is taken from the
session setting ``spark.freightlens.warehouse`` when present; otherwise it is
a ``freightlens`` folder inside the shared folder the cluster names in
``spark.checkpoint.dir``. On a local master with neither set, a fresh
temporary folder is used (tests and laptops only); on a cluster the job
stops and asks for the setting instead of writing to a machine-local disk.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version string, key string, metrics string"
WAREHOUSE_CONF = "spark.freightlens.warehouse"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only where unset."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="freightlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/freightlens"


def dataset_key(root: str) -> str:
    """A folder name for the tables built from one table root.

    Tables built from different roots never share a folder, so a quotes
    table appended from one set of inputs never mixes with another's.
    """
    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", root.rstrip("/").split("/")[-1].split(":")[-1]) or "root"
    return f"{tail}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:10]}"


def table_location(spark: SparkSession, root: str, layer: str, name: str) -> str:
    return f"{warehouse_dir(spark)}/{dataset_key(root)}/{layer}/{name}"


def new_version() -> str:
    """A version id that sorts after every earlier one (driver clock, then a random tag)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit rows of a table, or None; looks first, because Spark logs each failed read as an error."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/commits")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits")
    except AnalysisException:
        return None


def commit_version(spark: SparkSession, path: str, version: str, key: str | None = None,
                   metrics: dict | None = None) -> None:
    """Append the commit row that makes ``path/data/<version>`` visible to readers."""
    row = spark.range(1).select(
        F.lit(version).alias("version"),
        F.lit(key).cast("string").alias("key"),
        F.lit(json.dumps(metrics or {}, sort_keys=True)).alias("metrics"),
    )
    row.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def commit_keys(spark: SparkSession, path: str, versions: dict[str, str]) -> None:
    """Make the newest version of several keys visible in one commit."""
    rows = [(version, key, "{}") for key, version in versions.items()]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def write_version(df: DataFrame, path: str, key: str | None = None, metrics=None,
                  partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``, then commit it.

    Data goes to ``path/data/<version>``; only after that write succeeds is a
    commit row (version, key, metrics as JSON) appended to ``path/commits``.
    Readers see committed versions only, so a stopped write is never
    visible, and nothing already written is removed. ``metrics`` is a dict,
    or a callable returning one once the data is written (for instance
    observation results of the write itself).
    """
    version, spark = new_version(), df.sparkSession
    folder = f"{path}/data/{version}"
    writer = df.write.mode("errorifexists").format("parquet")
    (writer.partitionBy(partition_by) if partition_by else writer).save(folder)
    if partition_by and not spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).select("path").head(1):
        df.limit(0).write.mode("append").parquet(folder)  # without a partition no file would hold the schema
    commit_version(df.sparkSession, path, version, key, metrics() if callable(metrics) else metrics)
    return version


def commit_metrics(spark: SparkSession, path: str, version: str | None = None) -> dict:
    """The metrics recorded with a committed version (default: the current one)."""
    commits = _commits(spark, path)
    if commits is None:
        raise FileNotFoundError(f"no committed table at {path}")
    if version is None:
        version = commits.agg(F.max("version")).first()[0]
    row = commits.filter(F.col("version") == version).select("metrics").first()
    return json.loads(row["metrics"]) if row and row["metrics"] else {}


def committed_versions(spark: SparkSession, path: str) -> list[tuple[str, str | None]]:
    """(version, key) of every committed version, newest last (one row per commit; small)."""
    commits = _commits(spark, path)
    if commits is None:
        return []
    return sorted((r["version"], r["key"]) for r in commits.collect())


def version_of(spark: SparkSession, path: str, key: str) -> str | None:
    """The newest version committed under ``key``, if any."""
    commits = _commits(spark, path)
    return None if commits is None else commits.filter(F.col("key") == key).agg(F.max("version")).first()[0]


def write_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df``: a new committed version becomes current."""
    return write_version(df, path)


def read_version(spark: SparkSession, path: str, version: str) -> DataFrame:
    """One committed version of the table at ``path`` (as returned by ``write_table``)."""
    return spark.read.parquet(f"{path}/data/{version}")


def table_exists(spark: SparkSession, path: str) -> bool:
    return _commits(spark, path) is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current (newest committed) version of the table at ``path``."""
    commits = _commits(spark, path)
    latest = commits.agg(F.max("version")).first()[0] if commits is not None else None
    if latest is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(f"{path}/data/{latest}")


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """Every committed version of an append-only table, as one DataFrame (None when empty).

    Versions written under the same key replace each other: the newest
    commit of a key wins (a batch written again after a stop).
    """
    newest: dict[str, str] = {}
    for version, key in committed_versions(spark, path):
        newest[key if key is not None else version] = version
    if not newest:
        return None
    return spark.read.parquet(*[f"{path}/data/{v}" for v in sorted(newest.values())])
