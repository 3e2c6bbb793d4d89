"""Session settings sized from the data a deployment reads.

``scale_conf`` turns the total size of the raw tables and the cluster's task
slots into Spark settings: enough shuffle partitions that the largest
shuffle (waybills by AWB number) starts near 256 MB per partition and
adaptive execution coalesces from there; 256 MB input splits; skew-join
splitting for hot keys; a 64 MB broadcast threshold for sides that prove
small at run time; and the RocksDB state store, because stream state grows
with the number of distinct keys (AWB numbers, RFQs).
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

PARTITION_BYTES = 256 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    # Parquet expands several-fold in shuffle blocks; size partitions on the decoded volume.
    decoded = input_bytes * 4
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(2 * total_cores, math.ceil(decoded / PARTITION_BYTES)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str, input_bytes: int, total_cores: int, master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**scale_conf(input_bytes, total_cores), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
