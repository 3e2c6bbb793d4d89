"""Structured Streaming versions of the incremental jobs.

Each stream keeps its per-key state in Spark's state store (checkpointed)
and hands the keys it updated in a micro-batch to ``foreachBatch``, which
writes them to a Parquet table partitioned by batch id. A batch repeated
after a restart replaces its partition, so rows are never doubled. The
current table is the newest row per key.
"""
