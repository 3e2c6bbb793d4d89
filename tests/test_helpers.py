"""Edge cases of the shared helpers."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from freightlens.functions.dims import bounded_broadcast
from freightlens.functions.ordering import with_position


def test_position_of_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "v double")
    assert with_position(empty, [F.col("v").desc()]).count() == 0
    one = with_position(spark.createDataFrame([(1.5,)], "v double"), [F.col("v").desc()]).collect()
    assert [(r["v"], r["position"]) for r in one] == [(1.5, 1)]


def test_broadcast_only_within_the_row_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(5000).withColumn("k", F.col("id") % 1000)
    hinted = facts.join(bounded_broadcast(small, max_rows=100), "k")
    plain = facts.join(bounded_broadcast(big, max_rows=100), "k")
    assert "broadcast" in _analyzed(hinted).lower()
    assert "broadcast" not in _analyzed(plain).lower()


def _analyzed(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    text = out.getvalue()
    return text.split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
