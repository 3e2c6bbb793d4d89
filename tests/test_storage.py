"""Versioned tables: commits decide what readers see; nothing is deleted."""

from __future__ import annotations

import os
import tempfile

from freightlens.sources.storage import (commit_metrics, committed_versions, read_appended, read_table,
                                         write_table, write_version)


def _values(df):
    return sorted(r[0] for r in df.collect())


def test_replace_keeps_old_versions_and_hides_uncommitted_data(spark):
    path = tempfile.mkdtemp(prefix="table-") + "/t"
    first = write_table(spark.createDataFrame([(1,), (2,)], "v int"), path)
    second = write_table(spark.createDataFrame([(3,)], "v int"), path)
    assert _values(read_table(spark, path)) == [3]
    assert os.path.isdir(f"{path}/data/{first}") and os.path.isdir(f"{path}/data/{second}")
    # A write that stopped before its commit row: data present, never visible.
    spark.createDataFrame([(9,)], "v int").write.parquet(f"{path}/data/99999999999999999999-stopped")
    assert _values(read_table(spark, path)) == [3]
    assert [v for v, _ in committed_versions(spark, path)] == [first, second]


def test_append_table_newest_commit_per_key_wins(spark):
    path = tempfile.mkdtemp(prefix="table-") + "/log"
    write_version(spark.createDataFrame([(1,)], "v int"), path, key="0")
    write_version(spark.createDataFrame([(2,)], "v int"), path, key="1")
    write_version(spark.createDataFrame([(5,)], "v int"), path, key="1", metrics={"rows_written": 1})
    assert _values(read_appended(spark, path)) == [1, 5]
    assert commit_metrics(spark, path) == {"rows_written": 1}
