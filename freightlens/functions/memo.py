"""Per-session memory of small facts derived from input tables.

Some facts cost a Spark job but never change while the inputs stay the same:
whether a dimension table fits the broadcast bound, or the newest flight
date of silver waybills. They are remembered per Spark application, keyed on
the semantic hash of the input plans and their file lists, so a session that
runs many reports over the same tables resolves them once. A new file, a
removed file or another path gives a new key.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

_REMEMBERED: dict[tuple, Any] = {}


def remembered(tag: str, frames: list[DataFrame], compute: Callable[[], Any]) -> Any:
    spark = frames[0].sparkSession
    key = (
        spark.sparkContext.applicationId,
        tag,
        tuple(f.semanticHash() for f in frames),
        tuple(tuple(sorted(f.inputFiles())) for f in frames),
    )
    if key not in _REMEMBERED:
        _REMEMBERED[key] = compute()
    return _REMEMBERED[key]
