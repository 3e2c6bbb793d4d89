"""Named data-quality expectations on a DataFrame.

An expectation is a boolean column plus an action: ``drop`` removes failing
rows, ``warn`` keeps them; both count failures. A NULL predicate counts as a
failure. Counts come from one aggregate over the checked rows
(``expectation_report``) or, during a table write, from ``Dataset.observe``
metrics collected by the same job that writes the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: Column
    action: str = "warn"  # "warn" keeps failing rows, "drop" removes them

    def holds(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def enforce(df: DataFrame, expectations: list[Expectation]) -> DataFrame:
    """Rows of ``df`` that pass every ``drop`` expectation."""
    keep = F.lit(True)
    for e in expectations:
        if e.action == "drop":
            keep = keep & e.holds()
    return df.filter(keep)


def expectation_report(df: DataFrame, expectations: list[Expectation]) -> DataFrame:
    """One row per expectation: expectation, action, passed, failed (one pass over ``df``)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~e.holds()).alias(f"_f{i}") for i, e in enumerate(expectations)]
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(e.name).alias("expectation"),
            F.lit(e.action).alias("action"),
            (F.col("_rows") - F.col(f"_f{i}")).alias("passed"),
            F.col(f"_f{i}").alias("failed"),
        )
        for i, e in enumerate(expectations)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def observed(df: DataFrame, expectations: list[Expectation], name: str) -> tuple[DataFrame, Observation]:
    """``df`` instrumented so the next action also yields failure counts.

    Read the counts with ``observation.get`` after the action (for instance a
    table write) has finished.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~e.holds()).alias(e.name) for e in expectations]
    return df.observe(obs, *metrics), obs
