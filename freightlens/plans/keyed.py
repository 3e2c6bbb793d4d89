"""Loading tables that declare a key: a table whose key is violated keeps its earlier contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.plans.publish import publish_counted
from freightlens.sources.tables import read_raw

TABLE_KEYS = {"knowledge_base": "doc_id", "rfq_inbox": "rfq_id", "commodities": "commodity_code", "quote_submissions": "quote_id"}
REPORT_SCHEMA = ("table_name string, key_column string, rows_read long, null_keys long, conflicting_keys long, loaded boolean, "
                 "rows_loaded long")


class KeyViolationError(ValueError):
    """Raised after all tables were tried when at least one was refused; ``report`` has a row per table."""

    def __init__(self, report: list[tuple]):
        self.report = report
        refused = [f"{table} ({key})" for table, key, *_, loaded, _ in report if not loaded]
        super().__init__("tables with null or ambiguous keys were not loaded: " + ", ".join(refused))


def load_with_keys(spark: SparkSession, root: str, keys: dict[str, str] | None = None) -> DataFrame:
    """Load each table whose key holds, identical rows once; report every table, then fail if any was refused."""
    report = []
    for table, key in (keys or TABLE_KEYS).items():
        rows = read_raw(spark, root, table)
        read, missing = rows.agg(F.count(F.lit(1)), F.count_if(F.col(key).isNull())).first()
        distinct = rows.distinct()
        conflicts = distinct.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").count()
        sound = not missing and not conflicts
        loaded = publish_counted(spark, root, "keyed", table, distinct)[1] if sound else 0
        report.append((table, key, read, missing, conflicts, sound, loaded))
    if not all(sound for *_, sound, _ in report):
        raise KeyViolationError(report)
    return spark.createDataFrame(report, REPORT_SCHEMA)
