"""Handling-rule documents: tags, index sync and refresh, similar documents, fallback rules.

The rules relevant to a request are found in ``operators/relevance.py``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.text import embed_texts, excerpt
from freightlens.operators.neighbours import cosine_knn_self

DOC_COLUMNS = ["doc_id", "category", "title", "content"]
FALLBACK_CATEGORIES = ["special_cargo", "pricing_strategy", "lanes"]


def kb_tags(knowledge_base: DataFrame) -> DataFrame:
    """Documents carrying each exact tag (a tag repeated in one document counts once)."""
    tags = knowledge_base.select("doc_id", F.explode(F.array_distinct("tags")).alias("tag"))
    return tags.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("doc_count"))


def _changes(knowledge_base: DataFrame, index: DataFrame) -> DataFrame:
    cur = knowledge_base.select(*[F.col(c).alias(f"k_{c}") for c in DOC_COLUMNS])
    old = index.select(*[F.col(c).alias(f"i_{c}") for c in DOC_COLUMNS], "embedding", "synced_at")
    j = cur.join(old, F.col("k_doc_id") == F.col("i_doc_id"), "full_outer")
    same = F.lit(True)
    for c in ("title", "content", "category"):
        same = same & F.col(f"k_{c}").eqNullSafe(F.col(f"i_{c}"))
    change = (
        F.when(F.col("i_doc_id").isNull(), "insert")
        .when(F.col("k_doc_id").isNull(), "delete")
        .when(same, "unchanged")
        .otherwise("update")
    )
    return j.withColumn("doc_id", F.coalesce("k_doc_id", "i_doc_id")).withColumn("change", change)


def kb_sync(knowledge_base: DataFrame, index: DataFrame) -> DataFrame:
    """Per doc_id in either side: insert, update, delete or unchanged."""
    return _changes(knowledge_base, index).select("doc_id", "change")


def document_embeddings(docs: DataFrame, name: str = "embedding") -> DataFrame:
    """(doc_id, embedding) from each document's title and content."""
    return embed_texts(docs, "doc_id", F.concat_ws(" ", F.col("title"), F.col("content")), name)


def kb_index_refresh(knowledge_base: DataFrame, index: DataFrame) -> DataFrame:
    """New index state: current documents, stored vectors kept unless the text changed.

    Only inserted and updated documents are embedded again.
    """
    c = _changes(knowledge_base, index).filter(F.col("change") != "delete")
    changed = c.filter(F.col("change").isin("insert", "update")).select(
        "doc_id", F.col("k_title").alias("title"), F.col("k_content").alias("content"))
    fresh = document_embeddings(changed, "_fresh")
    is_fresh = F.col("change").isin("insert", "update")
    return c.join(fresh, "doc_id", "left").select(
        "doc_id",
        F.col("k_category").alias("category"),
        F.col("k_title").alias("title"),
        F.col("k_content").alias("content"),
        F.when(is_fresh, F.col("_fresh")).otherwise(F.col("embedding")).alias("embedding"),
        F.when(is_fresh, F.current_timestamp()).otherwise(F.col("synced_at")).alias("synced_at"),
    )


def similar_documents(index: DataFrame, k: int = 4) -> DataFrame:
    """For every indexed document, its ``k`` nearest other documents by stored embedding."""
    docs = index.select("doc_id", F.col("embedding").alias("vec"))
    return cosine_knn_self(docs, k).select(
        F.col("qid").alias("doc_id"), "rank", F.col("doc_id").alias("neighbour_id"), "score")


def rules_retrieval_fallback(knowledge_base: DataFrame, n: int = 4) -> DataFrame:
    """The fixed fallback set: the first ``n`` documents (by doc_id) of the fallback categories."""
    rows = (
        knowledge_base.filter(F.col("category").isin(FALLBACK_CATEGORIES))
        .orderBy("doc_id")
        .limit(n)
    )
    w = Window.orderBy("doc_id")
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "title", "category",
                       excerpt("content").alias("excerpt"))


# The same results stated as DuckDB SQL; the test suite compares the operators with it.

KB_TAGS_SQL = """
SELECT tag, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, unnest(tags) AS tag FROM knowledge_base) WHERE tag IS NOT NULL GROUP BY tag
"""

KB_SYNC_SQL = """
SELECT coalesce(k.doc_id, i.doc_id) AS doc_id,
       CASE WHEN i.doc_id IS NULL THEN 'insert' WHEN k.doc_id IS NULL THEN 'delete'
            WHEN k.title IS NOT DISTINCT FROM i.title AND k.content IS NOT DISTINCT FROM i.content
             AND k.category IS NOT DISTINCT FROM i.category THEN 'unchanged'
            ELSE 'update' END AS change
FROM knowledge_base k FULL OUTER JOIN kb_index i ON k.doc_id = i.doc_id
"""

RULES_RETRIEVAL_FALLBACK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS rank, doc_id, title, category,
       substring(content, 1, 400) AS excerpt
FROM (SELECT * FROM knowledge_base WHERE category IN ('special_cargo', 'pricing_strategy', 'lanes')
      ORDER BY doc_id LIMIT 4)
"""

SIMILAR_DOCUMENTS_SQL = """
WITH d AS (SELECT doc_id, CAST(embedding AS DOUBLE[]) AS v FROM kb_index
           WHERE embedding IS NOT NULL AND list_dot_product(CAST(embedding AS DOUBLE[]),
                                                            CAST(embedding AS DOUBLE[])) > 0),
p AS (
  SELECT a.doc_id, b.doc_id AS neighbour_id,
         list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS score
  FROM d a JOIN d b ON a.doc_id <> b.doc_id AND len(a.v) = len(b.v)),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, neighbour_id ASC) AS rank FROM p)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, neighbour_id, score FROM r WHERE rank <= 4
"""
