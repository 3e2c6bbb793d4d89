"""Text features computed by built-in Spark expressions.

``embed_texts`` maps each text to a fixed-length unit vector by signed
feature hashing of its lower-cased word tokens: each token adds +1 or -1 to
one of ``dims`` buckets, chosen by two independent hashes. Tokens are
exploded into rows and summed per (text, bucket) with ordinary aggregation
(code-generated, combined map-side), so long documents cost one row per
token and never a per-row Python call. The same function embeds queries and
documents, so their cosine similarities are comparable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMBEDDING_DIMS = 24
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SPLIT), lambda t: F.length(t) > 0)


def embed_texts(df: DataFrame, key: str, text: Column, name: str = "embedding",
                dims: int = EMBEDDING_DIMS) -> DataFrame:
    """(``key``, ``name`` ARRAY<FLOAT>) for each row of ``df``; ``key`` must be unique.

    A text without tokens (or whose buckets cancel out) gets the unit vector
    of the bucket that its key hashes to, so every vector has length 1.
    """
    keyed = df.select(F.col(key).alias("_k"), text.alias("_text"))
    toks = keyed.select("_k", F.explode(tokens(F.col("_text"))).alias("_t"))
    sign = F.when(F.pmod(F.xxhash64(F.lit("sign"), F.col("_t")), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    sums = (
        toks.select("_k", F.pmod(F.xxhash64("_t"), F.lit(dims)).cast("int").alias("_b"), sign.alias("_s"))
        .groupBy("_k", "_b")
        .agg(F.sum("_s").alias("_v"))
        .groupBy("_k")
        .agg(F.map_from_entries(F.collect_list(F.struct("_b", "_v"))).alias("_m"))
    )
    raw = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    norm = F.sqrt(F.aggregate(F.col("_raw"), F.lit(0.0), lambda acc, x: acc + x * x))
    slot = F.pmod(F.xxhash64(F.col("_k")), F.lit(dims))
    basis = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda i: F.when(i == slot, 1.0).otherwise(0.0))
    unit = F.transform(F.col("_raw"), lambda x: x / norm)
    return (
        keyed.select("_k").join(sums, "_k", "left")
        .withColumn("_raw", raw)
        .select(F.col("_k").alias(key), F.when(norm > 0, unit).otherwise(basis).cast("array<float>").alias(name))
    )


def excerpt(text: str | Column, n: int = 400) -> Column:
    """The first ``n`` characters (not bytes); NULL stays NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.substring(c, 1, n)
