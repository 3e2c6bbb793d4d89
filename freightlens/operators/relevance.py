"""Which handling rules matter to a request: words weighted by rarity.

A rule document is relevant when it names the request's lane, its commodity (code
or name), or speaks of handling, rates and pricing. Rare words count more than
common ones, and repetition within a document counts less each time (BM25). Exact
words are matched through a table of (word, document) rows, so a request meets only
the documents that share a word with it.

The general words are the same for every request. Their score belongs to the
document and is computed once; only its best few documents can fill places that no
specific match takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.columns import lane
from freightlens.functions.text import excerpt, tokens

GENERAL_WORDS = ["handling", "rate", "rates", "pricing"]
LANE_PATTERN = r"\b([A-Z]{3}-[A-Z]{3})\b"
# A rule written for the very lane outweighs one that merely shares words of the cargo's name.
LANE_WEIGHT = 3.0
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _words(text: Column) -> Column:
    """Lower-case words and lane names (``KVR-NQA``) of a text."""
    return F.concat(tokens(text), F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LANE_PATTERN), F.lit(1)))


def _requests(rfqs: DataFrame, commodities: DataFrame) -> DataFrame:
    """Each RFQ with its ``topic``: commodity code, commodity name and lane."""
    names = commodities.select("commodity_code", "commodity_name").dropDuplicates(["commodity_code"])
    return rfqs.join(names, "commodity_code", "left").select(
        "rfq_id", F.struct("commodity_code", "commodity_name", lane().alias("lane")).alias("topic"))


def specific_matches(topics: DataFrame, terms: DataFrame, worth: DataFrame, general: DataFrame, k: int) -> DataFrame:
    """(topic, doc_id, score) of every document that could be among a topic's ``k`` best through its cargo or lane.

    A cargo's words are the same on every lane, so they are scored once per cargo. On one
    lane only documents that name it can overtake the cargo's ``k`` best.
    """
    general = general.distinct()
    cargo = terms.filter(~F.col("word").isin(GENERAL_WORDS)).join(worth, "word").groupBy("cargo", "doc_id").agg(F.sum("worth").alias("own"))
    place = Window.partitionBy("cargo").orderBy(F.desc("score"), "doc_id")
    leading = cargo.join(general, "doc_id").select("cargo", "doc_id", (F.col("own") + F.col("general")).alias("score")).withColumn(
        "place", F.row_number().over(place)).filter(F.col("place") <= k)
    named = topics.withColumn("word", F.col("topic.lane")).join(worth, "word").join(general, "doc_id").join(cargo, ["cargo", "doc_id"], "left")
    return topics.join(leading, "cargo").select("topic", "doc_id", "score").union(named.select(
        "topic", "doc_id", F.coalesce("own", F.lit(0.0)) + F.col("worth") + F.col("general")))


def relevant_rules(rfqs: DataFrame, commodities: DataFrame, documents: DataFrame, k: int = 4) -> DataFrame:
    """rfq_id, ``query_text``, ``rank``, doc_id, title, category, ``score`` and ``excerpt`` of the ``k`` best documents.

    Topics (one per commodity and lane) are ranked once and joined back to
    the RFQs. Ties go to the smaller doc_id.
    """
    asked = _requests(rfqs, commodities)
    topics = asked.select("topic").distinct().withColumn("cargo", F.concat_ws(" ", "topic.commodity_code", "topic.commodity_name"))
    terms = topics.select("cargo").distinct().select("cargo", F.explode(F.array_distinct(tokens(F.col("cargo")))).alias("word"))

    words = documents.select("doc_id", _words(F.concat_ws(" ", "title", "content")).alias("words"))
    size = words.agg(F.count(F.lit(1)).alias("docs"), F.avg(F.size("words")).alias("mean")).first()
    wanted = terms.select("word").union(topics.select("topic.lane")).union(documents.sparkSession.createDataFrame([(w,) for w in GENERAL_WORDS], "word string")).distinct()
    postings = words.select("doc_id", F.size("words").alias("size"), F.explode("words").alias("word")).join(
        wanted, "word", "left_semi").groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size"))
    rarity = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df")).select(
        "word", F.log(1 + (size["docs"] - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("rarity"))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / (size["mean"] or 1.0)
    weight = F.when(F.col("word").rlike(LANE_PATTERN), LANE_WEIGHT).otherwise(1.0)
    worth = postings.join(rarity, "word").select(
        "word", "doc_id", (weight * F.col("rarity") * F.col("n") * (SATURATION + 1) / (F.col("n") + SATURATION * length)).alias("worth"))

    general = worth.filter(F.col("word").isin(GENERAL_WORDS)).groupBy("doc_id").agg(F.sum("worth").alias("general"))
    general = documents.select("doc_id").join(general, "doc_id", "left").fillna(0.0, ["general"])
    filling = general.orderBy(F.desc("general"), "doc_id").limit(k).agg(
        F.collect_list(F.struct("doc_id", F.col("general").alias("score"))).alias("best"))
    fillers = topics.withColumn("best", filling.scalar()).select("topic", F.inline("best"))
    scored = specific_matches(topics, terms, worth, general, k).unionByName(fillers).groupBy("topic", "doc_id").agg(F.max("score").alias("score"))
    place = Window.partitionBy("topic").orderBy(F.desc("score"), "doc_id")
    best = scored.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)
    best = best.join(documents.select("doc_id", "title", "category", excerpt("content").alias("excerpt")), "doc_id")
    same = F.col("a.topic").eqNullSafe(F.col("b.topic"))
    return asked.alias("a").join(best.alias("b"), same).select(
        "rfq_id", F.concat_ws(" ", "a.topic.commodity_code", "a.topic.commodity_name", "a.topic.lane").alias("query_text"),
        F.col("rank").cast("int").alias("rank"), "doc_id", "title", "category", "score", "excerpt")
