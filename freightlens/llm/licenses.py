"""Licence statements in texts, by the Dice coefficient over word bigrams.

A text is read as one run of normalised words (lower case, letters and digits only), so
a statement is found inside a longer sentence and across line breaks. Every stretch
of words that begins and ends with a bigram of a licence template is compared with
that template: twice the shared bigrams over the sum of both counts. A similarity of
at least t allows stretches of up to (2 - t) / t of the template's size only. Where
stretches overlap, each word goes to the most similar one, and a stretch that keeps
more than half of its words is a statement.

Texts without any of the words that a match needs are dropped before their bigrams
are looked up. The others are cut into blocks as long as the longest stretch, each
taken together with the next, so the work grows with the length of a text only.

Only built-in functions: bigrams are looked up in a hash table of the templates'
bigrams, which come from the code and not from the data.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.license_texts import wordings

SIMILARITY = 0.8


def _bigrams(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def _telling_words(templates: list[set[str]], similarity: float) -> list[str]:
    """Words of which every passage that is similar enough to a template holds at least one.

    Such a passage shares at least t / (2 - t) of the template's bigrams, so
    it cannot lack all words that take part in more than the rest of them.
    Long words are preferred: prose rarely holds them.
    """
    chosen: set[str] = set()
    for bigrams in sorted(templates, key=lambda b: (len(b), sorted(b))):
        spare = len(bigrams) - math.ceil(len(bigrams) * similarity / (2 - similarity) - 1e-9)
        while len(missed := [b.split(" ") for b in bigrams if not chosen & set(b.split(" "))]) >= len(bigrams) - spare:
            found = Counter(w for pair in missed for w in set(pair))
            chosen.add(max(found, key=lambda w: (len(w) > 5, found[w], w)))
    return sorted(chosen)


def license_statements(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document and licence that it states: id, ``license``, ``similarity``, ``passages``.

    ``similarity`` is that of the best passage and ``passages`` counts the
    distinct ones. A passage states the licence it resembles most; of equally
    near ones, the last by name. Texts without a statement, null and empty
    texts have no row. Rows that repeat an id are reported together; other
    columns are ignored.
    """
    spark = docs.sparkSession
    low, high = similarity / (2 - similarity), (2 - similarity) / similarity
    templates = [(k, name, _bigrams(text)) for k, (name, text) in enumerate(wordings())]
    index = F.broadcast(spark.createDataFrame(
        [(b, part, k, name, len(own), math.ceil(high * len(own))) for k, name, own in templates for part, b in enumerate(sorted(own))],
        "bigram string, part int, template int, license string, template_size int, reach int"))

    text = F.col(text_col).cast("string")
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"),
                        F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "").alias("words"))
    pairs = F.zip_with(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1),
        lambda a, b: F.concat_ws(" ", a, b))
    # posexplode_outer: a filter on the exploded array would be pushed down and compute the bigrams twice.
    telling = F.array(*map(F.lit, _telling_words([own for *_, own in templates], similarity)))
    worthwhile = (F.size("words") > 1) & F.arrays_overlap("words", telling)
    pairs = F.when(worthwhile, pairs).otherwise(F.array().cast("array<string>"))
    found = words.select("id", "copy", F.posexplode_outer(pairs).alias("at", "bigram")).join(index, "bigram")

    block = F.floor(F.col("at") / F.col("reach"))
    template = ["id", "copy", "template", "license", "template_size", "reach", "block"]
    blocks = found.withColumn("block", F.explode(F.array(block, block - 1))).groupBy(*template).agg(
        F.array_sort(F.collect_list(F.struct("at", "part"))).alias("hits"))
    blocks = blocks.filter(F.size(F.array_distinct("hits.part")) >= low * F.col("template_size") - 1e-9)
    starts = blocks.select("*", F.posexplode("hits").alias("i", "first")).filter(F.floor(F.col("first.at") / F.col("reach")) == F.col("block"))
    starts = starts.withColumn("hits", F.slice("hits", F.col("i") + 1, F.size("hits")))

    def stretch(last, i):
        shared = F.size(F.array_distinct(F.slice("hits.part", 1, i + 1)))
        size = last["at"] - F.col("first.at") - i + shared  # a repeated bigram counts once
        return F.struct((2.0 * shared / (size + F.col("template_size"))).alias("similarity"), last["at"].alias("end"), (i + 1).alias("n"))

    stretches = starts.withColumn("best", F.array_max(F.transform("hits", stretch))).filter(F.col("best.similarity") >= similarity)
    stretches = stretches.select("id", "copy", F.struct(
        "best.similarity", "license", (F.col("best.end") - F.col("first.at") + 2).alias("n_words"), F.col("first.at").alias("start"),
        F.xxhash64("template", F.slice("hits.part", 1, F.col("best.n"))).alias("passage")).alias("s"))
    covered = stretches.select("id", "copy", "s", F.explode(F.sequence("s.start", F.col("s.start") + F.col("s.n_words") - 1)).alias("word"))
    owners = covered.groupBy("id", "copy", "word").agg(F.max("s").alias("s"))
    statements = owners.groupBy("id", "copy", "s").agg(F.count(F.lit(1)).alias("own")).filter(2 * F.col("own") > F.col("s.n_words"))
    return statements.groupBy(F.col("id").alias(id_col), F.col("s.license").alias("license")).agg(
        F.max("s.similarity").alias("similarity"), F.count_distinct("s.passage").alias("passages"))
