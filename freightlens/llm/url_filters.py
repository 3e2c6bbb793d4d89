"""Block or allow web addresses: curated host rules first, then mined association rules.

Curated rules name a host and a path (``example.com/de/``) and hold for the host,
its subdomains and every path below; the longest rule that fits decides. Addresses
that no curated rule fits are judged by rules that FP-growth mines from labelled
addresses: combinations of host labels and path words that are mostly blocked or
mostly allowed. Only rules above a support and a confidence are kept, and a longer
rule is dropped unless it is surer than a shorter one that it contains.

Mined rules are found through an inverted index from word to rule. Addresses are
first reduced to their distinct sets of words, so a popular host costs one lookup.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.tables import stored

LEAST_SUPPORT = 0.002
LEAST_CONFIDENCE = 0.8
MARK = "="  # begins the item that holds an address's label; no word contains it
ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls. ``rules``: ``host/path`` to verdict."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def words(host: Column, path: Column) -> Column:
    """Host labels and their parts, and words of the path, each once and sorted; digits carry no word."""
    def parts(text: Column, splitter: str, mark: str) -> Column:
        found = F.filter(F.split(F.lower(text), splitter), lambda w: w.rlike(r"\p{L}"))
        return F.transform(found, lambda w: F.concat(F.lit(mark), w))
    return F.array_sort(F.array_distinct(F.concat(
        parts(host, r"[^\p{L}\p{N}]+", "host:"), parts(path, r"[^\p{L}\p{N}]+", "path:"))))


def mined_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rules from a table of ``words`` and ``verdict``: ``rule_id``, ``words``, ``verdict``, ``confidence``, ``support``.

    Empty when nothing is labelled or nothing passes.
    """
    spark = labelled.sparkSession
    items = labelled.select(F.concat("words", F.array(F.concat(F.lit(MARK), "verdict"))).alias("items"))
    schema = "rule_id long, words array<string>, verdict string, confidence double, support double"
    if items.isEmpty():
        return spark.createDataFrame([], schema)
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    rules = found.filter(F.col("consequent")[0].startswith(MARK)).select(
        F.array_sort("antecedent").alias("words"), F.substring(F.col("consequent")[0], len(MARK) + 1, 1 << 20).alias("verdict"),
        "confidence", "support")
    rules = stored(rules.select(F.xxhash64("words", "verdict").alias("rule_id"), "*"))
    # A rule is redundant when leaving out one of its words loses no confidence.
    shorter = rules.filter(F.size("words") > 1).select(
        "rule_id", "confidence", "verdict", F.explode(F.transform("words", lambda w: F.array_remove("words", w))).alias("words"))
    redundant = shorter.alias("s").join(rules.alias("r"), ["words", "verdict"]).filter("r.confidence >= s.confidence").select("s.rule_id")
    return stored(rules.join(redundant, "rule_id", "left_anti"))


def matched(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule whose words are all in ``words``, per distinct set; sets without one are left out.

    Of equally sure rules the better supported wins, then the longer, then blocking.
    """
    index = rules.select("rule_id", "verdict", "confidence", "support", F.size("words").alias("length"),
                         F.concat_ws(" ", "words").alias("mined_rule"), F.explode("words").alias("word"))
    hits = sets.select("words", F.explode("words").alias("word")).join(index, "word")
    whole = hits.groupBy("words", "rule_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.struct("confidence", "support", "length", "verdict", "mined_rule")).alias("r")).filter("n = r.length")
    return whole.groupBy("words").agg(F.max("r").alias("r")).select(
        "words", F.col("r.verdict").alias("mined_verdict"), "r.mined_rule", "r.confidence")


def judged(pages: DataFrame, rules: dict[str, str], url_col: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The addresses that curated ``rules`` fit are the labels for mining. Where
    no rule of either kind fits, and for null or malformed addresses, the
    verdict is ``otherwise``. All rows stay; columns with the new names are
    replaced.
    """
    url = F.col(url_col).cast("string")
    new = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
    # The row is packed so that its columns cannot clash with the new ones.
    parts = pages.select(F.struct(*[c for c in pages.columns if c not in new], F.lit(0).alias("packed")).alias("row"),
                         host(url).alias("host"), path(url).alias("path"))
    rule, verdict = curated(rules, F.col("host"), F.col("path"))
    parts = parts.select("*", rule.alias("rule"), verdict.alias("label"), words(F.col("host"), F.col("path")).alias("words"))
    labelled = parts.filter("label IS NOT NULL").select("words", F.col("label").alias("verdict"))
    found = stored(matched(parts.filter("label IS NULL").select("words").distinct(), mined_rules(labelled)))
    mined = F.col("rule").isNull()
    return parts.join(found, "words", "left").select(
        *(F.col("row")[c].alias(c) for c in pages.columns if c not in new), "host", "path", "rule",
        F.coalesce("label", "mined_verdict", F.lit(otherwise)).alias("verdict"),
        F.when(mined, F.col("mined_rule")).alias("mined_rule"), F.when(mined, F.col("confidence")).alias("confidence"))
