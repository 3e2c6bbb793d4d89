"""Matching forwarder names that were typed by hand to registered accounts.

Names are compared in a plain form without case and spacing. Most equal an
account's plain form and are matched by an ordinary join. The rest meet only the
accounts that share a piece of text with them: an account's name is cut into
``max_edits + 1`` pieces, and whoever changes it in at most ``max_edits`` places
leaves one piece whole, moved by no more places than that. So every near account
is found through an equality join, without comparing all names with all accounts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Composed characters (NFC), case folded, runs of white space as one space and none at the ends."""
    return names.map(lambda n: None if n is None else " ".join(unicodedata.normalize("NFC", n).casefold().split()))


def _piece(text: str, length: Column, piece: Column, pieces: int, moved: Column | int = 0) -> tuple[Column, Column]:
    """Start (from 0, moved along) and text of one of ``pieces`` equal cuts of a name of ``length``."""
    start = F.floor(piece * length / pieces)
    size = F.floor((piece + 1) * length / pieces) - start
    return start + moved, F.substring(F.col(text), (start + moved + 1).cast("int"), size.cast("int"))


def near_accounts(names: DataFrame, accounts: DataFrame, max_edits: int) -> DataFrame:
    """(plain, account, edits) for plain names with exactly one nearest account within ``max_edits``.

    Both sides hold distinct texts, in ``plain`` and ``account``.
    """
    pieces = max_edits + 1
    length = F.length("account")
    cut = accounts.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
    cut = cut.select("account", "_piece", length.alias("_length"), _piece("account", length, F.col("_piece"), pieces)[1].alias("_text"))

    # An account may be longer by `longer` characters; text before the piece accounts for `moved` edits, text after for the rest.
    ways = [(longer, piece, moved) for longer in range(-max_edits, max_edits + 1) for piece in range(pieces)
            for moved in range(-max_edits, max_edits + 1) if abs(moved) + abs(longer + moved) <= max_edits]
    way = F.explode(F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).alias("piece"), F.lit(c).alias("moved")) for a, b, c in ways]))
    probes = names.withColumn("_way", way).withColumn("_length", F.length("plain") + F.col("_way.longer"))
    start, text = _piece("plain", F.col("_length"), F.col("_way.piece"), pieces, F.col("_way.moved"))
    probes = probes.filter((F.col("_length") >= 0) & (start >= 0)).select(
        "plain", F.col("_way.piece").alias("_piece"), "_length", text.alias("_text")).distinct()

    pairs = probes.join(cut, ["_piece", "_length", "_text"]).withColumn("edits", F.levenshtein("plain", "account", max_edits))
    nearest = pairs.filter(F.col("edits") >= 0).groupBy("plain").agg(
        F.min(F.struct("edits", "account")).alias("_first"), F.max(F.struct(-F.col("edits"), F.col("account"))).alias("_last"))
    return nearest.filter(F.col("_first.account") == F.col("_last.account")).select("plain", "_first.account", "_first.edits")


def forwarder_name_match(awb_raw: DataFrame, requests: list[DataFrame], forwarders: DataFrame, max_edits: int = 2) -> DataFrame:
    """Each delivered forwarder name with its account, the edits between them and its waybill messages.

    A name with no account within ``max_edits``, or with two equally near ones,
    stays without an account.
    """
    named = F.col("forwarder_name").isNotNull()
    delivered = awb_raw.filter(named).groupBy("forwarder_name").agg(F.count(F.lit(1)).alias("awb_messages"))
    for table in requests:
        delivered = delivered.unionByName(table.filter(named).select("forwarder_name", F.lit(0).cast("long").alias("awb_messages")))
    names = delivered.groupBy("forwarder_name").agg(F.sum("awb_messages").alias("awb_messages")).withColumn("plain", plain_name("forwarder_name"))
    accounts = forwarders.filter(named).groupBy(plain_name("forwarder_name").alias("account")).agg(F.min("forwarder_id").alias("forwarder_id"))

    texts, known = names.select("plain").distinct(), accounts.select("account")
    exact = texts.join(known, texts["plain"] == known["account"], "left_semi").select("plain", F.col("plain").alias("account"), F.lit(0).alias("edits"))
    unknown = texts.join(known, texts["plain"] == known["account"], "left_anti")
    matched = exact.unionByName(near_accounts(unknown, known, max_edits)).join(accounts, "account")
    return names.join(matched, "plain", "left").select("forwarder_name", "forwarder_id", "edits", "awb_messages")
