"""A Merkle manifest of a table: one digest for the whole, and a short proof for every row.

Each row is a leaf. The leaves of a group (such as a language) stand in order of their
id; every ``WIDTH`` neighbours hash into one node of the next level until one is left, the
group's root. The roots of the groups hash into the root of the table in the same way. A
row's proof is the digests beside it on its way up: whoever holds the row, the proof and
the root can tell whether the row was changed, without the table.

A node finds its siblings through lag and lead columns of fixed offsets. Windows span
``SPAN`` nodes, so the largest group spreads over as many tasks as it needs, and each
level has an eighth of the rows of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dims import bounded_broadcast
from freightlens.llm.tables import stored

WIDTH = 8
#: Nodes in a window; a multiple of ``WIDTH``, so that siblings are never apart.
SPAN = 4096


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """The digest of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null.

    The lengths keep values apart: "ab", "c" and "a", "bc" give different digests.
    """
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0) in their ``branch`` and its number of ``members``.

    Rows are cut into ranges and numbered there; what lies before a range is added from
    a table with one row per branch and range.
    """
    place = F.monotonically_increasing_id()  # the number of the partition, then the row's place in it
    ranged = stored(rows.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order).withColumn("place", place))
    part = F.shiftright("place", 33).alias("part")
    pieces = ranged.groupBy("branch", part).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    whole = Window.partitionBy("branch")
    pieces = stored(pieces.select("branch", "part", "first", F.sum("n").over(whole).alias("members"),
                                  (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before")))
    return ranged.withColumn("part", part).join(bounded_broadcast(pieces), ["branch", "part"]).withColumn(
        "place", F.col("place") - F.col("first") + F.col("before")).drop("part", "first", "before")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the joined digests of the siblings to their ``left`` and ``right``; empty for a root."""
    window = Window.partitionBy("branch", F.floor(F.col("place") / SPAN)).orderBy("place")
    slot = F.col("place") % WIDTH
    left = [F.when(slot >= i, F.lag("digest", i).over(window)) for i in range(WIDTH - 1, 0, -1)]
    right = [F.when((slot + i < WIDTH) & (F.col("place") + i < F.col("members")), F.lead("digest", i).over(window))
             for i in range(1, WIDTH)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _with_paths(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (branch, digest and more) with ``top``, the root of their branch, and the ``path`` to it."""
    level = _numbered(leaves, order)
    most = level.agg(F.max("members")).first()[0] or 0
    levels = []
    while most > 1:
        level = stored(_with_siblings(level))
        levels.append(level)
        # The first of each run stands for all of it. A branch that has reached its root stays as it is.
        up = F.when(F.col("members") > 1, digest(F.col("digest"), F.col("right"))).otherwise(F.col("digest"))
        level = level.filter(F.col("place") % WIDTH == 0).select(
            "branch", F.floor(F.col("place") / WIDTH).alias("place"), F.ceil(F.col("members") / WIDTH).alias("members"),
            up.alias("digest"))
        most = -(-most // WIDTH)
    step = "struct<left:string,right:string>"
    found = level.withColumns({"top": F.col("digest"), "path": F.array().cast(f"array<{step}>")})
    for below in reversed(levels):
        above = found.select("branch", F.col("place").alias("parent"), "top", F.col("path").alias("rest"))
        beside = F.when(F.col("members") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(f"array<{step}>"))
        found = below.withColumn("parent", F.floor(F.col("place") / WIDTH)).join(above, ["branch", "parent"]).withColumn(
            "path", F.concat(beside, "rest")).drop("parent", "rest", "left", "right")
    return found.drop("place", "members", "digest")


def manifest(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang",
             also: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``leaf``, ``subroot`` (its group), ``root`` (the table) and ``path``.

    ``fields`` are the columns that a leaf covers, in order. ``path`` holds the joined
    digests to the left and right of the row on each level, from its leaf up to ``root``.
    ``also`` adds columns computed from ``docs``, under names other than these.

    Rows without a group form one of their own, which comes first. Rows with equal ids
    are ordered by their leaves, so repeated rows have proofs of their own and the same
    table always has the same root. An empty table gives no rows.
    """
    branch = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # sorts like the group, null first
    also = also or {}
    leaves = docs.select(F.col(id_col).alias("id"), branch.alias("branch"), leaf(*(F.col(c) for c in fields)).alias("digest"),
                         F.struct(F.lit(0), *(v.alias(k) for k, v in also.items())).alias("also"))
    rows = _with_paths(leaves.withColumn("leaf", F.col("digest")), ["id", "digest"])
    rows = stored(rows)
    roots = rows.groupBy(F.col("branch").alias("group")).agg(F.first("top").alias("digest")).withColumn("branch", F.lit(""))
    roots = _with_paths(roots, ["group"]).select(F.col("group").alias("branch"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return rows.join(bounded_broadcast(stored(roots)), "branch").select(
        F.col("id").alias(id_col), "leaf", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"),
        *(F.col("also")[k].alias(k) for k in also))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the lowest level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give; another one than the table's if the row was changed."""
    return F.aggregate(path, leaf, lambda below, s: digest(s["left"], below, s["right"]))
