"""Near-duplicate documents by SuperMinHash, banding, exact checks and grouping.

Two documents are linked when their sets of word shingles overlap by at least
``percent`` hundredths of their union. The steps:

1. One pass over the texts hashes word shingles and computes a SuperMinHash
   signature per document. Each shingle walks through the signature's places in
   a random order of its own, with growing ranks, and the walk stops as soon as
   no place can get smaller; one permutation per shingle makes the estimate
   less noisy than independent hash functions.
2. Documents with the same shingle set collapse to one representative, so
   thousands of copies cost one row from here on.
3. Signatures are cut into bands; documents that agree in a band share a bucket.
4. In each bucket every member is compared with one hub, the member that meets
   the most documents overall; links join members into groups. In buckets that
   still hold several groups the rest is compared: small buckets as pairs,
   large ones in blocks of ``BLOCK`` x ``BLOCK`` documents whose overlaps are
   matrix products inside tasks. A task returns links, at most one a document,
   and never the pairs it looked at.
5. Every comparison uses the full shingle sets; groups are connected components.

With 24 bands of 5 places a pair at similarity 0.85 is missed with probability
below 1e-6, one at 0.8 below 1e-4; everything that is found is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.components import components
from freightlens.llm.tables import stored
from freightlens.llm.textarrays import Words, chunks, combined, mix

BANDS = 24
BAND_PLACES = 5
#: Mixed buckets up to this size are compared as joined pairs, larger ones in blocks inside tasks.
PAIRED_MEMBERS = 50
BLOCK = 1000
_SLICE = 4096
#: Standard deviations that a signature may lie off before a pair is given up unchecked (see ``_plausible``).
SPREAD = 6.0
#: Documents in one chunk fit 12 bits; a shingle keeps 52 bits of its hash.
_DOC_BITS = 12
_SHINGLE_BITS = np.uint64(64 - _DOC_BITS)
_RANK = np.uint64(48)
_STEP = 0x9E3779B97F4A7C15


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document: (document number, 52-bit hash), sorted.

    A document with fewer than ``size`` words has its whole sequence as one
    shingle; one without words has none.
    """
    whole = combined(words.hash, tuple(range(size)))
    doc = words.doc[:len(whole)]
    inside = doc == words.doc[size - 1:size - 1 + len(whole)]
    parts = [(doc[inside], whole[inside])]
    count = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            parts.append((short, combined(words.hash, tuple(range(n)))[words.first[short]] + np.uint64(n)))
    doc = np.concatenate([p[0] for p in parts]).astype(np.uint64)
    packed = (doc << _SHINGLE_BITS) | (np.concatenate([p[1] for p in parts]) >> np.uint64(_DOC_BITS))
    packed.sort()
    if len(packed):
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    return (packed >> _SHINGLE_BITS).astype(np.int64), packed & np.uint64((1 << int(_SHINGLE_BITS)) - 1)


def signatures(doc: np.ndarray, shingle: np.ndarray, n_docs: int, places: int) -> np.ndarray:
    """The SuperMinHash signature of every document, one row each.

    In step j a shingle draws its next place without replacement and offers
    the value j plus a random fraction there; each place keeps its minimum. A
    document is done when all of its places hold values below j + 1.
    """
    values = np.full(n_docs * places, np.iinfo(np.uint64).max, np.uint64)
    order = np.broadcast_to(np.arange(places, dtype=np.uint8), (len(doc), places)).copy().ravel()
    live, base = np.arange(len(doc)), doc * places
    for step in range(places):
        draw = mix(shingle[live] + np.uint64((step + 1) * _STEP % 2**64))
        at = live * places
        other = at + step + (draw & np.uint64(0xFFFF)).astype(np.int64) % (places - step)
        place = order[other]
        order[other] = order[at + step]
        np.minimum.at(values, base[live] + place, (np.uint64(step) << _RANK) | (draw >> np.uint64(16)))
        open_docs = values.reshape(n_docs, places).max(axis=1) >= np.uint64(step + 1) << _RANK
        live = live[open_docs[doc[live]]]
        if not len(live):
            break
    return values.reshape(n_docs, places)


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Chunks of at most 2**_DOC_BITS documents."""
    for first, end, data, at in chunks(batch.column(1)):
        for s in range(0, end - first, 1 << _DOC_BITS):
            e = min(end - first, s + (1 << _DOC_BITS))
            yield first + s, first + e, data[at[s]:at[e]], at[s:e + 1] - at[s]


def _signed(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in _pieces(batch):
                n = end - first
                doc, shingle = shingles(Words(data, at), shingle_words)
                count = np.bincount(doc, minlength=n)
                sums = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                for k, total in enumerate(sums):
                    np.add.at(total, doc, mix(shingle + np.uint64(k * 0x5851F42D4C957F2D)))
                signature = signatures(doc, shingle, n, BANDS * BAND_PLACES).reshape(n, BANDS, BAND_PLACES)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
                for k in range(BAND_PLACES):
                    bands = mix(bands * np.uint64(0x5851F42D4C957F2D) + signature[:, :, k])
                bits = np.zeros((n, 128), np.bool_)
                bits[:, :BANDS * BAND_PLACES] = signature.reshape(n, -1) & np.uint64(1)
                bits = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(count), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy()),
                     _lists(bands.ravel(), np.full(n, BANDS))],
                    ["id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b", "bands"])
    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in _pieces(batch):
                doc, shingle = shingles(Words(data, at), shingle_words)
                sizes = np.bincount(doc, minlength=end - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), _lists(shingle, sizes)], ["id", "shingles"])
    return run


def _plausible(m: Column, hub: Column, percent: int) -> Column:
    """Whether a pair that shares a bucket can reach the similarity at all.

    Set sizes must allow it. And the lowest bit of a signature place differs in
    half of the places where the minima differ: (1 - similarity) / 2 of them on
    average. A pair further out than ``SPREAD`` standard deviations is below
    the threshold but for a chance of about 1e-8.
    """
    places = BANDS * BAND_PLACES
    share = (1 - percent / 100) / 2
    most = places * share + SPREAD * math.sqrt(places * share * (1 - share))
    sizes = (100 * m["n_shingles"] >= percent * hub["n_shingles"]) & (100 * hub["n_shingles"] >= percent * m["n_shingles"])
    differ = sum(F.bit_count(m[k].bitwiseXOR(hub[k])) for k in ("bits_a", "bits_b"))
    return sizes & (differ <= most)


def _candidates(members: DataFrame, hubs: DataFrame, where: Column, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of a member and a hub of one bucket that may be similar enough."""
    met = (members["bucket"] == hubs["bucket"]) & F.expr("m < hub") & where
    return members.join(hubs, met & _plausible(F.col("m"), F.col("hub"), percent)).select(
        F.greatest("m.id", "hub.id").alias("a"), F.least("m.id", "hub.id").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap enough."""
    common = F.size(F.array_intersect("left_set", "right_set"))
    union = F.size("left_set") + F.size("right_set") - common
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set")), "b")
        .filter(100 * common >= percent * union).select("a", "b")
    )


def _block_links(percent: int):
    """Compares the documents of one block pair; returns links that span its connected groups."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, groups = table["id"].to_numpy(), table["g"].to_numpy()
        lists = table["shingles"].combine_chunks()
        flat, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.float32)
        row = np.repeat(np.arange(len(ids)), size.astype(np.int64))
        values, column, count = np.unique(flat, return_inverse=True, return_counts=True)
        common = count[column] > 1  # a shingle of one document adds to no overlap
        names, column = np.unique(column[common], return_inverse=True)
        row = row[common]
        overlap = np.zeros((len(ids), len(ids)), np.float32)
        for s in range(0, len(names), _SLICE):
            part = (column >= s) & (column < s + _SLICE)
            present = np.zeros((len(ids), min(_SLICE, len(names) - s)), np.float32)
            present[row[part], column[part] - s] = 1
            overlap += present @ present.T
        near = 100 * overlap >= percent * (size[:, None] + size[None, :] - overlap)
        near |= groups[:, None] == groups[None, :]
        root = np.full(len(ids), -1)
        for start in range(len(ids)):
            if root[start] < 0:
                reached = np.zeros(len(ids), np.bool_)
                edge = np.array([start])
                while len(edge):
                    reached[edge] = True
                    edge = np.flatnonzero(near[edge].any(axis=0) & ~reached)
                root[reached] = start
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})
    return run


def _large_buckets(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a large bucket: every block meets every block."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("m.id"), blocks).cast("int")
    placed = grouped.select(
        "bucket", F.col("m.id").alias("id"), "g", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return (
        placed.join(sets, "id")
        .groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .applyInArrow(_block_links(percent), "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links reach, the document's own
    included; ``kept`` marks that document. Words are runs of non-space
    characters with A-Z lower-cased. Documents with null or empty text, or
    only white space, have no shingles and stay alone. A null id cannot be
    named by others: such rows come back with a null component and are kept.
    Repeated ids count as one document per distinct text. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signed(shingle_words),
        "id long, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, bands array<long>"))
    same_set = ["n_shingles", "set_a", "set_b"]
    named = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    heads = stored(named.groupBy(*same_set).agg(
        F.min(F.struct("id", "bits_a", "bits_b", "bands")).alias("h")).select(*same_set, "h.*"))

    slots = heads.select("id", "n_shingles", "bits_a", "bits_b", F.explode("bands").alias("bucket"))
    shared = slots.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    slots = stored(slots.join(shared, "bucket"))
    meets = slots.groupBy("id").agg(F.sum("members").alias("meets"))
    slots = stored(slots.drop("members").join(meets, "id").select(
        "bucket", F.struct("meets", "id", "n_shingles", "bits_a", "bits_b").alias("m")))
    sets = stored(texts.join(meets.select("id"), "id", "left_semi").mapInArrow(
        _sets(shingle_words), "id long, shingles array<long>"))

    hubs = slots.groupBy("bucket").agg(F.max("m").alias("hub"))
    pairs = _candidates(slots, hubs, F.lit(True), percent)
    links = stored(_linked(pairs, sets, percent))
    groups = components(links)

    grouped = slots.join(groups, slots["m.id"] == groups["node"], "left").select(
        "bucket", "m", F.coalesce("root", F.col("m.id")).alias("g"))
    mixed = grouped.groupBy("bucket").agg(F.min("g").alias("lo"), F.max("g").alias("hi"), F.count(F.lit(1)).alias("members"))
    grouped = stored(grouped.join(mixed.filter("lo < hi").select("bucket", "members"), "bucket"))
    small = grouped.filter(F.col("members") <= PAIRED_MEMBERS).drop("members")
    others = small.select("bucket", F.col("m").alias("hub"), F.col("g").alias("hub_g"))
    pairs = _candidates(small, others, F.expr("g <> hub_g"), percent)
    more = stored(_linked(pairs, sets, percent).union(
        _large_buckets(grouped.filter(F.col("members") > PAIRED_MEMBERS), sets, percent)))
    if not more.isEmpty():
        groups = components(links.union(more))

    roots = heads.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *same_set, F.coalesce("root", "id").alias("root"))
    return signed.join(roots, same_set, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNull(), None).otherwise(F.coalesce("root", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("root", "id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of each group of near-duplicates; all columns stay.

    Documents without text or without an id are in no group and stay.
    """
    gone = near_duplicates(docs, shingle_words, percent, id_col, text_col).filter("NOT kept").select(F.col(id_col).alias("gone"))
    row = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"))
    return row.join(gone, row["id"] == gone["gone"], "left_anti").select("row.*")
