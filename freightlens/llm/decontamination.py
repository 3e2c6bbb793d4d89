"""Benchmark passages in training text, found with spaced seeds.

A seed looks at five words in a fixed pattern and ignores the words between
them, so a passage in which single words were replaced still shares seeds with
the original. Documents stream past an index of the benchmark's seeds; every
hit fixes an alignment of document and item, which is then compared word by
word. An item leaks into a document when, in one alignment,

* at least ``SIMILARITY`` of all its words match, or
* a part matches as well as ``PART_WORDS`` equal words in a row, a replaced
  word costing four equal ones.

Words are split at white space and ASCII punctuation, A-Z lower-cased.

The benchmark is read in blocks of about ``BLOCK_BYTES`` of text, so the index
sent to the tasks has a fixed size; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.textarrays import PLAIN_WORDS, Words, chunks, combined

#: 1: the word counts, 0: it is ignored. The first pattern also serves items of five or six words.
SEEDS = ("11111", "1101011", "11100101", "101100101")
SIMILARITY = 0.8
PART_WORDS = 13
MISMATCH = 4
BLOCK_BYTES = 16_000_000
_FILTER_BITS = 22
_CELLS = 4_000_000


def _places(seed: str) -> tuple[int, ...]:
    return tuple(i for i, c in enumerate(seed) if c == "1")


class Benchmark:
    """The words of a block of items and where each seed value occurs in them."""

    def __init__(self, items: pa.Array, texts: pa.Array):
        # One run over all texts: a block has a bounded size.
        parts = [Words(data, at, PLAIN_WORDS) for _, _, data, at in chunks(texts)]
        self.items = items
        self.words = np.concatenate([p.hash for p in parts] or [np.zeros(0, np.uint64)])
        sizes = np.concatenate([np.diff(p.first) for p in parts] or [np.zeros(0, np.int64)])
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        self.filter = np.zeros(1 << _FILTER_BITS, np.bool_)
        self.seeds = []
        for seed in SEEDS:
            value = combined(self.words, _places(seed))
            inside = np.flatnonzero(owner[:len(value)] == owner[len(seed) - 1:len(seed) - 1 + len(value)])
            order = inside[np.argsort(value[inside], kind="stable")]
            self.filter[value[order] >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((value[order], order, owner[order]))

    def alignments(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (document word at which the item would begin, item); the word may lie before the document."""
        found = []
        for seed, (values, place, owner) in zip(SEEDS, self.seeds):
            value = combined(words.hash, _places(seed))
            at = np.flatnonzero(self.filter[value >> np.uint64(64 - _FILTER_BITS)])
            at = at[words.doc[at] == words.doc[at + len(seed) - 1]]
            low, high = np.searchsorted(values, value[at]), np.searchsorted(values, value[at], side="right")
            count = high - low
            k = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(at, count)
            found.append(np.stack([words.doc[at], at - (place[k] - self.first[owner[k]]), owner[k]], axis=1))
        found = np.unique(np.concatenate(found), axis=0)
        return found[:, 0], found[:, 1], found[:, 2]

    def leaks(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document number, item number, words that match) of every alignment that counts as a leak."""
        doc, start, item = self.alignments(words)
        size = self.first[item + 1] - self.first[item]
        order = np.argsort(size, kind="stable")
        doc, start, item, size = doc[order], start[order], item[order], size[order]
        out, s = [], 0
        while s < len(doc):
            cells = np.arange(1, len(doc) - s + 1) * size[s:]
            e = s + max(1, int(np.searchsorted(cells, _CELLS, side="right")))
            k = np.arange(size[e - 1])
            at = start[s:e, None] + k
            real = k < size[s:e, None]
            inside = real & (at >= words.first[doc[s:e], None]) & (at < words.first[doc[s:e] + 1, None])
            mine = words.hash[np.where(inside, at, 0)]
            theirs = self.words[np.where(real, self.first[item[s:e], None] + k, 0)]
            equal = inside & (mine == theirs)
            run = np.cumsum(np.where(equal, 1, -MISMATCH), axis=1)
            before = np.minimum.accumulate(np.concatenate([np.zeros((e - s, 1), run.dtype), run[:, :-1]], axis=1), axis=1)
            matched = equal.sum(axis=1)
            leak = (matched >= SIMILARITY * size[s:e]) | ((run - before).max(axis=1) >= PART_WORDS)
            out.append(np.stack([doc[s:e][leak], item[s:e][leak], matched[leak]], axis=1))
            s = e
        found = np.concatenate(out or [np.zeros((0, 3), np.int64)])
        return found[:, 0], found[:, 1], found[:, 2]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Benchmark]:
    """The items in blocks of bounded size; items without text hold nothing to find."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    items = items.filter(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // BLOCK_BYTES)
    for k in range(parts):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).toArrow().combine_chunks()
        if len(block):
            yield Benchmark(block["item"].chunk(0), block["text"].chunk(0))


def _each_chunk(shared, use: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for first, end, data, at in chunks(batch.column(batch.num_columns - 1)):
                yield use(batch.slice(first, end - first), index, index.leaks(Words(data, at, PLAIN_WORDS)))
    return run


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: id, item, ``matched_words``, ``item_words``.

    Clean documents have no row. Null and empty texts on either side hold
    nothing; items of fewer than five words are too short to search for.
    Repeated documents or items give one row per pair of ids. Other columns
    of the inputs are ignored, and an empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType

    def rows(batch, index, leaks):
        doc, item, matched = leaks
        size = np.diff(index.first)[item]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(doc)), index.items.take(pa.array(item)), pa.array(matched), pa.array(size)],
            ["id", "item", "matched_words", "item_words"])

    schema = f"id {id_type.simpleString()}, item string, matched_words long, item_words long"
    found = [texts.mapInArrow(_each_chunk(spark.sparkContext.broadcast(b), rows), schema)
             for b in _blocks(benchmark, item_col, text_col)]
    found = reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)
    return found.groupBy("id", "item").agg(
        F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words")
    ).select(F.col("id").alias(id_col), F.col("item").cast(item_type).alias(item_col), "matched_words", "item_words")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay, nothing is shuffled."""
    spark = docs.sparkSession

    def clean(batch, index, leaks):
        keep = np.ones(batch.num_rows, np.bool_)
        keep[leaks[0]] = False
        return batch.filter(pa.array(keep)).select(range(batch.num_columns - 1))

    for block in _blocks(benchmark, item_col, text_col):
        names = [f"c{i}" for i in range(len(docs.columns))]
        plain = docs.toDF(*names)
        searched = plain.select(*names, F.col(names[docs.columns.index(text_col)]).cast("string").alias("searched"))
        docs = searched.mapInArrow(
            _each_chunk(spark.sparkContext.broadcast(block), clean), plain.schema).toDF(*docs.columns)
    return docs
