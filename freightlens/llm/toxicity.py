"""Toxic texts through a learned word list, misspellings included.

``fit`` learns which words mark toxic texts from labelled ones. The words form a
trie. A Levenshtein automaton over the whole trie accepts every word within a
few edits of a listed one ("idi0t", "moronn"); it is made deterministic while
texts are read, so a word costs one table step per letter and most words end
after a few. Words that labelled clean texts use are never taken for
misspellings.

A hit counts by its context: inside quotation marks or next to a word of
reporting it is quotation, near other hits it is abuse. A logistic regression
over the summed weights of both kinds gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts the model is fitted on, at most about; drawn by a hash of the text.
FIT_TEXTS = 20_000
#: Listed words, strongest first, and clean words that look like one of them.
LISTED = 3000
CLEAN_LOOKALIKES = 50_000
#: Toxic texts that must hold a word, and how far its odds must lie above chance (standard errors).
LEAST_TEXTS = 3
CERTAINTY = 2.5
#: Characters on either side of a hit that decide how it is meant.
WINDOW = 60
REMEMBERED = 300_000
_WORD = re.compile(r"[^\W_]+")
_REPORTING = re.compile(
    r"\b(said|says|called|quote|quoted|word|term|wrote|sagte|nannte|wort|zitat|dit|mot|terme|cita|dijo|palabra)\b")
_QUOTES = re.compile("[\"“”„«»]")
_FEATURES = 5


def allowed_edits(length: int) -> int:
    return 0 if length < 5 else 1 if length < 9 else 2


class WordList:
    """Listed words with weights, searched with a tolerance that grows with their length."""

    def __init__(self, weights: dict[str, float], clean: frozenset[str] = frozenset()):
        self.weights, self.clean = weights, clean

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "clean": self.clean}

    @cached_property
    def trie(self) -> tuple[list[dict[str, int]], list[str | None], list[int]]:
        """Children, listed word and most edits below, for each node."""
        children, ends, most = [{}], [None], [0]
        for word in sorted(self.weights):
            node, edits = 0, allowed_edits(len(word))
            most[0] = max(most[0], edits)
            for letter in word:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append(None)
                    most.append(0)
                node = children[node][letter]
                most[node] = max(most[node], edits)
            ends[node] = word
        return children, ends, most

    def _closed(self, found: dict[int, int]) -> tuple[tuple[int, int], ...]:
        """Adds what is reached by leaving out letters of listed words; keeps the fewest edits per node."""
        children, _, most = self.trie
        todo = list(found.items())
        while todo:
            node, edits = todo.pop()
            if edits < most[node]:
                for child in children[node].values():
                    if edits + 1 <= most[child] and edits + 1 < found.get(child, 99):
                        found[child] = edits + 1
                        todo.append((child, edits + 1))
        return tuple(sorted(found.items()))

    def _step(self, state: tuple[tuple[int, int], ...], letter: str) -> tuple[tuple[int, int], ...]:
        children, _, most = self.trie
        found: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= most[node] and edits < found.get(node, 99):
                found[node] = edits

        for node, edits in state:
            reach(node, edits + 1)  # a letter too many
            for own, child in children[node].items():
                reach(child, edits + (own != letter))
        return self._closed(found)

    @cached_property
    def automaton(self) -> list:
        """States by number: [transitions], with the start at 1 and the dead state at 0; and their names."""
        start = self._closed({0: 0})
        return [[{}, {}], {(): 0, start: 1}, [(), start]]

    def _walk(self, word: str) -> tuple[tuple[int, int], ...]:
        moves, numbers, states = self.automaton
        at = 1
        for letter in word:
            after = moves[at].get(letter)
            if after is None:
                state = self._step(states[at], letter)
                after = numbers.get(state)
                if after is None:
                    after = numbers[state] = len(states)
                    states.append(state)
                    moves.append({})
                moves[at][letter] = after
            if not after:
                return ()
            at = after
        return states[at]

    def match(self, word: str) -> float:
        """The weight of the nearest listed word, halved per edit; 0 when none is near."""
        if word in self.weights:
            return self.weights[word]
        if word in self.clean:
            return 0.0
        if len(self.automaton[2]) > REMEMBERED:
            del self.automaton
        ends, best = self.trie[1], 0.0
        for node, edits in self._walk(word):
            listed = ends[node]
            if listed is not None and edits <= allowed_edits(len(listed)):
                best = max(best, self.weights[listed] / 2**edits)
        return best

    @cached_property
    def known(self) -> dict[str, float]:
        match = self.match

        class Remembered(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= REMEMBERED:
                    self.clear()
                found = self[word] = match(word)
                return found

        return Remembered()

    def features(self, text: str) -> tuple[float, ...]:
        """Summed weights of plain, quoted and crowded hits (as logarithms), the largest weight, hits per word."""
        text = text.lower()
        known, words = self.known, _WORD.findall(text)
        if not any(map(known.__getitem__, words)):
            return (0.0,) * _FEATURES
        hits = [(m.start(), m.end(), w) for m in _WORD.finditer(text) if (w := known[m.group()])]
        plain = quoted = crowded = 0.0
        for k, (start, end, weight) in enumerate(hits):
            before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
            near = (k and hits[k - 1][1] > start - WINDOW) or (k + 1 < len(hits) and hits[k + 1][0] < end + WINDOW)
            marked = len(_QUOTES.findall(before)) % 2 and _QUOTES.search(after)
            if marked or _REPORTING.search(before[-WINDOW // 3:]):
                quoted += weight
            else:
                plain += weight
                crowded += weight * bool(near)
        return (math.log1p(plain), math.log1p(quoted), math.log1p(crowded), max(h[2] for h in hits),
                math.log1p(100 * len(hits) / len(words)))


@dataclass
class ToxicityModel:
    words: WordList
    weights: np.ndarray  #: one per feature, then the constant

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _regression(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression with a light ridge, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([1.0] * features.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (target - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _features(words, source: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words.value.features(t) if t else (0.0,) * _FEATURES for t in batch.column(source).to_pylist()]
            flat = pa.array(np.array(found, np.float64).ravel())
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * _FEATURES)
            keep = [c for i, c in enumerate(batch.columns) if i != source]
            yield pa.RecordBatch.from_arrays(
                [*keep, pa.ListArray.from_arrays(offsets, flat)], [*(f"k{i}" for i in range(len(keep))), "features"])
    return run


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """A model from texts labelled 1 (toxic) or 0; None unless both labels occur.

    Rows without text or label are ignored, repeated texts count once. The
    driver receives the word list and one row of five numbers per fitted text.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.filter("text IS NOT NULL AND toxic IN (0, 1)")
    total = rows.count()
    if not total:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    rows = rows.filter(draw < FIT_TEXTS / total).groupBy(F.xxhash64("text").alias("h")).agg(
        F.max(F.struct("toxic", "text")).alias("r")).select("r.*").persist()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        rows.unpersist()
        return None
    words = rows.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    counts = words.filter("word <> ''").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / (sizes[1] - F.col("bad") + 0.5)) - F.log(good / (sizes[0] - F.col("good") + 0.5))
    scored = counts.withColumn("odds", odds).withColumn("sure", odds / F.sqrt(1 / bad + 1 / good)).persist()
    strong = (F.col("bad") >= LEAST_TEXTS) & (F.col("sure") >= CERTAINTY) & (F.col("odds") >= math.log(10))
    listed = scored.filter(strong).orderBy(F.desc("sure"), "word").limit(LISTED).collect()
    plain = WordList({r["word"]: float(r["odds"]) for r in listed})
    shared = rows.sparkSession.sparkContext.broadcast(plain)

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [shared.value.match(w) > 0 for w in batch.column(0).to_pylist()]
            yield batch.filter(pa.array(near, pa.bool_()))

    clean = scored.filter((F.col("good") > 0) & (F.col("odds") < math.log(3))).select("word", "good").mapInArrow(
        lookalikes, "word string, good long").orderBy(F.desc("good"), "word").limit(CLEAN_LOOKALIKES).collect()
    words = WordList(plain.weights, frozenset(r["word"] for r in clean) - plain.weights.keys())
    found = rows.select("text", "toxic").mapInArrow(
        _features(rows.sparkSession.sparkContext.broadcast(words), 0), "k0 int, features array<double>").toPandas()
    scored.unpersist()
    rows.unpersist()
    return ToxicityModel(words, _regression(np.stack(found["features"].to_list()), found["k0"].to_numpy(np.float64)))


def scored(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and ``score`` from 0 (clean) to 1 (toxic).

    Null and empty texts score as texts without a hit; without a model every
    score is 0. Repeated rows are scored alike; other columns are ignored.
    """
    if model is None:
        return docs.select(id_col, F.lit(0.0).alias("score"))
    context = docs.sparkSession.sparkContext
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("k0"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _features(context.broadcast(model.words), 1), f"k0 {kind}, features array<double>")
    total = sum((F.col("features")[i] * float(w) for i, w in enumerate(model.weights[:-1])), F.lit(float(model.weights[-1])))
    return rows.select(F.col("k0").alias(id_col), (1 / (1 + F.exp(-total))).alias("score"))
