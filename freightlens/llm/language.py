"""Language identification with string kernels.

Two texts are alike when they hold the same short byte sequences. The kernel
counts sequences of one to three bytes that are present in both (blended
spectrum, presence only) and divides by the geometric mean of their numbers,
so long and short texts compare fairly. A kernel ridge regression per language
(one against the rest) is fitted on that kernel. The Nystroem method keeps it
small: texts are compared with ``LANDMARKS`` sample texts only, and scoring a
batch is two matrix products.

These scores only tell languages apart. Whether a text is in any of them is asked
first: enough of its byte sequences must be usual in one language. What is enough is
measured on labelled texts that were left out when usual sequences were counted.

The model is fitted on at most about ``FIT_TEXTS`` labelled texts, drawn evenly
over the languages by a hash; every text is scored, in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.textarrays import chunks

FIT_TEXTS = 4000
LANDMARKS = 256
RIDGE = 1e-3
#: Byte sequences share this many presence flags.
FLAGS = 8192
LONGEST = 3
UNKNOWN = "und"
#: A byte sequence is usual in a language when this share of its texts hold it.
USUAL = 0.05
#: A text is in a known language with at least this part of the median text's share of usual sequences.
LEAST_SHARE = 0.5
_ROWS = 256

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of 0/1 flags per text: which sequences of 1 to ``LONGEST`` bytes it holds.

    A-Z count as lower case; other ASCII characters all count as a space.
    """
    n, size = len(offsets) - 1, len(data)
    flags = np.zeros(n * FLAGS + 1, np.float32)
    text = _LETTERS[data].astype(np.uint32)
    row = np.repeat(np.arange(n, dtype=np.int64) * FLAGS, np.diff(offsets))
    code = np.zeros(size, np.uint32)
    for length in range(1, LONGEST + 1):
        code = code[:size - length + 1] * np.uint32(0x01000193) + text[length - 1:] + np.uint32(length)
        if not len(code):
            break
        at = row[:len(code)] + ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FLAGS.bit_length() + 1))
        for back in range(1, length):  # sequences that would run into the next text
            late = offsets[1:] - back
            at[late[(late >= 0) & (late < len(code))]] = n * FLAGS
        flags[at] = 1
    return flags[:-1].reshape(n, FLAGS)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Scales rows of flags to length 1, in place: they are the largest arrays here."""
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def _usual_share(rows: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """The share of each text's sequences that are usual in the language where most of them are."""
    return (rows @ usual).max(axis=1) / np.maximum(rows.sum(axis=1), 1)


@dataclass
class LanguageModel:
    """Landmark rows (scaled), and one column of weights and one of flags for usual sequences per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    usual: np.ndarray
    least_usual: float

    def known(self, rows: np.ndarray) -> np.ndarray:
        """Which rows of flags are in one of the languages at all."""
        return _usual_share(rows, self.usual) >= self.least_usual

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return (_unit(rows) @ self.landmarks.T) @ self.weights


def _flag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, at in chunks(batch.column(1)):
            packed = np.packbits(presence(data, at).astype(np.bool_), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array([r.tobytes() for r in packed], pa.binary())],
                ["language", "flags"])


def fit(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel | None:
    """A model of the languages that label ``labelled``; None when no labelled text has a letter.

    The driver receives at most about ``FIT_TEXTS`` rows of flags (1 KB each).
    """
    rows = labelled.select(F.col(language_col).cast("string").alias("language"), F.col(text_col).cast("string").alias("text"))
    rows = rows.filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["language"]: r["count"] for r in
              labelled.filter(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
              .groupBy(F.col(language_col).cast("string").alias("language")).count().collect()}
    if not counts:
        return None
    each = max(1, FIT_TEXTS // len(counts))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    drawn = rows.filter(draw < share[F.col("language")]).mapInArrow(_flag_rows, "language string, flags binary").toPandas()
    if not len(drawn):
        return None
    drawn = drawn.sort_values(["language", "flags"], ignore_index=True)  # the same rows give the same model
    flags = np.unpackbits(np.stack([np.frombuffer(f, np.uint8) for f in drawn["flags"]]), axis=1).astype(np.float32)
    languages = sorted(set(drawn["language"]))
    place = drawn.groupby("language").cumcount().to_numpy()
    left_out = place % 5 == 4
    usual = np.stack([flags[(drawn["language"] == k).to_numpy() & ~left_out].mean(axis=0) >= USUAL for k in languages], axis=1)
    usual = usual.astype(np.float32)
    least_usual = LEAST_SHARE * float(np.median(_usual_share(flags[left_out] if left_out.any() else flags, usual)))
    flags = _unit(flags)
    size = drawn.groupby("language")["flags"].transform("size").to_numpy()
    per_language = max(1, LANDMARKS // len(languages))
    landmarks = flags[(place * per_language) // size != ((place - 1) * per_language) // size]
    near, own = (flags @ landmarks.T).astype(np.float64), (landmarks @ landmarks.T).astype(np.float64)
    target = np.where(drawn["language"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    weight = 1 / size[:, None]  # every language counts alike
    left = near.T @ (near * weight) + RIDGE * own + 1e-8 * np.eye(len(own))
    return LanguageModel(languages, landmarks, np.linalg.solve(left, near.T @ (target * weight)).astype(np.float32),
                         usual, least_usual)


def identified(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", known_only: bool = False) -> DataFrame:
    """``docs`` with two more columns at the end: ``lang_pred`` and ``lang_score`` (0 to 1).

    Texts that are null or hold no letter, and all texts when there is no model,
    get ``und`` and 0; with ``known_only`` so do texts that are in none of the
    model's languages, which otherwise get the nearest one. All rows and columns
    stay; columns with these two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    text = F.col(names[docs.columns.index(text_col)]).cast("string")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            for first, end, data, at in chunks(batch.column(batch.num_columns - 2)):
                for s in range(0, end - first, _ROWS):
                    e = min(end - first, s + _ROWS)
                    rows = presence(data[at[s]:at[e]], at[s:e + 1] - at[s])
                    known = letters[first + s:first + e].astype(np.bool_)
                    if known_only:
                        known &= model.known(rows)
                    found = model.scores(rows)
                    best = np.where(known, found.argmax(axis=1), len(model.languages))
                    score = np.where(known, np.clip((found.max(axis=1) + 1.0) / 2, 0, 1), 0.0)
                    part = batch.slice(first + s, e - s)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:-2], languages.take(pa.array(best)), pa.array(score.astype(np.float64))],
                        [*names, "lang_pred", "lang_score"])

    marked = plain.select(*names, text.alias("searched"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = plain.withColumns({"lang_pred": F.lit("x"), "lang_score": F.lit(0.0)}).schema
    return marked.mapInArrow(run, schema).toDF(*docs.columns, "lang_pred", "lang_score")


def held_out(id_column: Column) -> Column:
    """A fixed fifth of all ids that no model learns from; rows without an id belong to it."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 5 == 0, F.lit(True))


def identified_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         language_col: str = "lang") -> DataFrame:
    """Fits on the labelled rows outside the held-out fifth and predicts the language of every text."""
    model = fit(docs.filter(~held_out(F.col(id_col))), text_col, language_col)
    ids = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return identified(ids, model, "text").select(
        id_col, held_out(F.col(id_col)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def with_language(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """``docs`` without the texts that hold no letter or are in no language of the corpus.

    The languages are those that label ``docs``; without any label only
    texts without a letter go. The label of a text never decides about it.
    """
    model = fit(docs, text_col, language_col)
    if model is None:
        return docs.filter(F.col(text_col).cast("string").rlike(r"\p{L}"))
    score, language = "lang_score", "lang_pred"
    clash = {c: f"kept_{c}" for c in docs.columns if c in (score, language)}
    found = identified(docs.withColumnsRenamed(clash), model, text_col, known_only=True)
    found = found.filter(F.col(language) != UNKNOWN).drop(score, language)
    return found.withColumnsRenamed({v: k for k, v in clash.items()})
