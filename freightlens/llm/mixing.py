"""The log-probability of texts under a context-mixing model, beside a plain word-count model.

A text is read as bits: frequent bytes have short codes. ``CONTEXTS`` hashed contexts (the
last bytes, and the word so far) each predict the next bit from how often it was 0 and 1
there in all training texts. A mixer adds the predictions in the logistic domain, with
weights chosen by a gate: which of the contexts have been met before. The weights start
alike for every text and are corrected after every bit of it, by how far the prediction was off. What comes out is a probability for the whole text, its end
included; its negative binary logarithm over the bytes is the bits per byte.

Counts are gathered from all training texts by a shuffle. Tasks share those of contexts as
one table of ``2 ** TABLE_BITS`` cells per context, which bounds the memory at any corpus
size; contexts beyond it share cells. Word counts are exact: tasks share those of at most
``COMMON`` frequent words, and rarer words meet theirs in a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.tables import stored
from freightlens.llm.textarrays import Words, byte_table, chunks

#: Context lengths in bytes; 0 is the word so far.
CONTEXTS = (3, 5, 0)
TABLE_BITS = 20
#: Texts that are read side by side, and the bytes of each that are prepared at once.
LANES = 256
WINDOW = 1024
#: Bits of every lane whose inputs are laid out at once.
STEPS = 64
COMMON = 500_000
START_WEIGHT = 1.3
#: How far an error of one bit moves the weights.
RATE = 0.005
#: Steps of a logit in the shared table: one byte a cell, so that the table stays in the processor's cache.
FINE = 12
#: Bytes that are read at once.
READ = 400_000
#: Bytes of texts that are shared out to lanes at once; more keep the lanes busy, but take memory.
MIXED = 16_000_000
#: Bytes whose bits are counted at once.
COUNTED = 1_000_000
#: Never part of UTF-8: stands around texts, and is the symbol for their end.
END = 255

_LOWER = byte_table(separators=b"")
_PAD = max(CONTEXTS)
_SCRAMBLE = np.uint32(0x9E3779B1)


def _codes(counts: list[int]) -> list[str]:
    """A Huffman code for each symbol."""
    heap = [(n, i, [i]) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    codes = [""] * len(counts)
    while len(heap) > 1:
        (n, i, low), (m, _, high) = heapq.heappop(heap), heapq.heappop(heap)
        for symbol in low:
            codes[symbol] = "0" + codes[symbol]
        for symbol in high:
            codes[symbol] = "1" + codes[symbol]
        heapq.heappush(heap, (n + m, i, low + high))
    return codes


class BitCode:
    """A Huffman code for bytes after each byte, with what the predictors need to know of every bit.

    ``counts`` says how often each byte follows each; a pair of bytes has the number 256 * first + second.
    """

    def __init__(self, counts: np.ndarray):
        codes = []
        for row in counts.reshape(256, 256):
            # Bytes that never came first share one plain code, and missing bytes stay below all others.
            codes += _codes([int(n) * 256 + 1 for n in row]) if row.any() else [f"{i:08b}" for i in range(256)]
        self.length = np.array([len(c) for c in codes])
        self.first = np.cumsum(self.length) - self.length
        bits = [(i >> 8, c, j) for i, c in enumerate(codes) for j in range(len(c))]
        self.bit = np.array([c[j] == "1" for _, c, j in bits], np.uint8)
        # Four bits share a bucket of 16 neighbouring cells, found by the code up to there.
        self.bucket = np.array([(int("1" + c[:j & ~3], 2) * 0x85EBCA6B + i * 0xC2B2AE35) & 0xFFFFFFFF for i, c, j in bits], np.uint32)
        self.cell = np.array([int("1" + c[j & ~3:j], 2) for _, c, j in bits], np.uint32)


class TextBits:
    """A run of texts, lower-cased, whose bits can be read piece by piece. A text that has ended counts with the mark behind it."""

    def __init__(self, code: BitCode, data: np.ndarray, offsets: np.ndarray, ended: bool = True):
        n = len(offsets) - 1
        text = np.full(len(data) + (n + 1) * _PAD, END, np.uint8)
        inside = np.ones(len(text), np.bool_)
        inside[(offsets + np.arange(n + 1) * _PAD)[:, None] + np.arange(_PAD)] = False
        text[inside] = _LOWER[data]
        self.code, self.text = code, text
        self.start, self.size = offsets[:-1] + (np.arange(n) + 1) * _PAD, np.diff(offsets) + ended
        # Words never cross texts, so a few texts at a time are enough.
        edges = self.start[np.unique(np.searchsorted(self.start, np.arange(READ, len(text), READ)).clip(max=n - 1))] - _PAD
        self.words = np.concatenate([self._words(x) for x in np.split(text, edges[edges > 0])])

    def read(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The bits of ``size`` bytes from each ``start`` on, their cells in each of ``CONTEXTS``, and where each piece's bits end."""
        code, ends = self.code, np.cumsum(size)
        place = np.arange(ends[-1]) + np.repeat(start - ends + size, size)
        before = np.take(self.text, place - 1, mode="clip")
        symbol = before.astype(np.int64) << 8 | np.take(self.text, place, mode="clip")
        bits = np.take(code.length, symbol, mode="clip")
        last = np.cumsum(bits)
        byte = np.repeat(np.arange(len(place)), bits)  # which byte each bit belongs to
        at = np.take(np.take(code.first, symbol, mode="clip") - last + bits, byte, mode="clip")
        at += np.arange(len(at))
        bit, bucket, cell = (np.take(x, at, mode="clip") for x in (code.bit, code.bucket, code.cell))
        seen, hashes = np.ones(len(place), np.uint32), {0: np.take(self.words, place, mode="clip")}
        for back in range(1, _PAD + 1):
            place -= 1
            seen += np.take(self.text, place, mode="clip")
            seen *= _SCRAMBLE
            seen ^= seen >> np.uint32(15)
            if back in CONTEXTS:
                hashes[back] = seen.copy()
            seen += np.uint32(1)
        cells = []
        for length in CONTEXTS:
            found = np.take(hashes[length], byte, mode="clip")
            found += bucket
            found *= _SCRAMBLE
            found >>= np.uint32(32 - TABLE_BITS + 4)
            found <<= np.uint32(4)
            found |= cell
            cells.append(found)
        return bit, cells, last[ends - 1]

    @staticmethod
    def _words(text: np.ndarray) -> np.ndarray:
        """A hash of the bytes since the last space before each place."""
        wide, n = text.astype(np.uint32) + np.uint32(1), len(text)
        power = np.full(n + 1, 0x2545F491, np.uint32)
        inverse = np.full(n + 1, pow(0x2545F491, -1, 2**32), np.uint32)
        power[0] = inverse[0] = 1
        power, inverse = (np.multiply.accumulate(x, dtype=np.uint32) for x in (power, inverse))
        total = np.zeros(n + 1, np.uint32)
        np.cumsum(wide * power[:-1], dtype=np.uint32, out=total[1:])
        start = np.zeros(n, np.int64)
        start[1:] = np.where((text[:-1] <= 32) | (text[:-1] == END), np.arange(1, n), 0)
        np.maximum.accumulate(start, out=start)
        found = (total[:-1] - total[start]) * inverse[start]
        return (found ^ (found >> np.uint32(15))) * _SCRAMBLE


#: Logits are rounded to steps of 1/64 between -12 and 12; both bits then have exact probabilities that add to 1.
_SHARP = 64
_LOGITS = np.arange(-12 * _SHARP, 12 * _SHARP + 1) / _SHARP
#: By logit, then bit: the logarithm of its probability.
_LOG = -np.logaddexp(0, np.stack([_LOGITS, -_LOGITS], axis=1)).ravel()
#: Every gate has a weight for the first context and for each other one that it says is known.
_WEIGHTS = [(gate, k) for gate in range(1 << (len(CONTEXTS) - 1)) for k in range(len(CONTEXTS)) if k == 0 or gate >> (k - 1) & 1]


def _lanes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Deals texts out to lanes of about the same length: each text's lane and its place there, and the number of lanes."""
    # Two lanes at least: sums over one column would be rounded in another order.
    n = int(np.clip(sizes.sum() // sizes.max(), 2, LANES))
    lane, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free = [(0, k) for k in range(n)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        place[i], lane[i] = free[0]
        heapq.heapreplace(free, (free[0][0] + int(sizes[i]), free[0][1]))
    return lane, place, n


def text_scores(bits: TextBits, table: np.ndarray, texts: int) -> np.ndarray:
    """The natural log-probability of every text; ``table`` holds the logit of a 1, in steps of 1 / ``FINE``, for each cell of each context.

    A text's bits are read one after the other, and each corrects the weights that the
    next one is predicted with. Many texts are read side by side, each with its own weights.
    """
    # Very long texts are read in parts.
    parts = -(-bits.size // READ)
    doc = np.repeat(np.arange(texts), parts)
    skipped = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * READ
    start, size = bits.start[doc] + skipped, np.minimum(bits.size[doc] - skipped, READ)
    lane, place, lanes = _lanes(size)
    # Every lane is read ``WINDOW`` bytes at a time; a piece is what a text has in one such turn.
    turn = place // WINDOW
    pieces = (place + size - 1) // WINDOW - turn + 1
    own = np.repeat(np.arange(len(doc)), pieces)
    turn = turn[own] + np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    low, high = np.maximum(place[own], turn * WINDOW), np.minimum(place[own] + size[own], (turn + 1) * WINDOW)
    order = np.lexsort((low, lane[own], turn))
    own, turn, low, high = own[order], turn[order], low[order], high[order]
    turns = np.searchsorted(turn, np.arange(turn[-1] + 2))

    # Inputs are scaled so that a weight changes by its input times the error, and their sum is half a logit.
    scale = np.float32(np.sqrt(RATE) / 2 / FINE)
    fresh = np.array([START_WEIGHT / np.sqrt(RATE) / (1 + bin(gate).count("1")) for gate, _ in _WEIGHTS], np.float32)[:, None]
    weights = np.tile(fresh, lanes)
    change, missed, gates = np.empty_like(weights), np.empty(lanes, np.float32), 1 << (len(CONTEXTS) - 1)
    gated = np.empty((STEPS, len(_WEIGHTS), lanes), np.float32)
    ones, out = np.ones(len(_WEIGHTS), np.float32), np.zeros(texts)
    for first, end in zip(turns[:-1], turns[1:]):
        now = own[first:end]
        bit, cells, ends = bits.read(start[now] + low[first:end] - place[now], high[first:end] - low[first:end])
        starts = np.append(0, ends[:-1])
        lane_ends = np.zeros(lanes, np.int64)
        lane_ends[lane[now]] = ends  # the last piece of a lane counts
        lane_starts = np.zeros(lanes, np.int64)
        lane_starts[lane[now][::-1]] = starts[::-1]
        # All that a lane needs to know of a bit lies side by side, so that it is looked up at once.
        inputs = np.zeros((len(bit), 4), np.int8)
        known = bit << np.uint8(len(CONTEXTS) - 1)
        for k, (row, found) in enumerate(zip(table, cells)):
            signal = np.take(row, found, mode="clip")
            inputs[:, k] = signal
            if k:
                known |= (signal != 0).view(np.uint8) << np.uint8(k - 1)
        inputs[:, len(CONTEXTS)] = known
        inputs = inputs.view(np.uint32).ravel()
        begun = low[first:end] == place[now]
        begins: dict[int, list[int]] = {}
        for step, k in zip((starts - lane_starts[lane[now]])[begun].tolist(), lane[now][begun].tolist()):
            begins.setdefault(step, []).append(k)
        # One row a step, one column a lane; a few rows at once stay in the processor's cache.
        steps = int((lane_ends - lane_starts).max())
        mixed = np.empty((steps, lanes), np.float32)
        for block in range(0, steps, STEPS):
            at = np.arange(block, min(block + STEPS, steps))[:, None] + lane_starts
            signals = np.take(inputs, at, mode="clip").view(np.int8).reshape(*at.shape, 4)
            known = signals[:, :, len(CONTEXTS)]
            gate = np.where(at < lane_ends, known & np.int8(gates - 1), np.int8(-1))
            wanted = (known >= gates) * np.float32(2) - np.float32(1)
            signals = [signals[:, :, k] * scale for k in range(len(CONTEXTS))]
            for i, (g, k) in enumerate(_WEIGHTS):
                if k == 0:
                    chosen = (gate == g).astype(np.float32)
                np.multiply(signals[k], chosen, out=gated[:len(at), i])
            for step, (x, goal, half) in enumerate(zip(gated, wanted, mixed[block:]), block):
                if step in begins:
                    weights[:, begins[step]] = fresh
                np.multiply(weights, x, out=change)
                np.dot(ones, change, out=half)
                np.tanh(half, out=missed)
                np.subtract(goal, missed, out=missed)
                np.multiply(x, missed, out=change)
                np.add(weights, change, out=weights)
        read = np.arange(steps) < (lane_ends - lane_starts)[:, None]
        level = mixed.T[read] * np.float32(2 * _SHARP)
        level += np.float32(12 * _SHARP + 0.5)
        level = np.clip(level, 0, 24 * _SHARP).astype(np.int64)
        level <<= 1
        level |= bit
        np.add.at(out, doc[now], np.add.reduceat(np.take(_LOG, level, mode="clip"), starts))
    return out


def _portions(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """(first row, bytes, offsets, whether the texts end there): several texts, or a part of a long one."""
    for first, end, data, at in chunks(column, size):
        if end - first > 1 or len(data) <= size:
            yield first, data, at, True
            continue
        for start in range(0, len(data), size):
            part = data[start:start + size]
            yield first, part, np.array([0, len(part)]), start + size >= len(data)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(65536, np.int64)
    for batch in batches:
        for _, data, at, _ in _portions(batch.column(0), READ):
            text = np.insert(_LOWER[data], at, END).astype(np.uint16)
            total += np.bincount(text[:-1] << 8 | text[1:], minlength=65536)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["pair", "n"])


def _bit_counts(code: BitCode, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells = 1 << TABLE_BITS
    total = np.zeros((len(CONTEXTS), 2 * cells), np.int64)
    waiting: list[list[np.ndarray]] = []

    def count() -> None:
        for counts, found in zip(total, zip(*waiting)):
            counts += np.bincount(np.concatenate(found), minlength=2 * cells)
        waiting.clear()

    size = 0
    for batch in batches:
        for _, data, at, ended in _portions(batch.column(0), READ):
            texts = TextBits(code, data, at, ended)
            some = texts.size > 0
            bit, places, _ = texts.read(texts.start[some], texts.size[some])
            side = bit.astype(np.uint32) << np.uint32(TABLE_BITS)
            waiting.append([found | side for found in places])
            size += len(data)
            if size > COUNTED:
                count()
                size = 0
    count()
    for k, (zeros, ones) in enumerate(total.reshape(-1, 2, cells)):
        used = np.flatnonzero(zeros + ones)
        for start in range(0, len(used), 100_000):
            at = used[start:start + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array((at + k * cells).astype(np.int32)), pa.array(zeros[at]), pa.array(ones[at])], ["cell", "zeros", "ones"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, at in chunks(batch.column(0)):
            words, n = np.unique(Words(data, at).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


@dataclass
class TextModel:
    """What tasks need to score texts, and ``words`` (word, n) with the counts of all words as a table."""

    code: BitCode
    table: np.ndarray
    common: np.ndarray
    common_counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    words: DataFrame

    def token_score(self, n: Column) -> Column:
        """log10 of the smoothed share of a token seen ``n`` times."""
        return F.log10((n + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))


def fit(texts: DataFrame) -> TextModel:
    """A model of all ``texts`` (one string column); null counts as an empty text."""
    pairs = texts.mapInArrow(_pair_counts, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    by_pair = np.zeros(65536, np.int64)
    for r in pairs:
        by_pair[r["pair"]] = r["n"]
    code = BitCode(by_pair)

    cells = texts.mapInArrow(partial(_bit_counts, code), "cell int, zeros long, ones long").groupBy("cell").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    logit = F.ln((F.col("ones") + 0.4) / (F.col("zeros") + 0.4)) * FINE
    logit = F.greatest(F.lit(-127), F.least(F.lit(127), F.round(logit)))
    cells = cells.select("cell", logit.cast("byte").alias("logit")).toArrow()
    table = np.zeros(len(CONTEXTS) << TABLE_BITS, np.int8)
    table[cells.column("cell").to_numpy()] = cells.column("logit").to_numpy()

    words = stored(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    sizes = words.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n"))
    sizes = sorted(sizes.collect(), key=lambda r: -r["size"])
    shared, least = 0, 2**62
    for r in sizes:
        shared += r["words"]
        if shared > COMMON:
            break
        least = 2 ** r["size"]
    common = words.filter(F.col("n") >= least).toArrow()
    common, n = common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order, ends = np.argsort(common), texts.count()
    return TextModel(code, table.reshape(len(CONTEXTS), -1), common[order], n[order], ends, sum(r["n"] for r in sizes) + ends,
                     sum(r["words"] for r in sizes) + (ends > 0), words)


def scored(docs: DataFrame, model: TextModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and scores of the whole text, A-Z lower-cased.

    ``n_tokens`` counts words and one end, ``n_known`` those among them that training texts
    hold, and ``base_score`` is the word-count model's log10 probability. ``score`` is the
    log10 probability under the mixing model, ``bits_per_byte`` the same per byte.

    A null text scores like an empty one, which only has an end. Repeated rows all appear.
    A text longer than ``READ`` bytes is read in parts of that size, each with fresh weights.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.code, model.table, model.common, np.log10((model.common_counts + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, table, common, common_scores = shared.value
        for batch in batches:
            n = len(batch)
            score, base = np.zeros(n), np.zeros(n)
            size, tokens, known = (np.zeros(n, np.int64) for _ in range(3))
            rare, rare_in = [], []
            for first, data, at, ended in _portions(batch.column(2), MIXED):
                texts = len(at) - 1
                score[first:first + texts] += text_scores(TextBits(code, data, at, ended), table, texts)
                size[first:first + texts] += np.diff(at) + ended
            for first, end, data, at in chunks(batch.column(2)):
                words = Words(data, at)
                tokens[first:end] = np.bincount(words.doc, minlength=end - first)
                place = np.minimum(np.searchsorted(common, words.hash), max(len(common) - 1, 0))
                found = common[place] == words.hash if len(common) else np.zeros(len(words), np.bool_)
                known[first:end] = np.bincount(words.doc[found], minlength=end - first)
                base[first:end] = np.bincount(words.doc[found], common_scores[place[found]], end - first)
                rare.append(words.hash[~found].view(np.int64))
                rare_in.append(words.doc[~found] + first)
            ends = np.append(0, np.cumsum(np.bincount(np.concatenate(rare_in), minlength=n))) if rare else np.zeros(n + 1)
            rare = pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens + 1), pa.array(known), pa.array(base),
                 pa.array(score / np.log(10)), pa.array(-score / np.log(2) / np.maximum(size, 1)),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rare)],
                ["row", "id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(texts.mapInArrow(run, f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, "
                                        "bits_per_byte double, rare array<long>"))
    # Words that aren't shared meet their counts here; the end of a text is a token like any other.
    rare = rows.select("row", F.explode("rare").alias("word")).join(model.words, "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(model.token_score(F.coalesce("n", F.lit(0)))).alias("rest"))
    known = F.col("n_known") + F.coalesce("more", F.lit(0)) + int(model.texts > 0)
    base = F.col("base_score") + F.coalesce("rest", F.lit(0.0)) + model.token_score(F.lit(model.texts))
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", known.alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score", "bits_per_byte")
