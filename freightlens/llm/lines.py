"""Repeated and nearly repeated lines, found with segment-partition edit joins.

A line is a repeat when an earlier document, or an earlier place of the same one,
holds a line within ``EDITS`` edits of it, or one in which few of the words were
replaced, added or left out: one word from 21 on and another for every 11 more
(``word_edits``). Exact repeats share a hash. For lines within a few bytes, every distinct line is cut into ``EDITS + 1`` segments: of two lines within
``EDITS`` edits, at least one segment of the shorter occurs unchanged in the longer,
near the same place. Segments are indexed by hash, number and line length; a line
probes the index with those of its substrings that such an alignment allows. Pairs
that meet are compared by banded bit-parallel edit distance, and groups of linked
lines keep their first line.

Edited words cut a line into segments too, and one of them has at least ``RUN`` words.
Of all sequences of ``GRAM`` words in each run of that length the one with the smallest
hash is indexed, so two such lines always meet, wherever the edits are. Lines that
meet are compared with a few of their bucket first; only those that this leaves in
different groups are compared with each other, so many versions of one line cost few pairs.

Lines are compared as UTF-8 bytes with A-Z lower-cased and outer white space
removed. Short lines are left alone: a heading or a greeting is no copy. A few edits
in a line below ``NEAR_BYTES`` make another line, so those only match exactly. Characters
of three bytes and more count as words, because many of their scripts have no spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.components import components
from freightlens.llm.tables import stored
from freightlens.llm.textarrays import byte_table, chunks, combined, mix, powers

EDITS = 2
LEAST_BYTES = 24
NEAR_BYTES = 40
RUN = 10
GRAM = 4
#: Lines of a bucket that all others in it are compared with first.
HUBS = 4
#: Columns of 64 bits that tell which classes of words occur an odd number of times; fewer would not tell long lines apart.
PARITY = [f"p{k}" for k in range(4)]
#: Bytes that are read at once.
READ = 400_000
#: From this many words on, a line within ``EDITS`` bytes is also within its edited words: a byte changes two words at most.
_WORDY = (2 * EDITS + 1) * (RUN + 1) + 2 * EDITS
_WORD = re.compile(rb"[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf7][\x80-\xbf]{3}|[^ \t\n\v\f\r\xe0-\xf7]+")
_TABLE = byte_table(separators=b"")
#: Bits of the filter that keeps other lines' texts from being shuffled; 16 MB whatever the input.
_FILTER_BITS = 27


def word_edits(words):
    """How many words of a line may differ: so few that ``RUN`` words in a row are left unchanged."""
    return np.maximum((words + 1) // (RUN + 1) - 1, 0)


def segments(length: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(start, size) of each of a line's segments: equal parts, the last ones a byte longer."""
    base, longer = length // (EDITS + 1), length % (EDITS + 1)
    out, start = [], np.zeros_like(length)
    for i in range(EDITS + 1):
        size = base + (i >= EDITS + 1 - longer)
        out.append((start, size))
        start = start + size
    return out


def probe_shifts(i: int, shorter_by: int) -> range:
    """Where segment ``i`` of a line ``shorter_by`` bytes shorter may lie, relative to its own start.

    The first difference on either side bounds the shift: the i segments before
    it cost an edit each if they differ, and so do those after it.
    """
    after = EDITS - i
    return range(max(-i, shorter_by - after), min(i, shorter_by + after) + 1)


class Lines:
    """The lines of a run of documents that are long enough to count, with hashes of any part of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        text = _TABLE[data]
        breaks = np.flatnonzero(data == 10)
        start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        start = start[start < len(data)]
        end = np.searchsorted(breaks, start)
        end = np.where(end < len(breaks), np.append(breaks, len(data))[end], len(data))
        self.doc = np.searchsorted(offsets, start, side="right") - 1
        end = np.minimum(end, offsets[self.doc + 1])
        first = np.searchsorted(start, offsets[:-1])
        number = np.arange(len(start)) - first[self.doc]
        # Outer white space is removed by looking up the next and the last other byte.
        solid = np.flatnonzero((text > 32) | ((text != 32) & ((text < 9) | (text > 13))))
        low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
        full = high > low
        self.doc, self.number, low, high = self.doc[full], number[full], low[full], high[full]
        self.start, end = solid[low], solid[high - 1] + 1
        self.length = end - self.start
        long = self.length >= LEAST_BYTES
        self.doc, self.number, self.start, self.length = (x[long] for x in (self.doc, self.number, self.start, self.length))
        power, self.inverse = powers(len(text) + 1)
        self.total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text + np.uint64(1)) * power[:-1], out=self.total[1:])
        self.text = text
        self.key = self.part(self.start, self.length)

    def part(self, start: np.ndarray, size: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        """A hash of ``size`` bytes from ``start`` on."""
        plain = (self.total[start + size] - self.total[start]) * self.inverse[start]
        return mix(plain + np.asarray(size, np.uint64) * np.uint64(0x632BE59BD9B4E019) + np.asarray(salt, np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """(line, hash) of every word, in order."""
        space = np.append((self.text == 32) | ((self.text >= 9) & (self.text <= 13)), True)
        begins = np.append(~space[:-1], False)
        begins[1:] &= space[:-1]
        wide = np.flatnonzero(self.text >= 0xE0)
        begins[wide] = True
        begins[wide + np.where(self.text[wide] < 0xF0, 3, 4)] = True
        begins[self.start] = True
        begins &= ~space
        at, gaps = np.flatnonzero(begins), np.flatnonzero(space)
        line = np.searchsorted(self.start, at, side="right") - 1
        stop = self.start + self.length
        inside = (line >= 0) & (at < stop[line]) if len(stop) else np.zeros(len(at), np.bool_)
        end = np.minimum(np.append(at[1:], len(self.text)), gaps[np.searchsorted(gaps, at)])
        at, end, line = at[inside], end[inside], line[inside]
        end = np.minimum(end, stop[line])
        return line, self.part(at, end - at)

    def letters(self) -> np.ndarray:
        """Which of 64 letter classes occur an odd number of times; an edit changes at most two."""
        bits = np.append(np.uint64(1) << (self.text & 63).astype(np.uint64), np.uint64(0))
        runs = np.bitwise_xor.accumulate(np.concatenate([[np.uint64(0)], bits[:-1]]))
        return runs[self.start + self.length] ^ runs[self.start]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    yield from chunks(column, READ)
    pa.default_memory_pool().release_unused()  # workers stay alive while other stages need the memory


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, at in _pieces(batch.column(2)):
            lines = Lines(data, at)
            row = pa.array(lines.doc + first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(lines.number.astype(np.int32)), _signed(lines.key)],
                ["id", "copy", "number", "line"])


def _distinct(lines: Lines) -> np.ndarray:
    """One place of each different line."""
    return np.unique(lines.key, return_index=True)[1]


def _byte_entries(lines: Lines, own: np.ndarray) -> Iterator[tuple]:
    """(entry, line, parity, size, edits, indexed) of lines that may differ in bytes: their own segments, and where those of others may lie."""
    key, start, length = lines.key[own], lines.start[own], lines.length[own]
    parity = np.zeros((len(own), len(PARITY)), np.uint64)
    parity[:, 0] = lines.letters()[own]
    for less in range(EDITS + 1):
        for i, (begin, size) in enumerate(segments(length - less)):
            salt = (length - less) * (EDITS + 1) + i
            for shift in probe_shifts(i, less):
                at = begin + shift
                fits = (at >= 0) & (at + size <= length) & (length - less >= NEAR_BYTES)
                n = int(fits.sum())
                yield (lines.part((start + at)[fits], size[fits], salt[fits]), key[fits], parity[fits], length[fits], np.full(n, EDITS),
                       np.full(n, less == shift == 0))


def _word_entries(lines: Lines, line: np.ndarray, word: np.ndarray, count: np.ndarray, edits: np.ndarray) -> tuple:
    """The same for lines in which words may differ: the smallest sequence of words in each run. The parity is that of classes of words here."""
    parity = np.zeros((len(lines.key), len(PARITY)), np.uint64)
    column = (word >> np.uint64(6)).astype(np.int64) % len(PARITY)
    np.bitwise_xor.at(parity, (line, column), np.uint64(1) << (word & np.uint64(63)))
    gram = combined(word, tuple(range(GRAM)))
    least = gram[:max(0, len(word) - RUN + 1)]
    for k in range(1, RUN - GRAM + 1):
        least = np.minimum(least, gram[k:k + len(least)])
    inside = line[:len(least)] == line[RUN - 1:RUN - 1 + len(least)]
    line, least = line[:len(least)][inside], least[inside]
    order = np.lexsort((least, line))
    line, least = line[order], least[order]
    new = np.ones(len(line), np.bool_)
    new[1:] = (line[1:] != line[:-1]) | (least[1:] != least[:-1])
    line, least = line[new], least[new]
    return least, lines.key[line], parity[line], count[line], edits[line], np.ones(len(line), np.bool_)


def _entries(shared=None):
    """Index entries of the distinct lines of each piece of text; with ``shared`` flags, only those that they let through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in _pieces(batch.column(0)):
                lines = Lines(data, at)
                line, word = lines.words()
                own, count = _distinct(lines), np.bincount(line, minlength=len(lines.key))
                edits, first = word_edits(count), np.zeros(len(lines.key), np.bool_)
                first[own] = True
                used = (first & (edits > 0))[line]
                found = [_word_entries(lines, line[used], word[used], count, edits),
                         *_byte_entries(lines, own[(lines.length[own] >= NEAR_BYTES) & (count[own] < _WORDY)])]
                entry, key, parity, size, edits, indexed = (np.concatenate(x) for x in zip(*found))
                if shared is not None:
                    kept = _flagged(shared.value, entry)
                    entry, key, parity, size, edits, indexed = (x[kept] for x in (entry, key, parity, size, edits, indexed))
                yield pa.RecordBatch.from_arrays(
                    [_signed(entry), _signed(key), *map(_signed, parity.T), pa.array(size.astype(np.int32)),
                     pa.array(edits.astype(np.int32)), pa.array(indexed)],
                    ["entry", "line", *PARITY, "size", "edits", "indexed"])
    return run


def distance_within(a: bytes | list[bytes], b: bytes | list[bytes], most: int) -> bool:
    """Whether the edit distance of ``a`` and ``b``, in bytes or in words, is at most ``most``.

    Follows a diagonal band of the distance table, one column of ``b`` a step;
    the differences between neighbouring cells of the column are bits.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    if len(a) <= most:
        return True
    places: dict[int | bytes, int] = {}
    low = max(63, 2 * most + 1)  # the band's lowest bit
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    word, top = (2 << low) - 1, 1 << low
    up, down = word & (word << (low - most)), 0  # rises and falls from row to row
    far, edge = most, top >> 1
    for j, c in enumerate(b):
        shift = j + most - low  # the band's lowest row is j + most
        equal = places.get(c, 0)
        equal = (equal >> shift if shift >= 0 else equal << -shift) & word
        flat = ((((equal & up) + up) & word) ^ up) | equal | down
        right_up, right_down = down | (word & ~(flat | up)), flat & up
        if j + most < len(a):
            far += not flat & top
        else:
            far += bool(right_up & edge) - bool(right_down & edge)
            edge >>= 1
        up, down = right_down | (word & ~((flat >> 1) | right_up)), (flat >> 1) & right_up
    return far <= most


def _alike(a: bytes, b: bytes) -> bool:
    words_a, words_b = _WORD.findall(a), _WORD.findall(b)
    fewer = min(len(words_a), len(words_b))
    most = int(word_edits(fewer))
    return most > 0 and distance_within(words_a, words_b, most) or fewer < _WORDY and distance_within(a, b, EDITS)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in range(0, len(batch), 200):  # lines may be long
            part = batch.slice(s, 200)
            texts = zip(part.column(2).to_pylist(), part.column(3).to_pylist())
            yield part.filter(pa.array([_alike(a, b) for a, b in texts], pa.bool_())).select([0, 1])


def _bitmap(lines: DataFrame) -> np.ndarray:
    """A fixed number of flags, set for the hashes in ``lines``; it may let others through but never holds one back."""
    place = F.pmod("line", F.lit(1 << _FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    flags = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    for r in lines.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
        piece = np.frombuffer(r["bits"], np.uint8)
        at = (r["part"] - 1) * len(piece)
        flags[at:at + len(piece)] |= piece[:len(flags) - at]
    return flags


def _flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)
    return np.flatnonzero(flags[place >> 3] >> (place & 7).astype(np.uint8) & 1)


def _texts_of(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, bytes) of the distinct lines named in ``lines``."""
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(lines))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = shared.value
        for batch in batches:
            for _, _, data, at in _pieces(batch.column(0)):
                found = Lines(data, at)
                own = _flagged(flags, found.key)
                own = own[np.unique(found.key[own], return_index=True)[1]]
                raw = [found.text[s:s + n].tobytes() for s, n in zip(found.start[own], found.length[own])]
                yield pa.RecordBatch.from_arrays([_signed(found.key[own]), pa.array(raw, pa.binary())], ["line", "bytes"])

    return texts.mapInArrow(run, "line long, bytes binary").groupBy("line").agg(F.first("bytes").alias("bytes"))


def _confirmed(named: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of line hashes whose lines, found in ``named``, are near each other."""
    return stored(pairs.join(named.toDF("a", "text_a"), "a").join(named.toDF("b", "text_b"), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(_near, "a long, b long"))


def _pair(left: str, right: str) -> list[Column]:
    return [F.greatest(left, right).alias("a"), F.least(left, right).alias("b")]


def near_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Links (a, b) between the hashes of distinct lines; they join all lines that are near each other into groups."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text IS NOT NULL")
    kind = f"entry long, line long, {' long, '.join(PARITY)} long, size int, edits int, indexed boolean"
    # Most entries belong to one line only: they are found first, so that the others alone are kept.
    met = stored(texts.mapInArrow(_entries(), kind).groupBy("entry").agg(
        F.min("line").alias("lo"), F.max("line").alias("hi"), F.max("indexed").alias("indexed")).filter("lo < hi AND indexed").select("entry"))
    flags = texts.sparkSession.sparkContext.broadcast(_bitmap(met.toDF("line")))
    entries = stored(texts.mapInArrow(_entries(flags), kind).join(met, "entry").distinct())
    named = stored(_texts_of(texts, entries.select("line")))

    # A replaced letter or word changes two classes at most, an added or missing one changes one class and the size.
    changed = " + ".join(f"bit_count(m.{p} ^ h.{p})" for p in PARITY)
    alike = F.expr("m.line <> h.line AND abs(m.size - h.size) <= least(m.edits, h.edits) "
                   f"AND {changed} <= 2 * least(m.edits, h.edits) - abs(m.size - h.size)")
    line = F.struct("line", *PARITY, "size", "edits")
    hubs = entries.filter("indexed").groupBy("entry").agg(
        *(F.min_by(line, F.xxhash64("line", F.lit(k))).alias(f"h{k}") for k in range(HUBS)))
    hubs = hubs.select("entry", F.explode(F.array_distinct(F.array(*(f"h{k}" for k in range(HUBS))))).alias("h"))
    first = entries.select("entry", line.alias("m")).join(hubs, "entry").filter(alike).select(*_pair("m.line", "h.line"))
    first = stored(first.distinct())
    links = _confirmed(named, first)

    groups = components(links).withColumnRenamed("node", "line")
    grouped = entries.join(groups, "line", "left").select("entry", line.alias("m"), "indexed", F.coalesce("root", "line").alias("g"))
    mixed = grouped.groupBy("entry").agg(F.min("g").alias("lo"), F.max("g").alias("hi")).filter("lo < hi").select("entry")
    grouped = stored(grouped.join(mixed, "entry"))
    others = grouped.filter("indexed").select("entry", F.col("m").alias("h"), F.col("g").alias("other"))
    rest = grouped.join(others, "entry").filter(alike & F.expr("g <> other")).select(*_pair("m.line", "h.line"))
    rest = stored(rest.distinct().join(first, ["a", "b"], "left_anti"))
    return links if rest.isEmpty() else links.union(_confirmed(named, rest))


def _copy(text: Column) -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(text)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with repeated lines: id, ``copy`` (a hash of the text) and the ``repeated`` line numbers from 0.

    Of each group of lines the first stays: the one in the document with the
    smallest id, there the one furthest up. Rows that repeat both id and text
    count as one document. Null and empty texts have no lines; rows without an
    id come first. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), _copy(F.col(text_col).cast("string")).alias("copy"),
                        F.col(text_col).cast("string").alias("text")).filter("text IS NOT NULL")
    kind = docs.schema[id_col].dataType.simpleString()
    places = stored(texts.mapInArrow(_occurrences, f"id {kind}, copy long, number int, line long"))
    groups = components(near_lines(docs, text_col))
    firsts = places.groupBy("line").agg(F.min(F.struct("id", "copy", "number")).alias("first"))
    firsts = stored(firsts.join(groups.withColumnRenamed("node", "line"), "line", "left").select(
        "line", "first", F.coalesce("root", "line").alias("root")))
    heads = firsts.groupBy("root").agg(F.min("first").alias("head"), F.count(F.lit(1)).alias("n"))
    firsts = firsts.join(heads, "root").select("line", "head")
    return places.join(firsts, "line").filter(~F.struct("id", "copy", "number").eqNullSafe(F.col("head"))).groupBy("id", "copy").agg(
        F.array_sort(F.collect_set("number")).alias("repeated")).select(F.col("id").alias(id_col), "copy", "repeated")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut out of their texts; documents of which nothing is left go.

    Documents without a repeat stay as they are, byte for byte, also when
    their text is null or empty. All columns stay.
    """
    found = repeated_lines(docs, id_col, text_col).toDF("id", "copy", "repeated")
    # The row is packed so that no column of it can clash with those joined to it.
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    joined = row.join(found, row["row"][id_col].eqNullSafe(found["id"]) & (_copy(row["text"]) == found["copy"]), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("repeated", i))
    joined = joined.withColumn("cut", F.when(F.col("repeated").isNotNull(), F.array_join(kept, "\n")))
    joined = joined.filter(r"repeated IS NULL OR cut RLIKE '\\S'")
    return joined.select(*(F.coalesce("cut", "text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
