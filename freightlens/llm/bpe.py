"""Byte-pair encoding of whole texts, and back.

A word's tokens are found without replaying merges. From the left, the longest
token is taken that may stand next to the token before it; a trie over the
vocabulary tells how long it can be. Where none may, the last choice is undone
and a shorter token tried. Two tokens may be
neighbours when no merge across their border would have come before the merges
that made them; answers are remembered in a pair table. The result equals that
of merging pair by pair, in time linear in the word's length.

Decoding reads each token's text from one buffer through a table of offsets.

A tokenizer file in the JSON format of the ``tokenizers`` library is read, with
the parts that word-level byte BPE uses: NFC, white space, lower case, a split
pattern, byte letters and an end-of-word mark.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose tokens a task remembers; beyond it those not met lately are forgotten.
REMEMBERED = 100_000
_ROWS = 100
_END = "\0"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class WordBpe:
    """The tables of one tokenizer. Small enough to broadcast: it holds the vocabulary and nothing of the data."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") is None:
            raise ValueError("a BPE tokenizer with an end-of-word suffix is needed")
        self.suffix = model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = {"".join(m) for m in merges}
        # Tokens are numbered in the order in which merging can make them.
        names = [t for t in model["vocab"] if t not in made] + ["".join(m) for m in merges]
        number = {t: i for i, t in enumerate(names)}
        self.names, self.ids = names, [model["vocab"][t] for t in names]
        self.parts = [(i, i) for i in range(len(names) - len(merges))] + [(number[a], number[b]) for a, b in merges]
        self.merged = {pair: i for i, pair in enumerate(self.parts) if pair[0] != i}
        self.longest = max(map(len, names))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("texts", "trie", "words", "known", "split_special", "split_words")}

    def neighbours(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Undoes their merges, latest first, and looks at the pair that touched
        the border at each moment: had its merge an earlier number than the one
        just undone, it would have happened first.
        """
        limit = len(self.names) if before is None else before
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            (_, inner_left), (inner_right, _) = self.parts[left], self.parts[right]
            if inner_left == left and inner_right == right:
                return True
            if inner_right == right or (inner_left != left and left > right):
                limit, left = left, inner_left
            else:
                # At equal merges the left one is done first, so this one only yields to it.
                limit, right = right + 1, inner_right

    @cached_property
    def texts(self) -> dict[str, int]:
        """The tokens that merging can give, by their text."""
        found = {}
        for i, name in enumerate(self.names):
            a, b = self.parts[i]
            if a == i or self.neighbours(a, b, before=i):
                found[name[:-len(self.suffix)] + _END if name.endswith(self.suffix) else name] = i
        return found

    @cached_property
    def trie(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for text in self.texts:
            found.add_word(text)
        return found

    @cached_property
    def known(self) -> dict[tuple[int, int], bool]:
        neighbours = self.neighbours

        class Known(dict):
            def __missing__(self, pair: tuple[int, int]) -> bool:
                found = self[pair] = neighbours(*pair)
                return found

        return Known()

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word, given in byte letters."""
        text = word + _END
        token_of, fits, reach, longest, size = self.texts.get, self.known, self.trie.longest_prefix, self.longest, len(text)
        tokens: list[int] = []
        places: list[int] = []
        dead: set[int] = set()  # places where nothing can follow
        at, length = 0, reach(text)
        while at < size:
            while length:
                end = at + length
                token = token_of(text[at:end])
                if token is not None and (not tokens or fits[tokens[-1], token]) and end not in dead:
                    tokens.append(token)
                    places.append(at)
                    at, length = end, reach(text[end:end + longest])
                    break
                length -= 1
            else:
                if not tokens:
                    raise ValueError(f"no tokens for {word!r}")
                dead.add(at)
                tokens.pop()
                start = places.pop()
                at, length = start, at - start
        return tuple([self.ids[t] for t in tokens])

    @cached_property
    def words(self) -> dict[str, tuple[int, ...]]:
        letters, encode = byte_letters(), self.encode_word

        class Remembered(dict):
            older: dict[str, tuple[int, ...]] = {}

            def __missing__(self, word: str) -> tuple[int, ...]:
                if len(self) >= REMEMBERED // 2:
                    self.older = dict(self)
                    self.clear()
                found = self.older.get(word)
                if found is None:
                    found = encode(word if word.isascii() and word.isalnum() else "".join([letters[b] for b in word.encode()]))
                self[word] = found
                return found

        return Remembered()

    @cached_property
    def split_special(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)()")

    @cached_property
    def split_words(self) -> tuple[Callable[[str], list[str]], Callable[[str], list[str]]]:
        """Find the words of lower-case texts: of any, and of those in ASCII, for which plain ranges do the same faster."""
        whole = regex.compile(self.pattern).findall
        plain = self.pattern.replace(r"[\p{L}]", "[a-z]").replace(r"[\p{N}]", "[0-9]").replace(r"[^\s\p{L}\p{N}]", r"[^\sa-z0-9]")
        return whole, whole if r"\p" in plain else re.compile(plain, re.ASCII).findall

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written out in it count as themselves."""
        out: list[int] = []
        for k, part in enumerate(self.split_special.split(text) if "<" in text else [text]):
            if k % 2:
                out.append(self.special[part])
                continue
            ascii_only = part.isascii()
            if not ascii_only:
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # no final form of sigma
            out.extend(chain.from_iterable(map(self.words.__getitem__, self.split_words[ascii_only](part.lower()))))
        return out


class TokenTexts:
    """Each token's text in one buffer, found through offsets by id."""

    def __init__(self, bpe: WordBpe, separator: str = " "):
        by_id = dict(zip(bpe.ids, bpe.names)) | {i: t for t, i in bpe.special.items()}
        texts = [(by_id.get(i, "") + separator).encode() for i in range(max(by_id) + 1)]
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.cut = len(separator.encode())

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """One text per list of ``sizes`` ids: the tokens' texts with the separator between them."""
        start = self.offsets[ids]
        length = self.offsets[ids + 1] - start
        ends = np.concatenate([[0], np.cumsum(length)])
        data = self.buffer[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
        raw = data.tobytes()
        return pa.array([raw[a:max(a, b - self.cut)].decode() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def _with_last(docs: DataFrame, source: str, made: dict[str, str], use: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` plus columns (name: type) made from ``source`` by ``use`` on Arrow arrays, a bounded number of rows at a time."""
    docs = docs.drop(*made)
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    last = [f"made{i}" for i in range(len(made))]
    schema = plain.withColumns({c: F.lit(None).cast(kind) for c, kind in zip(last, made.values())}).schema
    at = docs.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in range(0, batch.num_rows, _ROWS):
                part = batch.slice(s, _ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, *use(part.column(at))], [*names, *last])

    return plain.mapInArrow(run, schema).toDF(*docs.columns, *made)


def _encode(bpe: WordBpe, texts: pa.Array) -> pa.Array:
    lists = [bpe.encode(t) if t else [] for t in texts.to_pylist()]
    sizes = np.fromiter(map(len, lists), np.int32, len(lists))
    flat = np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum()))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat))


def _decode(texts: TokenTexts, lists: pa.Array) -> pa.Array:
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return texts.decode(lists.flatten().to_numpy(zero_copy_only=False), sizes)


def encoded(docs: DataFrame, bpe: WordBpe, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text (``array<int>``) as last column.

    Null and empty texts have no tokens. An older column of that name is
    replaced; all rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    return _with_last(docs, text_col, {ids_col: "array<int>"}, lambda texts: [_encode(shared.value, texts)])


def decoded(docs: DataFrame, bpe: WordBpe, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the tokens' texts, joined by spaces, as last column; null or no ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenTexts(bpe))
    return _with_last(docs, ids_col, {text_col: "string"}, lambda lists: [_decode(shared.value, lists)])


def encoded_and_decoded(docs: DataFrame, bpe: WordBpe, text_col: str = "text", ids_col: str = "token_ids",
                        decoded_col: str = "decoded") -> DataFrame:
    """What ``decoded`` gives after ``encoded``, in one Python step, so that each core runs one worker."""
    shared = docs.sparkSession.sparkContext.broadcast((bpe, TokenTexts(bpe)))

    def use(texts: pa.Array) -> list[pa.Array]:
        ids = _encode(shared.value[0], texts)
        return [ids, _decode(shared.value[1], ids)]

    return _with_last(docs, text_col, {ids_col: "array<int>", decoded_col: "string"}, use)
