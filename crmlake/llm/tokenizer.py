"""BPE encoding by dynamic programming over prefixes, and decoding.

Merging pairs in order of rank gives every prefix of a word exactly one last
token. It is a token that ends there and whose border with the last token of
the prefix before it would survive the merging. An automaton over the
vocabulary lists the tokens that end at each place, so a word takes one pass
whatever its length, and the ids follow from the last tokens backwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from struct import pack

import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.vocabulary import byte_characters, read_vocabulary, special_tokens

#: What the vocabulary takes as a word: contractions, letters, one digit, or other signs.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: The characters of Unicode's White_Space. Python's own split() also takes the four separators after them.
SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
EXTRA_SPACE = re.compile("[\x1c-\x1f]")

END = " "  # stands for the end-of-word suffix; no byte's character is a space
#: How many results a worker remembers before it starts afresh, for each kind.
RESULTS_KEPT = 500_000


class WordEncoder:
    """Ids of a word for a vocabulary with an end-of-word suffix.

    A state of the automaton is the longest end of what was read that begins a
    token; its transitions are worked out when they are first taken.
    """

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        suffix = model["end_of_word_suffix"]
        plain = lambda token: token.removesuffix(suffix) + END if token.endswith(suffix) else token
        special = special_tokens(vocabulary)
        self.ids = {plain(t): i for t, i in model["vocab"].items() if t not in special}
        self.characters = byte_characters()
        self.begins = {token[:k] for token in self.ids for k in range(1, len(token) + 1)} | {""}
        self.steps: dict[str, tuple[str, str]] = {}
        self.shorter: dict[str, str] = {}
        self.tested: dict[tuple[str, str], bool] = {}
        self.rank: dict[tuple[str, str], int] = {}
        self.made: dict[str, tuple[str, str, int]] = {}
        self.edges: tuple[dict, dict] = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = plain(left), plain(right)
            if "".join(pair) in self.ids:
                self.rank[pair] = rank
                self.made.setdefault("".join(pair), (*pair, rank))

    def _token_in(self, text: str) -> str:
        """The longest token that ends a text."""
        while text not in self.ids:
            text = text[1:]
        return text

    def _step(self, read: str) -> tuple[str, str]:
        """State after the last state and one more character, and the longest token that ends there."""
        state = read
        while state not in self.begins:
            state = state[1:]
        if len(self.steps) >= RESULTS_KEPT:
            self.steps.clear()
        self.steps[read] = found = state, self._token_in(state)
        return found

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that lie at one edge while this one is merged, and the rank that ends each."""
        if found := self.edges[side].get(token):
            return found
        whole, edge, until = token, [(token, inf)], inf
        while token in self.made:
            until = self.made[token][2]
            token = self.made[token][side]
            edge.append((token, until))
        self.edges[side][whole] = edge[::-1]
        return edge[::-1]

    def compatible(self, left: str, right: str) -> bool:
        """Whether no merge across the border of two tokens comes before those that make them."""
        tails, heads = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = tails[i], heads[j]
            across = self.rank.get((a, b), inf)
            if across < a_ends and across <= b_ends and across != inf:
                return False
            if a_ends == b_ends == inf:
                return True
            # Of two merges of one rank the left one comes first.
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _fits(self, pair: tuple[str, str]) -> bool:
        if len(self.tested) >= RESULTS_KEPT:
            self.tested.clear()
        self.tested[pair] = found = self.compatible(*pair)
        return found

    def encode(self, word: str) -> list[int]:
        plain = word.isascii() and word.isprintable()  # then every byte stands for itself
        text = (word if plain else "".join(map(self.characters.__getitem__, word.encode()))) + END
        steps, tested, shorter = self.steps, self.tested, self.shorter
        last, state, end = [""], "", 0  # the last token of each prefix
        for character in text:
            read = state + character
            state, token = steps.get(read) or self._step(read)
            end += 1
            while before := last[end - len(token)]:
                pair = before, token
                fits = tested.get(pair)
                if fits or fits is None and self._fits(pair):
                    break
                token = shorter.get(token) or shorter.setdefault(token, self._token_in(token[1:]))
            last.append(token)
        ids = []
        while end:
            ids.append(self.ids[last[end]])
            end -= len(last[end])
        return ids[::-1]


class TextEncoder(dict):
    """Ids of a text as bytes. As a dict it keeps the ids of what it has met between white space."""

    def __init__(self, vocabulary: dict):
        import regex

        self.words = regex.compile(WORD)
        self.encoder = WordEncoder(vocabulary)
        self.known: dict[str, bytes] = {}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special_tokens(vocabulary).items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= RESULTS_KEPT:
            self.clear()
        known, found = self.known, []
        for word in self.words.findall(chunk):
            ids = known.get(word)
            if ids is None:
                if len(known) >= RESULTS_KEPT:
                    known.clear()
                ids = self.encoder.encode(word)
                ids = known[word] = pack(f"<{len(ids)}I", *ids)
            found.append(ids)
        self[chunk] = ids = b"".join(found)
        return ids

    def _plain(self, text: str) -> bytes:
        # Lower-casing goes by character here, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = re.split(SPACE, text) if EXTRA_SPACE.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))

    def encode(self, text: str) -> bytes:
        if self.marks is None or not self.marks.search(text):
            return self._plain(text)
        return b"".join(self.special[part] if part in self.special else self._plain(part) for part in self.marks.split(text))


def _batches(columns: list[pa.Array], values: Iterator, kind: pa.DataType, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows with one more column, some hundred at a time, so that results of long texts don't pile up."""
    for k in range(0, len(columns[0]), 512):
        own = [c.slice(k, 512) for c in columns]
        yield pa.RecordBatch.from_arrays([*own, pa.array([next(values) for _ in range(len(own[0]))], kind)], names)


def _encoder(vocabulary: dict):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            texts = (encoder.encode(text.as_py() or "") for text in batch.column(1))
            yield from _batches([batch.column(0)], texts, pa.binary(), ["doc_id", "ids"])

    return encode


def _decoder(vocabulary: dict):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in (vocabulary["model"]["vocab"] | special_tokens(vocabulary)).items()}
        for batch in batches:
            texts = (" ".join(map(tokens.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column(1))
            yield from _batches([batch.column(0), batch.column(1)], texts, pa.string(), ["doc_id", "ids", "decoded"])

    return decode


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text: little-endian unsigned 32-bit integers, none for NULL.

    ``vocabulary`` is the path of a lower-casing BPE vocabulary with an
    end-of-word suffix. Its special tokens are found in texts as they are.
    """
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(_encoder(read_vocabulary(vocabulary)), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` with a space between them (this vocabulary has no decoder of its own)."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(read_vocabulary(vocabulary)), "doc_id long, ids binary, decoded string")
