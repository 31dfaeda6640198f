"""Removal of passages that an earlier document already has, by recompression.

Recompression rewrites a text in rounds: a run of one symbol gets a name, then
neighbouring pairs get names, where a symbol's own bits say whether it may open
or close a pair. Names are hashes of what they stand for, so they agree across
the whole corpus without a dictionary, and a symbol depends only on the few
words around it. Equal passages therefore have equal symbols inside.

Each window of consecutive words is filed under the least symbol that depends
on nothing outside the window. Neighbouring windows mostly share it, and the
stretch of words that they make up together is named as a whole. Spark then
finds the stretches that several documents hold, at about one row per five
words. Only where stretches of one symbol differ, which is at the edges of a
repeated passage, are single windows compared, once for each distinct stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.llm.arrays import SPACES, grams, hash_pairs, mix, span_hashes, spans, text_slices
from crmlake.llm.blocks import Known, cleaned_schema, cleaned_table, drop_spans, in_blocks, numbers, out_of_blocks, signed

COUNTS = ("n_words", "n_removed")
_PAIR = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def recompress(words: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a word sequence in which 0 marks the borders of documents.

    Returns each symbol's name and the first position and end of the words
    that decide it. Both grow from symbol to symbol.
    """
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (words[1:] == 0)
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(words))
    names = np.where(end - first > 1, mix(words[first] + (end - first).astype(np.uint64)), words[first])
    low, high = first - 1, end + 1
    for level in range(1, rounds + 1):
        opens = (mix(names, level) >> np.uint64(63)).astype(bool) & (names != 0)
        closes = ~opens & (names != 0)
        pair = opens[:-1] & closes[1:]
        # A symbol that may open a pair looks at its right neighbour, one that may close a pair at its left one.
        lower, higher = low.copy(), high.copy()
        higher[:-1][opens[:-1]] = high[1:][opens[:-1]]
        lower[1:][closes[1:]] = low[:-1][closes[1:]]
        joined = names.copy()
        joined[:-1][pair] = mix(names[:-1][pair] * _PAIR[0] + names[1:][pair] * _PAIR[1], level)
        stays = np.ones(len(names), bool)
        stays[1:] = ~pair
        names, low, high = joined[stays], lower[stays], higher[stays]
    return names, low, high


def _least(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least value of each range; no range is empty."""
    length = end - start
    table, result, reach = values, np.empty(len(start), values.dtype), 1
    while len(start) and reach <= length.max():
        fits = (length >= reach) & (length < 2 * reach)
        result[fits] = np.minimum(table[start[fits]], table[end[fits] - reach])
        table = np.minimum(table[:-reach], table[reach:]) if len(table) > reach else table[:0]
        reach *= 2
    return result


@dataclass
class Stretches:
    """The words of some rows, and their windows grouped under symbols.

    Positions count words with a border before each row and after the last.
    """

    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    symbol: np.ndarray
    name: np.ndarray
    proof: np.ndarray


def stretches(offsets: np.ndarray, data: np.ndarray, window: int) -> Stretches:
    """File every window of the rows' words under a symbol; runs of windows with one symbol make a stretch."""
    starts, ends, bounds = spans(offsets, data, SPACES)
    row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    words = np.zeros(len(starts) + len(offsets), np.uint64)
    words[np.arange(len(starts)) + row_of + 1] = span_hashes(data, starts, ends)
    edges = np.arange(len(offsets)) + bounds  # positions of the borders
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + edges[:-1][row] + 1

    names, low, high = recompress(words)
    i, j = np.searchsorted(low, at), np.searchsorted(high, at + window, "right")
    symbol = np.empty(len(at), np.uint64)
    inner = i < j
    # A symbol is told from others by all the words that decide it, so chance neighbours of common words don't meet.
    sums = np.append(np.uint64(0), np.cumsum(mix(words, 5)))
    decided = mix(names + sums[np.minimum(high, len(words))] - sums[np.maximum(low, 0)], 3)
    symbol[inner] = _least(decided, i[inner], j[inner])
    rest = at[~inner]
    symbol[~inner] = _least(mix(grams(words, window // 2), 4), rest, rest + window - window // 2 + 1)

    new = np.ones(len(at), bool)
    new[1:] = (symbol[1:] != symbol[:-1]) | (row[1:] != row[:-1])
    head = np.flatnonzero(new)
    first, last = at[head], at[np.append(head[1:], len(at)) - 1] if len(at) else at
    return Stretches(offsets, data, starts, bounds, words, row[head], first, last, symbol[head], *hash_pairs(words, first, last + window))


def _detail(found: Stretches, docs: np.ndarray, known: Known, first: np.ndarray, varied: np.ndarray, window: int):
    """Windows of the stretches that must be looked at one by one: position, row and the two hashes."""
    at, pick = known.find(found.name, found.proof)
    pick[pick] = varied[at[pick]] & (first[at[pick]] == docs[found.row[pick]])
    counts = (found.last - found.first + 1)[pick]
    position = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(found.first[pick], counts)
    return position, np.repeat(found.row[pick], counts), *hash_pairs(found.words, position, position + window)


def _one_row_each(block: pa.Scalar, keys: np.ndarray, proofs: np.ndarray, docs: np.ndarray, *more: tuple[str, np.ndarray]) -> pa.Table:
    """Each distinct hash of a block, with the block's first and last document that has it."""
    order = np.lexsort((docs, proofs, keys))
    keys, docs, proofs = keys[order], docs[order], proofs[order]
    new = (keys[1:] != keys[:-1]) | (proofs[1:] != proofs[:-1])
    head = np.flatnonzero(np.append(True, new)) if len(keys) else np.empty(0, np.int64)
    tail = np.append(head[1:], len(keys)) - 1 if len(keys) else head
    columns = {"block": pa.repeat(block, len(head)), "key": signed(keys[head]), "proof": signed(proofs[head]), "low": pa.array(docs[head]), "high": pa.array(docs[tail])}
    return pa.table(columns | {name: signed(values[order][head]) for name, values in more})


def _stretch_namer(window: int):
    def name(table: pa.Table) -> pa.Table:
        """The distinct stretches of a block."""
        docs, parts = numbers(table, "doc"), []
        for begin, offsets, data in text_slices(table["text"]):
            found = stretches(offsets, data, window)
            parts.append((found.name, found.proof, docs[begin + found.row], found.symbol))
        *named, symbols = (np.concatenate(x) for x in zip(*parts))
        return _one_row_each(table["block"][0], *named, ("symbol", symbols))

    return name


def _window_lister(window: int):
    def windows(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The distinct windows of those stretches of a block whose symbol others fill differently."""
        docs, parts = numbers(texts, "doc"), [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        stretch = Known(known)
        first = stretch.column(known, "first")
        for begin, offsets, data in text_slices(texts["text"]) if len(first) else ():
            here = docs[begin : begin + len(offsets) - 1]
            _, row, keys, proofs = _detail(stretches(offsets, data, window), here, stretch, first, np.ones(len(first), bool), window)
            parts.append((keys, proofs, here[row]))
        return _one_row_each((texts if len(texts) else known)["block"][0], *(np.concatenate(x) for x in zip(*parts)))

    return windows


def _remover(window: int):
    def remove(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The block's texts without the words of windows that an earlier document has."""
        docs, cleaned, n_words, n_removed = numbers(texts, "doc"), [], [], []
        kind = numbers(known, "kind")
        named, listed = known.filter(pa.array(kind < 2)), known.filter(pa.array(kind == 2))
        stretch, single = Known(named), Known(listed)
        first, varied, window_first = stretch.column(named, "first"), stretch.column(named, "kind") == 1, single.column(listed, "first")
        for begin, offsets, data in text_slices(texts["text"]):
            here = docs[begin : begin + len(offsets) - 1]
            found = stretches(offsets, data, window)
            at, seen = stretch.find(found.name, found.proof)
            seen[seen] = first[at[seen]] < here[found.row[seen]]
            place, row, keys, proofs = _detail(found, here, stretch, first, varied, window)
            at, again = single.find(keys, proofs)
            again[again] = window_first[at[again]] < here[row[again]]
            cover = np.zeros(len(found.words) + 1, np.int64)
            np.add.at(cover, found.first[seen], 1)
            np.subtract.at(cover, found.last[seen] + window, 1)
            np.add.at(cover, place[again], 1)
            np.subtract.at(cover, place[again] + window, 1)
            gone = np.cumsum(cover[:-1])[found.words != 0] > 0
            text, lost = drop_spans(offsets, data, found.starts, found.bounds, gone)
            cleaned.append(text)
            n_words.append(np.diff(found.bounds))
            n_removed.append(lost)
        return cleaned_table(texts, cleaned, n_words=n_words, n_removed=n_removed)

    return remove


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """``docs`` with every passage kept only in the document of smallest id that has it.

    A word goes if one of the ``window``-word windows that cover it also starts
    in a document with a smaller id. Words are runs of bytes other than ASCII
    white space and are compared as they are; all windows are judged on the
    input. A removed word takes the white space behind it along, and nothing
    else of a text changes. NULL becomes an empty text, a text shorter than a
    window stays, rows with the same id do not clean one another, and rows
    without an id come last, in the order of a hash of their text (equal ones
    count as rows with the same id). ``n_words`` and ``n_removed`` are added
    (columns of these names are replaced).

    Texts are dealt into blocks of some MB by a hash of the id. A block sends
    each distinct stretch once, however many of its documents have it.
    """
    blocked = in_blocks(docs, id_col, text_col, COUNTS)
    texts = blocked.groupBy("block")
    named = texts.applyInArrow(_stretch_namer(window), "block long, key long, proof long, low long, high long, symbol long")
    by_symbol = Window.partitionBy("symbol")
    shared = (
        named.withColumn("first", F.min("low").over(Window.partitionBy("symbol", "key", "proof")))
        .withColumn("varied", F.min("key").over(by_symbol) != F.max("key").over(by_symbol))
        .where("first < high or varied")
        .select("block", "key", "proof", "first", F.col("varied").cast("int").alias("kind"), "low")
    )
    edges = shared.where("kind = 1 and low = first").select("block", "key", "proof", "first")
    windows = texts.cogroup(edges.groupBy("block")).applyInArrow(_window_lister(window), "block long, key long, proof long, low long, high long")
    again = (
        windows.withColumn("first", F.min("low").over(Window.partitionBy("key", "proof")))
        .where("first < high")
        .select("block", "key", "proof", "first", F.lit(2).alias("kind"))
    )
    known = shared.drop("low").union(again)
    cleaned = texts.cogroup(known.groupBy("block")).applyInArrow(_remover(window), cleaned_schema(blocked, COUNTS))
    return out_of_blocks(cleaned, docs, text_col, COUNTS)
