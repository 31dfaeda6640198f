"""Removal of repeated lines and runs of lines, by winnowing.

A long line is deleted wherever the corpus had it before. A short one (a
bracket, a heading, a "Yes.") is only deleted as part of a run of lines that
came before as a whole.

Runs are found by winnowing (Schleimer et al., 2003): pairs of neighbouring
lines are hashed, and of every three pairs in a row the least hash is a
fingerprint. Four lines in a row always hold one, and equal runs hold the same.
Spark joins the positions of equal fingerprints. Around those that come back,
runs are looked up by their own hash: a match grows by a line to either side as
long as the four lines there came before as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.arrays import NEWLINES, hash_pairs, mix, span_hashes, spans, text_slices
from crmlake.llm.blocks import Known, cleaned_schema, cleaned_table, drop_spans, in_blocks, numbers, out_of_blocks, signed

COUNTS = ("n_lines", "n_removed_lines")
PAIRS = 3  # of which the least is a fingerprint
RUN = PAIRS + 1  # lines


class _Lines:
    """The lines of some rows: their hashes, and for each run its first line, its fingerprint and where that stands."""

    def __init__(self, docs: np.ndarray, places: np.ndarray, offsets: np.ndarray, data: np.ndarray, least: int):
        self.starts, ends, self.bounds = spans(offsets, data, NEWLINES)
        counts = np.diff(self.bounds)
        row = np.repeat(np.arange(len(counts)), counts)
        self.doc = docs[row]
        self.place = places[row] + np.arange(len(row)) - np.repeat(self.bounds[:-1], counts)
        sizes = ends - self.starts
        self.hashes = [span_hashes(data, self.starts, ends, salt=salt) for salt in (0, 1)]
        self.long = np.flatnonzero(sizes >= least)
        total = np.append(0, np.cumsum(sizes))
        whole = np.flatnonzero(row[RUN - 1 :] == row[: len(row) - RUN + 1]) if len(row) >= RUN else np.empty(0, np.int64)
        self.run = whole[total[whole + RUN] - total[whole] >= least]
        if len(row) >= RUN:
            pairs = mix(self.hashes[0][:-1] * np.uint64(3) + self.hashes[0][1:], 9)
            self.mark = self.run + np.lib.stride_tricks.sliding_window_view(pairs, PAIRS).argmin(axis=1)[self.run]
            self.fingerprint = pairs[self.mark]
        else:
            self.mark, self.fingerprint = np.empty(0, np.int64), np.empty(0, np.uint64)

    def run_hashes(self, runs: np.ndarray) -> list[np.ndarray]:
        return hash_pairs(self.hashes[0] ^ self.hashes[1], runs, runs + RUN)


def _first_places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Id of each row, and the number of its first line: rows that share an id go on counting, in the order of their texts."""
    docs = numbers(table, "doc")
    places = np.zeros(len(docs), np.int64)
    ids, counts = np.unique(docs, return_counts=True)
    for doc in ids[counts > 1]:
        rows = np.flatnonzero(docs == doc)
        texts = [table["text"][int(k)].as_py() or "" for k in rows]
        order = sorted(range(len(rows)), key=texts.__getitem__)
        places[rows[order]] = np.cumsum([0, *(len(texts[k]) + RUN for k in order[:-1])])
    return docs, places


def _reader(least: int):
    """Reads the lines of a block in slices."""

    def read(table: pa.Table):
        docs, places = _first_places(table)
        for begin, offsets, data in text_slices(table["text"]):
            rows = slice(begin, begin + len(offsets) - 1)
            yield offsets, data, _Lines(docs[rows], places[rows], offsets, data, least)

    return read


def _fingerprint_lister(least: int):
    read = _reader(least)

    def fingerprints(table: pa.Table) -> pa.Table:
        """Each fingerprint of a block, and whether several places of the block have it."""
        # Neighbouring runs share a fingerprint, which counts once.
        found = [lines.fingerprint[np.append(True, lines.mark[1:] != lines.mark[:-1])[: len(lines.mark)]] for _, _, lines in read(table)]
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.table({"block": pa.repeat(table["block"][0], len(keys)), "key": signed(keys), "again": counts > 1})

    return fingerprints


def _repeat_lister(least: int):
    read = _reader(least)

    def candidates(texts: pa.Table, shared: pa.Table) -> pa.Table:
        """First position in a block of each long line, and of each run whose fingerprint comes back."""
        parts = [[np.empty(0, np.uint64)] * 2 + [np.empty(0, np.int64)] * 2]
        wanted = np.sort(numbers(shared, "key").view(np.uint64))
        for _, _, lines in read(texts):
            runs = lines.run[np.isin(lines.fingerprint, wanted)]
            hashes = [np.concatenate([line[lines.long], run]) for line, run in zip(lines.hashes, lines.run_hashes(runs))]
            at = np.concatenate([lines.long, runs])
            parts.append([*hashes, lines.doc[at], lines.place[at]])
        key, proof, doc, place = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((place, doc, proof, key))
        key, proof = key[order], proof[order]
        new = np.append(True, (key[1:] != key[:-1]) | (proof[1:] != proof[:-1]))[: len(key)]
        head = np.flatnonzero(new)
        again = np.diff(np.append(head, len(key))) > 1
        block = (texts if len(texts) else shared)["block"][0]
        columns = {"key": signed(key[head]), "proof": signed(proof[head]), "doc": doc[order[head]], "place": place[order[head]], "again": again}
        return pa.table({"block": pa.repeat(block, len(head))} | columns)

    return candidates


def _remover(least: int):
    read = _reader(least)

    def remove(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The texts of a block without the long lines and the runs that are known from an earlier position."""
        cleaned, n_lines, n_removed = [], [], []
        index = Known(known)
        first_doc, first_place = index.column(known, "doc"), index.column(known, "place")

        def came_before(at: np.ndarray, hashes: list[np.ndarray], lines: _Lines, size: int) -> np.ndarray:
            found, seen = index.find(*hashes)
            seen[seen] = (first_doc[found[seen]] != lines.doc[at[seen]]) | (first_place[found[seen]] + size <= lines.place[at[seen]])
            return at[seen]

        for offsets, data, lines in read(texts):
            gone = np.zeros(len(lines.starts), bool)
            if len(first_doc):
                gone[came_before(lines.long, [h[lines.long] for h in lines.hashes], lines, 1)] = True
                runs = came_before(lines.run, lines.run_hashes(lines.run), lines, RUN)
                gone[(runs[:, None] + np.arange(RUN)).ravel()] = True
            text, lost = drop_spans(offsets, data, lines.starts, lines.bounds, gone)
            cleaned.append(text)
            n_lines.append(np.diff(lines.bounds))
            n_removed.append(lost)
        return cleaned_table(texts, cleaned, n_lines=n_lines, n_removed_lines=n_removed)

    return remove


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 32) -> DataFrame:
    """``docs`` without the lines that came before.

    Positions are ordered by id and place. A line of at least ``least`` bytes
    goes if an earlier one is equal. Four lines in a row that have at least
    ``least`` bytes together go if the same four came before and ended before
    these begin. All is judged on the input. Lines are compared as they are;
    empty ones don't count and stay.

    Repeats inside a document count as well, and so do those between rows of
    one id, in the order of their texts. NULL becomes an empty text. Rows
    without an id come last, in the order of a hash of their text. ``n_lines``
    and ``n_removed_lines`` are added (columns of these names are replaced). An
    empty table stays empty.
    """
    blocked = in_blocks(docs, id_col, text_col, COUNTS)
    texts = blocked.groupBy("block")  # All steps are one plan, which shuffles the texts once.
    marks = texts.applyInArrow(_fingerprint_lister(least), "block long, key long, again boolean")
    back = marks.groupBy("key").agg((F.count("*") > 1).alias("several"), F.max("again").alias("again")).where("several or again")
    shared = marks.select("block", "key").join(back.select("key"), "key").groupBy("block")
    listed = texts.cogroup(shared).applyInArrow(_repeat_lister(least), "block long, key long, proof long, doc long, place long, again boolean")
    first = listed.groupBy("key", "proof").agg(
        F.min(F.struct("doc", "place")).alias("first"), (F.count("*") > 1).alias("several"), F.max("again").alias("again")
    )
    first = first.where("several or again").select("key", "proof", "first")
    known = listed.select("block", "key", "proof").join(first, ["key", "proof"]).select("block", "key", "proof", "first.*")
    cleaned = texts.cogroup(known.groupBy("block")).applyInArrow(_remover(least), cleaned_schema(blocked, COUNTS))
    return out_of_blocks(cleaned, docs, text_col, COUNTS)
