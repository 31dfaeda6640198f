"""Merkle-tree fingerprints of documents.

The leaves are phrases of up to four words, counted anew in each sentence. They
make paragraphs (lines), which make sections. A section ends at a blank line,
or at a paragraph whose hash says so, so long texts have sections even without
blank lines, and an edit leaves the borders elsewhere as they are. The roots of
two texts are equal if and only if the texts are; where they differ, unequal
branches lead to the edited phrases.

A fingerprint is a text: the root in 32 hexadecimal digits, then the nodes from
the first section on, each a sign and six digits of its hash. The sign is ``;``
for a section, ``,`` for a paragraph in it and ``.`` for a phrase in that.
"""

from __future__ import annotations

import hashlib
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlake.llm.arrays import SPACES, sequence_hashes, span_hashes, spans, text_slices

ROOT_DIGITS, NODE_DIGITS, PHRASE_WORDS = 32, 6, 4
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _starts_of(flags: np.ndarray) -> np.ndarray:
    return np.flatnonzero(flags)


def _tree(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all nodes below the roots of some rows, parents first, their signs, the rows' first nodes and a hash of each row's sections."""
    starts, ends, bounds = spans(offsets, data, SPACES)
    count = len(starts)
    first = np.zeros(count, bool)
    first[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    breaks = np.append(0, np.cumsum(data == 0x0A))
    lines = np.append(0, breaks[starts[1:]] - breaks[ends[:-1]]) if count else np.empty(0, np.int64)
    paragraph = first | (lines > 0)
    sentence = paragraph.copy()
    sentence[1:] |= np.isin(data[ends[:-1] - 1], np.frombuffer(b".!?", np.uint8)) if count else False
    since = np.arange(count) - np.maximum.accumulate(np.where(sentence, np.arange(count), 0)) if count else starts
    leaf = since % PHRASE_WORDS == 0

    at = _starts_of(leaf)
    begin = np.where(first[at], offsets[:-1][np.searchsorted(bounds, at, "right") - 1], starts[at])
    row_end = offsets[1:][np.searchsorted(bounds, at, "right") - 1]
    leaves = span_hashes(data, begin, np.minimum(np.append(begin[1:], len(data)), row_end))

    heads = _starts_of(paragraph[at])
    paragraphs = sequence_hashes(leaves, heads, np.append(heads[1:], len(leaves)))
    new_row = first[at][heads]
    closes = np.append(False, paragraphs[:-1] % np.uint64(8) == 0) if len(heads) else new_row
    section = new_row | (lines[at][heads] > 1) | closes
    tops = _starts_of(section)
    sections = sequence_hashes(paragraphs, tops, np.append(tops[1:], len(paragraphs)))

    above = np.zeros(len(leaves), np.int64)  # nodes that begin with each leaf, itself left out
    above[heads] = 1
    above[heads[tops]] = 2
    last = np.cumsum(above + 1) - 1
    nodes, signs = np.empty(len(leaves) + len(heads) + len(tops), np.uint64), np.full(len(leaves) + len(heads) + len(tops), ord("."), np.uint8)
    nodes[last], nodes[last[heads] - 1], nodes[last[heads[tops]] - 2] = leaves, paragraphs, sections
    signs[last[heads] - 1], signs[last[heads[tops]] - 2] = ord(","), ord(";")
    row_leaves = np.searchsorted(at, bounds)
    row_sections = np.searchsorted(heads[tops], row_leaves)
    return nodes, signs, np.append(0, last + 1)[row_leaves], sequence_hashes(sections, row_sections[:-1], row_sections[1:])


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text; NULL is an empty one."""
    found: list[str] = []
    for _, offsets, data in text_slices(texts):
        nodes, signs, bounds, tops = _tree(offsets, data)
        shifts = np.arange(60, 60 - 4 * NODE_DIGITS, -4, dtype=np.uint64)
        digits = _HEX[((nodes[:, None] >> shifts) & np.uint64(15)).astype(np.uint8)]
        branches = np.concatenate([signs[:, None], digits], axis=1).tobytes().decode()
        width = NODE_DIGITS + 1
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            # The text itself goes into the root as well: other nodes leave out white space at its ends, and are short.
            root = hashlib.blake2b(tops[k].tobytes(), digest_size=ROOT_DIGITS // 2)
            root.update(data[offsets[k] : offsets[k + 1]])
            found.append(root.hexdigest() + branches[width * a : width * b])
    return pa.array(found, pa.string())


def _leaves_of(fingerprint: str) -> np.ndarray:
    """Leaf hashes, where repeats of one are told apart by their number."""
    nodes = np.frombuffer(fingerprint.encode(), np.uint8)[ROOT_DIGITS:].reshape(-1, NODE_DIGITS + 1)
    digits = nodes[nodes[:, 0] == ord("."), 1:].astype(np.int64)
    digits -= np.where(digits > 57, 87, 48)
    leaves = np.sort(digits @ (16 ** np.arange(NODE_DIGITS - 1, -1, -1)))
    places = np.arange(len(leaves))
    first = np.maximum.accumulate(np.where(np.append(True, leaves[1:] != leaves[:-1]), places, 0)) if len(leaves) else places
    return leaves << 32 | places - first


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1; 1 for equal texts only."""
    if a[:ROOT_DIGITS] == b[:ROOT_DIGITS]:
        return 1.0
    one, other = _leaves_of(a), _leaves_of(b)
    total = len(one) + len(other)
    return min(2 * len(np.intersect1d(one, other, assume_unique=True)) / total, 1 - 1 / (total + 1)) if total else 0.0


def merkle_fingerprint(text: Column) -> Column:
    """Fingerprint of a text column. NULL counts as empty; an empty table has none."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return fingerprint_texts(texts)

    return fingerprint(text)


def merkle_likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns; NULL where either is."""

    @F.arrow_udf("double")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        pairs = zip(one.to_pylist(), other.to_pylist())
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in pairs], pa.float64())

    return alike(a, b)


def _nodes_of(fingerprint: str) -> list:
    """The sections of a fingerprint as nested lists: [hash, [[hash, [[hash, []], ...]], ...]]."""
    levels: list[list] = [[], [], []]
    for k in range(ROOT_DIGITS, len(fingerprint), NODE_DIGITS + 1):
        level = ";,.".index(fingerprint[k])
        node = [fingerprint[k + 1 : k + 1 + NODE_DIGITS], []]
        levels[level].append(node)
        if level < 2:
            levels[level + 1] = node[1]
    return levels[0]


def differing_phrases(a: str, b: str) -> list[tuple[int, int, int]]:
    """Section, paragraph and phrase (each from 0) of the phrases of ``a`` that are not at their place in ``b``.

    Only unequal branches are followed. Branches are matched in order, so a
    phrase that moved, or is there once more, is found too.
    """
    found: list[tuple[int, ...]] = []

    def follow(path: tuple[int, ...], one: list, other: list) -> None:
        if len(path) == 3:
            found.append(path)
            return
        matcher = SequenceMatcher(None, [node[0] for node in one], [node[0] for node in other], autojunk=False)
        for kind, start, end, from_, to in matcher.get_opcodes():
            for k in range(start, end) if kind != "equal" else ():
                partner = from_ + k - start
                follow((*path, k), one[k][1], other[partner][1] if partner < to else [])

    if a[:ROOT_DIGITS] != b[:ROOT_DIGITS]:
        follow((), _nodes_of(a), _nodes_of(b))
    return found
