"""Packing of documents into training sequences by harmonic classes.

A piece that is at most 1/k of a sequence, but longer than 1/(k+1), is of
class k, and exactly k pieces of class k fill a sequence. So each worker packs
what it reads on its own, with one open sequence per class and no shuffle.
Documents are cut so that almost all pieces fill their share exactly.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.vocabulary import byte_characters, read_vocabulary, special_tokens

#: Split of a text into the pieces that byte-level BPE never merges across.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def piece_lengths(n: int, capacity: int, least: int = 64) -> list[int]:
    """Cut ``n`` ids into full sequences, then halves, quarters and so on; the last piece has under ``2 * least`` ids.

    No piece is shorter than ``least``, unless the document is.
    """
    whole, rest = divmod(n, capacity)
    lengths = [capacity] * whole
    while rest >= 2 * least:
        lengths.append(1 << ((rest - least).bit_length() - 1))
        rest -= lengths[-1]
    return lengths + [rest] * (rest > 0)


class Packer:
    """Open sequences of one worker. A piece is (doc, start, ids of the document, its own ids)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.rows.append((doc, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        start = 0
        for length in piece_lengths(len(ids), self.capacity):
            share = self.capacity // length
            pieces = self.open.setdefault(share, [])
            pieces.append((doc, start, len(ids), ids[start : start + length]))
            start += length
            if len(pieces) == share:
                self._close(self.open.pop(share))

    def finish(self) -> None:
        """Join what is left in the open sequences; the last ones are cut at powers of two, which need no padding."""
        left = [piece for pieces in self.open.values() for piece in pieces]
        rest = sum(len(piece[3]) for piece in left)
        self.open, pieces, room = {}, [], 0
        for doc, start, total, ids in left:
            while len(ids):
                room = room or min(self.capacity, 1 << (rest.bit_length() - 1))
                part = ids[:room]
                pieces.append((doc, start, total, part))
                ids, start, room, rest = ids[room:], start + len(part), room - len(part), rest - len(part)
                if not room:
                    self._close(pieces)
                    pieces = []

    def take(self) -> Iterator[pa.RecordBatch]:
        """The finished rows as one batch; none if there are none, as in a task without documents."""
        rows, self.rows = self.rows, []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)], schema=PIECE)


def _packer(vocabulary: dict, capacity: int, end_id: int):
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    special = special_tokens(vocabulary)
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
    definition = json.dumps(vocabulary | {"truncation": None, "padding": None})

    def encoder() -> Callable[[str], np.ndarray]:
        import tiktoken
        from tokenizers import Tokenizer

        fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        slow: list[Tokenizer] = []

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # Splitting gives up on white space of about a million characters in a row.
                slow[:] = slow or [Tokenizer.from_str(definition)]
                return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)

        return encode

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(), Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "")
                packer.add(doc, np.append(ids, end_id).astype("<u4"))
                if len(packer.rows) >= 2000:
                    yield from packer.take()
        packer.finish()
        yield from packer.take()

    return pack


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` ids.

    ``vocabulary`` is the path of a byte-level BPE vocabulary. ``end_id``
    follows each document; a NULL text is empty. ``capacity`` is a power of
    two. Returns a row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``ids``, little-endian unsigned 32-bit integers. Each id of a
    document lies in one piece. Rows with equal or NULL ids are packed apart. An
    empty table gives no pieces; other columns of ``docs`` are left out.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return rows.mapInArrow(_packer(read_vocabulary(vocabulary), capacity, end_id), schema)
