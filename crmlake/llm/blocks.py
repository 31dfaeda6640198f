"""Whole texts dealt into blocks of some MB, which Python functions clean one at a time.

Blocks are made by a hash of the id and number in proportion to the data, so no
block grows with it. Steps that take the same blocks again share one shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.storage import shuffle_partitions

BLOCK_BYTES = 4 << 20


def in_blocks(docs: DataFrame, id_col: str, text_col: str, counts: tuple[str, ...]) -> DataFrame:
    """``block``, ``doc``, ``text`` and ``rest``, the other columns but for ``counts``.

    ``doc`` is the id. A row without one gets a number above 2**62 from its
    text, so that such rows come last and lie in many blocks.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(4 * shuffle_partitions(docs), size // BLOCK_BYTES + 1)
    doc = F.coalesce(F.col(id_col).cast("long"), F.shiftrightunsigned(F.xxhash64(text_col), 2) + F.lit(1 << 62))
    return docs.select(
        F.pmod(F.xxhash64(doc), F.lit(blocks)).alias("block"),
        doc.alias("doc"),
        F.col(text_col).alias("text"),
        F.struct(*(F.col(c) for c in docs.columns if c not in (text_col, *counts))).alias("rest"),
    )


def out_of_blocks(cleaned: DataFrame, docs: DataFrame, text_col: str, counts: tuple[str, ...]) -> DataFrame:
    """The columns of ``docs`` in their order, with the cleaned texts, and the counts."""
    kept = [c for c in docs.columns if c not in counts]
    return cleaned.select(*(F.col("text" if c == text_col else f"rest.`{c}`").alias(c) for c in kept), *counts)


def cleaned_schema(blocked: DataFrame, counts: tuple[str, ...]) -> T.StructType:
    return T.StructType([blocked.schema["rest"], T.StructField("text", T.StringType()), *(T.StructField(c, T.LongType()) for c in counts)])


def cleaned_table(texts: pa.Table, cleaned: list[pa.Array], **counts: list[np.ndarray]) -> pa.Table:
    columns = {name: np.concatenate([np.empty(0, np.int64), *parts]) for name, parts in counts.items()}
    return pa.table({"rest": texts["rest"], "text": pa.chunked_array(cleaned, pa.string())} | columns)


def signed(values: np.ndarray) -> pa.Array:
    """Hashes as Spark's long."""
    return pa.array(values.view(np.int64))


def numbers(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().to_numpy(zero_copy_only=False)


class Known:
    """Hashes of 128 bits, each a ``key`` and a ``proof``, to look others up in."""

    def __init__(self, table: pa.Table):
        key, proof = (numbers(table, c).view(np.uint64) for c in ("key", "proof"))
        self.order = np.lexsort((proof, key))
        self.key, self.proof = key[self.order], proof[self.order]
        self.repeats = bool((self.key[1:] == self.key[:-1]).any())

    def column(self, table: pa.Table, name: str) -> np.ndarray:
        """A column of the table, in the order in which ``find`` counts."""
        return numbers(table, name)[self.order]

    def find(self, key: np.ndarray, proof: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and whether it is there."""
        last = len(self.key) - 1
        if last < 0:
            return np.zeros(len(key), np.int64), np.zeros(len(key), bool)
        at = np.minimum(np.searchsorted(self.key, key), last)
        found = (self.key[at] == key) & (self.proof[at] == proof)
        while self.repeats:  # different hashes that share their key: go on to the next
            further = ~found & (self.key[at] == key) & (at < last)
            if not further.any():
                break
            at[further] += 1
            found = (self.key[at] == key) & (self.proof[at] == proof)
        return at, found


def drop_spans(offsets: np.ndarray, data: np.ndarray, starts: np.ndarray, bounds: np.ndarray, gone: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Texts without the marked words or lines and the separators behind them, and how many each text lost."""
    until = np.append(starts[1:], len(data))
    filled = bounds[1:] > bounds[:-1]
    until[bounds[1:][filled] - 1] = offsets[1:][filled]
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, starts[gone], 1)
    np.subtract.at(edges, until[: len(starts)][gone], 1)
    keep = np.cumsum(edges[:-1]) == 0
    kept = np.append(0, np.cumsum(keep))[offsets].astype(np.int32)
    texts = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(kept), pa.py_buffer(data[keep]))
    return texts, np.diff(np.append(0, np.cumsum(gone))[bounds])
