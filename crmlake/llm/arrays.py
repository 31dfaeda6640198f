"""Words, lines and k-grams of whole Arrow text columns, hashed with numpy.

Spark hands a task its rows as Arrow batches. The functions here treat a batch
as one buffer of UTF-8 bytes, so words are found and hashed without a Python
loop over them. Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NEWLINES = np.zeros(256, bool)
NEWLINES[0x0A] = True

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_POSITION_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = values + np.uint64((salt * _BASE + _BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row, the byte offsets of the run's rows and its bytes. NULL is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def spans(offsets: np.ndarray, data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes without separator, and each row's first run (plus a last bound)."""
    inside = ~separators[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _folded(values: np.ndarray, place: np.ndarray, counts: np.ndarray, salt: int) -> np.ndarray:
    """Hash of each run of values, laid out one after another; each value is scattered by a key of its place first.

    So sequences that differ give unrelated sums, however regular they are.
    """
    keys = mix(np.arange(counts.max(initial=0), dtype=np.uint64), 2 * salt)
    scattered = (values ^ keys[place]) * np.uint64(0xBF58476D1CE4E5B9)
    scattered = (scattered ^ (scattered >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    sums, filled = np.zeros(len(counts), np.uint64), counts > 0
    if filled.any():
        sums[filled] = np.add.reduceat(scattered ^ (scattered >> np.uint64(29)), (np.cumsum(counts) - counts)[filled])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each span's bytes, never 0; ``lower`` reads A-Z as a-z. Another ``salt`` gives an independent hash."""
    sizes = ends - starts
    counts = (sizes + 7) // 8  # numbers of eight bytes, the last one filled up with zeros
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(starts, counts) + 8 * place
    whole = np.concatenate([_LOWER[data] if lower else data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", whole, strides=(1,))[at]
    eights &= _FIRST_BYTES[np.minimum(np.repeat(ends, counts) - at, 8)]
    hashes = mix(_folded(eights, place, counts, salt) + sizes.astype(np.uint64), salt)
    hashes[hashes == 0] = 1
    return hashes


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values from each start up to its end."""
    return hash_pairs(values, starts, ends, (0,))[0]


def hash_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, salts: tuple[int, ...] = (0, 1)) -> list[np.ndarray]:
    """Independent hashes of the values from each start up to its end; two make 128 bits."""
    counts = ends - starts
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    listed = values[np.repeat(starts, counts) + place]
    return [mix(_folded(listed, place, counts, salt) + counts.astype(np.uint64), salt) for salt in salts]


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on; a caller drops those that cross a row's end."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _POSITION_FACTORS[k]
    return mix(total, size)


def row_grams(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """For each row its distinct ``size``-grams, sorted; a shorter row with any value gives one gram of all of it."""
    every = grams(hashes, size)
    rows = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            rows.append(np.unique(every[start : end - size + 1]))
        else:
            rows.append(grams(hashes[start:end], end - start) if end > start else np.empty(0, np.uint64))
    return rows
