"""Near-duplicate documents: MinHash bands propose, whole shingle sets decide.

A document is the set of its distinct k-word shingles. Documents with equal
sets are one class from the start. Each class gets universal-hash minima, cut
into bands; classes that agree on a band meet in its bucket. There each is
compared with the bucket's smallest document only, and the links found so far
give components. Just the pairs of a bucket that lie in different components
are still open. Longer signatures, some bits of a thousand minima, are compared,
and those that may be alike are compared in full. So a group of any size costs a
number of comparisons in proportion to its members, and no link that could join
two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.arrays import SPACES, mix, row_grams, span_hashes, spans, text_slices
from crmlake.llm.components import connected_components
from crmlake.llm.storage import keep

SIGNATURE_MINIMA = 1024
SIGNATURE_BITS = 2  # of each minimum


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, offsets, data in text_slices(texts):
        starts, ends, bounds = spans(offsets, data, SPACES)
        yield from row_grams(span_hashes(data, starts, ends, lower=True), bounds, size)


def _minima(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over the shingles, some thousand at a time."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 2048):
        np.minimum(least, (factors[:, None] * values[None, k : k + 2048] + terms[:, None]).min(axis=1), out=least)
    return least


def _may_be_alike(percent: int) -> Column:
    """Whether two signatures differ in no more bits than those of a pair at ``percent`` do, give or take 4 deviations."""
    s, b = percent / 100, SIGNATURE_BITS
    spread = SIGNATURE_MINIMA * (1 - s) * (s * b * b / 4 + b / 4)
    words = range(SIGNATURE_MINIMA * b // 64)
    differ = sum((F.bit_count(F.col("signature")[k].bitwiseXOR(F.col("signature_b")[k])) for k in words), F.lit(0))
    return differ <= int(SIGNATURE_MINIMA * (1 - s) * b / 2 + 4 * spread**0.5)


def _functions(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and terms of universal hash functions."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, count, np.uint32)


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Some bits of each of many minima, for a closer estimate than the bands give."""
        functions, shifts = _functions(12, SIGNATURE_MINIMA), np.arange(SIGNATURE_BITS, dtype=np.uint32)
        for batch in batches:
            signatures = []
            for shingles in _shingle_sets(batch.column(1), size):
                some = (_minima(shingles, *functions) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SIGNATURE_BITS)
                signatures.append(np.packbits(some[:, None] >> shifts & np.uint32(1)).view(np.int64))
            words = SIGNATURE_MINIMA * SIGNATURE_BITS // 64
            ends = np.arange(0, words * len(batch) + 1, words, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *signatures]))], ["doc", "signature"]
            )

    return sign


def _sketcher(size: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, terms = _functions(11, bands * rows)
        salts = mix(np.arange(bands, dtype=np.uint64))
        weights = mix(np.arange(rows, dtype=np.uint64), 5) | np.uint64(1)
        for batch in batches:
            counts, keys, buckets, filled = [], [], [], [0]
            for shingles in _shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                if len(shingles):
                    least = _minima(shingles, factors, terms).reshape(bands, rows).astype(np.uint64)
                    buckets.append(mix((least * weights).sum(axis=1) ^ salts).view(np.int64))
                filled.append(bands * len(buckets))
            values = np.concatenate(buckets) if buckets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(filled, pa.int32()), pa.array(values)),
                ],
                ["doc", "n_shingles", "set_key", "buckets"],
            )

    return sketch


def _checker(size: int, percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(_shingle_sets(batch.column(2), size), _shingle_sets(batch.column(3), size)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return check


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts are similar enough. ``a`` is the side that repeats."""
    return (
        pairs.join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_checker(size, percent), "a long, b long")
    )


def _open_rows(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of the buckets whose members lie in several components."""
    part = connected_components(links).withColumnRenamed("node", "doc")
    placed = crowded.join(part, "doc", "left").withColumn("part", F.coalesce("component", "doc"))
    split = placed.groupBy("bucket").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last").select("bucket")
    return placed.join(split, "bucket").select("bucket", "doc", "n_shingles", "part")


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    size: int = 4,
    bands: int = 32,
    rows: int = 5,
) -> DataFrame:
    """Class of near-duplicates of every document.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased;
    a document of fewer than ``size`` words has one shingle, all of them. Two
    documents are linked when their sets' intersection is at least ``percent``
    per cent of their union. With 32 bands of 5 minima a pair right at 80 per
    cent is missed 3 times in a million.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (it is its
    own component's smallest). A NULL or blank text has no shingle and is a
    class of its own; a row with a NULL id has a NULL class and is kept. Rows
    that share an id are one document, linked by any of its texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketches = keep(texts.mapInArrow(_sketcher(size, bands, rows), "doc long, n_shingles long, set_key binary, buckets array<long>"))
    classes = sketches.where("set_key is not null and doc is not null").groupBy("set_key").agg(F.min("doc").alias("first"))
    members = (
        sketches.join(classes.withColumnRenamed("set_key", "key"), (F.col("doc") == F.col("first")) & (F.col("set_key") == F.col("key")))
        .select("doc", "n_shingles", F.explode("buckets").alias("bucket"))
    )
    leads = members.groupBy("bucket").agg(F.min("doc").alias("lead"), F.max("doc").alias("last")).where("lead < last")
    crowded = keep(members.join(leads.drop("last"), "bucket"))
    links = keep(_links(crowded.where("doc > lead").select(F.col("lead").alias("a"), F.col("doc").alias("b")).distinct(), texts, size, percent))

    rest = keep(_open_rows(crowded, links))
    signed = texts.join(rest.select("doc").distinct(), "doc").mapInArrow(_signer(size), "doc long, signature array<long>")
    rest = keep(rest.join(signed, "doc").join(rest.groupBy("doc").agg(F.collect_set("bucket").alias("all")), "doc"))
    other = rest.select("bucket", *(F.col(c).alias(f"{c}_b") for c in ("doc", "n_shingles", "part", "signature", "all")))
    sizes_fit = 100 * F.least("n_shingles", "n_shingles_b") >= percent * F.greatest("n_shingles", "n_shingles_b")
    # A pair that shares several buckets comes from the first of them only.
    once = F.array_min(F.array_intersect("all", "all_b")) == F.col("bucket")
    pairs = rest.join(other, "bucket").where((F.col("part") < F.col("part_b")) & sizes_fit & _may_be_alike(percent) & once)
    more = _links(pairs.select(F.col("doc").alias("a"), F.col("doc_b").alias("b")).distinct(), texts, size, percent)

    # An id with several texts ties their classes together.
    named = sketches.where("set_key is not null and doc is not null").select("doc", "set_key")
    key = F.xxhash64("set_key")
    several = named.groupBy("doc").agg(F.min(key).alias("one"), F.max(key).alias("other")).where("one != other").select("doc")
    same_id = named.join(several, "doc").join(classes, "set_key").select("doc", "first")
    components = connected_components(links.union(more).union(same_id)).toDF("first", "component")
    by_set = classes.join(components, "first", "left").select("set_key", F.coalesce("component", "first").alias("component_id"))
    return (
        sketches.join(by_set, "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc"))
        .select(F.col("doc").alias("doc_id"), "n_shingles", "component_id", F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
