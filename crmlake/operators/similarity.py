"""Near-duplicate detection on word sets, complete and exact.

Two sets whose Jaccard index reaches the threshold differ in few words: at
most d, which follows from their sizes. If all words are dealt into d + 1
parts by their hash, at least one part of both sets must be equal. So sets
are looked up by the content of each part, and no pair is missed. Sets of
about the same size share a number of parts; each set is also looked up among
those of the next smaller class.

Sets that agree in a part are compared by a 128-bit sketch first, in the
lookup itself: the sketches of two sets never differ in more bits than the
sets in words. Only pairs that pass are written out, and their Jaccard index
is computed from the words. Documents with identical word sets are looked up once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.operators.graph import materialize


def jaccard(a: str, b: str) -> Column:
    """Exact Jaccard index of two distinct-word arrays."""
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    return inter / (F.size(F.col(a)) + F.size(F.col(b)) - inter)


def _sketch(hashes: str, half: int) -> Column:
    """64 bits of a set's sketch: each word flips the bit that its hash names."""
    return F.expr(
        f"aggregate({hashes}, 0L, (bits, h) -> "
        f"if((h >> 40 & 1) = {half}, bits ^ shiftleft(1L, cast(h >> 41 & 63 AS int)), bits))"
    )


def _part_keys(sets: DataFrame, threshold: float, smaller: int) -> DataFrame:
    """One row per part of each set, with a key of the part's content.

    ``smaller`` is 0 for the parts of a set's own size class and 1 for those
    of the class below, where it is the larger set of a pair.
    """
    # A little wider than the largest ratio of sizes, so that partners are never two classes apart.
    ratio = (1 + 1e-9) / threshold
    size_class = F.floor(F.log(F.size("hashes")) / math.log(ratio)) - smaller
    differences = F.pow(F.lit(ratio), F.col("class") + 1) * (1 / threshold - 1)
    return (
        sets.withColumn("class", size_class)
        .withColumn("parts", F.floor(differences + 1e-6) + 1)
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            F.expr("xxhash64(class, part, filter(hashes, h -> pmod(h, parts) = part))").alias("key"),
            "rep", F.size("hashes").alias("n"), "low", "high", F.lit(smaller == 0).alias("own"),
        )
    )


def near_duplicate_pairs(docs: DataFrame, id_col: str, words_col: str, threshold: float = 0.9) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents whose word sets have Jaccard >= threshold.

    ``words_col`` must hold distinct words. Returns ``a``, ``b``, ``similarity``.
    """
    sets = docs.select(F.col(id_col).alias("doc"), F.sort_array(F.col(words_col)).alias("words")).where(
        F.col("doc").isNotNull()
    )
    # Used five times below; the texts are split only once.
    sets = materialize(sets)
    # Identical word sets: one representative each, members keep a pointer to it.
    reps = sets.groupBy("words").agg(F.min("doc").alias("rep"))
    members = reps.join(sets, "words").select("doc", "rep")

    hashed = reps.where(F.size("words") > 0).select("rep", F.expr("transform(words, w -> xxhash64(w))").alias("hashes"))
    hashed = hashed.select("*", _sketch("hashes", 0).alias("low"), _sketch("hashes", 1).alias("high"))
    own = _part_keys(hashed, threshold, 0)
    a, b = own.alias("a"), own.unionByName(_part_keys(hashed, threshold, 1)).alias("b")
    differing = F.expr("bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)")
    allowed = (F.col("a.n") + F.col("b.n")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    candidates = (
        a.join(b, "key")
        .where((~F.col("b.own") | (F.col("a.rep") < F.col("b.rep"))) & (differing <= allowed))
        .select(F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b"))
        .distinct()
    )
    words_a = reps.select(F.col("rep").alias("rep_a"), F.col("words").alias("words_a"))
    words_b = reps.select(F.col("rep").alias("rep_b"), F.col("words").alias("words_b"))
    similar = (
        candidates.join(words_a, "rep_a")
        .join(words_b, "rep_b")
        .select("rep_a", "rep_b", jaccard("words_a", "words_b").alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )
    # Between sets: every member of one set pairs with every member of the other.
    ma = members.select(F.col("rep").alias("rep_a"), F.col("doc").alias("x"))
    mb = members.select(F.col("rep").alias("rep_b"), F.col("doc").alias("y"))
    across = similar.join(ma, "rep_a").join(mb, "rep_b").select("x", "y", "similarity")
    # Within a set every pair is identical.
    within = (
        members.alias("p")
        .join(members.alias("q"), "rep")
        .where(F.col("p.doc") < F.col("q.doc"))
        .select(F.col("p.doc").alias("x"), F.col("q.doc").alias("y"), F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity"
    )
