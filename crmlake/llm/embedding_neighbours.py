"""Near-duplicate embeddings by NN-descent.

Each vector keeps a short list of its nearest known neighbours. Random
hyperplanes give the first lists; then, round by round, the neighbours of a
vector are compared with one another and enter each other's lists. Pairs above
the threshold are links, and links make components. A list that holds nothing
but links is saturated: there may be more than it has room for. Saturated
vectors look for neighbours again, now only outside their own component, and
components merge until no link leads out of one. Then a vector's list grows to
its whole component, compared in blocks, where links are counted and not
written out. Vectors drawn at random, in large components and outside them, are
compared with all others to audit the recall; if it is too low, more hyperplanes and rounds follow.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.llm.components import connected_components
from crmlake.llm.storage import keep

LEAF = 128  # vectors that the hyperplanes leave together, on average
BLOCK = 512  # vectors that are compared at a time
EDGES = "node long, other long, cosine double"


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as bytes of doubles; NULL where there is no direction."""
    for batch in batches:
        units = []
        for item in batch.column(1):
            vector = item.values.to_numpy(zero_copy_only=False).astype(float) if item.is_valid and len(item.values) else np.zeros(1)
            largest = np.abs(vector).max()
            if np.isfinite(vector).all() and largest > 0:
                vector = vector / largest  # so that squares neither vanish nor overflow
                units.append((vector / np.linalg.norm(vector)).tobytes())
            else:
                units.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["id", "unit"])


def _matrix(units) -> np.ndarray:
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1)


def _leaves(seed: int, trees: int, bits: int):
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each vector and tree, the side of each of the tree's hyperplanes, as one number."""
        for batch in batches:
            units = batch.column(2).to_pylist()
            keys = np.zeros((len(units), trees), np.int64)
            for size in {len(u) for u in units}:
                rows = [k for k, u in enumerate(units) if len(u) == size]
                planes = np.random.default_rng([seed, size]).standard_normal((size // 8, trees * bits))
                sides = (_matrix([units[k] for k in rows]) @ planes > 0).reshape(len(rows), trees, bits)
                keys[rows] = (sides @ (1 << np.arange(bits))) * trees * 4096 + np.arange(trees) * 4096 + size // 8 % 4096
            lists = pa.ListArray.from_arrays(np.arange(0, len(units) * trees + 1, trees, np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["node", "component", "unit", "leaves"])

    return leaves


def _nearest(nodes: np.ndarray, components: np.ndarray, vectors: np.ndarray, room: int) -> list[np.ndarray]:
    """The ``room`` nearest others of each vector outside its component."""
    cosines = vectors @ vectors.T
    cosines[components[:, None] == components] = -2
    room = min(room, len(nodes) - 1)
    near = np.argpartition(-cosines, room - 1, axis=1)[:, :room] if room > 0 else np.zeros((len(nodes), 0), int)
    cosines = np.take_along_axis(cosines, near, 1).ravel()
    outside = cosines > -2
    return [np.repeat(nodes, near.shape[1])[outside], nodes[near].ravel()[outside], cosines[outside]]


def _compare_leaf(room: int):
    def compare(table: pa.Table) -> pa.Table:
        nearest = _nearest(table["node"].to_numpy(), table["component"].to_numpy(), _matrix(table["unit"].to_pylist()), room)
        return pa.table(nearest, ["node", "other", "cosine"])

    return compare


def _compare_neighbours(room: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.empty(0, np.int64)] * 2 + [np.empty(0)]]
            for near in batch.column(0).to_pylist():
                nodes, components = np.array([(n["node"], n["component"]) for n in near]).T
                parts.append(_nearest(nodes, components, _matrix([n["unit"] for n in near]), room))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["node", "other", "cosine"])

    return compare


def _best(edges: DataFrame, room: int) -> DataFrame:
    """The nearest ``room`` neighbours of each vector, where an edge counts for both its ends."""
    both = edges.union(edges.select("other", "node", "cosine")).groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= room).drop("place")


def _grown(vectors: DataFrame, count: int, seed: int, trees: int, room: int) -> DataFrame:
    """Neighbours within the leaves of new random trees. A crowded leaf is dealt into blocks."""
    bits = max(0, int(np.ceil(np.log2(max(count, 1) / LEAF))))
    placed = vectors.select("node", "component", "unit").mapInArrow(
        _leaves(seed, trees, bits), "node long, component long, unit binary, leaves array<long>"
    )
    placed = placed.select("node", "component", "unit", F.explode("leaves").alias("leaf"))
    crowd = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = placed.join(crowd, "leaf").withColumn("block", F.pmod(F.xxhash64("node", "leaf"), "blocks"))
    return dealt.select("leaf", "block", "node", "component", "unit").groupBy("leaf", "block").applyInArrow(_compare_leaf(room), EDGES)


def _descended(graph: DataFrame, vectors: DataFrame, room: int) -> DataFrame:
    """Compare the neighbours of each vector with one another."""
    units = vectors.select(F.col("node").alias("other"), "component", "unit")
    near = graph.select("node", "other").union(graph.select("node", F.col("node").alias("other")).distinct())
    lists = near.join(units, "other").groupBy("node").agg(F.collect_list(F.struct(F.col("other").alias("node"), "component", "unit")).alias("near"))
    return lists.select("near").mapInArrow(_compare_neighbours(room), EDGES)


def _components(links: DataFrame) -> DataFrame:
    """Component of each vector that has a link."""
    parts = connected_components(links.select("node", "other"))
    return keep(parts.union(parts.select(F.col("component"), "component").distinct()))


def _merged(graph: DataFrame, links: DataFrame, vectors: DataFrame, threshold: float, seeds: Iterator[int], trees: int, room: int, descents: int) -> tuple[DataFrame, DataFrame]:
    """``links`` with those between components whose vectors have full lists, and the components.

    A vector whose list has a neighbour that is no link has all its links there,
    so a link that is missing has a saturated vector at both ends. Each turn
    joins every component that has such a link to another one.
    """
    saturated = graph.where(F.col("cosine") >= threshold).groupBy("node").count().where(F.col("count") >= room).select("node")
    saturated = keep(vectors.join(saturated, "node"))
    while True:
        components = _components(links)
        apart = keep(saturated.join(components, "node"))
        if apart.select("component").distinct().limit(2).count() < 2:
            return links, components
        across = keep(_best(_grown(apart, apart.count(), next(seeds), trees, room), room))
        for _ in range(descents):
            across = keep(_best(across.union(_descended(graph.union(across), apart, room)), room))
        found = across.where(F.col("cosine") >= threshold)
        if found.isEmpty():
            return links, components
        links = keep(links.union(found))


def _count_links(threshold: float):
    def count(table: pa.Table) -> pa.Table:
        """Links of a block of vectors to another block, or within it, inside components."""
        left, right = (table.filter(pa.compute.equal(table["side"], side)) for side in (0, 1))
        a, b = _matrix(left["unit"].to_pylist()), _matrix(right["unit"].to_pylist()) if len(right) else None
        ids, parts = left["node"].to_numpy(), left["component"].to_numpy()
        if b is None:
            linked = (a @ a.T >= threshold) & (parts[:, None] == parts)
            np.fill_diagonal(linked, False)
            return pa.table([ids, linked @ left["copies"].to_numpy()], ["node", "links"])
        linked = a @ b.T >= threshold
        return pa.table(
            [np.concatenate([ids, right["node"].to_numpy()]), np.concatenate([linked @ right["copies"].to_numpy(), left["copies"].to_numpy() @ linked])],
            ["node", "links"],
        )

    return count


def _links_of(vectors: DataFrame, components: DataFrame, count: int, threshold: float) -> DataFrame:
    """Number of links of each vector in a component: all pairs of a component, block by block."""
    members = vectors.join(components, "node")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    members = members.join(sizes, "component").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    # Small components share a group; large ones are dealt into blocks, and each pair of blocks is a group.
    small = members.where("blocks = 1").select(
        F.pmod(F.xxhash64("component"), F.lit(count // BLOCK + 1)).alias("a"), F.lit(-1).cast("long").alias("b"), F.lit(0).cast("long").alias("c"),
        F.lit(0).alias("side"), "node", "component", "unit", "copies",
    )
    own = F.pmod(F.xxhash64("node"), "blocks")
    large = members.where("blocks > 1").withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    large = large.select(
        F.col("component").alias("a"), F.least("own", "with").alias("b"), F.greatest("own", "with").alias("c"),
        F.when(F.col("own") <= F.col("with"), 0).otherwise(1).alias("side"), "node", "component", "unit", "copies",
    )
    counted = small.union(large).groupBy("a", "b", "c").applyInArrow(_count_links(threshold), "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def _recall(vectors: DataFrame, found: DataFrame, threshold: float, sample: int) -> float:
    """Share of a vector's links that were found, on average over drawn vectors that have any, against a comparison with all vectors.

    ``sample`` vectors are drawn in large components and as many outside them; the lower average counts.
    """
    large = found.groupBy("component").count().where(F.col("count") > BLOCK).select("component", F.lit(True).alias("large"))
    placed = vectors.join(found.join(large, "component", "left"), "node", "left").select(
        "node", "unit", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("large", F.lit(False)).alias("large")
    )
    inside, outside = (placed.where(side).orderBy(F.xxhash64("node")).limit(sample) for side in ("large", "not large"))
    drawn = inside.union(outside).toArrow()
    nodes, units = drawn["node"].to_pylist(), drawn["unit"].to_pylist()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(units), np.int64)
        for batch in batches:
            own = batch.column(0).to_pylist()
            for size in {len(u) for u in own}:
                rows = [k for k, u in enumerate(own) if len(u) == size]
                asked = [k for k, u in enumerate(units) if len(u) == size]
                if asked:
                    linked = _matrix([units[k] for k in asked]) @ _matrix([own[k] for k in rows]).T >= threshold
                    total[asked] += linked @ batch.column(1).to_numpy()[rows]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(total)], ["node", "links"])

    if not nodes:
        return 1.0
    met = vectors.select("unit", "copies").mapInArrow(compare, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    met = {r["node"]: r["links"] for r in met.collect()}
    shares = {True: [], False: []}
    for row in drawn.to_pylist():
        true = met[row["node"]] - row["copies"]  # each vector and its copies meet themselves
        if true > 0:
            shares[row["large"]].append(min(row["links"] / true, 1.0))
    return min((sum(s) / len(s) for s in shares.values() if s), default=1.0)


def linked_embeddings(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    room: int = 8,
    trees: int = 16,
    descents: int = 2,
    recall: float = 0.999,
    audit: int = 1000,
    rounds: int = 5,
) -> DataFrame:
    """Links of every vector to others of cosine similarity ``threshold`` or more.

    Returns a row per row: ``vec_id``, ``n_links``, ``component_id`` (smallest
    id reachable over links, itself included) and ``kept`` (it is that one).
    Vectors that are NULL, empty, zero or hold a NULL or non-finite number link
    with nothing, nor do vectors of different length. Equal vectors are
    compared once and counted each. Raises if the audited recall is still under
    ``recall`` after ``rounds`` sets of trees.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), vector_col).mapInArrow(_unit_vectors, "id long, unit binary")
    rows = keep(rows)
    vectors = keep(rows.where("unit is not null and id is not null").groupBy("unit").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    alone = vectors.withColumn("component", F.col("node"))  # at first each vector is a component of its own
    count = vectors.count()
    graph, links, seeds = None, None, itertools.count()
    for _ in range(rounds):
        fresh = _grown(alone, count, next(seeds), trees, room)
        graph = keep(_best(fresh if graph is None else graph.union(fresh), room))
        for _ in range(descents):
            graph = keep(_best(graph.union(_descended(graph, alone, room)), room))
        near = graph.where(F.col("cosine") >= threshold)
        links, parts = _merged(graph, near if links is None else links.union(near), vectors, threshold, seeds, trees, room, descents)
        found = keep(parts.join(_links_of(vectors, parts, count, threshold), "node"))
        reached = _recall(vectors, found, threshold, audit)
        if reached >= recall:
            break
    else:
        raise RuntimeError(f"recall is {reached:.4f} after {rounds} rounds; raise the number of trees")
    classes = vectors.join(found, "node", "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(classes, "unit", "left").select(
        F.col("id").alias("vec_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
