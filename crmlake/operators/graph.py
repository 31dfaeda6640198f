"""Iterative graph algorithms written as DataFrame joins and aggregations.

Each round is an ordinary distributed join; between rounds the working table
is checkpointed to the session's checkpoint folder, which both cuts the
growing lineage and lets a lost executor's work be read back instead of
recomputed from the first round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a table to the session's checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hierarchy_roots(links: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Root of every node of a parent-pointer forest that may contain cycles.

    A node's successor is its parent when that names another known node,
    else itself (a root). Pointer doubling finds, in O(log n) rounds, the
    node 2^k steps ahead and the smallest id on the way. A node that ends on
    a root gets that root; a node that ends on a cycle gets the smallest id
    of the cycle. Returns columns ``node`` and ``root``.
    """
    nodes = links.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent")).where(
        F.col("node").isNotNull()
    )
    known = nodes.select(F.col("node").alias("p"))
    succ = nodes.join(known, nodes["parent"] == known["p"], "left").select(
        "node",
        F.when(F.col("p").isNotNull() & (F.col("p") != F.col("node")), F.col("p"))
        .otherwise(F.col("node"))
        .alias("next"),
    )
    succ = materialize(succ)
    size = succ.count()
    rounds = max(1, math.ceil(math.log2(max(size, 2)))) + 1

    state = succ.select("node", F.col("next").alias("jump"), F.col("node").alias("low"))
    for _ in range(rounds):
        a, b = state.alias("a"), state.alias("b")
        state = materialize(
            a.join(b, F.col("a.jump") == F.col("b.node")).select(
                F.col("a.node").alias("node"),
                F.col("b.jump").alias("jump"),
                F.least(F.col("a.low"), F.col("b.low")).alias("low"),
                (F.col("a.jump") != F.col("b.jump")).alias("moved"),
            )
        )
        if state.where("moved").isEmpty():
            break
        state = state.drop("moved")
    state = state.select("node", "jump", "low")

    end = state.select(F.col("node").alias("w"), F.col("low").alias("cycle_low"))
    end = end.join(succ.select(F.col("node").alias("w2"), "next"), F.col("w") == F.col("w2")).select(
        "w", F.when(F.col("next") == F.col("w"), F.col("w")).otherwise(F.col("cycle_low")).alias("root")
    )
    resolved = state.join(end, state["jump"] == end["w"]).select("node", "root")
    orphans = links.where(F.col(id_col).isNull()).select(
        F.col(id_col).alias("node"), F.col(id_col).alias("root")
    )
    return resolved.unionByName(orphans)


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(nb: DataFrame) -> DataFrame:
    low = nb.groupBy("src").agg(F.min("dst").alias("m"))
    out = nb.join(low, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.least(F.col("src"), F.col("m")).alias("dst")
    )
    return _undirected(out)


def _small_star(nb: DataFrame) -> DataFrame:
    lower = nb.where(F.col("dst") < F.col("src"))
    low = lower.groupBy("src").agg(F.min("dst").alias("m"))
    members = lower.select("src", F.col("dst").alias("v")).unionByName(lower.select("src", F.col("src").alias("v")))
    out = members.join(low, "src").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` has string columns ``src`` and ``dst``. Uses the alternating
    large-star / small-star rounds of Kiveris et al. (2014), which converge
    in O(log^2 n) rounds; each round is a group-by and a join, so a node of
    huge degree is aggregated map-side rather than gathered in one task.
    Returns columns ``node`` and ``label``.
    """
    nb = materialize(_undirected(edges))
    size = nb.count()
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(nb)))
        # Both edge sets are distinct, so equal sizes and no new edge mean equal sets.
        next_size = nxt.count()
        unchanged = next_size == size and nxt.join(nb, ["src", "dst"], "left_anti").isEmpty()
        nb, size = nxt, next_size
        if unchanged:
            break
    else:
        raise RuntimeError("connected components did not converge")
    return nb.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.col("node")).alias("label"))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_rounds: int = 1000,
    steps_per_checkpoint: int = 10,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``. Solves the
    equivalent linear system x = (1 - d)/N + d * P^T x, in which dangling
    nodes simply leak their mass; its solution is proportional to PageRank
    with uniform dangling redistribution, so normalising x to sum 1 gives the
    ranks (Del Corso, Gulli and Romani, 2005).

    The iterate is the inflow y, with x = (1 - d)/N + d * y. The teleport
    part of every node's outflow is the same each step, so it is folded into
    a fixed per-target term, and a step is one join of the links with y and
    one aggregation per target. Steps are chained between checkpoints; the
    largest relative change over a chain decides convergence.
    Returns ``node`` and ``rank``.
    """
    spark = edges.sparkSession
    # The edges feed three derived tables; materialise them once.
    edges = materialize(edges.select("src", "dst", "weight"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    links = materialize(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share"))
    )
    nodes = materialize(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    teleport = (1.0 - damping) / n
    fixed = materialize(
        links.groupBy(F.col("dst").alias("node")).agg((F.lit(teleport) * F.sum("share")).alias("y"))
    )

    def step(y: DataFrame) -> DataFrame:
        flow = links.join(y.select(F.col("node").alias("src"), "y"), "src").select(
            F.col("dst").alias("node"), (F.lit(damping) * F.col("y") * F.col("share")).alias("y")
        )
        return flow.unionByName(fixed).groupBy("node").agg(F.sum("y").alias("y"))

    y = fixed
    for _ in range(0, max_rounds, steps_per_checkpoint):
        nxt = y
        for _ in range(steps_per_checkpoint):
            nxt = step(nxt)
        nxt = materialize(nxt)
        x_new = F.lit(teleport) + F.lit(damping) * F.col("y")
        x_old = F.lit(teleport) + F.lit(damping) * F.col("prev")
        change = (
            nxt.join(y.select("node", F.col("y").alias("prev")), "node")
            .agg(F.max(F.abs(x_new - x_old) / x_new))
            .first()[0]
        )
        y = nxt
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change:.2e} after {max_rounds} steps")
    x = nodes.join(y, "node", "left").select(
        "node", (F.lit(teleport) + F.lit(damping) * F.coalesce("y", F.lit(0.0))).alias("x")
    )
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
