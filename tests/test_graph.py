"""Graph operators against brute-force answers on small generated graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from crmlake.operators.graph import connected_components, hierarchy_roots, page_rank


def union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(f"n{rng.randint(0, 60):02d}", f"n{rng.randint(0, 60):02d}") for _ in range(70)]
    edges += [(f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(40)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert got == union_find_labels(edges)


def brute_roots(parent):
    def step(node):
        nxt = parent.get(node)
        return nxt if nxt in parent and nxt != node else node

    roots = {}
    for start in parent:
        path, node = [start], start
        while True:
            nxt = step(node)
            if nxt == node:
                roots[start] = node
                break
            if nxt in path:
                roots[start] = min(path[path.index(nxt):])
                break
            path.append(nxt)
            node = nxt
    return roots


def test_hierarchy_roots_handle_chains_unknown_parents_and_cycles(spark):
    parent = {
        "a1": None, "a2": "a1", "a3": "a2", "a4": "a3",  # a chain
        "b1": "gone", "b2": "b1",  # unknown parent: b1 is a root
        "c1": "c2", "c2": "c3", "c3": "c1", "c4": "c3", "c5": "c4",  # a cycle with a tail
        "d1": "d1",  # self parent
    }
    df = spark.createDataFrame(list(parent.items()), "id string, parentid string")
    got = {r["node"]: r["root"] for r in hierarchy_roots(df, "id", "parentid").collect()}
    assert got == brute_roots(parent)
    assert got["c5"] == "c1" and got["a4"] == "a1" and got["b2"] == "b1"


def test_page_rank_matches_the_dense_solution(spark):
    rng = random.Random(3)
    nodes = [f"p{i}" for i in range(25)]
    edges = {}
    for _ in range(60):
        a, b = rng.sample(nodes, 2)
        edges[(a, b)] = edges.get((a, b), 0) + rng.randint(1, 4)
    df = spark.createDataFrame([(a, b, float(w)) for (a, b), w in edges.items()], "src string, dst string, weight double")
    got = {r["node"]: r["rank"] for r in page_rank(df, tolerance=1e-12).collect()}

    present = sorted({n for e in edges for n in e})
    index = {n: i for i, n in enumerate(present)}
    n = len(present)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[index[a], index[b]] += w
    out = m.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i]:
                flow += rank[i] * m[i] / out[i]
        rank = 0.15 / n + 0.85 * (flow + dangling / n)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, i in index.items():
        assert got[node] == pytest.approx(rank[i], rel=1e-8)
