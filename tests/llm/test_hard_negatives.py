"""Hard negatives against a comparison of all pairs, on small rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def by_hand(rows, step, positives=5, negatives=3, low=50, high=95):
    """All pairs, with Python's integers."""
    fit = [(k, [math.floor(256 * x) for x in v], g) for k, v, g, *_ in rows if None not in (k, v, g) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, group in fit:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, g) for k, v, g in fit if k != anchor)
        for ps, positive, _ in [s for s in scored if s[2] == group][:positives]:
            window = [(ns, k) for ns, k, g in scored if g != group and -low * ps <= -100 * ns <= -high * ps][:negatives]
            found += [(anchor, positive, rank, k, -ps, -ns) for rank, (ns, k) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("page_rows, tree_bytes", [(256, 4 << 20), (4, 8 * 8 * 50)])
def test_negatives_match_all_pairs(spark, page_rows, tree_bytes):
    rng = np.random.default_rng(3)
    rows = [(k, v.tolist(), int(rng.integers(0, 3)), "clashing name") for k, v in enumerate(rng.standard_normal((300, 8)) / 3 + 0.2)]
    rows += [(k, rows[5][1], k % 2, "copies") for k in range(300, 380)]
    rows += [(400, [1.0, 2.0], 1, "short"), (450, [], 1, "empty"), (500, [1e12, 3.0], 1, None), (501, [1e11, -7.3], 2, None), (502, [2e12], 1, None)]
    odd = [(None, rows[0][1], 1, ""), (550, None, 1, ""), (600, rows[0][1], None, ""), (650, [math.nan], 1, ""), (651, [1.0, None], 1, ""), (652, [math.inf], 1, "")]
    random.Random(1).shuffle(rows)
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 25 == 0, page_rows=page_rows, tree_bytes=tree_bytes)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = by_hand(rows, 25)
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == expected


def test_rows_of_one_id_are_separate_and_no_pair(spark):
    rows = [(0, [1.0], 1, ""), (1, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.8], 2, ""), (2, [0.8], 2, ""), (0, [0.7], 2, "")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), (F.col("vec_id") == 0) & (F.col("label") == 1))
    assert sorted(tuple(r)[:4] for r in got.collect()) == [(0, 1, 1, 2), (0, 1, 1, 2), (0, 1, 2, 2), (0, 1, 2, 2)]


def test_tables_without_anchors_give_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    assert hard_negatives(rows, F.lit(False)).count() == hard_negatives(rows.limit(0), F.lit(True)).count() == 0
