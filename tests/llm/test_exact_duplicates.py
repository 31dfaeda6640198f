"""Exact duplicates against grouping by the whole text, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crmlake.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, chunks string, keep_id string"


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sentence = lambda: " ".join(rng.choice(["one", "two", "drei", "été", "四。", "😀"]) for _ in range(rng.randrange(3, 20))) + rng.choice([". ", "!\n", "", "?\t\t"])
    long = ["".join(sentence() for _ in range(rng.randrange(1, 200))) for _ in range(40)]
    long += [long[0], long[1].replace(" ", "  \n"), "x " + long[2], long[3][:-9], long[4][:700] + "." + long[4][700:], "a" * 20_000, "a" * 20_001, long[5]]
    texts = long + [None, "", " ", "\n\t", "a b", "a  b", "a\xa0b", "A b", "a b "] + ["copy of this"] * 50
    found = [(k, t, "clashing name", None) for k, t in enumerate(texts)]
    rng.shuffle(found)
    return found


@pytest.mark.parametrize("identify", [F.xxhash64, lambda chunk: F.length(chunk) % 3])
def test_groups_match_those_of_whole_texts(spark, rows, identify):
    """Also where most chunks share their identifier with others."""
    groups = defaultdict(list)
    for k, t, *_ in rows:
        groups[plain(t)].append(k)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), identify=identify)
    expected = {
        k: (min(groups[plain(t)]), len(groups[plain(t)]), k == min(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest()) for k, t, *_ in rows
    }
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected


def test_one_row_stays_of_equal_ids_or_none(spark):
    rows = [(3, "a", "", ""), (3, "a", "", ""), (None, "a", "", ""), (None, "b", "", ""), (None, "b", "", ""), (4, "b ", "", "")]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == [
        "(3, 3, 3, False)", "(3, 3, 3, True)", "(4, 4, 1, True)", "(None, 3, 3, False)", "(None, None, 2, False)", "(None, None, 2, True)",
    ]


def test_an_empty_table_has_no_groups(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
