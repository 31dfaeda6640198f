"""Operators on whole documents against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from corpus_pipeline import drop_near_duplicates
from crmlake.llm.near_duplicates import near_duplicate_classes
from crmlake.llm.repeated_lines import remove_repeated_lines
from crmlake.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, block string, n_words string"


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, edited copies, shared passages, NULLs, blanks, one long text and repeated rows."""
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)] + ["Ünï", "a", "A", "—"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))
    base, passage = text(120), text(40)
    texts = [base, base, text(80), None, "", "  \n", "one two", "one two", "same " * 60, "same " * 30, text(20_000)]
    for _ in range(12):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(text(rng.randrange(40)) + passage + text(rng.randrange(40)))
    found = [(k, t) for k, t in enumerate(texts)]
    rng.shuffle(found)
    return [(k, t, "clashing name", "also") for k, t in found]


def test_passages_stay_only_in_their_first_document(spark, rows):
    words = {k: WORD.findall(t or "") for k, t, *_ in rows}
    first: dict[tuple, int] = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i : i + 13]), k)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "block", "n_words", "n_removed"]
    got = {r["doc_id"]: r for r in got.collect()}
    assert set(got) == set(words)
    for k, own in words.items():
        gone = [False] * len(own)
        for i in range(len(own) - 12):
            if first[tuple(own[i : i + 13])] < k:
                gone[i : i + 13] = [True] * 13
        assert WORD.findall(got[k]["text"]) == [w for w, g in zip(own, gone) if not g]
        assert (got[k]["n_words"], got[k]["n_removed"]) == (len(own), sum(gone))


def test_near_duplicate_classes_match_all_pairs(spark, rows):
    sets = {}
    for k, t, *_ in rows:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(own[i : i + 4]) for i in range(max(len(own) - 3, 1))} if own else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = {r["doc_id"]: r for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in got.items()} == {
        k: (len(sets[k]), label[k], label[k] == k) for k in sets
    }


def lines_left(rows, least=32, run=4):
    """Lines of (id, text) rows that no earlier copy deletes: of their own if long, else as part of a run."""
    placed, at = [], {}
    for doc, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        lines = [line for line in (text or "").split("\n") if line]
        placed.append((doc, at.get(doc, 0), lines))
        at[doc] = at.get(doc, 0) + len(lines) + run
    first, left = {}, []
    grams = lambda lines, k, size: tuple(lines[k : k + size]) if k + size <= len(lines) else ()
    for doc, start, lines in placed:
        gone = set()
        for k in range(len(lines)):
            for size in (1, run):
                gram = grams(lines, k, size)
                if sum(len(line.encode()) for line in gram) >= least:
                    other = first.setdefault((size, gram), (doc, start + k))
                    if other[0] != doc or other[1] + size <= start + k:
                        gone.update(range(k, k + size))
        left.append((doc, [line for k, line in enumerate(lines) if k not in gone], len(lines), len(gone)))
    return sorted(left)


def test_lines_stay_that_no_earlier_copy_deletes(spark):
    rng = random.Random(6)
    known = ["}", "Yes.", "été", "References", *(f"a line of some length, number {k}" for k in range(12)), *(f"short {k}" for k in range(20))]
    texts = ["\n".join(rng.choice(known) + "\n" * (rng.random() < 0.1) for _ in range(rng.randrange(1, 30))) for _ in range(120)]
    texts += ["\n".join(known[16:30]), "x\n" * 9, "eight by\n" * 9, None, "", "\n\n", texts[0], "}\n" * 50, "\n".join(known[18:26]), "\n".join([*known[20:24], "new"])]
    rows = [(k // 2 if k < 10 else k, text, "clashing name", 1) for k, text in enumerate(texts)]
    rng.shuffle(rows)
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int"))
    assert got.columns == ["doc_id", "text", "key", "n_lines", "n_removed_lines"]
    found = sorted((r["doc_id"], [x for x in r["text"].split("\n") if x], r["n_lines"], r["n_removed_lines"]) for r in got.collect())
    assert found == lines_left([r[:2] for r in rows])


def test_regular_lines_that_differ_both_stay(spark):
    """Sums of powers of two can't tell these two lines apart."""
    line, swap = "a", str.maketrans("ab", "ba")
    for _ in range(10):
        line += line.translate(swap)
    got = remove_repeated_lines(spark.createDataFrame([(1, line), (2, line.translate(swap))], "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: line, 2: line.translate(swap)}


def test_rows_without_an_id_come_last(spark):
    line = "a line of more than thirty-two bytes"
    rows = [(None, line), (None, line), (None, f"{line}\nmore"), (9, f"{line}\nx")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, ""), (0, ""), (0, "more"), (9, f"{line}\nx")]
    alone = remove_repeated_lines(spark.createDataFrame(rows[:3], "doc_id long, text string")).collect()
    assert sum(line in r["text"] for r in alone) == 1


def test_near_duplicate_rows_of_one_id_or_none_stay_once(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(30)) for name in "abc")
    rows = [(7, a), (7, a), (None, b), (None, b), (9, c), (3, c), (None, c), (5, ""), (6, None)]
    got = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in got.collect()), key=lambda r: r[0]) == [(0, b), (3, c), (5, ""), (6, None), (7, a)]


@pytest.mark.parametrize("clean", [remove_repeated_lines, remove_repeated_passages, near_duplicate_classes])
def test_empty_tables_give_empty_results(spark, clean):
    assert clean(spark.createDataFrame([], "doc_id long, text string")).count() == 0
