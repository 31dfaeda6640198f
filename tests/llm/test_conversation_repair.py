"""Repairs against a search through all edits. The conversations are made up, and damaged on purpose."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import reduce
from itertools import product

import pytest

from crmlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, word string"


def all_repairs(messages, most_inserts=2):
    """(cost, audit, repaired) of every way to edit (role, text, fault) rows that gives a legal conversation."""
    gaps = [list(g) for n in range(most_inserts + 1) for g in product(("user", "assistant"), repeat=n)]
    ways = [(0, "", [])]
    for role, text, fault in messages:
        more = fault == "truncated"
        edits = [(3, "D", [])]
        if fault in ("", "truncated"):
            edits += [(more, "K", [(role, text)]), (2 + more, "R", [("user", text)]), (2 + more, "R", [("assistant", text)])]
        ways = [
            (cost + 2 * len(gap) + c, audit + "I" * len(gap) + a, done + [(r, "") for r in gap] + new)
            for cost, audit, done in ways for gap in gaps for c, a, new in edits
        ]
        # A start that can't become legal any more is left out.
        ways = [w for w in ways if re.fullmatch("(s?(ua)*u?)?", "".join(r[0] for r, _ in w[2]))]
    ways = [(c + 2 * len(gap), a + "I" * len(gap), done + [(r, "") for r in gap]) for c, a, done in ways for gap in gaps]
    return [w for w in ways if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in w[2]))]


def faults(messages):
    seen, found = set(), []
    for role, text in messages:
        signs = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not signs else "duplicate" if (role, text) in seen else "" if signs[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    found = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 5)):
            text = rng.choice(["yes.", "no", " ", "", "why?", f"text {turn}!", f"text {turn}"])
            found.append((conv, rng.choice([turn, turn, turn + 3, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), text, "clashing"))
    found += [(-1, k, r, f"{k}.", "") for k, r in enumerate(["user", "assistant"] * 2 + ["assistant"])] + [(None, 1, "user", "no id.", ""), (7, 9, None, None, "")]
    found += [found[3]] * 2
    rng.shuffle(found)
    return found


def expected_of(rows):
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    report, digests = {}, {}
    for conv, messages in by_conv.items():
        messages = sorted(messages)
        turns = {m[1] for m in messages if m[0]}
        told = faults([m[2:] for m in messages])
        cost, audit, done = min(all_repairs(told), key=lambda w: w[:2])
        initials = "".join((m[0] or "o")[0] for m in told)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [sum(m[2] == f for m in told) for f in ("blank", "duplicate", "truncated")]
        report[conv] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, audit)
        if done:
            digests[conv] = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest()
    return report, digests


@pytest.mark.parametrize("bits", [10, 1])
def test_repairs_match_a_search_through_all_edits(spark, rows, monkeypatch, bits):
    """Also where a block holds two messages only."""
    monkeypatch.setattr(repair, "BLOCK_BITS", bits)
    report, messages = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    expected, digests = expected_of(rows)
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == expected
    assert dict(map(tuple, repair.conversation_digests(messages).collect())) == digests


def test_names_change_no_matrix():
    rng = random.Random(1)
    words = ["".join(rng.choice("suaoSUAOx") for _ in range(rng.randrange(1, 60))) for _ in range(50)]
    grammar, plain = repair.Grammar(), repair.Grammar()
    for pair in ("ua", "au", "Ux", chr(repair.FIRST_NAME) * 2, "s" + chr(repair.FIRST_NAME)):
        grammar.add(pair)
    told = lambda matrix: [[cell and (cell[0], repair.spell(cell[1])) for cell in row] for row in matrix]
    for word in words:
        assert told(grammar.matrix(word)) == told(reduce(repair.product, (plain.matrices[c] for c in word)))


def test_an_empty_table_needs_no_repair(spark):
    report, messages = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == messages.count() == repair.conversation_digests(messages).count() == 0
