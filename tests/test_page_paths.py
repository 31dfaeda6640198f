"""Page sequences before a case, against a search through all subsequences; contact extracts of made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from crmlake.plans import contact_export, shareable
from crmlake.plans.page_paths import page_paths_to_case, visit_paths

HIT = "fullVisitorId string, visitId int, hits_hitNumber int, hits_page_pagePath string, hits_eventInfo_eventCategory string"


def _sequences(path):
    return {c for n in range(2, len(path) + 1) for c in combinations(path, n)}


def test_page_sequences_equal_a_search_through_all_subsequences(spark):
    rng, hits = random.Random(3), []
    with_case, every, n_cases = Counter(), Counter(), 0
    for visit in range(160):
        pages = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
        form = rng.choice([None, *range(len(pages))])
        hits += [("v", visit, k, page, "Case Form" if k == form else None) for k, page in enumerate(pages)]
        seen = pages if form is None else pages[: form + 1]
        found = _sequences([page for k, page in enumerate(seen) if k == 0 or page != seen[k - 1]])
        every.update(found)
        if form is not None:
            n_cases += 1
            with_case.update(found)
    rng.shuffle(hits)
    for percent in (1, 10):
        least = max(5, n_cases * percent / 100)
        expected = {(" > ".join(s), n, every[s], n / every[s]) for s, n in with_case.items() if n >= least}
        rows = page_paths_to_case(visit_paths(spark.createDataFrame(hits, HIT)), min_percent=percent).collect()
        assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected
    assert page_paths_to_case(visit_paths(spark.createDataFrame([], HIT))).count() == 0


def test_no_extract_when_every_combination_withholds_too_many(spark):
    traits = spark.createDataFrame([("Delft", None, None, 1)] * 9, "city string, subscription string, month date, cases long")
    choice = shareable.choose_combination(traits).first()
    assert choice is None and shareable.shareable_rows(traits, choice).count() == 0


def test_export_holds_every_record_of_a_contact_once(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{name} string" for name in columns.split()))

    # Made-up records: contacts a and b share a product user, c is unknown.
    found = contact_export.contact_records(
        table("id userid__c", ("a", "U"), ("b", "U"), ("d", "")),
        table("id contactid", ("case1", "a"), ("case2", "c"), ("case3", None)),
        table("id parentid", ("note1", "case1"), ("note2", "case3")),
        table("id case__c contact__c", ("s1", "case1", "a"), ("s2", "case1", "b"), ("s3", None, "d"), ("s4", None, None)),
        table("id contact__c", ("w1", "b"), ("w2", None)),
        table("id userid__c", ("user1", "U"), ("user2", "")),
        table("fullVisitorId visitId hits_hitNumber userIdLong", ("v", "1", "2", "user1"), ("v", "1", "3", "user2"), ("v", None, "4", "user1")),
    ).collect()
    owned = Counter((row["contactid"], row["record_id"]) for row in found)
    assert owned == Counter([
        ("a", "a"), ("b", "b"), ("d", "d"), ("a", "case1"), ("a", "note1"), ("a", "s1"), ("a", "s2"), ("b", "s2"), ("d", "s3"),
        ("b", "w1"), ("a", "v/1/2"), ("b", "v/1/2"),
    ])
    records = {row["record_id"]: row["record"] for row in found}
    assert records["s3"] == '{"id":"s3","contact__c":"d"}'
