"""Queries without exact SQL, checked against brute force or their error bounds."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crmlake.operators.similarity import near_duplicate_pairs
from crmlake.plans import approximate, case_text, clickstream, inputs
from crmlake.plans import entities as E


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(30)]
    docs = {
        "d1": base,
        "d2": base,  # identical to d1
        "d3": base[:-1] + ["other"],  # 29/31 shared
        "d4": base[:25] + [f"x{i}" for i in range(5)],
        "d5": [f"y{i}" for i in range(30)],
        "d6": base[:-2],  # 28/30
    }
    df = spark.createDataFrame([(k, sorted(set(v))) for k, v in docs.items()], "id string, words array<string>")
    got = {(r["a"], r["b"]): r["similarity"] for r in near_duplicate_pairs(df, "id", "words", 0.9).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(docs), 2):
        x, y = set(docs[a]), set(docs[b])
        j = len(x & y) / len(x | y)
        if j >= 0.9:
            expected[(a, b)] = j
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_no_near_duplicate_is_missed_at_any_threshold(spark, threshold):
    draw = random.Random(7)
    base = [f"w{i}" for i in range(40)]
    # Copies of one text with some words left out and others put in.
    docs = {f"d{k:02}": set(draw.sample(base, draw.randint(5, 40))) | {f"x{draw.randint(0, 9)}"} for k in range(80)}
    docs |= {"e1": docs["d01"], "e2": {"one"}, "e3": {"one"}, "e4": {"one", "two"}}
    df = spark.createDataFrame([(k, list(v)) for k, v in docs.items()], "id string, words array<string>")
    got = sorted((r["a"], r["b"], r["similarity"]) for r in near_duplicate_pairs(df, "id", "words", threshold).collect())
    alike = ((a, b, len(docs[a] & docs[b]) / len(docs[a] | docs[b])) for a, b in itertools.combinations(sorted(docs), 2))
    assert got == [pair for pair in alike if pair[2] >= threshold]


def test_similar_case_pairs_find_every_true_pair(spark, medium_dir):
    cases = inputs.current(spark, medium_dir, E.CASES).select("id", "description").cache()
    got = {(r["case_a"], r["case_b"]): r["similarity"] for r in case_text.similar_case_pairs(cases).collect()}
    sets = {}
    for r in cases.collect():
        words = {w for w in (r["description"] or "").lower().split() if w}
        if r["id"] is not None and len(words) >= 10:
            sets[r["id"]] = words
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            truth[(a, b)] = j
    assert set(got) == set(truth)
    for pair, value in got.items():
        assert value == pytest.approx(truth[pair])


def test_reason_classifier_meets_held_out_accuracy(spark, medium_dir):
    cases = inputs.current(spark, medium_dir, E.CASES).select("id", "casenumber", "subject", "description", "main_reason__c")
    predictions, accuracy = case_text.case_reason_classifier(cases)
    assert accuracy >= 0.8
    labels = {r[0] for r in cases.where("main_reason__c IS NOT NULL").select("main_reason__c").distinct().collect()}
    rows = predictions.collect()
    assert len(rows) == cases.where("main_reason__c IS NULL").count()
    assert {r["predicted_reason"] for r in rows} <= labels


def test_a_reason_of_held_out_cases_only_counts_as_missed(spark, scratch):
    # Made-up cases; "Rare" occurs only under a case number that ends in 0.
    words = {"Billing": "invoice wrong amount", "Login": "password reset fails"}
    rows = [(f"{r}{k}", f"{k}{1 + k % 9}", text, text, r) for r, text in words.items() for k in range(20)]
    rows += [("rare", "110", "odd thing", "odd thing", "Rare"), ("open", "7", "invoice amount", "wrong invoice", None)]
    cases = spark.createDataFrame(rows, "id string, casenumber string, subject string, description string, main_reason__c string")
    cases.write.parquet(f"{scratch}/cases")
    predictions, accuracy = case_text.case_reason_classifier(spark.read.parquet(f"{scratch}/cases"))
    assert [tuple(r) for r in predictions.collect()] == [("open", "Billing")]
    assert accuracy == 0


def test_daily_unique_visitors_within_five_percent(spark, medium_dir):
    raw = inputs.raw_hits(spark, medium_dir)
    est = {r["day"]: r["visitors"] for r in approximate.approx_daily_unique_visitors(raw).collect()}
    hits = approximate.typed_hits(raw).select(
        approximate.local_date(approximate.hit_timestamp("visitStartTime", "hits_time")).alias("day"), "fullVisitorId"
    )
    exact = {r["day"]: r["n"] for r in hits.where("day IS NOT NULL").groupBy("day").agg(F.count_distinct("fullVisitorId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_time_on_site_quantiles_within_one_percent_of_rank(spark, medium_dir):
    hits = inputs.deduped_hits(spark, medium_dir)
    got = {r["month"]: r for r in approximate.approx_time_on_site_quantiles(hits).collect()}
    visits = (
        hits.where("visitId IS NOT NULL AND visitStartTime IS NOT NULL")
        .groupBy("fullVisitorId", "visitId")
        .agg(F.min("visitStartTime").alias("s"), F.max("totals_timeOnSite").alias("v"))
        .where("v IS NOT NULL")
        .collect()
    )
    per_month = defaultdict(list)
    for r in visits:
        d = dt.datetime.fromtimestamp(r["s"], dt.timezone.utc).date().replace(day=1)
        per_month[d].append(r["v"])
    assert got.keys() == per_month.keys()
    for month, values in per_month.items():
        values.sort()
        n = len(values)
        assert got[month]["visits"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90")):
            value = got[month][column]
            low = sum(1 for v in values if v < value)
            high = sum(1 for v in values if v <= value)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1


def test_top_search_keywords_are_the_true_top(spark, medium_dir):
    hits = inputs.deduped_hits(spark, medium_dir)
    rows = approximate.top_search_keywords(hits).collect()
    counts = Counter(
        r["k"] for r in hits.select(approximate.normalize_keyword("hits_page_searchKeyword").alias("k")).collect() if r["k"]
    )
    assert [r["rank"] for r in rows] == list(range(1, min(20, len(counts)) + 1))
    for r in rows:
        assert r["searches"] == counts[r["keyword"]]
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    listed = {r["keyword"] for r in rows}
    total = sum(counts.values())
    assert all(k in listed for k, c in counts.items() if c > twentieth + 0.01 * total)


def test_page_rank_of_pages_sums_to_one(spark, small_dir):
    ranks = clickstream.run_page_rank(spark, small_dir).collect()
    assert ranks and math.isclose(sum(r["rank"] for r in ranks), 1.0, rel_tol=1e-9)
    assert len({r["page_path"] for r in ranks}) == len(ranks)
