"""Reports on a few rows written by hand, with the results worked out from their rules."""

from __future__ import annotations

from datetime import date

from crmlake.plans.cases import open_case_backlog_daily
from crmlake.plans.clickstream import next_page_transitions, visitor_identity_clusters


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_backlog_has_every_day_from_first_to_last_opening(spark):
    def day(n):
        return date(2024, 3, n)

    cases = [(day(1), day(3)), (day(1), None), (day(5), day(2)), (day(6), day(9)), (None, day(2))]
    report = spark.createDataFrame(cases, "opened_datetime date, closed_datetime date")
    assert rows(open_case_backlog_daily(report)) == [(day(1), 2), (day(2), 2), (day(3), 1), (day(4), 1), (day(5), 1), (day(6), 2)]
    assert rows(open_case_backlog_daily(report.where("opened_datetime is null"))) == []


def test_visitors_with_a_common_user_are_one_cluster(spark):
    hits = [("1", "u"), ("2", "u"), ("2", "w"), ("3", None), (None, "u"), ("1", "u")]
    clusters = visitor_identity_clusters(spark.createDataFrame(hits, "fullVisitorId string, userIdLong string"))
    assert rows(clusters) == [("1", "1", 2, 2), ("2", "1", 2, 2), ("3", "3", 1, 0)]


def test_next_pages_read_their_hits_once(spark, scratch):
    hits = [("v", 1, 1, "/a"), ("v", 1, 5000, "/b"), ("v", 1, 5001, "/a"), ("v", 2, 1, "/b"), ("v", 1, None, "/c")]
    spark.createDataFrame(hits, "fullVisitorId string, visitId int, hits_hitNumber int, hits_page_pagePath string").write.parquet(f"{scratch}/hits")
    steps = next_page_transitions(spark.read.parquet(f"{scratch}/hits"))
    assert rows(steps) == [("/a", "/b", 1), ("/b", "/a", 1)]
    assert steps._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
