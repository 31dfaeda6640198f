"""Stored visitor summaries against exact counts."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from crmlake.functions.time import hit_timestamp, local_date
from crmlake.plans.inputs import raw_hits
from crmlake.plans.reports import typed_hits
from crmlake.plans.visitor_days import rolling_unique_visitors, run_rolling_unique_visitors, visitor_days, visitors_between, with_late_hits


def test_rolling_visitors_are_close_to_the_exact_counts(spark, medium_dir, scratch):
    day = local_date(hit_timestamp("visitStartTime", "hits_time"))
    seen = typed_hits(raw_hits(spark, medium_dir)).select(day.alias("day"), "fullVisitorId").where("day is not null").distinct().collect()
    by_day: dict[date, set] = {}
    for row in seen:
        by_day.setdefault(row["day"], set()).add(row["fullVisitorId"])
    got = {r["day"]: r for r in run_rolling_unique_visitors(spark, medium_dir, scratch).collect()}
    first, last = min(by_day), max(by_day)
    assert set(got) == {first + timedelta(k) for k in range((last - first).days + 1)}
    for end, row in got.items():
        for days in (7, 28):
            exact = len(set().union(*(by_day.get(end - timedelta(k), set()) for k in range(days))))
            assert row[f"visitors_{days}d"] == pytest.approx(exact, rel=0.05)


def test_late_hits_are_added_to_stored_days(spark):
    def hits(rows):
        frame = spark.createDataFrame(rows, "fullVisitorId string, day string")
        empty = [F.lit("0").alias(c) for c in ("visitId", "hits_hitNumber", "totals_hits", "totals_pageviews", "totals_timeOnSite", "hits_eventInfo_eventValue", "hits_time")]
        return frame.select("fullVisitorId", F.unix_timestamp("day", "yyyy-MM-dd").cast("string").alias("visitStartTime"), *empty)

    stored = visitor_days(hits([("a", "2024-01-01"), ("b", "2024-01-01"), ("a", "2024-03-01")]))
    more = with_late_hits(stored, hits([("c", "2024-01-01"), ("a", "2024-01-01"), ("d", "2024-01-02")]))
    assert visitors_between(more, date(2024, 1, 1), date(2024, 1, 1)).first()[0] == 3
    assert visitors_between(more, date(2024, 1, 1), date(2024, 12, 1)).first()[0] == 4
    assert visitors_between(more, date(2023, 1, 1), date(2023, 2, 1)).first()[0] == 0
    rolling = {r["day"]: (r["visitors_7d"], r["visitors_28d"]) for r in rolling_unique_visitors(more).collect()}
    assert len(rolling) == 61 and rolling[date(2024, 1, 8)] == (1, 4) and rolling[date(2024, 2, 20)] == (0, 0)
    assert rolling_unique_visitors(more.limit(0)).count() == 0
