"""Pages read before a case, with cases and hits that arrive in any order."""

from __future__ import annotations

from pyspark.sql import functions as F

from crmlake.plans import entities as E
from crmlake.streaming.case_context import maintain_case_context

HIT = (
    "userIdLong string, fullVisitorId string, visitId string, visitStartTime string, hits_hitNumber string, hits_time string, "
    "hits_page_pagePath string, totals_hits string, totals_pageviews string, totals_timeOnSite string, hits_eventInfo_eventValue string"
)
DAY = 86400


def _hit(user, day, number, page):
    return (user, "v", "1", str(day * DAY), number, "0", page, None, None, None, None)


def _case(spark, small_dir, case_id, contact, created, modified):
    """A made-up case version with all raw columns."""
    columns = spark.read.parquet(f"{small_dir}/{E.CASES.table}.parquet").columns
    known = {"id": case_id, "contactid": contact, "createddate": created, "lastmodifieddate": modified, "etlinserttime": modified}
    return spark.range(1).select(*[F.lit(known.get(name)).cast("string").alias(name) for name in columns])


def test_late_hits_and_newer_versions_correct_the_rows_of_a_case(spark, small_dir, scratch):
    owners = spark.createDataFrame([("u1", "a"), ("u2", "b")], "userIdLong string, contactid string")
    hits, cases = f"{scratch}/hits", f"{scratch}/cases"
    arrivals = [
        # Day 1 is exactly 30 days before the case, day 0 too early, day 32 too late.
        ([_hit("u1", 1, "1", "/a"), _hit("u1", 0, "2", "/b"), _hit("u1", 32, "3", "/c")],
         ("k", "a", "1970-02-01 00:00:00", "1970-02-01 00:00:00"), {("k", "/a", 1, 1)}),
        # A late hit of the contact, one that is repeated, and an older version of the case.
        ([_hit("u1", 20, "4", "/a"), _hit("u1", 1, "1", "/a"), _hit("u2", 9, "5", "/d")],
         ("k", "b", "1970-02-01 00:00:00", "1970-01-31 00:00:00"), {("k", "/a", 2, 20)}),
        # The case turns out to be another contact's.
        ([_hit("u9", 9, "6", "/e")], ("k", "b", "1970-02-01 00:00:00", "1970-02-03 00:00:00"), {("k", "/d", 1, 9)}),
        # And then nobody's.
        ([_hit("u1", 9, "7", "/a")], ("k", None, "1970-02-01 00:00:00", "1970-02-04 00:00:00"), set()),
    ]
    for k, (rows, version, expected) in enumerate(arrivals):
        spark.createDataFrame(rows, HIT).coalesce(1).write.parquet(f"{hits}/arrival={k}")
        _case(spark, small_dir, *version).write.parquet(f"{cases}/arrival={k}")
        found = maintain_case_context(spark, hits, cases, owners, f"{scratch}/tables", f"{scratch}/checkpoint")
        rows = [tuple(row) for row in found.selectExpr("caseid", "page_path", "hits", f"unix_seconds(last_read_at) div {DAY}").collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected
