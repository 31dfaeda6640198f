"""Community sessions over several arrivals of hits."""

from __future__ import annotations

from crmlake.streaming.sessions import maintain_sessions

SCHEMA = (
    "fullVisitorId string, visitId string, visitStartTime string, hits_hitNumber string, hits_time string, "
    "hits_page_pagePath string, totals_hits string, totals_pageviews string, totals_timeOnSite string, "
    "hits_eventInfo_eventValue string"
)


def _hit(visitor, second, number, page="/a", visit="1"):
    return (visitor, visit, str(second), number, "0", page, None, None, None, None)


# Made-up hits; each list arrives after the one before it.
ARRIVALS = [
    [_hit("v", 0, "1"), _hit("v", 3600, "3", "/b"), _hit("w", 10, "1"), _hit("w", 1810, "2"), _hit("x", 5, None)],
    [_hit("v", 1800, "2"), _hit("v", 1800, "02"), _hit("w", 3611, "3"), _hit("x", 5, None), _hit("y", None, "1")],
    [_hit("v", 9000, "4", visit="2"), _hit("w", 10, "1"), _hit("v", -1000, "0")],
]
EXPECTED = [
    # The hit at 1810 is exactly 30 minutes after the first, which still is one session.
    {("v", 0, 0, 1, 1), ("v", 3600, 3600, 1, 1), ("w", 10, 1810, 2, 1), ("x", 5, 5, 1, 1)},
    # A late hit joins two sessions of v; one of w comes a second too late to extend its session.
    {("v", 0, 3600, 3, 2), ("w", 10, 1810, 2, 1), ("w", 3611, 3611, 1, 1), ("x", 5, 5, 1, 1)},
    # An earlier hit moves the start of a session.
    {("v", -1000, 3600, 4, 2), ("v", 9000, 9000, 1, 1), ("w", 10, 1810, 2, 1), ("w", 3611, 3611, 1, 1), ("x", 5, 5, 1, 1)},
]


def test_late_hits_join_and_extend_sessions_and_restarts_change_nothing(spark, scratch):
    folder = f"{scratch}/web_hits"
    for k, (hits, expected) in enumerate(zip(ARRIVALS, EXPECTED)):
        spark.createDataFrame(hits, SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival={k}")
        for _ in range(2):  # the second time nothing has arrived
            found = maintain_sessions(spark, folder, f"{scratch}/tables", f"{scratch}/checkpoint").selectExpr(
                "fullVisitorId", "unix_seconds(session_start)", "unix_seconds(session_end)", "hits", "pages"
            )
            rows = [tuple(row) for row in found.collect()]
            assert len(rows) == len(set(rows)) and set(rows) == expected
