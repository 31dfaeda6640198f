"""The clickstream report on hand-built hits, users and product users."""

from __future__ import annotations

import datetime as dt

from crmlake.plans.reports import community_hits

HIT_COLUMNS = [
    "fullVisitorId", "userIdLong", "visitId", "visitStartTime", "hits_hitNumber", "totals_hits", "totals_pageviews",
    "totals_timeOnSite", "hits_page_pagePath", "hits_page_hostname", "hits_page_pageTitle", "hits_page_searchKeyword",
    "hits_page_searchCategory", "hits_page_pagePathLevel3", "hits_page_pagePathLevel4", "hits_eventInfo_eventCategory",
    "hits_eventInfo_eventAction", "hits_eventInfo_eventLabel", "hits_eventInfo_eventValue", "hits_time",
]


def hit(visitor, user, number, hit_time):
    values = dict.fromkeys(HIT_COLUMNS)
    values.update(
        fullVisitorId=visitor, userIdLong=user, visitId="1546300800", visitStartTime="1546300800",
        hits_hitNumber=number, totals_hits="3", hits_page_pagePath="/home", hits_page_hostname="community",
        hits_time=hit_time,
    )
    return tuple(values[c] for c in HIT_COLUMNS)


def test_hits_are_kept_only_for_known_users_with_exact_product_ids(spark):
    # Made-up visitors, users and product ids for this test.
    hits = spark.createDataFrame(
        [
            hit("v1", "u1", "1", "123"),
            hit("v1", "u1", "01", "123"),  # the same hit again, zero-padded
            hit("v2", None, "1", "0"),  # anonymous
            hit("v3", "u2", "1", None),  # no hit time
            hit("v4", "u3", "1", "0"),  # product id only in lower case
            hit("v5", "u4", "1", "0"),  # two product rows
            hit("v6", "ghost", "1", "0"),  # unknown user
        ],
        ", ".join(f"{c} string" for c in HIT_COLUMNS),
    )
    users = spark.createDataFrame(
        [("u1", "AB1"), ("u2", "CD2"), ("u3", "EF3"), ("u4", "GH4")], "id string, userid__c string"
    )
    products = spark.createDataFrame(
        [("AB1", "acc1", "Production"), ("CD2", "acc2", "Demo"), ("ef3", "acc3", "Sandbox"),
         ("GH4", "acc4", "Production"), ("GH4", "acc5", "Accountancy")],
        "UserID string, AccountID string, Environment string",
    )
    rows = community_hits(hits, users, products).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["userIdLong"], []).append(r)
    assert sorted(by_user) == ["u1", "u2", "u4"]
    assert len(by_user["u1"]) == 1
    first = by_user["u1"][0]
    assert first["visitStartTimeUTC"] == dt.datetime(2019, 1, 1, 0, 0, 0, 123000)
    assert first["visitStartTimeCET"] == dt.datetime(2019, 1, 1, 1, 0, 0, 123000)
    assert first["visitStartDateCET"] == dt.date(2019, 1, 1)
    assert (first["EOLUserID"], first["AccountID"], first["hits_hitNumber"]) == ("AB1", "acc1", 1)
    no_time = by_user["u2"][0]
    assert no_time["visitStartTimeUTC"] is None and no_time["visitStartDateCET"] is None
    assert sorted(r["AccountID"] for r in by_user["u4"]) == ["acc4", "acc5"]
