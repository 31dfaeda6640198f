"""The two reporting tables: support cases and the community clickstream.

Both are denormalised joins of a large fact table to current-state lookups.
The lookups (users, record types, accounts, contacts, product users) have one
row per key after the snapshot, so left joins never multiply case rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.functions.parsing import parse_int
from crmlake.functions.time import REPORTING_ZONE, hit_timestamp, local_date, utc_to_local
from crmlake.operators.latest import dedupe_by_key
from crmlake.operators.lookup import attach

# Case columns of the support-case report, with their report names, in order.
SUPPORT_CASE_COLUMNS = (
    ("id", "caseid"),
    ("casenumber", "casenumber"),
    ("account_hosting_environment__c", "environment"),
    ("origin", "origin"),
    ("createddate", "createddate"),
    ("closeddate", "closeddate"),
    ("type", "type"),
    ("main_reason__c", "main_reason"),
    ("sub_reason__c", "sub_reason"),
    ("subject", "subject"),
    ("description", "description"),
    ("solution__c", "solution"),
    ("x2nd_line_help__c", "second_line_support"),
    ("date_time_reopened__c", "reopen_date"),
    ("date_time_answered__c", "answered_date"),
    ("owner_role__c", "case_owner_role"),
    ("number_of_times_reopened__c", "number_of_times_reopened"),
    ("status", "status"),
    ("reason_complaint__c", "main_reason_complaint"),
    ("sub_reason_complaint__c", "sub_reason_complaint"),
    ("ownerid", "ownerid"),
    ("accountid", "accountid"),
    ("contactid", "contactid"),
    ("recordtypeid", "recordtypeid"),
)

def case_report_rows(cases: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """The support-case report's own columns of every current case, without lookups."""
    return cases.select(
        *[F.col(src).alias(dst) for src, dst in SUPPORT_CASE_COLUMNS],
        utc_to_local("createddate", zone).alias("opened_date"),
        local_date("createddate", zone).alias("opened_datetime"),
        utc_to_local("closeddate", zone).alias("closed_date"),
        local_date("closeddate", zone).alias("closed_datetime"),
    )


def with_case_owner(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add the owner's name and alias to case report rows."""
    return attach(rows, users, "ownerid", "id", {"name": "case_owner", "alias": "case_owner_alias"})


def support_cases(
    cases: DataFrame,
    users: DataFrame,
    record_types: DataFrame,
    zone: str = REPORTING_ZONE,
) -> DataFrame:
    """One reporting row per current case with owner, record type and local times.

    ``opened_date``/``closed_date`` are local wall-clock timestamps and
    ``opened_datetime``/``closed_datetime`` their calendar dates.
    """
    rows = with_case_owner(case_report_rows(cases, zone), users)
    rows = attach(rows, record_types, "recordtypeid", "id", {"name": "case_record_type"})
    local = ["opened_date", "opened_datetime", "closed_date", "closed_datetime"]
    order = [dst for _, dst in SUPPORT_CASE_COLUMNS] + ["case_owner", "case_owner_alias", "case_record_type"] + local
    return rows.select(*order)


def support_cases_enriched(
    cases: DataFrame,
    users: DataFrame,
    record_types: DataFrame,
    accounts: DataFrame,
    contacts: DataFrame,
    zone: str = REPORTING_ZONE,
) -> DataFrame:
    """The support-case report plus the account and contact columns.

    subscription, accountcode and external_accountid come from the case's
    account, userid from its contact; NULL when the key is NULL or unknown.
    """
    report = support_cases(cases, users, record_types, zone)
    with_account = attach(
        report,
        accounts,
        "accountid",
        "id",
        {"subscription__c": "subscription", "accountnumber": "accountcode", "exact_id__c": "external_accountid"},
    )
    return attach(with_account, contacts, "contactid", "id", {"userid__c": "userid"})


# Integer fields of a raw web hit.
HIT_INTEGER_COLUMNS = (
    "visitId", "visitStartTime", "hits_hitNumber", "totals_hits", "totals_pageviews",
    "totals_timeOnSite", "hits_eventInfo_eventValue", "hits_time",
)

# The key of a hit after parsing: "4" and "04" are the same hit.
HIT_KEY = ("visitId", "fullVisitorId", "hits_hitNumber")


def typed_hits(raw_hits: DataFrame) -> DataFrame:
    """Parse the integer fields of raw hits; everything else stays text."""
    return raw_hits.withColumns({c: parse_int(c) for c in HIT_INTEGER_COLUMNS})


def dedupe_hits(raw_hits: DataFrame) -> DataFrame:
    """Typed hits with one row per parsed hit key; NULL keys group together."""
    return dedupe_by_key(typed_hits(raw_hits), HIT_KEY)


def with_hit_times(hits: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Add the hit's UTC time, its local wall-clock time and its local date."""
    utc = hit_timestamp("visitStartTime", "hits_time")
    return hits.withColumns(
        {
            "visitStartTimeUTC": utc,
            "visitStartTimeCET": utc_to_local(utc, zone),
            "visitStartDateCET": local_date(utc, zone),
        }
    )


COMMUNITY_HIT_COLUMNS = (
    "userIdLong", "visitStartTimeUTC", "visitStartTimeCET", "visitStartDateCET", "visitId",
    "hits_hitNumber", "totals_hits", "totals_pageviews", "totals_timeOnSite", "hits_page_pagePath",
    "hits_page_hostname", "hits_page_pageTitle", "hits_page_searchKeyword", "hits_page_searchCategory",
    "hits_page_pagePathLevel4", "hits_eventInfo_eventCategory", "hits_eventInfo_eventAction",
    "hits_eventInfo_eventLabel", "hits_eventInfo_eventValue", "EOLUserID", "AccountID", "Environment",
    "hits_time", "hits_page_pagePathLevel3",
)


def resolve_hits(hits: DataFrame, users: DataFrame, product_users: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Time deduplicated hits and tie them to CRM users and product accounts.

    Anonymous hits and hits of unknown users drop out (inner joins); a user
    with two product rows yields two rows. Product ids match exactly, so a
    lower-case ``UserID`` never matches the cleaned CRM value.
    """
    timed = with_hit_times(hits, zone)
    with_user = attach(timed, users, "userIdLong", "id", {"userid__c": "EOLUserID"}, how="inner")
    with_product = attach(
        with_user, product_users, "EOLUserID", "UserID",
        {"AccountID": "AccountID", "Environment": "Environment"}, how="inner",
    )
    return with_product.select(*COMMUNITY_HIT_COLUMNS)


def community_hits(raw_hits: DataFrame, users: DataFrame, product_users: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Deduplicate raw hits, time them and resolve their identity."""
    return resolve_hits(dedupe_hits(raw_hits), users, product_users, zone)
