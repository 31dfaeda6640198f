"""Contacts: how recently they were active, who is the same person, what each one did and whether pages helped them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parsing import parse_int
from crmlake.functions.time import instant_day
from crmlake.operators.graph import connected_components
from crmlake.plans import entities as E
from crmlake.plans.inputs import current, raw_hits

RECENCY_DAY = date(2025, 1, 1)
FOLLOW_UP_SECONDS = 7 * 24 * 3600
_VISIT = ["fullVisitorId", "visitId"]


def contact_activity_recency(contacts: DataFrame, as_of: date = RECENCY_DAY) -> DataFrame:
    """Contacts per account and days since their last activity, in buckets.

    Activity after ``as_of`` counts as recent and has negative days.
    """
    days = F.date_diff(F.lit(as_of), instant_day("lastactivitydate"))
    recency = (
        F.when(F.col("days").isNull(), "never")
        .when(F.col("days") <= 30, "0-30")
        .when(F.col("days") <= 90, "31-90")
        .when(F.col("days") <= 365, "91-365")
        .otherwise("over 365")
    )
    return (
        contacts.select("accountid", days.alias("days"))
        .groupBy("accountid", recency.alias("recency"))
        .agg(F.count(F.lit(1)).alias("contacts"), F.min("days").alias("min_days"))
    )


def run_contact_activity_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return contact_activity_recency(current(spark, source_dir, E.CONTACTS))


def _filled(col: Column) -> Column:
    return F.when(col != "", col)


def contact_duplicates(contacts: DataFrame) -> DataFrame:
    """Groups of live contacts that share an email or a product user, directly or through others.

    Every contact of a shared value is linked to the smallest id that has it,
    so a value with many contacts gives one link each, not all pairs.
    """
    values = F.array(
        F.concat(F.lit("email "), _filled(F.lower(F.trim("email")))),
        F.concat(F.lit("user "), _filled(F.col("userid__c"))),
    )
    live = contacts.where(~F.col("isdeleted").eqNullSafe(F.lit(True)) & F.col("id").isNotNull())
    keyed = live.select("id", F.explode(values).alias("value")).where(F.col("value").isNotNull())
    shared = keyed.groupBy("value").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = keyed.join(shared, "value").where("id > first").select(F.col("first").alias("src"), F.col("id").alias("dst"))
    members = connected_components(links)
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "label").select(
        F.col("node").alias("contactid"), F.col("label").alias("group_id"), "group_size"
    )


def run_contact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return contact_duplicates(current(spark, source_dir, E.CONTACTS))


def contact_visits(hits: DataFrame, users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Community visits of known contacts: one row per visit and contact, with the visit's first start.

    A visit belongs to the contacts whose product user is that of a CRM user
    signed in on any of its hits. ``hits`` are raw: repeats change nothing,
    and grouping them first leaves one row per visit to join.
    """
    typed = hits.select("fullVisitorId", "userIdLong", *[parse_int(c).alias(c) for c in ("visitId", "visitStartTime")])
    visits = typed.where(F.col("visitId").isNotNull()).groupBy(*_VISIT).agg(
        F.min("visitStartTime").alias("start"), F.collect_set("userIdLong").alias("signed_in")
    )
    signed_in = visits.where(F.col("start").isNotNull()).select(*_VISIT, "start", F.explode("signed_in").alias("user"))
    product_users = users.select(F.col("id").alias("user"), _filled(F.col("userid__c")).alias("product_user"))
    people = contacts.select(F.col("id").alias("contactid"), F.col("userid__c").alias("product_user"))
    return (
        signed_in.join(product_users, "user")
        .join(people.where(F.col("contactid").isNotNull()), "product_user")
        .select(*_VISIT, F.timestamp_seconds("start").alias("start"), "contactid")
        .distinct()
    )


def contact_timeline(cases: DataFrame, surveys: DataFrame, activities: DataFrame, visits: DataFrame) -> DataFrame:
    """Everything that contacts did, one row per contact and event.

    ``visits`` are those of :func:`contact_visits`. Events without a contact
    or a time are left out.
    """
    # A case is read once for both of its events.
    case_events = F.array(
        F.struct(F.col("createddate").alias("event_at"), F.lit("case_opened").alias("event_type")),
        F.struct(F.col("closeddate").alias("event_at"), F.lit("case_closed").alias("event_type")),
    )
    events = cases.select("contactid", F.inline(case_events), F.col("id").alias("record_id"))
    for kind, records in (("survey", surveys), ("web_activity", activities)):
        events = events.unionByName(records.select(
            F.col("contact__c").alias("contactid"), F.col("createddate").alias("event_at"),
            F.lit(kind).alias("event_type"), F.col("id").alias("record_id"),
        ))
    events = events.unionByName(visits.select(
        "contactid", F.col("start").alias("event_at"), F.lit("community_visit").alias("event_type"),
        F.concat_ws("/", *_VISIT).alias("record_id"),
    ))
    return events.where(F.col("contactid").isNotNull() & F.col("event_at").isNotNull())


def _current_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return contact_visits(
        raw_hits(spark, source_dir), current(spark, source_dir, E.USERS), current(spark, source_dir, E.CONTACTS)
    )


def run_contact_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return contact_timeline(
        current(spark, source_dir, E.CASES),
        current(spark, source_dir, E.SURVEYS),
        current(spark, source_dir, E.WEB_ACTIVITY),
        _current_visits(spark, source_dir),
    )


def visits_with_case(visits: DataFrame, cases: DataFrame, within: int = FOLLOW_UP_SECONDS) -> DataFrame:
    """Each visit once, with whether one of its contacts opened a case at most ``within`` seconds later.

    Time is cut into spans of that length. A case follows a visit if the last
    one of the visit's span comes no earlier, or the first one of the next
    span no more than ``within`` later. So one row per contact and span is
    enough, however many visits and cases a contact has.
    """
    length = within * 1_000_000
    opened, start = F.unix_micros("createddate"), F.unix_micros("start")
    spans = F.array(
        F.struct(F.floor(opened / length).alias("span"), opened.alias("last"), F.lit(None).cast("long").alias("next")),
        F.struct((F.floor(opened / length) - 1).alias("span"), F.lit(None).cast("long").alias("last"), opened.alias("next")),
    )
    followed = (
        cases.where(F.col("contactid").isNotNull() & F.col("createddate").isNotNull())
        .select("contactid", F.inline(spans))
        .groupBy("contactid", "span")
        .agg(F.max("last").alias("last"), F.min("next").alias("next"))
    )
    hit = F.coalesce(F.col("last") >= start, F.lit(False)) | F.coalesce(F.col("next") <= start + length, F.lit(False))
    return (
        visits.withColumn("span", F.floor(start / length))
        .join(followed, ["contactid", "span"], "left")
        .groupBy(*_VISIT)
        .agg(F.max(hit).alias("led_to_case"))
    )


def self_service_outcomes(hits: DataFrame, visits: DataFrame, cases: DataFrame) -> DataFrame:
    """Per community page: visits of known contacts, and how many of them still led to a support case."""
    pages = hits.select(
        F.col("hits_page_pagePath").alias("page_path"), "fullVisitorId", parse_int("visitId").alias("visitId")
    ).distinct()
    led = F.count_if("led_to_case")
    return (
        pages.join(visits_with_case(visits, cases), _VISIT)
        .groupBy("page_path")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            led.alias("visits_with_case"),
            (led / F.count(F.lit(1))).alias("case_share"),
        )
    )


def run_self_service_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return self_service_outcomes(
        raw_hits(spark, source_dir), _current_visits(spark, source_dir), current(spark, source_dir, E.CASES)
    )
