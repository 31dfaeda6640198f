"""Community clickstream analytics over deduplicated and identified hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.text import normalize_keyword
from crmlake.functions.time import REPORTING_ZONE, hit_timestamp, local_date, month_start, week_start
from crmlake.operators.graph import connected_components, materialize, page_rank
from crmlake.operators.ranking import top_n_per_group
from crmlake.operators.sequence import next_in_order
from crmlake.plans.inputs import clickstream_rows, deduped_hits


def _hit_time() -> F.Column:
    return hit_timestamp("visitStartTime", "hits_time")


def visit_summary(hits: DataFrame) -> DataFrame:
    """One row per visit: hits, first and last hit time, pages and landing page."""
    visits = hits.where(F.col("visitId").isNotNull()).withColumn("hit_at", _hit_time())
    return visits.groupBy("fullVisitorId", "visitId").agg(
        F.min("userIdLong").alias("userIdLong"),
        F.count(F.lit(1)).alias("hits"),
        F.min("hit_at").alias("first_hit_at"),
        F.max("hit_at").alias("last_hit_at"),
        F.count_distinct("hits_page_pagePath").alias("distinct_pages"),
        F.min_by("hits_page_pagePath", "hits_hitNumber").alias("landing_page"),
    )


def daily_active_accounts(clicks: DataFrame) -> DataFrame:
    """Distinct product accounts, users and hits per local day."""
    return (
        clicks.where(F.col("visitStartDateCET").isNotNull())
        .groupBy(F.col("visitStartDateCET").alias("day"))
        .agg(
            F.count_distinct("AccountID").alias("accounts"),
            F.count_distinct("userIdLong").alias("users"),
            F.count(F.lit(1)).alias("hits"),
        )
    )


def top_pages_per_day(hits: DataFrame, n: int = 10, zone: str = REPORTING_ZONE) -> DataFrame:
    """The ``n`` most-hit pages of every local day, ties by page path."""
    dated = hits.select(local_date(_hit_time(), zone).alias("day"), F.col("hits_page_pagePath").alias("page_path"))
    counts = (
        dated.where(F.col("day").isNotNull() & F.col("page_path").isNotNull())
        .groupBy("day", "page_path")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    ranked = top_n_per_group(counts, ["day"], [F.col("hits").desc(), F.col("page_path").asc()], n)
    return ranked.select("day", "rank", "page_path", "hits")


def search_keyword_trends(hits: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Searches per local week (starting Monday) and normalised keyword."""
    searches = hits.select(
        week_start(local_date(_hit_time(), zone)).alias("week_start"),
        normalize_keyword("hits_page_searchKeyword").alias("keyword"),
    )
    return (
        searches.where(F.col("week_start").isNotNull() & F.col("keyword").isNotNull())
        .groupBy("week_start", "keyword")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


# Hit-number buckets: a visit with a huge number of hits is spread over
# many window partitions.
_HIT_BUCKET = 1024


def page_steps(hits: DataFrame) -> DataFrame:
    """Each hit paired with the next-numbered hit of the same visit."""
    pages = hits.where(
        F.col("visitId").isNotNull() & F.col("hits_hitNumber").isNotNull() & F.col("hits_page_pagePath").isNotNull()
    ).select("fullVisitorId", "visitId", "hits_hitNumber", "hits_page_pagePath")
    linked = next_in_order(
        pages, ["fullVisitorId", "visitId"], "hits_hitNumber", ["hits_page_pagePath"], _HIT_BUCKET
    )
    steps = linked.select(
        F.col("hits_page_pagePath").alias("from_page"), F.col("next_hits_page_pagePath").alias("to_page")
    )
    return steps.where(F.col("to_page").isNotNull())


def next_page_transitions(hits: DataFrame) -> DataFrame:
    """How often visitors go from one page to the next within a visit."""
    return page_steps(hits).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))


def page_importance(hits: DataFrame) -> DataFrame:
    """PageRank of pages in the weighted navigation graph (self-steps left out)."""
    transitions = next_page_transitions(hits).where(F.col("from_page") != F.col("to_page"))
    edges = transitions.select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("transitions").cast("double").alias("weight")
    )
    return page_rank(edges).select(F.col("node").alias("page_path"), "rank")


def visitor_identity_clusters(hits: DataFrame) -> DataFrame:
    """Connected visitor ids and signed-in user ids, one row per visitor.

    Node names carry a kind prefix, visitors sorting before users, so the
    smallest node of a cluster is its smallest visitor id. Repeated hits may
    name different users, so the pairs of the hits that were kept are stored
    once, and links and visitors both come from them.
    """
    hits = materialize(hits.select("fullVisitorId", "userIdLong").distinct())
    visitor = F.concat(F.lit("v"), F.col("fullVisitorId"))
    user = F.concat(F.lit("w"), F.col("userIdLong"))
    links = hits.where(F.col("fullVisitorId").isNotNull() & F.col("userIdLong").isNotNull()).select(
        visitor.alias("src"), user.alias("dst")
    ).distinct()
    labels = connected_components(links)
    visitors = hits.where(F.col("fullVisitorId").isNotNull()).select(visitor.alias("node")).distinct()
    nodes = (
        visitors.unionByName(links.select(F.col("dst").alias("node")).distinct())
        .join(labels, "node", "left")
        .select("node", F.coalesce("label", "node").alias("label"))
    )
    sizes = nodes.groupBy("label").agg(
        F.count(F.when(F.col("node").startswith("v"), True)).alias("visitors_in_cluster"),
        F.count(F.when(F.col("node").startswith("w"), True)).alias("users_in_cluster"),
    )
    return (
        nodes.where(F.col("node").startswith("v"))
        .join(sizes, "label")
        .select(
            F.expr("substring(node, 2)").alias("fullVisitorId"),
            F.expr("substring(label, 2)").alias("cluster_id"),
            "visitors_in_cluster",
            "users_in_cluster",
        )
    )


def retention_cohorts(clicks: DataFrame) -> DataFrame:
    """Users of each first-visit month still active n months later."""
    active = (
        clicks.where(F.col("visitStartDateCET").isNotNull())
        .select("userIdLong", month_start("visitStartDateCET").alias("month"))
        .distinct()
    )
    first = active.groupBy("userIdLong").agg(F.min("month").alias("cohort_month"))
    with_cohort = active.join(first, "userIdLong").select(
        "cohort_month",
        "userIdLong",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = with_cohort.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_users", "cohort_size")


def hits_per_account_month(clicks: DataFrame) -> DataFrame:
    """Hits, visits and users per product account and local month."""
    return (
        clicks.where(F.col("visitStartDateCET").isNotNull())
        .groupBy("AccountID", month_start("visitStartDateCET").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct(F.struct("userIdLong", "visitId")).alias("visits"),
            F.count_distinct("userIdLong").alias("users"),
        )
    )


def event_category_counts(hits: DataFrame) -> DataFrame:
    """Tracked events and their summed value per category and action."""
    return (
        hits.where(F.col("hits_eventInfo_eventCategory").isNotNull())
        .groupBy(F.col("hits_eventInfo_eventCategory").alias("category"), F.col("hits_eventInfo_eventAction").alias("action"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("hits_eventInfo_eventValue").cast("bigint").alias("value_sum"),
        )
    )


def run_visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_summary(deduped_hits(spark, source_dir))


def run_daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_active_accounts(clickstream_rows(spark, source_dir))


def run_top_pages_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_pages_per_day(deduped_hits(spark, source_dir))


def run_search_keyword_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_keyword_trends(deduped_hits(spark, source_dir))


def run_next_page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return next_page_transitions(deduped_hits(spark, source_dir))


def run_page_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_importance(deduped_hits(spark, source_dir))


def run_visitor_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitor_identity_clusters(deduped_hits(spark, source_dir))


def run_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_cohorts(clickstream_rows(spark, source_dir))


def run_hits_per_account_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return hits_per_account_month(clickstream_rows(spark, source_dir))


def run_event_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_category_counts(deduped_hits(spark, source_dir))
