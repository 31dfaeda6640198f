"""Community topic analytics over current topics and topic assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.time import hours_between, instant_day, week_start
from crmlake.operators.ranking import top_n_per_group
from crmlake.plans import entities as E
from crmlake.plans.inputs import current


def live_case_assignments(assignments: DataFrame) -> DataFrame:
    """Assignments not flagged deleted whose entity type is Case (any case, padded)."""
    return assignments.where(
        ~F.col("isdeleted").eqNullSafe(F.lit(True)) & (F.upper(F.trim("entitytype")) == F.lit("CASE"))
    )


def topic_case_counts(assignments: DataFrame, topics: DataFrame) -> DataFrame:
    """Distinct live-tagged cases per topic; topics without any get 0."""
    per_topic = live_case_assignments(assignments).groupBy("topicid").agg(
        F.count_distinct("entityid").alias("cases")
    )
    joined = topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic_name")).join(
        per_topic, F.col("topic_id") == F.col("topicid"), "left"
    )
    return joined.select("topic_id", "topic_name", F.coalesce("cases", F.lit(0)).alias("cases"))


def topic_cooccurrence(assignments: DataFrame) -> DataFrame:
    """Pairs of topics tagging the same cases, with the number of shared cases.

    Assignments are first reduced to distinct (case, topic) pairs, so a case
    pairs each of its distinct topics once; the topics are a fixed reference
    table, which bounds the pairs any one case can produce.
    """
    tags = (
        live_case_assignments(assignments)
        .where(F.col("topicid").isNotNull() & F.col("entityid").isNotNull())
        .select("entityid", "topicid")
        .distinct()
    )
    a = tags.select("entityid", F.col("topicid").alias("topic_a"))
    b = tags.select("entityid", F.col("topicid").alias("topic_b"))
    return (
        a.join(b, "entityid")
        .where(F.col("topic_a") < F.col("topic_b"))
        .groupBy("topic_a", "topic_b")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def trending_topics_weekly(assignments: DataFrame, topics: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most assigned topics of every UTC week, ties by topic id."""
    weekly = (
        live_case_assignments(assignments)
        .where(F.col("createddate").isNotNull())
        .groupBy(week_start(instant_day("createddate")).alias("week_start"), "topicid")
        .agg(F.count(F.lit(1)).alias("assignments"))
    )
    top = top_n_per_group(weekly, ["week_start"], [F.col("assignments").desc(), F.col("topicid").asc()], n)
    names = topics.select(F.col("id").alias("topicid"), F.col("name").alias("topic_name"))
    return top.join(names, "topicid", "left").select("week_start", "rank", "topicid", "topic_name", "assignments")


def resolution_by_topic(assignments: DataFrame, topics: DataFrame, cases: DataFrame) -> DataFrame:
    """Closed current cases per topic and their mean hours from creation to closing.

    Each (topic, case) pair counts once however often the case was tagged
    with the topic; cases without both times are left out. Tags are reduced
    to distinct pairs before the join, and the join keeps only closed cases.
    """
    tags = (
        live_case_assignments(assignments)
        .where(F.col("topicid").isNotNull() & F.col("entityid").isNotNull())
        .select("topicid", F.col("entityid").alias("caseid"))
        .distinct()
    )
    closed = cases.where(F.col("createddate").isNotNull() & F.col("closeddate").isNotNull()).select(
        F.col("id").alias("caseid"), hours_between("closeddate", "createddate").alias("hours")
    )
    per_topic = tags.join(closed, "caseid").groupBy("topicid").agg(
        F.count(F.lit(1)).alias("closed_cases"), F.avg("hours").alias("avg_hours")
    )
    names = topics.select(F.col("id").alias("topicid"), F.col("name").alias("topic_name"))
    return per_topic.join(names, "topicid", "left").select(
        F.col("topicid").alias("topic_id"), "topic_name", "closed_cases", "avg_hours"
    )


def run_resolution_by_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolution_by_topic(
        current(spark, source_dir, E.TOPIC_ASSIGNMENTS),
        current(spark, source_dir, E.TOPICS),
        current(spark, source_dir, E.CASES),
    )


def run_topic_case_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return topic_case_counts(current(spark, source_dir, E.TOPIC_ASSIGNMENTS), current(spark, source_dir, E.TOPICS))


def run_topic_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return topic_cooccurrence(current(spark, source_dir, E.TOPIC_ASSIGNMENTS))


def run_trending_topics_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return trending_topics_weekly(current(spark, source_dir, E.TOPIC_ASSIGNMENTS), current(spark, source_dir, E.TOPICS))
