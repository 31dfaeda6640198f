"""Snapshot jobs: read an object's full extract history, publish its current state.

Each ``snapshot_*`` function takes a session and the folder holding the raw
tables, replaces the published snapshot, and returns the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlake.plans import entities as E
from crmlake.plans.entities import EntitySpec, snapshot
from crmlake.session import prepare, published_root
from crmlake.sources.tables import publish, read_published, read_raw, refuse_input_destination


def build_snapshot(spark: SparkSession, source_dir: str, spec: EntitySpec) -> DataFrame:
    """Current state of one object as a lazy DataFrame (nothing is written)."""
    return snapshot(read_raw(spark, source_dir, spec.table), spec)


def publish_snapshot(
    spark: SparkSession, source_dir: str, spec: EntitySpec, destination: str | None = None, files: int | None = None
) -> DataFrame:
    """Replace the published snapshot of ``spec``, in ``files`` files if given, and return it as written."""
    prepare(spark)
    dest = destination or f"{published_root(spark, source_dir)}/{spec.name}"
    refuse_input_destination(dest, [source_dir])
    publish(build_snapshot(spark, source_dir, spec), dest, files)
    return read_published(spark, dest)


def snapshot_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every support case, typed."""
    return publish_snapshot(spark, source_dir, E.CASES)


def snapshot_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every account, with the contract value rounded."""
    return publish_snapshot(spark, source_dir, E.ACCOUNTS)


def snapshot_case_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every case comment."""
    return publish_snapshot(spark, source_dir, E.CASE_COMMENTS)


def snapshot_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every CRM user, with cleaned product-user and account GUIDs."""
    return publish_snapshot(spark, source_dir, E.USERS)


def snapshot_record_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every record type."""
    return publish_snapshot(spark, source_dir, E.RECORD_TYPES)


def snapshot_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every contact, with cleaned GUIDs."""
    return publish_snapshot(spark, source_dir, E.CONTACTS)


def snapshot_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every community topic."""
    return publish_snapshot(spark, source_dir, E.TOPICS)


def snapshot_topic_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every topic-to-case assignment."""
    return publish_snapshot(spark, source_dir, E.TOPIC_ASSIGNMENTS)


def snapshot_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every satisfaction survey; scores and flags as given."""
    return publish_snapshot(spark, source_dir, E.SURVEYS)


def snapshot_web_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every web activity; all text trimmed, id upper-cased."""
    return publish_snapshot(spark, source_dir, E.WEB_ACTIVITY)


def snapshot_article_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every knowledge-article version."""
    return publish_snapshot(spark, source_dir, E.ARTICLE_VERSIONS)
