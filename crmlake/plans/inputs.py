"""Shared lazy inputs of the analytics jobs.

Analytics read the current-state tables as DataFrames built from the raw
folder; nothing is written, so each job's plan runs as one optimised query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlake.plans import entities as E
from crmlake.plans.entities import EntitySpec
from crmlake.plans.reports import community_hits, dedupe_hits, support_cases
from crmlake.plans.snapshots import build_snapshot
from crmlake.session import prepare
from crmlake.sources.tables import read_raw

HITS_TABLE = "web_hits"
PRODUCT_USERS_TABLE = "product_users"


def current(spark: SparkSession, source_dir: str, spec: EntitySpec) -> DataFrame:
    """Snapshot of one object, lazily."""
    prepare(spark)
    return build_snapshot(spark, source_dir, spec)


def support_case_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The support-case report, lazily."""
    return support_cases(
        current(spark, source_dir, E.CASES),
        current(spark, source_dir, E.USERS),
        current(spark, source_dir, E.RECORD_TYPES),
    )


def raw_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_raw(spark, source_dir, HITS_TABLE, merge_schema=False)


def product_users(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_raw(spark, source_dir, PRODUCT_USERS_TABLE, merge_schema=False)


def deduped_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed hits, one per hit key, lazily."""
    return dedupe_hits(raw_hits(spark, source_dir))


def clickstream_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The community clickstream table, lazily."""
    return community_hits(
        raw_hits(spark, source_dir),
        current(spark, source_dir, E.USERS),
        product_users(spark, source_dir),
    )
