"""Case history: point-in-time snapshots, increments and version intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.time import hours_between
from crmlake.operators.columns import drop_ingestion_columns
from crmlake.operators.latest import latest_per_key, newest_first
from crmlake.operators.sequence import next_in_order
from crmlake.plans import entities as E
from crmlake.plans.entities import VERSION_COLUMNS, EntitySpec, snapshot, type_columns
from crmlake.plans.quality import ingestion_date
from crmlake.session import prepare, published_root
from crmlake.sources.tables import publish, read_published, read_raw, refuse_input_destination

_UTC = dt.timezone.utc
AS_OF = dt.datetime(2023, 1, 1, tzinfo=_UTC)
INCREMENT_START = dt.date(2024, 1, 1)
CHANGES_FROM = dt.datetime(2024, 1, 1, tzinfo=_UTC)
CHANGES_TO = dt.datetime(2024, 7, 1, tzinfo=_UTC)


def snapshot_as_of(raw: DataFrame, spec: EntitySpec, moment: dt.datetime) -> DataFrame:
    """The snapshot as it would have been published at ``moment`` (UTC).

    Only rows whose parsed load time is at or before the moment count.
    """
    typed = type_columns(raw, spec).where(F.col("etlinserttime") <= F.lit(moment))
    current = latest_per_key(typed, [spec.key], newest_first(*VERSION_COLUMNS))
    return drop_ingestion_columns(current)


def merge_increment(existing: DataFrame, increment_raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Upsert newly loaded raw rows into a published snapshot.

    The existing rows compete with the typed increment under the snapshot
    order, so an older version arriving late changes nothing and merging the
    same increment twice gives the same table.
    """
    incoming = drop_ingestion_columns(type_columns(increment_raw, spec))
    candidates = existing.unionByName(incoming, allowMissingColumns=True)
    return latest_per_key(candidates, [spec.key], newest_first(*VERSION_COLUMNS))


def upsert_snapshot(
    spark: SparkSession, previous_path: str, increment_raw: DataFrame, spec: EntitySpec, next_path: str
) -> DataFrame:
    """Write the merge of the snapshot at ``previous_path`` and an increment to ``next_path``.

    Each version of the snapshot is its own folder; a version is never
    rewritten while it is read. A restart rewrites ``next_path`` from the same
    inputs, so it resumes without loss or duplicates.
    """
    refuse_input_destination(next_path, [previous_path])
    publish(merge_increment(read_published(spark, previous_path), increment_raw, spec), next_path)
    return read_published(spark, next_path)


def run_incremental_case_snapshot(spark: SparkSession, source_dir: str, destination_root: str | None = None) -> DataFrame:
    """Publish the case snapshot of rows loaded before 2024, then merge the later rows into it."""
    prepare(spark)
    root = destination_root or published_root(spark, source_dir)
    raw = read_raw(spark, source_dir, E.CASES.table)
    loaded = ingestion_date()
    base_path = f"{root}/incremental_case_snapshot/loaded_before={INCREMENT_START.isoformat()}"
    next_path = f"{root}/incremental_case_snapshot/loaded_through=latest"
    for dest in (base_path, next_path):
        refuse_input_destination(dest, [source_dir])
    publish(snapshot(raw.where(loaded < F.lit(INCREMENT_START)), E.CASES), base_path)
    increment = raw.where(~(loaded < F.lit(INCREMENT_START)) | loaded.isNull())
    return upsert_snapshot(spark, base_path, increment, E.CASES, next_path)


def run_case_snapshot_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The case snapshot as published at 2023-01-01 00:00 UTC."""
    prepare(spark)
    return snapshot_as_of(read_raw(spark, source_dir, E.CASES.table), E.CASES, AS_OF)


def case_versions(raw_cases: DataFrame) -> DataFrame:
    """One row per (id, modified time): the latest load of that version."""
    typed = type_columns(raw_cases, E.CASES).where(
        F.col("id").isNotNull() & F.col("lastmodifieddate").isNotNull()
    )
    return latest_per_key(typed, ["id", "lastmodifieddate"], newest_first("etlinserttime"))


# Version buckets of 30 days: a record with a very long history is spread
# over many window partitions.
_VERSION_BUCKET_MICROS = 30 * 24 * 3600 * 1_000_000


def _with_next_version(versions: DataFrame, values: list[str]) -> DataFrame:
    timed = versions.withColumn("__t", F.unix_micros("lastmodifieddate"))
    return next_in_order(timed, ["id"], "__t", values, _VERSION_BUCKET_MICROS).drop("__t", "next___t")


def history_validity(raw_cases: DataFrame) -> DataFrame:
    """Validity interval of every case version; intervals of one id never overlap."""
    versions = case_versions(raw_cases).select("id", "lastmodifieddate", "status", "ownerid", "accountid", "isclosed")
    linked = _with_next_version(versions, ["lastmodifieddate"])
    return linked.select(
        "id",
        F.col("lastmodifieddate").alias("valid_from"),
        F.col("next_lastmodifieddate").alias("valid_to"),
        F.col("next_lastmodifieddate").isNull().alias("is_current"),
        "status",
        "ownerid",
        "accountid",
        "isclosed",
    )


def run_case_history_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return history_validity(read_raw(spark, source_dir, E.CASES.table))


def snapshot_changes(before: DataFrame, after: DataFrame, ignore: tuple[str, ...] = ("etlinserttime",)) -> DataFrame:
    """Ids new in ``after`` ('inserted') or differing in any compared column ('updated').

    The NULL id is matched like any other id; NULL equals NULL in comparisons.
    """
    compared = [c for c in after.columns if c not in ignore and c != "id"]
    old = before.select(F.col("id").alias("old_id"), *[F.col(c).alias(f"old__{c}") for c in compared], F.lit(True).alias("seen"))
    joined = after.join(old, after["id"].eqNullSafe(old["old_id"]), "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"old__{c}"))
    kind = F.when(F.col("seen").isNull(), F.lit("inserted")).when(~same, F.lit("updated"))
    return joined.select("id", kind.alias("change_type")).where(F.col("change_type").isNotNull())


def run_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases new or changed between the publications of 2024-01-01 and 2024-07-01."""
    prepare(spark)
    raw = read_raw(spark, source_dir, E.CASES.table)
    return snapshot_changes(snapshot_as_of(raw, E.CASES, CHANGES_FROM), snapshot_as_of(raw, E.CASES, CHANGES_TO))


def status_transitions(raw_cases: DataFrame) -> DataFrame:
    """Counts and mean duration of moves between normalised statuses."""
    versions = case_versions(raw_cases).select(
        "id", "lastmodifieddate", F.upper(F.trim("status")).alias("status")
    )
    steps = _with_next_version(versions, ["status", "lastmodifieddate"]).select(
        F.col("status").alias("from_status"),
        F.col("next_status").alias("to_status"),
        "lastmodifieddate",
        F.col("next_lastmodifieddate").alias("next_at"),
    ).where(
        F.col("from_status").isNotNull()
        & F.col("to_status").isNotNull()
        & (F.col("from_status") != F.col("to_status"))
    )
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg(hours_between("next_at", "lastmodifieddate")).alias("avg_hours"),
    )


def run_case_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return status_transitions(read_raw(spark, source_dir, E.CASES.table))
