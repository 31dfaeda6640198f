"""Keep current-state tables up to date from streamed extract rows.

Each micro-batch is merged into the snapshot with the same ordering rule as
the batch snapshot, so arrival order never matters: a late newer version
replaces the winner, a late older version changes nothing.

Every batch writes a new version folder ``batch=<id>`` built from the
previous version and the batch, and never modifies a folder it reads. Spark
replays an unfinished batch with the same id after a restart, which simply
rewrites that version from the same inputs: no loss and no duplicates.
Tables derived from the snapshot (such as live counts) are versioned the
same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parsing import normalize_identifier
from crmlake.operators.columns import drop_ingestion_columns
from crmlake.operators.latest import latest_per_key, newest_first
from crmlake.plans import entities as E
from crmlake.plans.entities import VERSION_COLUMNS, EntitySpec, type_columns
from crmlake.session import prepare
from crmlake.sources.tables import publish, read_published
from crmlake.streaming.sources import latest_version, stream_folders, stream_table, version_path

Derived = Mapping[str, Callable[[DataFrame], DataFrame]]


def merge_batch(previous: DataFrame | None, batch: DataFrame, spec: EntitySpec) -> DataFrame:
    """The snapshot after one batch of raw rows."""
    incoming = drop_ingestion_columns(type_columns(batch, spec))
    candidates = incoming if previous is None else previous.unionByName(incoming, allowMissingColumns=True)
    return latest_per_key(candidates, [spec.key], newest_first(*VERSION_COLUMNS))


def maintain_snapshot(
    spark: SparkSession,
    raw_path: str,
    spec: EntitySpec,
    table_root: str,
    checkpoint: str,
    derived: Derived | None = None,
    available_now: bool = True,
):
    """Start the streaming upsert of ``raw_path`` into versions under ``table_root``.

    ``derived`` maps a name to a function of the snapshot; each is published
    as ``<table_root>/<name>/batch=<id>`` after the snapshot version.
    Returns the started query and a dict that records the last batch written.
    """
    prepare(spark)
    progress: dict[str, int] = {}
    snapshot_root = f"{table_root}/snapshot"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        previous = read_published(spark, version_path(snapshot_root, batch_id - 1)) if batch_id > 0 else None
        current_path = version_path(snapshot_root, batch_id)
        publish(merge_batch(previous, batch, spec), current_path)
        current = read_published(spark, current_path)
        for name, fn in (derived or {}).items():
            publish(fn(current), version_path(f"{table_root}/{name}", batch_id))
        progress["last"] = batch_id

    writer = stream_table(spark, raw_path).writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), progress


def run_to_end(spark: SparkSession, raw_path: str, spec: EntitySpec, table_root: str, checkpoint: str,
               derived: Derived | None = None, table: str = "snapshot") -> DataFrame:
    """Process every row available now, then return the newest version of ``table``."""
    query, progress = maintain_snapshot(spark, raw_path, spec, table_root, checkpoint, derived)
    query.awaitTermination()
    root = f"{table_root}/{table}"
    last = progress.get("last")
    return read_published(spark, version_path(root, last)) if last is not None else latest_version(spark, root)


def streaming_case_snapshot(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Maintain the case snapshot from streamed case extracts; return it once caught up."""
    tables, checkpoint = stream_folders(spark, "streaming_case_snapshot", source_dir, run)
    raw_path = f"{source_dir.rstrip('/')}/{E.CASES.table}.parquet"
    return run_to_end(spark, raw_path, E.CASES, tables, checkpoint)


def open_cases_by_status(snapshot: DataFrame) -> DataFrame:
    """Open current cases (no close date) per cleaned status."""
    return (
        snapshot.where(F.col("closeddate").isNull())
        .groupBy(normalize_identifier("status").alias("status"))
        .agg(F.count(F.lit(1)).alias("open_cases"))
    )


def streaming_open_case_counts(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Live open-case counts per status, refreshed with every streamed batch."""
    tables, checkpoint = stream_folders(spark, "streaming_open_case_counts", source_dir, run)
    raw_path = f"{source_dir.rstrip('/')}/{E.CASES.table}.parquet"
    return run_to_end(
        spark, raw_path, E.CASES, tables, checkpoint, derived={"open_case_counts": open_cases_by_status},
        table="open_case_counts",
    )
