"""Streaming clickstream jobs.

Hits are deduplicated by their parsed key with streaming state, without a
watermark: a hit must count once however late it arrives,
so keys are kept for the life of the stream. The session settings of the jobs
choose the RocksDB state store, which keeps that state on disk and checkpoints
it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.time import hit_timestamp
from crmlake.operators.graph import materialize
from crmlake.plans import entities as E
from crmlake.plans.inputs import current, product_users
from crmlake.plans.reports import HIT_KEY, resolve_hits, typed_hits
from crmlake.session import prepare
from crmlake.sources.tables import publish, read_published
from crmlake.streaming.sources import latest_version, stream_folders, stream_table, version_path

_HOUR_MICROS = 3_600_000_000


def _hits_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/web_hits.parquet"


def hour_of(ts) -> F.Column:
    """Start of the UTC hour of a timestamp, independent of the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / F.lit(_HOUR_MICROS)) * F.lit(_HOUR_MICROS))


def hourly_counts(deduped: DataFrame) -> DataFrame:
    """Hits with a known time per UTC hour."""
    hours = deduped.select(hour_of(hit_timestamp("visitStartTime", "hits_time")).alias("hour_start"))
    return hours.where(F.col("hour_start").isNotNull()).groupBy("hour_start").agg(F.count(F.lit(1)).alias("hits"))


def streaming_hits_hourly(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Count deduplicated hits per UTC hour as hits stream in; return the counts once caught up.

    The streaming aggregation emits updated hour totals; each batch merges
    them into a new version of the hour table.
    """
    prepare(spark)
    tables, checkpoint = stream_folders(spark, "streaming_hits_hourly", source_dir, run)
    root = f"{tables}/hourly"
    progress: dict[str, int] = {}

    def merge(updates: DataFrame, batch_id: int) -> None:
        fresh = updates.select("hour_start", "hits")
        if batch_id > 0:
            previous = read_published(spark, version_path(root, batch_id - 1))
            kept = previous.join(fresh.select("hour_start"), "hour_start", "left_anti")
            fresh = kept.unionByName(fresh)
        publish(fresh, version_path(root, batch_id))
        progress["last"] = batch_id

    deduped = typed_hits(stream_table(spark, _hits_path(source_dir))).dropDuplicates(list(HIT_KEY))
    query = (
        hourly_counts(deduped)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = progress.get("last")
    return read_published(spark, version_path(root, last)) if last is not None else latest_version(spark, root)


def streaming_community_hits(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Append enriched clickstream rows as hits stream in; return the folder once caught up.

    The user snapshot, built once, and product users are fixed lookups for the run. The
    Parquet sink commits each batch in its log together with the
    checkpoint, so a restart neither loses nor repeats rows.
    """
    prepare(spark)
    tables, checkpoint = stream_folders(spark, "streaming_community_hits", source_dir, run)
    out = f"{tables}/community_hits"
    deduped = typed_hits(stream_table(spark, _hits_path(source_dir))).dropDuplicates(list(HIT_KEY))
    users = materialize(current(spark, source_dir, E.USERS).select("id", "userid__c"))
    enriched = resolve_hits(deduped, users, product_users(spark, source_dir))
    query = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.parquet(out)
