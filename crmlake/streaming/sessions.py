"""Community sessions, split by inactivity, kept current while hits stream in.

A session may grow, or swallow its neighbour, when a hit comes late. So no hit
is ever dropped as late, and each batch works out again only the sessions that
its hits touch.

Two tables grow by one folder per batch: the distinct hits, and the sessions
that the batch made, changed or removed. The newest row of a session holds.
Spark replays an unfinished batch with the same id, which writes the same
folders again, so a restart neither loses nor repeats hits.

Time is cut into slots as long as the allowed gap. Hits of a visitor in one slot
always share a session, so sessions are found from one row per visitor and slot,
however many hits a visitor has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.time import hit_timestamp
from crmlake.operators.graph import materialize
from crmlake.operators.latest import latest_per_key
from crmlake.plans.inputs import HITS_TABLE
from crmlake.plans.reports import typed_hits
from crmlake.session import prepare
from crmlake.sources.tables import publish
from crmlake.streaming.sources import VERSION_COLUMN, stream_folders, stream_table, version_path

GAP_SECONDS = 30 * 60
_SESSION_SCHEMA = "fullVisitorId string, start long, end long, hits long, pages long, removed boolean"


def session_hits(raw: DataFrame) -> DataFrame:
    """Distinct hits with a visitor and a time (``at``, microseconds)."""
    at = F.unix_micros(hit_timestamp("visitStartTime", "hits_time"))
    page = F.col("hits_page_pagePath").alias("page")
    hits = typed_hits(raw).select("fullVisitorId", at.alias("at"), "visitId", "hits_hitNumber", page)
    return hits.where("fullVisitorId is not null and at is not null").distinct()


def _slot(at: Column, gap: int) -> Column:
    return at - F.pmod(at, F.lit(gap))


def _joined(pieces: DataFrame, gap: int) -> DataFrame:
    """Add to each piece of a visitor's time (``start`` to ``end``) the start of the session that it is in."""
    in_order = Window.partitionBy("fullVisitorId").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("start") > reached + F.lit(gap))
    return pieces.withColumn("opened", F.when(opens, F.col("start"))).withColumn("session", F.max("opened").over(in_order)).drop("opened")


def changed_sessions(known: DataFrame, fresh: DataFrame, stored: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions that the ``fresh`` hits make, change or remove.

    ``known`` are the sessions so far, ``stored`` all hits, the fresh ones
    included. Hits outside the time that the changed sessions span are not read.
    """
    gap = gap_seconds * 1_000_000
    slots = fresh.groupBy("fullVisitorId", _slot(F.col("at"), gap).alias("slot")).agg(F.min("at").alias("start"), F.max("at").alias("end"))
    seen = known.join(fresh.select("fullVisitorId").distinct(), "fullVisitorId", "left_semi")
    pieces = slots.select("fullVisitorId", "start", "end", F.lit(True).alias("is_new")).union(
        seen.select("fullVisitorId", "start", "end", F.lit(False))
    )
    placed = materialize(_joined(pieces, gap))

    touched = placed.groupBy("fullVisitorId", "session").agg(F.max("end").alias("end"), F.max("is_new").alias("is_new")).where("is_new")
    first, last = touched.agg(F.min("session"), F.max("end")).first()
    covered = F.explode(F.sequence(_slot(F.col("session"), gap), _slot(F.col("end"), gap), F.lit(gap)))
    counted = (
        stored.where(F.col("at").between(F.lit(first), F.lit(last)))
        .withColumn("slot", _slot(F.col("at"), gap))
        .join(touched.select("fullVisitorId", "session", covered.alias("slot")), ["fullVisitorId", "slot"])
        .groupBy("fullVisitorId", F.col("session").alias("start"))
        .agg(
            F.max("at").alias("end"),
            F.count_distinct(F.struct("visitId", "hits_hitNumber")).alias("hits"),
            F.count_distinct("page").alias("pages"),
            F.lit(False).alias("removed"),
        )
    )
    # A known session that now starts earlier, or is part of an earlier one.
    gone = placed.where("not is_new and start != session").select("fullVisitorId", "start", "end", F.lit(0), F.lit(0), F.lit(True))
    return counted.union(gone)


def _sessions_before(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Sessions as they were before a batch, or as they are."""
    if batch_id == 0:
        return spark.createDataFrame([], _SESSION_SCHEMA)
    log = spark.read.schema(f"{_SESSION_SCHEMA}, {VERSION_COLUMN} long").parquet(root)
    past = log if batch_id is None else log.where(F.col(VERSION_COLUMN) < batch_id)
    return latest_per_key(past, ["fullVisitorId", "start"], [F.desc(VERSION_COLUMN)]).where("not removed").drop(VERSION_COLUMN)


def maintain_sessions(
    spark: SparkSession, hits_path: str, tables: str, checkpoint: str,
    gap_seconds: int = GAP_SECONDS, files_per_batch: int | None = None,
) -> DataFrame:
    """Process all hits that have arrived at ``hits_path``, then return the sessions."""
    prepare(spark)

    def update(batch: DataFrame, batch_id: int) -> None:
        publish(session_hits(batch), version_path(f"{tables}/hits", batch_id))
        stored = spark.read.parquet(f"{tables}/hits").where(F.col(VERSION_COLUMN) <= batch_id)
        fresh = stored.where(F.col(VERSION_COLUMN) == batch_id)
        known = _sessions_before(spark, f"{tables}/sessions", batch_id)
        publish(changed_sessions(known, fresh, stored, gap_seconds), version_path(f"{tables}/sessions", batch_id))

    stream = stream_table(spark, hits_path, files_per_batch).writeStream.foreachBatch(update)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return _sessions_before(spark, f"{tables}/sessions").select(
        "fullVisitorId", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "hits", "pages"
    )


def live_community_sessions(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Sessions of community visitors from streamed web hits, once caught up.

    A hit belongs to the session of the one before it if it follows within 30
    minutes. Hits without a visitor or a time are left out; repeats change nothing.
    """
    tables, checkpoint = stream_folders(spark, "live_community_sessions", source_dir, run)
    return maintain_sessions(spark, f"{source_dir.rstrip('/')}/{HITS_TABLE}.parquet", tables, checkpoint)
