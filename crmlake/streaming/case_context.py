"""Which community pages a contact read in the month before a case, while cases and hits stream in.

Either side may come first, and a newer version of a case may change its
contact or date. So neither stream has a watermark: what has arrived is kept in
tables that grow by one folder per batch, and each batch works out again the
cases that it changes or whose contact has new hits. The newest rows of a case
hold. Both streams are one query with one checkpoint; an unfinished batch is
replayed with the same id and writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.time import hit_timestamp
from crmlake.operators.graph import materialize
from crmlake.operators.latest import latest_per_key, newest_first
from crmlake.plans import entities as E
from crmlake.plans.entities import VERSION_COLUMNS, type_columns
from crmlake.plans.inputs import HITS_TABLE, current
from crmlake.plans.reports import typed_hits
from crmlake.session import prepare
from crmlake.sources.tables import publish
from crmlake.streaming.sources import VERSION_COLUMN, stream_folders, stream_table, version_path

LOOK_BACK_SECONDS = 30 * 24 * 3600
_CASE = ["id", "contactid", "createddate", *VERSION_COLUMNS]
_HIT = ["userIdLong", "at", "page_path", "visitId", "fullVisitorId", "hits_hitNumber"]


def contact_users(users: DataFrame, contacts: DataFrame) -> DataFrame:
    """CRM user ids (``userIdLong``) of each contact: those with the contact's product user."""
    people = contacts.where("userid__c != '' and id is not null").select("userid__c", F.col("id").alias("contactid"))
    return users.select(F.col("id").alias("userIdLong"), "userid__c").join(people, "userid__c").select("userIdLong", "contactid")


def pages_before(cases: DataFrame, hits: DataFrame, look_back: int = LOOK_BACK_SECONDS) -> DataFrame:
    """Pages that the contact of each case read up to ``look_back`` seconds before it was created.

    Time is cut into spans of that length: a case meets the hits of its own
    span and the one before, not all that its contact ever made. A case without
    such hits has one row with no page and 0 hits.
    """
    length = look_back * 1_000_000
    created, at = F.unix_micros("createddate"), F.unix_micros("at")
    span = F.floor(created / length)
    filed = cases.select("id", "contactid", "createddate", F.explode(F.array(span, span - 1)).alias("span"))
    read = (
        filed.join(hits.withColumn("span", F.floor(at / length)), ["contactid", "span"])
        .where(at.between(created - length, created))
        .groupBy(F.col("id").alias("caseid"), "page_path")
        .agg(F.count_distinct(F.struct("visitId", "fullVisitorId", "hits_hitNumber")).alias("hits"), F.max("at").alias("last_read_at"))
    )
    without = cases.select(F.col("id").alias("caseid")).join(read, "caseid", "left_anti")
    return read.union(without.select("caseid", F.lit(None), F.lit(0), F.lit(None)))


def _newest(log: DataFrame) -> DataFrame:
    """The rows that the last batch to touch each case wrote for it."""
    last = log.groupBy("caseid").agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    return log.join(last, ["caseid", VERSION_COLUMN]).where("hits > 0").drop(VERSION_COLUMN)


def maintain_case_context(
    spark: SparkSession, hits_path: str, cases_path: str, owners: DataFrame, tables: str, checkpoint: str
) -> DataFrame:
    """Process all hits and cases that have arrived, then return the pages read before each case.

    ``owners`` are the rows of :func:`contact_users`, looked up anew by every batch.
    """
    prepare(spark)
    hit_at = hit_timestamp("visitStartTime", "hits_time").alias("at")
    hits = typed_hits(stream_table(spark, hits_path)).withColumns({"at": hit_at, "page_path": F.col("hits_page_pagePath")})
    cases = type_columns(stream_table(spark, cases_path), E.CASES)
    arrivals = hits.where("at is not null and userIdLong is not null").select(F.struct(*_HIT).alias("hit")).unionByName(
        cases.where("id is not null").select(F.struct(*_CASE).alias("case")), allowMissingColumns=True
    )

    def so_far(name: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{tables}/{name}").where(F.col(VERSION_COLUMN) <= batch_id)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        publish(batch.where("hit is not null").select("hit.*").distinct(), version_path(f"{tables}/hits", batch_id))
        publish(batch.where("case is not null").select("case.*"), version_path(f"{tables}/cases", batch_id))
        batch.unpersist()
        is_new = F.col(VERSION_COLUMN) == batch_id
        known_hits = so_far("hits", batch_id).join(owners, "userIdLong")
        versions = so_far("cases", batch_id)
        snapshot = latest_per_key(versions, ["id"], newest_first(*VERSION_COLUMNS))
        active = known_hits.where(is_new).select("contactid").distinct().withColumn("active", F.lit(True))
        arrived = versions.where(is_new).select("id").distinct().withColumn("arrived", F.lit(True))
        touched = snapshot.join(active, "contactid", "left").join(arrived, "id", "left").where("active or arrived")
        publish(pages_before(materialize(touched.select("id", "contactid", "createddate")), known_hits), version_path(f"{tables}/pages", batch_id))

    stream = arrivals.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
    return _newest(spark.read.parquet(f"{tables}/pages")).select("caseid", "page_path", "hits", "last_read_at")


def live_case_context(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Community pages that the contact of each case read in the 30 days before it, from streamed hits and cases."""
    tables, checkpoint = stream_folders(spark, "live_case_context", source_dir, run)
    folder = source_dir.rstrip("/")
    owners = materialize(contact_users(current(spark, source_dir, E.USERS), current(spark, source_dir, E.CONTACTS)))
    return maintain_case_context(
        spark, f"{folder}/{HITS_TABLE}.parquet", f"{folder}/{E.CASES.table}.parquet", owners, tables, checkpoint
    )
