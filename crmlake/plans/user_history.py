"""Community hits with what the CRM knew of their user at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.parsing import parse_flag
from crmlake.functions.time import hit_timestamp
from crmlake.operators.latest import latest_per_key, newest_first
from crmlake.plans import entities as E
from crmlake.plans.entities import type_columns
from crmlake.plans.inputs import raw_hits
from crmlake.plans.reports import typed_hits
from crmlake.sources.tables import read_raw


def user_versions(raw_users: DataFrame) -> DataFrame:
    """Every version of every user, with the time from which it holds and that of the next one (NULL: none)."""
    typed = type_columns(raw_users, E.USERS).withColumn("active", parse_flag("isactive"))
    dated = typed.where(F.col("id").isNotNull() & F.col("lastmodifieddate").isNotNull())
    versions = latest_per_key(dated, ["id", "lastmodifieddate"], newest_first("etlinserttime"))
    until = F.lead("lastmodifieddate").over(Window.partitionBy("id").orderBy("lastmodifieddate"))
    return versions.select(
        "id", F.col("lastmodifieddate").alias("since"), until.alias("until"),
        F.struct(F.col("lastmodifieddate").alias("since"), F.col("exactidaccount__c").alias("account"), "active").alias("version"),
    )


def hits_with_user_history(hits: DataFrame, versions: DataFrame) -> DataFrame:
    """Each signed-in hit with the version of its user that held at the time; all timed hits stay.

    ``hits`` are typed and may repeat: of several rows of one hit the earliest
    complete one counts. Past versions are filed under every month in which
    they held, so a hit meets those of its own month only, however long a
    user's history is. The present version, one per user, is looked up by id.
    Both joins are on equal keys, which Spark can split for a user with very
    many hits.
    """
    key = ("visitId", "fullVisitorId", "hits_hitNumber")
    signed_in = hits.withColumn("hit_at", hit_timestamp("visitStartTime", "hits_time")).where(
        "visitId is not null and hits_hitNumber is not null and userIdLong is not null and hit_at is not null"
    ).groupBy(*key).agg(F.min(F.struct("hit_at", "userIdLong")).alias("hit")).select(*key, "hit.*").withColumn("month", F.trunc("hit_at", "month"))
    months = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    past = versions.where("until is not null").select(F.explode(months).alias("held"), F.col("id").alias("past_id"), "since", "until", F.col("version").alias("past"))
    present = versions.where("until is null").select(F.col("id").alias("present_id"), F.col("since").alias("present_since"), F.col("version").alias("present"))
    held = (F.col("userIdLong") == F.col("past_id")) & (F.col("month") == F.col("held")) & (F.col("hit_at") >= F.col("since")) & (F.col("hit_at") < F.col("until"))
    holds = (F.col("userIdLong") == F.col("present_id")) & (F.col("hit_at") >= F.col("present_since"))
    found = signed_in.join(past, held, "left").join(present, holds, "left").withColumn("found", F.coalesce("past", "present"))
    return found.select(
        "visitId", "fullVisitorId", "hits_hitNumber", "userIdLong", "hit_at",
        F.col("found.since").alias("user_version_from"), F.col("found.account").alias("account_guid"), F.col("found.active").alias("isactive"),
    )


def run_hits_with_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    hits = typed_hits(raw_hits(spark, source_dir))
    return hits_with_user_history(hits, user_versions(read_raw(spark, source_dir, E.USERS.table)))
