"""Erasing the personal text of deleted contacts from the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crmlake.plans import entities as E
from crmlake.plans.inputs import current
from crmlake.plans.reports import support_cases
from crmlake.session import prepare, published_root
from crmlake.sources.tables import publish, read_published, refuse_input_destination

_ERASED = "__erased"


def belongs_to(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Mark the rows whose ``key`` is among ``ids`` (unique, column ``id``), on top of earlier marks."""
    known = ids.select(F.col("id").alias("__id"))
    found = F.col("__id").isNotNull()
    mark = F.col(_ERASED) | found if _ERASED in rows.columns else found
    return rows.join(known, F.col(key) == F.col("__id"), "left").withColumn(_ERASED, mark).drop("__id")


def blank(marked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to NULL in the marked rows."""
    def kept(name: str) -> Column:
        return F.when(~F.col(_ERASED), F.col(name))

    return marked.withColumns({name: kept(name) for name in columns}) if columns else marked


def erase_deleted_contacts(spark: SparkSession, source_dir: str, destination_root: str | None = None) -> DataFrame:
    """Publish the CRM tables that hold contacts' text again, without that of deleted contacts.

    Six tables are replaced; rows and all other values stay. Each later table
    looks its contacts and cases up in those written before it, so every
    history is read once. Other tables built earlier from uncleaned snapshots
    (the enriched case report, for one) still hold the text until they are
    built again. Returns the rows of each table and how many belong to a
    deleted contact.
    """
    prepare(spark)
    root = destination_root or published_root(spark, source_dir)
    refuse_input_destination(root, [source_dir])
    counts = []

    def write(marked: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
        seen = Observation()
        counted = blank(marked, columns).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(_ERASED)).alias("erased")
        )
        publish(counted.drop(_ERASED), f"{root}/{name}")
        counts.append((name, seen.get["rows"], seen.get["erased"]))
        return read_published(spark, f"{root}/{name}")

    contacts = current(spark, source_dir, E.CONTACTS)
    contacts = contacts.withColumn(_ERASED, F.coalesce("isdeleted", F.lit(False)))
    contacts = write(contacts, E.CONTACTS.name, ["firstname", "lastname", "email"])
    people = contacts.where("isdeleted").select("id")

    cases = belongs_to(current(spark, source_dir, E.CASES), "contactid", people)
    cases = write(cases, E.CASES.name, ["subject", "description", "solution__c"])
    their_cases = cases.join(people.withColumnRenamed("id", "contactid"), "contactid", "left_semi").select("id")

    comments = current(spark, source_dir, E.CASE_COMMENTS)
    write(belongs_to(comments, "parentid", their_cases), E.CASE_COMMENTS.name, ["commentbody"])
    surveys = belongs_to(current(spark, source_dir, E.SURVEYS), "contact__c", people)
    write(belongs_to(surveys, "case__c", their_cases), E.SURVEYS.name, ["comment__c"])
    activities = current(spark, source_dir, E.WEB_ACTIVITY)
    write(belongs_to(activities, "contact__c", people), E.WEB_ACTIVITY.name, ["page_url__c"])

    report = support_cases(cases, current(spark, source_dir, E.USERS), current(spark, source_dir, E.RECORD_TYPES))
    # Its texts come from the cleaned cases.
    write(belongs_to(report, "contactid", people), "support_cases", [])
    return spark.createDataFrame(counts, "table_name string, row_count bigint, erased_rows bigint")
