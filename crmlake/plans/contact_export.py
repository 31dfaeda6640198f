"""A complete copy, per contact, of what the CRM and the community site hold about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.plans import entities as E
from crmlake.plans.inputs import current, deduped_hits
from crmlake.session import published_root
from crmlake.sources.tables import publish, read_published, refuse_input_destination

_KEY = ["contactid", "table_name", "record_id"]


def _records(rows: DataFrame, owner: str, table_name: str, record_id: Column | None = None) -> DataFrame:
    """Rows that already name their contact in ``owner``, each as JSON without its NULL columns."""
    record = F.to_json(F.struct(*[F.col(f"`{name}`") for name in rows.columns if name != "__owner"]))
    return rows.select(
        F.col(owner).alias("contactid"), F.lit(table_name).alias("table_name"),
        (F.col("id") if record_id is None else record_id).alias("record_id"), record.alias("record"),
    )


def contact_records(
    contacts: DataFrame, cases: DataFrame, comments: DataFrame, surveys: DataFrame,
    activities: DataFrame, users: DataFrame, hits: DataFrame,
) -> DataFrame:
    """One row per contact and record held about them, deleted records included.

    Comments and surveys belong to the contact of their case; a survey may name
    another contact as well and then comes once for each. Hits belong to the
    contacts who share the product user of the CRM user signed in. Contacts
    without an id own nothing. ``hits`` hold one row per hit.
    """
    known = contacts.where("id is not null")
    case_owner = cases.select(F.col("id").alias("__case"), F.col("contactid").alias("__owner")).where("__case is not null and __owner is not null")
    their_comments = comments.join(case_owner, F.col("parentid") == F.col("__case")).drop("__case")
    with_owner = surveys.join(case_owner.withColumnRenamed("__owner", "__by_case"), F.col("case__c") == F.col("__case"), "left")
    their_surveys = with_owner.withColumn("__owner", F.explode(F.array_distinct(F.array("contact__c", "__by_case")))).drop("__case", "__by_case")
    people = known.where("userid__c != ''").select("userid__c", F.col("id").alias("__owner"))
    signed_in = users.select(F.col("id").alias("__user"), "userid__c").join(people, "userid__c").select("__user", "__owner")
    their_hits = hits.where("visitId is not null and hits_hitNumber is not null").join(signed_in, F.col("userIdLong") == F.col("__user")).drop("__user")
    hit_id = F.concat_ws("/", "fullVisitorId", "visitId", "hits_hitNumber")

    related = (
        _records(cases, "contactid", "snapshot_cases")
        .union(_records(their_comments, "__owner", "snapshot_case_comments"))
        .union(_records(their_surveys, "__owner", "snapshot_surveys"))
        .union(_records(activities, "contact__c", "snapshot_web_activity"))
    )
    ids = known.select(F.col("id").alias("contactid"))
    return (
        related.join(ids, "contactid", "left_semi")
        .union(_records(known, "id", "snapshot_contacts"))
        .union(_records(their_hits, "__owner", "dedupe_hits", hit_id))
    )


def run_contact_data_export(spark: SparkSession, source_dir: str, destination_root: str | None = None) -> DataFrame:
    """Publish the export in order of contact, so that a filter on ``contactid`` reads only the few files that hold it.

    Files are cut by contact and record, so that a contact with very many records gets several.
    """
    path = f"{destination_root or published_root(spark, source_dir)}/contact_data_export"
    refuse_input_destination(path, [source_dir])
    tables = [current(spark, source_dir, spec) for spec in (E.CONTACTS, E.CASES, E.CASE_COMMENTS, E.SURVEYS, E.WEB_ACTIVITY, E.USERS)]
    records = contact_records(*tables, deduped_hits(spark, source_dir))
    publish(records.repartitionByRange(*_KEY).sortWithinPartitions(*_KEY), path)
    return read_published(spark, path)
