"""The individual lookups behind the two reports, as queries of their own.

Each attaches the columns of one keyed table to current cases or to
deduplicated hits. Case lookups are left joins (a case never disappears);
hit lookups are inner joins (hits without a known user or product account
drop out, as in the clickstream table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlake.operators.lookup import attach
from crmlake.plans import entities as E
from crmlake.plans.inputs import current, deduped_hits, product_users


def join_case_owner(cases: DataFrame, users: DataFrame) -> DataFrame:
    """Cases with their owner's name and alias."""
    return attach(cases, users, "ownerid", "id", {"name": "case_owner", "alias": "case_owner_alias"})


def join_case_account(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cases with their account's subscription, account code and external id."""
    return attach(
        cases, accounts, "accountid", "id",
        {"subscription__c": "subscription", "accountnumber": "accountcode", "exact_id__c": "external_accountid"},
    )


def join_case_contact(cases: DataFrame, contacts: DataFrame) -> DataFrame:
    """Cases with their contact's product-user id."""
    return attach(cases, contacts, "contactid", "id", {"userid__c": "userid"})


def join_case_record_type(cases: DataFrame, record_types: DataFrame) -> DataFrame:
    """Cases with their record type's name."""
    return attach(cases, record_types, "recordtypeid", "id", {"name": "case_record_type"})


def join_hit_crm_user(hits: DataFrame, users: DataFrame) -> DataFrame:
    """Hits of known CRM users, with the user's cleaned product-user id."""
    return attach(hits, users, "userIdLong", "id", {"userid__c": "EOLUserID"}, how="inner")


def join_hit_product_user(hits_with_user: DataFrame, products: DataFrame) -> DataFrame:
    """Identified hits with the product account and environment; one row per product row."""
    return attach(
        hits_with_user, products, "EOLUserID", "UserID",
        {"AccountID": "AccountID", "Environment": "Environment"}, how="inner",
    )


def run_join_case_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_case_owner(current(spark, source_dir, E.CASES), current(spark, source_dir, E.USERS))


def run_join_case_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_case_account(current(spark, source_dir, E.CASES), current(spark, source_dir, E.ACCOUNTS))


def run_join_case_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_case_contact(current(spark, source_dir, E.CASES), current(spark, source_dir, E.CONTACTS))


def run_join_case_record_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_case_record_type(current(spark, source_dir, E.CASES), current(spark, source_dir, E.RECORD_TYPES))


def run_join_hit_crm_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_hit_crm_user(deduped_hits(spark, source_dir), current(spark, source_dir, E.USERS))


def run_join_hit_product_user(spark: SparkSession, source_dir: str) -> DataFrame:
    with_user = join_hit_crm_user(deduped_hits(spark, source_dir), current(spark, source_dir, E.USERS))
    return join_hit_product_user(with_user, product_users(spark, source_dir))
