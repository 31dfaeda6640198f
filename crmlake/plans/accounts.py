"""Account-centred views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parsing import normalize_identifier
from crmlake.plans import entities as E
from crmlake.plans.inputs import current, product_users


def _count_by(df: DataFrame, key, name: str) -> DataFrame:
    return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias(name)).where(F.col("key").isNotNull())


def account_360(
    accounts: DataFrame,
    contacts: DataFrame,
    cases: DataFrame,
    surveys: DataFrame,
    web_activities: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Per account: its contacts, cases, surveys, web activities and product users.

    Every related table is counted per account key before joining, so each
    join sees at most one row per account however skewed the relations are.
    """
    related = {
        "contacts": (_count_by(contacts, F.col("accountid"), "contacts"), F.col("id")),
        "cases": (_count_by(cases, F.col("accountid"), "cases"), F.col("id")),
        "surveys": (_count_by(surveys, F.col("account__c"), "surveys"), F.col("id")),
        "web_activities": (_count_by(web_activities, F.trim("account__c"), "web_activities"), F.col("id")),
        "product_users": (_count_by(products, normalize_identifier("AccountID"), "product_users"), F.col("exact_id__c")),
    }
    out = accounts.select("id", "exact_id__c")
    for name, (counts, account_key) in related.items():
        out = out.join(counts, account_key == counts["key"], "left").drop("key")
    return out.select(
        F.col("id").alias("accountid"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in related],
    )


def run_account_360(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_360(
        current(spark, source_dir, E.ACCOUNTS),
        current(spark, source_dir, E.CONTACTS),
        current(spark, source_dir, E.CASES),
        current(spark, source_dir, E.SURVEYS),
        current(spark, source_dir, E.WEB_ACTIVITY),
        product_users(spark, source_dir),
    )
