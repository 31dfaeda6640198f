"""A contact extract for outside analysts in which nobody can be singled out.

Three columns could point to a person: the account's city and subscription, and
when the contact was created. Each is coarsened alike for all contacts, and what
still leaves a small group is withheld (k-anonymity by full-domain
generalisation with suppression).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.time import instant_day
from crmlake.operators.lookup import attach
from crmlake.plans import entities as E
from crmlake.plans.inputs import current
from crmlake.session import published_root
from crmlake.sources.tables import publish, read_published, refuse_input_destination

MIN_GROUP = 10
MAX_WITHHELD_PERCENT = 5
ANY = "*"
_PUBLIC = ["city", "subscription", "created_period"]
_CHOICE = ["period_level", "hide_city", "hide_subscription"]


def contact_traits(contacts: DataFrame, accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """City, subscription, first day of the month of creation and number of cases of each contact that isn't deleted."""
    live = contacts.where(~F.coalesce("isdeleted", F.lit(False))).select("id", "accountid", F.trunc(instant_day("createddate"), "month").alias("month"))
    placed = attach(live, accounts, "accountid", "id", {"billingcity": "city", "subscription__c": "subscription"})
    opened = cases.where("contactid is not null").groupBy("contactid").agg(F.count(F.lit(1)).alias("cases"))
    return placed.join(opened, F.col("id") == F.col("contactid"), "left").select("city", "subscription", "month", F.coalesce("cases", F.lit(0)).alias("cases"))


def coarsen(traits: DataFrame) -> DataFrame:
    """Replace city, subscription and month by what the combination in the row's choice columns leaves of them.

    ``period_level`` 0 is the month, 1 the quarter, 2 the year and 3 nothing.
    """
    level, month = F.col("period_level"), F.col("month")
    period = (
        F.when(level == 0, F.date_format(month, "yyyy-MM"))
        .when(level == 1, F.concat(F.date_format(month, "yyyy"), F.lit("-Q"), F.quarter(month)))
        .when(level == 2, F.date_format(month, "yyyy"))
        .otherwise(ANY)
    )
    return traits.withColumns({
        "city": F.when(F.col("hide_city"), ANY).otherwise(F.col("city")),
        "subscription": F.when(F.col("hide_subscription"), ANY).otherwise(F.col("subscription")),
        "created_period": period,
    }).drop("month")


def choose_combination(traits: DataFrame, min_group: int = MIN_GROUP, max_withheld_percent: int = MAX_WITHHELD_PERCENT) -> DataFrame:
    """The combination that publishes most groups while it withholds few contacts: one row, or none.

    Contacts are counted per distinct traits first, so trying all sixteen
    combinations never multiplies the contacts themselves.
    """
    flags = F.array(F.lit(False), F.lit(True))
    counted = traits.groupBy("city", "subscription", "month").agg(F.count(F.lit(1)).alias("contacts"))
    tried = (
        counted.withColumn("period_level", F.explode(F.sequence(F.lit(0), F.lit(3))))
        .withColumn("hide_city", F.explode(flags))
        .withColumn("hide_subscription", F.explode(flags))
    )
    groups = coarsen(tried).groupBy(*_CHOICE, *_PUBLIC).agg(F.sum("contacts").alias("contacts"))
    large = F.col("contacts") >= min_group
    return (
        groups.groupBy(*_CHOICE)
        .agg(
            F.count_if(large).alias("groups"),
            F.coalesce(F.sum(F.when(~large, F.col("contacts"))), F.lit(0)).alias("withheld"),
            F.sum("contacts").alias("contacts"),
        )
        .where(F.col("withheld") * 100 <= F.col("contacts") * max_withheld_percent)
        .orderBy(F.desc("groups"), "withheld", *_CHOICE)
        .limit(1)
    )


def shareable_rows(traits: DataFrame, choice: Row | None, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per contact in a large enough group, with nothing that identifies the contact; without a choice, none."""
    if choice is None:
        return coarsen(traits.limit(0).withColumns({"period_level": F.lit(3), "hide_city": F.lit(True), "hide_subscription": F.lit(True)})).select(*_PUBLIC, "cases")
    coarse = coarsen(traits.withColumns({name: F.lit(choice[name]) for name in _CHOICE})).select(*_PUBLIC, "cases")
    groups = coarse.groupBy(*_PUBLIC).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_group)
    same = [F.col(f"c.{name}").eqNullSafe(F.col(f"g.{name}")) for name in _PUBLIC]
    return coarse.alias("c").join(groups.alias("g"), same, "left_semi")


def run_shareable_contacts(spark: SparkSession, source_dir: str, destination_root: str | None = None) -> DataFrame:
    """Publish the extract as ``shareable_contacts``, and beside it the combination chosen with the number of contacts withheld.

    Both tables are empty if every combination would withhold too many.
    """
    root = destination_root or published_root(spark, source_dir)
    refuse_input_destination(root, [source_dir])
    traits = contact_traits(current(spark, source_dir, E.CONTACTS), current(spark, source_dir, E.ACCOUNTS), current(spark, source_dir, E.CASES))
    report, extract = f"{root}/shareable_contacts_report", f"{root}/shareable_contacts"
    publish(choose_combination(traits), report)
    publish(shareable_rows(traits, read_published(spark, report).first()), extract)
    return read_published(spark, extract)
