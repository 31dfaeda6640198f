"""Support-case analytics over the current case state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.parsing import normalize_identifier, parse_flag
from crmlake.functions.time import hours_between
from crmlake.operators.graph import hierarchy_roots
from crmlake.plans import entities as E
from crmlake.plans.inputs import current, support_case_rows

_WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def resolution_by_reason(report: DataFrame) -> DataFrame:
    """Hours from creation to closing of closed cases, per main reason."""
    closed = report.where(F.col("createddate").isNotNull() & F.col("closeddate").isNotNull())
    hours = hours_between("closeddate", "createddate")
    return closed.groupBy("main_reason").agg(
        F.count(F.lit(1)).alias("closed_cases"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


def daily_case_volume_local(report: DataFrame) -> DataFrame:
    """Cases opened per Amsterdam calendar day and origin."""
    return (
        report.where(F.col("opened_datetime").isNotNull())
        .groupBy(F.col("opened_datetime").alias("opened_day"), "origin")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def open_case_backlog_daily(report: DataFrame) -> DataFrame:
    """Cases open at the end of each local day, every day from first to last opening.

    Each case adds one on its opening day and removes one on its closing day
    (or its opening day, if it closed before it opened). Only the changes per
    day are shuffled; the running sum and the days between changes come from
    them, so their number is bounded by the date range and not by the data.
    """
    opened, closed = F.col("opened_datetime"), F.col("closed_datetime")
    ends = F.when(closed.isNotNull(), F.struct(F.greatest(closed, opened).alias("day"), F.lit(-1).alias("delta")))
    changes = report.where(opened.isNotNull()).select(
        F.explode(F.array_compact(F.array(F.struct(opened.alias("day"), F.lit(1).alias("delta")), ends))).alias("change")
    )
    per_day = changes.groupBy("change.day").agg(
        F.sum("change.delta").alias("delta"), F.max("change.delta").alias("opens")
    )
    by_day = Window.orderBy("day")
    everything = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = per_day.select(
        "day",
        F.sum("delta").over(running).cast("bigint").alias("open_cases"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
        F.max(F.when(F.col("opens") > 0, F.col("day"))).over(everything).alias("last"),
    ).where("day <= last")
    return spans.select(F.explode(F.sequence("day", F.least("until", "last"))).alias("day"), "open_cases")


def reopen_rate_by_reason(report: DataFrame) -> DataFrame:
    """Share of current cases reopened at least once, per main reason."""
    reopened = F.count(F.when(F.col("number_of_times_reopened") >= 1, True))
    return report.groupBy("main_reason").agg(
        F.count(F.lit(1)).alias("cases"),
        reopened.alias("reopened_cases"),
        (reopened / F.count(F.lit(1))).alias("reopen_share"),
    )


def owner_workload(report: DataFrame) -> DataFrame:
    """Open and closed cases and mean closing time per owner."""
    both = F.col("createddate").isNotNull() & F.col("closeddate").isNotNull()
    return report.groupBy("ownerid").agg(
        F.max("case_owner").alias("case_owner"),
        F.count(F.when(F.col("closeddate").isNull(), True)).alias("open_cases"),
        F.count(F.when(F.col("closeddate").isNotNull(), True)).alias("closed_cases"),
        F.avg(F.when(both, hours_between("closeddate", "createddate"))).alias("avg_hours_to_close"),
    )


def first_response_time(cases: DataFrame, comments: DataFrame) -> DataFrame:
    """First published, undeleted comment at or after each case's creation."""
    published = comments.where(
        (parse_flag("ispublished") == F.lit(True))
        & ~parse_flag("isdeleted").eqNullSafe(F.lit(True))
        & F.col("createddate").isNotNull()
    ).select(F.col("parentid"), F.col("createddate").alias("comment_at"))
    opened = cases.where(F.col("createddate").isNotNull()).select(
        F.col("id").alias("caseid"), F.col("createddate").alias("opened_at")
    )
    answered = (
        opened.join(published, (opened["caseid"] == published["parentid"]) & (published["comment_at"] >= opened["opened_at"]))
        .groupBy("caseid", "opened_at")
        .agg(F.min("comment_at").alias("first_comment_at"))
    )
    return answered.select(
        "caseid", "first_comment_at", hours_between("first_comment_at", "opened_at").alias("hours_to_first_comment")
    )


def repeat_contact_cases(cases: DataFrame) -> DataFrame:
    """Per contact, cases that followed another of its cases within seven days.

    Time is cut into seven-day buckets; each case is also copied into the
    next bucket as a look-back reference. Every window partition is then one
    contact's bucket, so a contact with a huge history is split by time
    instead of landing in one task.
    """
    dated = cases.where(F.col("contactid").isNotNull() & F.col("createddate").isNotNull()).select(
        "contactid", F.unix_micros("createddate").alias("t")
    )
    bucket = F.floor(F.col("t") / F.lit(_WEEK_MICROS))
    probes = dated.select("contactid", "t", bucket.alias("bucket"), F.lit(True).alias("probe"))
    refs = dated.select("contactid", "t", F.explode(F.array(bucket, bucket + 1)).alias("bucket"), F.lit(False).alias("probe"))
    lookback = (
        Window.partitionBy("contactid", "bucket").orderBy("t").rangeBetween(-_WEEK_MICROS, -1)
    )
    marked = probes.unionByName(refs).select(
        "contactid", "probe", (F.count(F.when(~F.col("probe"), True)).over(lookback) > 0).alias("repeat")
    )
    return (
        marked.where("probe")
        .groupBy("contactid")
        .agg(F.count(F.lit(1)).alias("cases"), F.count(F.when(F.col("repeat"), True)).alias("repeat_cases"))
    )


def escalation_rate_by_environment(cases: DataFrame) -> DataFrame:
    """Escalated and second-line cases per cleaned hosting environment."""
    escalated = F.count(F.when(F.col("isescalated"), True))
    return cases.groupBy(normalize_identifier("account_hosting_environment__c").alias("environment")).agg(
        F.count(F.lit(1)).alias("cases"),
        escalated.alias("escalated"),
        F.count(F.when(F.col("x2nd_line_help__c"), True)).alias("second_line"),
        (escalated / F.count(F.lit(1))).alias("escalation_share"),
    )


def case_volume_cube(report: DataFrame) -> DataFrame:
    """Case counts over all subsets of environment, origin and type.

    ``level`` has bit 4 set when environment is rolled up, 2 for origin and
    1 for type, so NULL values and subtotals are told apart.
    """
    return report.cube("environment", "origin", "type").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("cases")
    )


def account_case_summary(accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """Case counts, open cases and latest case date of every account.

    Cases are aggregated per account before the join, so a hot account is
    reduced map-side and the join sees one row per account.
    """
    per_account = cases.groupBy("accountid").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(F.col("closeddate").isNull(), True)).alias("open_cases"),
        F.max("createddate").alias("last_case_created"),
    )
    joined = accounts.select(F.col("id").alias("accountid"), F.col("subscription__c").alias("subscription")).join(
        per_account, "accountid", "left"
    )
    return joined.select(
        "accountid",
        "subscription",
        F.coalesce("cases", F.lit(0)).alias("cases"),
        F.coalesce("open_cases", F.lit(0)).alias("open_cases"),
        "last_case_created",
    )


def account_hierarchy_rollup(accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """Accounts and cases rolled up to the top account of each hierarchy."""
    roots = hierarchy_roots(accounts.select("id", "parentid"), "id", "parentid")
    case_counts = cases.where(F.col("accountid").isNotNull()).groupBy("accountid").agg(F.count(F.lit(1)).alias("n"))
    with_cases = roots.join(case_counts, roots["node"] == case_counts["accountid"], "left")
    return with_cases.groupBy(F.col("root").alias("root_id")).agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("cases")
    )


def case_sla_breaches(report: DataFrame, answer_hours: float = 24, close_hours: float = 7 * 24) -> DataFrame:
    """Cases answered or closed after their deadline, per record type and owner.

    Deadlines count from the opening; exactly on time is in time, and a case
    without an answer (or not closed) is not late in that respect.
    """
    late = {
        "answered_late": F.coalesce(hours_between("answered_date", "createddate") > answer_hours, F.lit(False)),
        "closed_late": F.coalesce(hours_between("closeddate", "createddate") > close_hours, F.lit(False)),
    }
    return (
        report.withColumns(late)
        .groupBy("recordtypeid", "ownerid")
        .agg(
            # Names depend on the ids alone.
            F.max("case_record_type").alias("case_record_type"),
            F.max("case_owner").alias("case_owner"),
            F.count(F.lit(1)).alias("cases"),
            F.count_if("answered_late").alias("answered_late"),
            F.count_if("closed_late").alias("closed_late"),
            F.count_if(F.col("answered_late") | F.col("closed_late")).alias("breaches"),
        )
    )


def run_resolution_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolution_by_reason(support_case_rows(spark, source_dir))


def run_daily_case_volume_local(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_case_volume_local(support_case_rows(spark, source_dir))


def run_open_case_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_case_backlog_daily(support_case_rows(spark, source_dir))


def run_reopen_rate_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return reopen_rate_by_reason(support_case_rows(spark, source_dir))


def run_owner_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return owner_workload(support_case_rows(spark, source_dir))


def run_first_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_response_time(current(spark, source_dir, E.CASES), current(spark, source_dir, E.CASE_COMMENTS))


def run_repeat_contact_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_contact_cases(current(spark, source_dir, E.CASES))


def run_escalation_rate_by_environment(spark: SparkSession, source_dir: str) -> DataFrame:
    return escalation_rate_by_environment(current(spark, source_dir, E.CASES))


def run_case_volume_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_volume_cube(support_case_rows(spark, source_dir))


def run_account_case_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_case_summary(current(spark, source_dir, E.ACCOUNTS), current(spark, source_dir, E.CASES))


def run_account_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_hierarchy_rollup(current(spark, source_dir, E.ACCOUNTS), current(spark, source_dir, E.CASES))


def run_case_sla_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_sla_breaches(support_case_rows(spark, source_dir))
