"""Satisfaction-survey analytics over the current survey state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.time import hours_between, instant_day, month_start
from crmlake.plans import entities as E
from crmlake.plans.inputs import current

# The nine integer answer columns, in question order.
ANSWER_COLUMNS = (
    "answer_1__c", "answer_2__c", "answer_3__c", "answer_4__c", "answer_5__c",
    "answer_6__c", "answer_7__c", "new_answer_1__c", "new_answer_4__c",
)


def live_surveys(surveys: DataFrame) -> DataFrame:
    """Surveys not flagged deleted (a NULL flag counts as not deleted)."""
    return surveys.where(~F.col("isdeleted").eqNullSafe(F.lit(True)))


def nps_by_month(surveys: DataFrame) -> DataFrame:
    """Net promoter score per UTC month of creation, flags taken as given."""
    rated = live_surveys(surveys).where(
        F.col("createddate").isNotNull() & F.col("promoter__c").isNotNull() & F.col("detractor__c").isNotNull()
    )
    promoters = F.count(F.when(F.col("promoter__c"), True))
    detractors = F.count(F.when(F.col("detractor__c"), True))
    return rated.groupBy(month_start(instant_day("createddate")).alias("month")).agg(
        F.count(F.lit(1)).alias("responses"),
        promoters.alias("promoters"),
        detractors.alias("detractors"),
        (F.lit(100.0) * (promoters - detractors) / F.count(F.lit(1))).alias("nps"),
    )


def survey_scores_by_owner(surveys: DataFrame, cases: DataFrame) -> DataFrame:
    """Survey counts, mean recommendation score and promoter share per case owner."""
    owners = cases.select(F.col("id").alias("case__c"), "ownerid")
    matched = live_surveys(surveys).select("case__c", "answer_1__c", "promoter__c").join(owners, "case__c")
    return matched.groupBy("ownerid").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.avg("answer_1__c").alias("avg_answer_1"),
        (F.count(F.when(F.col("promoter__c"), True)) / F.count(F.lit(1))).alias("promoter_share"),
    )


def survey_answer_distribution(surveys: DataFrame) -> DataFrame:
    """Responses per question and answer value; answer columns become rows."""
    answers = live_surveys(surveys).select(*ANSWER_COLUMNS).unpivot(
        [], list(ANSWER_COLUMNS), "question", "answer"
    )
    return (
        answers.where(F.col("answer").isNotNull())
        .groupBy(F.regexp_replace("question", "__c$", "").alias("question"), "answer")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def survey_flag_mismatches(surveys: DataFrame) -> DataFrame:
    """Surveys whose promoter or detractor flag contradicts the 0-10 score."""
    score = F.col("answer_1__c")
    expect_promoter = score.between(9, 10)
    expect_detractor = score.between(0, 6)
    wrong = ~F.col("promoter__c").eqNullSafe(expect_promoter) | ~F.col("detractor__c").eqNullSafe(expect_detractor)
    return (
        live_surveys(surveys)
        .where(score.isNotNull() & wrong)
        .select("id", score.alias("score"), F.col("promoter__c").alias("promoter"), F.col("detractor__c").alias("detractor"))
    )


def survey_response_latency(surveys: DataFrame, cases: DataFrame) -> DataFrame:
    """Hours from closing a case to the creation of its survey, per case owner and UTC month.

    Surveys created before the case closed are counted, but not timed.
    """
    closed = cases.where(F.col("closeddate").isNotNull()).select(F.col("id").alias("case__c"), "ownerid", "closeddate")
    created = live_surveys(surveys).where(F.col("createddate").isNotNull()).select("case__c", "createddate")
    timed = created.join(closed, "case__c").withColumn("hours", hours_between("createddate", "closeddate"))
    after = F.when(F.col("hours") >= 0, F.col("hours"))
    return timed.groupBy("ownerid", month_start(instant_day("createddate")).alias("month")).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count_if(F.col("hours") < 0).alias("before_closing"),
        F.avg(after).alias("avg_hours"),
        F.max(after).alias("max_hours"),
    )


def run_survey_response_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey_response_latency(current(spark, source_dir, E.SURVEYS), current(spark, source_dir, E.CASES))


def run_nps_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return nps_by_month(current(spark, source_dir, E.SURVEYS))


def run_survey_scores_by_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey_scores_by_owner(current(spark, source_dir, E.SURVEYS), current(spark, source_dir, E.CASES))


def run_survey_answer_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey_answer_distribution(current(spark, source_dir, E.SURVEYS))


def run_survey_flag_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey_flag_mismatches(current(spark, source_dir, E.SURVEYS))
