"""How long cases stay open, and days with unusually many or few new ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.time import REPORTING_ZONE, local_date
from crmlake.plans import entities as E
from crmlake.plans.inputs import current

_DAY_MICROS = 86_400_000_000
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PERIOD = (dt.date(2019, 1, 1), dt.date(2024, 12, 31))
WEEKS = 8


def case_open_share_by_reason(cases: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Share of cases still open after each day on which one closes, per main reason (Kaplan-Meier).

    A case that is open at ``as_of`` counts among those at risk up to the day
    it was last seen, and not as one that never closes. Only one row per reason
    and day reaches the windows.
    """
    moment, created, closed = F.lit(as_of), F.col("createddate"), F.col("closeddate")
    known = cases.where((created < moment) & ~F.coalesce(closed < created, F.lit(False)))
    closes = F.coalesce(closed < moment, F.lit(False))
    end = F.when(closes, closed).otherwise(moment)
    days = F.floor((F.unix_micros(end) - F.unix_micros(created)) / _DAY_MICROS).cast("int")
    per_day = known.groupBy(F.col("main_reason__c").alias("main_reason"), days.alias("day")).agg(F.count_if(closes).alias("closed"), F.count("*").alias("seen"))
    reason = Window.partitionBy("main_reason")
    at_risk = F.sum("seen").over(reason.orderBy(F.desc("day")))
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(reason.orderBy("day"))
    return per_day.withColumn("at_risk", at_risk).withColumn("share_open", share).where("closed > 0").select("main_reason", "day", "at_risk", "closed", "share_open")


def _median(numbers: Column) -> Column:
    """Median of an even count of numbers."""
    ordered = F.array_sort(numbers)
    return (ordered[WEEKS // 2 - 1] + ordered[WEEKS // 2]) / 2


def unusual_case_days(cases: DataFrame, period: tuple[dt.date, dt.date] = PERIOD, zone: str = REPORTING_ZONE) -> DataFrame:
    """New cases per origin and local day, next to what the same weekday of the eight weeks before suggests.

    ``expected`` is the median of those eight days and ``spread`` the median
    distance to it, so that single odd days don't move them. A day is unusual
    if it lies more than three deviations (at least 3 cases) off.
    """
    first, last = (F.lit(day) for day in period)
    day = local_date("createddate", zone)
    opened = cases.where(day.between(first, last)).groupBy("origin", day.alias("day")).agg(F.count("*").alias("cases"))
    # Days without a case count as zero; only a row per origin and day is left here.
    every = opened.select("origin").distinct().select("origin", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).cast("long").alias("cases"))
    filled = opened.union(every).groupBy("origin", "day").agg(F.sum("cases").alias("cases"))
    before = Window.partitionBy("origin", F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    past = filled.withColumn("past", F.collect_list("cases").over(before)).where(F.size("past") == WEEKS).withColumn("expected", _median(F.col("past")))
    spread = past.withColumn("spread", _median(F.transform("past", lambda n: F.abs(n - F.col("expected")))))
    unusual = F.abs(F.col("cases") - F.col("expected")) > 3 * F.greatest(F.lit(1.0), 1.4826 * F.col("spread"))
    return spread.select("origin", "day", "cases", "expected", "spread", unusual.alias("unusual"))


def run_case_open_share_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_open_share_by_reason(current(spark, source_dir, E.CASES))


def run_unusual_case_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return unusual_case_days(current(spark, source_dir, E.CASES))
