"""Expected number of new cases per origin and week of the next quarter, to plan support staff."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.time import instant_day, week_start
from crmlake.operators.graph import materialize
from crmlake.plans import entities as E
from crmlake.plans.inputs import current
from crmlake.session import published_root
from crmlake.sources.tables import publish, read_published, refuse_input_destination

FIRST_WEEK = date(2024, 9, 2)
WEEKS = 13
# How many past weeks a forecast looks at, and whether it follows their trend.
METHODS = ((13, False), (26, False), (52, False), (52, True), (104, True))


def weekly_cases(cases: DataFrame) -> DataFrame:
    """Cases created per origin and week; weeks start on Monday, in UTC."""
    week = week_start(instant_day("createddate")).alias("week_start")
    return cases.where("createddate is not null").groupBy("origin", week).agg(F.count(F.lit(1)).alias("cases"))


def _line(first_week: date, past_weeks: int, trend: bool) -> Column:
    """Mean and weekly change of the past weeks' cases, by least squares; weeks without cases count as 0."""
    middle = -(past_weeks + 1) / 2
    week = F.date_diff("week_start", F.lit(first_week)) / 7  # -1 is the week before the first one
    recent = F.when(week >= -past_weeks, F.col("cases"))
    spread = past_weeks * (past_weeks**2 - 1) / 12
    slope = F.sum(recent * (week - middle)) / spread if trend else F.lit(0.0)
    return F.struct(
        F.lit(f"{'trend' if trend else 'level'} of {past_weeks} weeks").alias("method"), F.lit(middle).alias("middle"),
        F.coalesce(F.sum(recent) / past_weeks, F.lit(0.0)).alias("mean"), F.coalesce(slope, F.lit(0.0)).alias("slope"),
    )


def forecasts(weekly: DataFrame, first_week: date, weeks: int = WEEKS) -> DataFrame:
    """What each method expects for every origin seen before ``first_week`` (a Monday), from earlier weeks only."""
    past = weekly.where(F.col("week_start") < F.lit(first_week))
    lines = past.groupBy("origin").agg(F.array(*[_line(first_week, *method) for method in METHODS]).alias("lines"))
    ahead = lines.select("origin", F.inline("lines")).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    expected = F.col("mean") + F.col("slope") * (F.col("ahead") - F.col("middle"))
    return ahead.select("method", "origin", F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start"), F.greatest(expected, F.lit(0.0)).alias("forecast"))


def forecast_errors(weekly: DataFrame, first_week: date, weeks: int = WEEKS) -> DataFrame:
    """Mean absolute error of each method over the weeks from ``first_week`` on, whose cases are known."""
    real = weekly.select(F.col("origin").alias("o"), F.col("week_start").alias("w"), "cases")
    same = F.col("origin").eqNullSafe(F.col("o")) & (F.col("week_start") == F.col("w"))
    error = F.abs(F.col("forecast") - F.coalesce("cases", F.lit(0)))
    return forecasts(weekly, first_week, weeks).join(real, same, "left").groupBy("method").agg(F.avg(error).alias("mean_absolute_error"))


def run_case_volume_forecast(
    spark: SparkSession, source_dir: str, first_week: date = FIRST_WEEK, weeks: int = WEEKS, destination_root: str | None = None
) -> DataFrame:
    """Forecast by the method that would have done best over the latest ``weeks`` before ``first_week``.

    The errors of all methods over those weeks are published as
    ``case_volume_forecast_errors``. Cases from ``first_week`` on play no part.
    """
    path = f"{destination_root or published_root(spark, source_dir)}/case_volume_forecast_errors"
    refuse_input_destination(path, [source_dir])
    known = materialize(weekly_cases(current(spark, source_dir, E.CASES)).where(F.col("week_start") < F.lit(first_week)))
    publish(forecast_errors(known, first_week - timedelta(weeks=weeks), weeks), path)
    best = read_published(spark, path).orderBy("mean_absolute_error", "method").first()
    # Without earlier cases to judge by, the level of the latest quarter.
    method = best["method"] if best else "level of 13 weeks"
    return forecasts(known, first_week, weeks).where(F.col("method") == method).drop("method")
