"""Case forecasts: exact on straight lines, and judged on weeks that they have not seen."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from crmlake.plans import entities as E
from crmlake.plans.case_forecast import FIRST_WEEK, forecast_errors, forecasts, run_case_volume_forecast, weekly_cases
from crmlake.plans.inputs import current

MONDAY = date(2024, 1, 1)


def test_a_trend_goes_on_and_a_level_stays(spark):
    rows = [("up", MONDAY - timedelta(weeks=k), 300 - 2 * k) for k in range(1, 105)] + [(None, MONDAY - timedelta(weeks=4), 26), ("late", MONDAY, 5)]
    weekly = spark.createDataFrame(rows, "origin string, week_start date, cases long")
    found = {(row["method"], row["origin"], (row["week_start"] - MONDAY).days // 7): row["forecast"] for row in forecasts(weekly, MONDAY, 3).collect()}
    assert {origin for _, origin, _ in found} == {"up", None}
    for week in range(3):
        assert found["trend of 104 weeks", "up", week] == pytest.approx(300 + 2 * week)
        assert found["level of 13 weeks", "up", week] == pytest.approx(286)
        assert found["level of 26 weeks", None, week] == pytest.approx(1)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_is_about_as_good_as_the_mean_of_the_latest_quarter(spark, request, folder):
    source = request.getfixturevalue(folder)
    weekly = weekly_cases(current(spark, source, E.CASES)).cache()
    plain = {row["method"]: row["mean_absolute_error"] for row in forecast_errors(weekly, FIRST_WEEK).collect()}["level of 13 weeks"]
    real = {(row["origin"], row["week_start"]): row["cases"] for row in weekly.collect()}
    rows = run_case_volume_forecast(spark, source).collect()
    error = sum(abs(row["forecast"] - real.get((row["origin"], row["week_start"]), 0)) for row in rows) / len(rows)
    assert len(rows) == 13 * len({row["origin"] for row in rows}) and error <= 1.25 * plain
