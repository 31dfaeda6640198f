"""Column parsers and time functions on hand-written values, junk included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crmlake.functions import (
    hit_timestamp,
    local_date,
    normalize_identifier,
    normalize_keyword,
    parse_decimal,
    parse_flag,
    parse_float,
    parse_int,
    parse_long,
    parse_timestamp,
    round_amount,
    utc_to_local,
    week_start,
    word_set,
)


def one_column(spark, values, expr, kind="string"):
    """Apply ``expr`` to a column of these values."""
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_integers_cut_fractions_and_reject_junk(spark):
    values = ["3.0", "3.7", "-3.7", " 4 ", "+5", "4.", "1e2", "1_000", "0x10", "2147483648", "abc", "", None, "NaN"]
    assert one_column(spark, values, parse_int) == [3, 3, -3, 4, 5, 4, None, None, None, None, None, None, None, None]


def test_long_keeps_values_beyond_32_bits(spark):
    assert one_column(spark, ["2147483648", "-9.9"], parse_long) == [2147483648, -9]


def test_flags_accept_the_usual_spellings_only(spark):
    values = ["t", "y", "yes", "1", " TRUE", "false ", "F", "no", "0", "on", "1.0", "maybe", "", None]
    expected = [True, True, True, True, True, False, False, False, False, None, None, None, None, None]
    assert one_column(spark, values, parse_flag) == expected


def test_times_in_both_utc_forms_and_junk(spark):
    values = [
        " 2021-03-04T10:11:12.000+0000 ",
        "2021-03-04 10:11:12",
        "2019-03-01T10:00:00.000+0200",
        "0000-00-00 00:00:00",
        "31-12-2020 10:00",
        "n/a",
        "",
        None,
    ]
    assert one_column(spark, values, parse_timestamp) == [
        dt.datetime(2021, 3, 4, 10, 11, 12),
        dt.datetime(2021, 3, 4, 10, 11, 12),
        dt.datetime(2019, 3, 1, 8, 0, 0),
        None,
        None,
        None,
        None,
        None,
    ]


def test_times_may_lack_parts_and_carry_offsets(spark):
    times = {
        "2019": (2019, 1, 1), "2019-03": (2019, 3, 1), "2021-03-04": (2021, 3, 4), "2021-03-04 10:11": (2021, 3, 4, 10, 11),
        "2021-03-04T10:11:12": (2021, 3, 4, 10, 11, 12), "2021-03-04T10:11:12+02:00": (2021, 3, 4, 8, 11, 12),
        "2021-03-04 10:11:12Z": (2021, 3, 4, 10, 11, 12), "2021-03-04 10:11:12.5": (2021, 3, 4, 10, 11, 12, 500_000),
        "10:11:12": None, "T10:11": None, "2021-13": None, "2021-02-30": None, "2021-03-04 soon": None,
    }
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = one_column(spark, list(times), lambda c: F.unix_micros(parse_timestamp(c)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        epoch = dt.datetime(1970, 1, 1)
        assert got == [t and (dt.datetime(*t) - epoch) // dt.timedelta(microseconds=1) for t in times.values()]


def test_times_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-04 10:11:12",)], "v string")
        micros = df.select(F.unix_micros(parse_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2021, 3, 4, 10, 11, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_floats_and_amounts(spark):
    assert one_column(spark, ["1.5f", "NaN", "1,234.50", "n.v.t.", " 2.5 ", "1e3"], parse_float) == [
        1.5, None, None, None, 2.5, 1000.0
    ]
    rounded = one_column(spark, ["2.675", "1234567.89", "10.005"], round_amount)
    assert rounded[0] == pytest.approx(2.67, abs=1e-6)
    assert rounded[1] == pytest.approx(1234567.9, rel=1e-7)
    special = one_column(spark, ["NaN", " Infinity", "-Infinity", "infinite", "n/a"], round_amount)
    assert str(special) == "[nan, inf, -inf, None, None]"


def test_exact_decimals_round_half_away_from_zero(spark):
    values = ["2.675", "-2.675", " 1.005 ", "1.00499999999", "12.5f", "1e3", "7", ".5"]
    got = one_column(spark, values, parse_decimal)
    assert [str(v) if v is not None else None for v in got] == ["2.68", "-2.68", "1.01", "1.00", None, None, "7.00", "0.50"]


def test_identifiers_are_trimmed_and_upper_cased(spark):
    assert one_column(spark, [" ab-12c ", None], normalize_identifier) == ["AB-12C", None]


def test_hit_time_adds_milliseconds_to_epoch_seconds(spark):
    df = spark.createDataFrame([(1546300800, 123), (1546300800, None), (2147483000, 5000)], "s int, ms int")
    got = [r[0] for r in df.select(hit_timestamp("s", "ms")).collect()]
    assert got[0] == dt.datetime(2019, 1, 1, 0, 0, 0, 123000)
    assert got[1] is None
    assert got[2] == dt.datetime(2038, 1, 19, 3, 3, 25)


@pytest.mark.parametrize(
    "utc, local",
    [
        (dt.datetime(2019, 3, 31, 0, 59, 59), dt.datetime(2019, 3, 31, 1, 59, 59)),
        (dt.datetime(2019, 3, 31, 1, 0, 0), dt.datetime(2019, 3, 31, 3, 0, 0)),
        (dt.datetime(2019, 10, 27, 0, 30), dt.datetime(2019, 10, 27, 2, 30)),
        (dt.datetime(2019, 10, 27, 1, 30), dt.datetime(2019, 10, 27, 2, 30)),
    ],
)
def test_amsterdam_wall_clock_follows_daylight_saving(spark, utc, local):
    df = spark.createDataFrame([(utc.replace(tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(utc_to_local("t")).first()[0] == local


@pytest.mark.parametrize(
    "utc, day",
    [(dt.datetime(2019, 1, 1, 23, 30), dt.date(2019, 1, 2)), (dt.datetime(2019, 6, 30, 22, 0), dt.date(2019, 7, 1))],
)
def test_local_date(spark, utc, day):
    df = spark.createDataFrame([(utc.replace(tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(local_date("t")).first()[0] == day


def test_week_starts_on_monday(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2023, 12, 31)]
    assert one_column(spark, days, week_start, "date") == [
        dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2023, 12, 25)
    ]


def test_keywords_ignore_case_and_spacing(spark):
    values = ["  Invoice  ", "BANK   link", "\t", None, "Straße"]
    assert one_column(spark, values, normalize_keyword) == ["invoice", "bank link", None, None, "straße"]


def test_word_sets_are_distinct_lower_case_words(spark):
    got = one_column(spark, ["Bank bank  LINK\tfeed", "", None], word_set)
    assert sorted(got[0]) == ["bank", "feed", "link"]
    assert got[1] == []
    assert got[2] is None
