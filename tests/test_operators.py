"""Table operators on small hand-built histories, odd rows included."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crmlake.operators import attach, clean_table, convert_types, latest_per_key, newest_first, rename_columns
from crmlake.plans import entities as E
from crmlake.plans.entities import snapshot
from crmlake.plans.reports import dedupe_hits

HISTORY = "id string, lastmodifieddate string, etlinserttime string, note string, isdeleted string, ingestionyear int, ingestionmonth int, ingestionday int"


def history(spark, rows):
    return spark.createDataFrame([(*r, 2024, 1, 1) for r in rows], HISTORY)


SPEC = E.EntitySpec(name="t", table="t", timestamps=("lastmodifieddate", "etlinserttime"), flags=("isdeleted",))


def winners(df):
    return {r["id"]: r["note"] for r in df.collect()}


def test_newer_version_loaded_earlier_wins(spark):
    rows = [
        ("a", "2024-01-05 00:00:00", "2024-01-06 00:00:00", "new", "false"),
        ("a", "2024-01-01 00:00:00", "2024-02-01 00:00:00", "old, loaded late", "false"),
    ]
    assert winners(snapshot(history(spark, rows), SPEC)) == {"a": "new"}


def test_equal_modified_times_take_the_later_load(spark):
    rows = [
        ("a", "2024-01-05 00:00:00", "2024-01-06 00:00:00", "first load", "false"),
        ("a", "2024-01-05 00:00:00", "2024-01-07 00:00:00", "second load", "false"),
    ]
    assert winners(snapshot(history(spark, rows), SPEC)) == {"a": "second load"}


def test_versions_are_not_blended_and_deleted_rows_stay(spark):
    rows = [
        ("a", "2024-01-05 00:00:00", "2024-01-06 00:00:00", None, "true"),
        ("a", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "filled", "false"),
    ]
    row = snapshot(history(spark, rows), SPEC).first()
    assert row["note"] is None and row["isdeleted"] is True


def test_unparsable_time_loses_and_null_ids_form_one_group(spark):
    rows = [
        ("a", "n/a", "2024-03-01 00:00:00", "junk time", "false"),
        ("a", "2020-01-01 00:00:00", "2020-01-02 00:00:00", "dated", "false"),
        (None, "2024-01-01 00:00:00", "2024-01-02 00:00:00", "x", "false"),
        (None, "2024-01-02 00:00:00", "2024-01-03 00:00:00", "y", "false"),
    ]
    assert winners(snapshot(history(spark, rows), SPEC)) == {"a": "dated", None: "y"}


def test_snapshot_drops_ingestion_columns_and_keeps_order(spark):
    out = snapshot(history(spark, [("a", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "n", "1")]), SPEC)
    assert out.columns == ["id", "lastmodifieddate", "etlinserttime", "note", "isdeleted"]
    assert dict(out.dtypes)["isdeleted"] == "boolean"


def test_web_activity_ids_merge_across_case_and_padding_but_accounts_do_not(spark):
    web = spark.createDataFrame(
        [
            ("a1", "2024-01-01 00:00:00", "2024-01-02 00:00:00", " page ", "false", "no", 2024, 1, 2),
            (" A1 ", "2024-01-03 00:00:00", "2024-01-04 00:00:00", "other", "false", "no", 2024, 1, 4),
        ],
        "id string, lastmodifieddate string, etlinserttime string, name string, isdeleted string, "
        "isprobablyaccountant__c string, ingestionyear int, ingestionmonth int, ingestionday int",
    )
    spec = E.EntitySpec(
        name="w", table="w", timestamps=("lastmodifieddate", "etlinserttime"),
        flags=("isdeleted", "isprobablyaccountant__c"), identifiers=("id",), trim_all=True,
    )
    rows = snapshot(web, spec).collect()
    assert [(r["id"], r["name"]) for r in rows] == [("A1", "other")]
    accounts = history(spark, [("a1", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "x", "0"),
                               ("A1", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "y", "0")])
    assert len(snapshot(accounts, SPEC).collect()) == 2


def test_hit_numbers_one_and_zero_one_are_the_same_hit(spark):
    cols = ["fullVisitorId", "userIdLong", "visitId", "visitStartTime", "hits_hitNumber", "totals_hits",
            "totals_pageviews", "totals_timeOnSite", "hits_eventInfo_eventValue", "hits_time"]
    rows = [
        ("v1", "u", "10", "1546300800", "1", "2", "2", None, None, "0"),
        ("v1", "u", "10", "1546300800", "01", "2", "2", None, None, "0"),
        ("v2", "u", "10", "1546300800", "1", "2", "2", None, None, "0"),
        ("v3", "u", "NaN", "1546300800", "1", "2", "2", None, None, "0"),
        ("v3", "u", "", "1546300800", "1", "2", "2", None, None, "0"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = dedupe_hits(df)
    keys = sorted((r["fullVisitorId"], r["visitId"], r["hits_hitNumber"]) for r in out.collect())
    assert keys == [("v1", 10, 1), ("v2", 10, 1), ("v3", None, 1)]


def test_renames_apply_in_order_and_skip_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, z int")
    assert rename_columns(df, {"a": "b", "b": "c", "missing": "x"}).columns == ["c", "z"]


def test_clean_table_trims_everything_and_passes_nested_columns(spark):
    df = spark.createDataFrame([(" a ", 5, ["x"])], "s string, n int, arr array<string>")
    out = clean_table(df, upper=["s"])
    assert out.dtypes == [("s", "string"), ("n", "string"), ("arr", "array<string>")]
    assert tuple(out.first()) == ("A", "5", ["x"])


def test_convert_types_parses_each_listed_column(spark):
    df = spark.createDataFrame([("3.9", "yes", "2024-01-01 00:00:00", "1.5", "x")], "i string, b string, t string, f string, keep string")
    out = convert_types(df, integer=["i"], boolean=["b"], timestamp=["t"], float=["f"])
    assert [t for _, t in out.dtypes] == ["int", "boolean", "timestamp", "float", "string"]
    assert out.first()["i"] == 3


def test_attach_refuses_duplicate_output_names(spark):
    facts = spark.createDataFrame([("k", "x")], "key string, name string")
    dim = spark.createDataFrame([("k", "n")], "id string, name string")
    with pytest.raises(ValueError):
        attach(facts, dim, "key", "id", {"name": "name"})
    assert attach(facts, dim, "key", "id", {"name": "owner"}).first()["owner"] == "n"


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.integers(0, 5)),
        min_size=1,
        max_size=25,
        unique_by=lambda r: (r[0], r[1], r[2]),
    )
)
def test_latest_per_key_is_one_row_per_key_idempotent_and_order_free(spark, rows):
    data = [(k, m, e, f"{k}-{m}-{e}") for k, m, e in rows]
    schema = "id string, m int, e int, tag string"
    order = newest_first("m", "e")
    first = latest_per_key(spark.createDataFrame(data, schema), ["id"], order)
    shuffled = list(data)
    random.Random(7).shuffle(shuffled)
    again = latest_per_key(spark.createDataFrame(shuffled, schema), ["id"], order)
    twice = latest_per_key(first, ["id"], order)
    expected = {}
    for k, m, e, tag in data:
        if k not in expected or (m, e) > expected[k][:2]:
            expected[k] = (m, e, tag)
    got = {r["id"]: r["tag"] for r in first.collect()}
    assert got == {k: v[2] for k, v in expected.items()}
    assert {r["id"]: r["tag"] for r in again.collect()} == got
    assert {r["id"]: r["tag"] for r in twice.collect()} == got


@pytest.mark.parametrize("width", [1, 2, 5, 1000])
def test_next_in_order_matches_a_plain_successor_across_buckets(spark, width):
    from crmlake.operators.sequence import next_in_order

    rng = random.Random(width)
    rows = []
    for key in ("a", "b", "c"):
        orders = rng.sample(range(0, 60), 25 if key == "a" else 6)
        for o in orders:
            rows.append((key, o, rng.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {(r["k"], r["o"]): (r["next_o"], r["next_v"]) for r in next_in_order(df, ["k"], "o", ["v"], width).collect()}
    expected = {}
    for key in ("a", "b", "c"):
        mine = sorted((o, v) for k, o, v in rows if k == key)
        for (o, _), nxt in zip(mine, mine[1:] + [(None, None)]):
            expected[(key, o)] = nxt
    assert got == expected


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_min_of_later_matches_brute_force(spark, width):
    from crmlake.operators.sequence import min_of_later

    rng = random.Random(width + 100)
    rows = [(k, o, rng.randint(0, 50)) for k in ("a", "b") for o in rng.sample(range(40), 15)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    got = {(r["k"], r["o"]): r["later_min"] for r in min_of_later(df, ["k"], "o", "v", width).collect()}
    expected = {
        (k, o): min((v2 for k2, o2, v2 in rows if k2 == k and o2 > o), default=None) for k, o, _ in rows
    }
    assert got == expected


def test_next_in_order_skips_missing_orders_and_groups_missing_keys(spark):
    from crmlake.operators.sequence import next_in_order

    rows = [(None, 1, "a"), (None, 9, "b"), ("k", None, "c"), ("k", 2, None), ("k", 8, "d")]
    found = next_in_order(spark.createDataFrame(rows, "k string, o int, v string"), ["k"], "o", ["v"], 3).collect()
    assert {r["v"]: (r["next_o"], r["next_v"]) for r in found} == {
        "a": (9, "b"), "b": (None, None), "c": (None, None), None: (8, "d"), "d": (None, None),
    }
