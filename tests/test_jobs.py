"""Publishing, schema drift, the scheduled refresh and incremental upserts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from crmlake.plans import entities as E
from crmlake.plans import history, jobs, snapshots
from crmlake.plans.entities import snapshot
from crmlake.plans.reports import SUPPORT_CASE_COLUMNS
from crmlake.sources.tables import publish, read_history, refuse_input_destination


TIMES = {"createddate", "closeddate", "date_time_reopened__c", "date_time_answered__c"}


def parquet_files(path):
    return sorted(glob.glob(os.path.join(path, "*.parquet")))


def test_overwrite_replaces_files_and_counts(spark, scratch):
    dest = f"{scratch}/table"
    publish(spark.range(100), dest, files=10)
    assert len(parquet_files(dest)) == 10
    publish(spark.range(5), dest, files=1)
    assert len(parquet_files(dest)) == 1
    assert spark.read.parquet(dest).count() == 5


def test_destination_overlapping_an_input_is_refused(scratch):
    with pytest.raises(ValueError):
        refuse_input_destination(f"{scratch}/raw/object_case.parquet", [f"{scratch}/raw/object_case.parquet"])
    with pytest.raises(ValueError):
        refuse_input_destination(f"{scratch}/raw", [f"file://{scratch}/raw/object_case.parquet"])
    refuse_input_destination(f"{scratch}/out/snapshot_cases", [f"{scratch}/raw/object_case.parquet"])


def test_a_later_file_may_add_a_column(spark, scratch):
    folder = f"{scratch}/object_case.parquet"
    old = "id string, lastmodifieddate string, etlinserttime string, ingestionyear int, ingestionmonth int, ingestionday int"
    spark.createDataFrame([("a", "2024-01-01 00:00:00", "2024-01-02 00:00:00", 2024, 1, 2)], old).write.parquet(f"{folder}/part=1")
    spark.createDataFrame(
        [("b", "2024-02-01 00:00:00", "2024-02-02 00:00:00", "new", 2024, 2, 2)],
        "id string, lastmodifieddate string, etlinserttime string, extra string, ingestionyear int, ingestionmonth int, ingestionday int",
    ).write.parquet(f"{folder}/part=2")
    spec = E.EntitySpec(name="x", table="object_case", timestamps=("lastmodifieddate", "etlinserttime"))
    rows = {r["id"]: r["extra"] for r in snapshot(read_history(spark, folder), spec).collect()}
    assert rows == {"a": None, "b": "new"}


def test_refresh_publishes_every_table_once_and_reruns_identically(spark, small_dir, scratch):
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_all(spark, small_dir, scratch).collect()}
    expected_names = [s.name for s in E.CRM_ENTITIES] + ["support_cases", "community_hits"]
    assert sorted(counts) == sorted(expected_names)
    for name in expected_names:
        assert spark.read.parquet(f"{scratch}/{name}").count() == counts[name]
    assert counts["support_cases"] == counts["snapshot_cases"]
    assert len(parquet_files(f"{scratch}/community_hits")) <= jobs.CLICKSTREAM_FILES
    first = spark.read.parquet(f"{scratch}/support_cases").collect()
    again = {r["table_name"]: r["row_count"] for r in jobs.refresh_all(spark, small_dir, scratch).collect()}
    assert again == counts
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/support_cases").collect()), key=str) == sorted(
        map(tuple, first), key=str
    )


def test_refresh_refuses_to_publish_into_its_raw_folder(spark, small_dir, scratch):
    raw = f"{scratch}/raw"
    for table in ("object_case", "web_hits"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{raw}/{table}.parquet")
    for destination in (raw, f"{raw}/published", f"{raw}/object_case.parquet/.."):
        with pytest.raises(ValueError):
            jobs.refresh_all(spark, raw, destination_root=destination)
    assert sorted(os.listdir(raw)) == ["object_case.parquet", "web_hits.parquet"]


def test_incremental_merge_equals_full_rebuild_and_is_idempotent(spark, small_dir, scratch):
    merged = history.run_incremental_case_snapshot(spark, small_dir, scratch)
    full = snapshots.build_snapshot(spark, small_dir, E.CASES)
    key = ["id", "lastmodifieddate", "etlinserttime"]
    assert sorted(map(tuple, merged.select(key).collect()), key=str) == sorted(map(tuple, full.select(key).collect()), key=str)
    raw = spark.read.parquet(f"{small_dir}/object_case.parquet")
    again = history.merge_increment(merged, raw, E.CASES)
    assert again.count() == merged.count()
    assert again.select(key).exceptAll(merged.select(key)).isEmpty()


def test_support_cases_keep_unmatched_owners_and_open_cases(spark):
    from crmlake.plans.reports import support_cases

    case_columns = [src for src, _ in SUPPORT_CASE_COLUMNS]
    base = {c: None for c in case_columns}
    rows = [
        dict(base, id="c1", ownerid="u1", recordtypeid="r1", createddate=dt.datetime(2019, 3, 31, 1, 0, tzinfo=dt.timezone.utc)),
        dict(base, id="c2", ownerid="nobody", recordtypeid=None, createddate=dt.datetime(2019, 1, 1, 23, 30, tzinfo=dt.timezone.utc),
             closeddate=dt.datetime(2019, 10, 27, 1, 30, tzinfo=dt.timezone.utc)),
    ]
    schema = ", ".join(
        f"{c} {'timestamp' if c in TIMES else 'boolean' if c == 'x2nd_line_help__c' else 'int' if c == 'number_of_times_reopened__c' else 'string'}"
        for c in case_columns
    )
    cases = spark.createDataFrame([tuple(r[c] for c in case_columns) for r in rows], schema)
    users = spark.createDataFrame([("u1", "Ann Owner", "ann")], "id string, name string, alias string")
    record_types = spark.createDataFrame([("r1", "Support")], "id string, name string")
    out = {r["caseid"]: r for r in support_cases(cases, users, record_types).collect()}
    assert (out["c1"]["case_owner"], out["c1"]["case_record_type"]) == ("Ann Owner", "Support")
    assert out["c1"]["opened_date"] == dt.datetime(2019, 3, 31, 3, 0)
    assert out["c1"]["closed_date"] is None and out["c1"]["closed_datetime"] is None
    assert out["c2"]["case_owner"] is None and out["c2"]["case_owner_alias"] is None
    assert out["c2"]["opened_datetime"] == dt.date(2019, 1, 2)
    assert out["c2"]["closed_date"] == dt.datetime(2019, 10, 27, 2, 30)


def test_clickstream_goes_to_about_ten_files_however_many_come_in(spark, small_dir, scratch):
    for table in ("web_hits", "product_users", "object_user"):
        raw = spark.read.parquet(f"{small_dir}/{table}.parquet")
        raw.repartition(12 if table == "web_hits" else 1).write.parquet(f"{scratch}/raw/{table}.parquet")
    jobs.community_hits(spark, f"{scratch}/raw", f"{scratch}/out")
    assert len(parquet_files(f"{scratch}/out/community_hits")) == 10


def test_results_of_one_source_survive_a_run_on_another(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/object_topic.parquet").limit(5).write.parquet(f"{scratch}/object_topic.parquet")
    first = snapshots.snapshot_topics(spark, small_dir)
    n = first.count()
    assert snapshots.snapshot_topics(spark, scratch).count() <= 5
    assert first.count() == n > 5


def test_specs_type_long_double_and_date_columns(spark):
    # Made-up rows of an extract.
    rows = [("a", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "3000000000", "1.25", "2024-05-01", 1, 1, 1), ("b", None, None, "x", "x", "x", 1, 1, 1)]
    raw = spark.createDataFrame(rows, "id string, lastmodifieddate string, etlinserttime string, n string, x string, d string, ingestionyear int, ingestionmonth int, ingestionday int")
    got = snapshot(raw, E.EntitySpec(name="x", table="x", longs=("n",), doubles=("x",), dates=("d",)))
    assert {r["id"]: (r["n"], r["x"], str(r["d"])) for r in got.collect()} == {"a": (3_000_000_000, 1.25, "2024-05-01"), "b": (None, None, "None")}
