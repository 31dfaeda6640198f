"""Streaming jobs: arrival in several batches, and restarts from the checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from crmlake.plans import entities as E
from crmlake.plans import inputs
from crmlake.streaming import hits as streaming_hits
from crmlake.streaming import snapshots as streaming_snapshots

KEY = ["id", "lastmodifieddate", "etlinserttime"]


def _rows(df, cols):
    return sorted(map(tuple, df.select(cols).collect()), key=str)


def split_copy(spark, source_dir, table, parts):
    """A raw table cut into ``parts`` disjoint pieces that arrive one after another."""
    raw = spark.read.parquet(f"{source_dir}/{table}.parquet").withColumn("__part", F.abs(F.xxhash64("etlinserttime", "id")) % parts)
    return [raw.where(F.col("__part") == i).drop("__part") for i in range(parts)]


def test_case_snapshot_stream_with_restart_equals_batch(spark, small_dir, scratch):
    folder = f"{scratch}/incoming/object_case"
    pieces = split_copy(spark, small_dir, "object_case", 3)
    tables, checkpoint = f"{scratch}/tables", f"{scratch}/checkpoint"
    for i, piece in enumerate(pieces):
        piece.write.parquet(f"{folder}/arrival={i}")
        result = streaming_snapshots.run_to_end(spark, folder, E.CASES, tables, checkpoint)
    batch = inputs.current(spark, small_dir, E.CASES)
    assert _rows(result, KEY) == _rows(batch, KEY)
    # A restart with nothing new changes nothing.
    again = streaming_snapshots.run_to_end(spark, folder, E.CASES, tables, checkpoint)
    assert _rows(again, KEY) == _rows(batch, KEY)


def test_a_column_of_a_later_file_reaches_the_streamed_snapshot(spark, small_dir, scratch):
    folder = f"{scratch}/incoming/object_case"
    old, new = split_copy(spark, small_dir, "object_case", 2)
    old.write.parquet(f"{folder}/arrival=0")
    new.withColumn("added_later", F.lit("x")).write.parquet(f"{folder}/arrival=1")
    for _ in range(2):  # the second time nothing has arrived
        result = streaming_snapshots.run_to_end(spark, folder, E.CASES, f"{scratch}/tables", f"{scratch}/checkpoint")
        assert "added_later" in result.columns
        assert result.where("added_later = 'x'").count() > 0
    assert _rows(result, KEY) == _rows(inputs.current(spark, small_dir, E.CASES), KEY)


def test_hourly_counts_count_each_hit_once_whatever_the_batches(spark, small_dir):
    got = {r["hour_start"]: r["hits"] for r in streaming_hits.streaming_hits_hourly(spark, small_dir, run="hourly-test").collect()}
    expected = {
        r["hour_start"]: r["hits"]
        for r in streaming_hits.hourly_counts(inputs.deduped_hits(spark, small_dir)).collect()
    }
    assert got == expected
    again = {r["hour_start"]: r["hits"] for r in streaming_hits.streaming_hits_hourly(spark, small_dir, run="hourly-test").collect()}
    assert again == expected


def test_clickstream_stream_neither_loses_nor_repeats_rows(spark, small_dir):
    first = streaming_hits.streaming_community_hits(spark, small_dir, run="clicks-test")
    n = first.count()
    assert n == inputs.clickstream_rows(spark, small_dir).count()
    assert streaming_hits.streaming_community_hits(spark, small_dir, run="clicks-test").count() == n
