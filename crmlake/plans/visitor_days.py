"""Unique visitors of any range of days, from one stored summary per day.

A summary is a HyperLogLog sketch of some KB. Sketches merge without loss, so a
range of days, or a day with hits that came late, never needs the hits that were
counted before. The expected error is under 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.time import REPORTING_ZONE, hit_timestamp, local_date
from crmlake.plans.inputs import raw_hits
from crmlake.plans.reports import typed_hits
from crmlake.session import published_root
from crmlake.sources.tables import publish, read_published, refuse_input_destination

SKETCH_BITS = 14


def visitor_days(raw: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """One sketch of the visitors of each local day."""
    hits = typed_hits(raw).select(local_date(hit_timestamp("visitStartTime", "hits_time"), zone).alias("day"), "fullVisitorId")
    return hits.where("day is not null").groupBy("day").agg(F.hll_sketch_agg("fullVisitorId", SKETCH_BITS).alias("visitors"))


def with_late_hits(stored: DataFrame, raw: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Stored summaries with further hits added, whatever their day. Hits that were counted before change nothing."""
    return stored.union(visitor_days(raw, zone)).groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors"))


def visitors_between(stored: DataFrame, first, last) -> DataFrame:
    """One row with the number of distinct visitors from the first to the last day."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    return stored.where(F.col("day").between(F.lit(first), F.lit(last))).agg(F.coalesce(merged, F.lit(0)).cast("long").alias("visitors"))


def rolling_unique_visitors(stored: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Distinct visitors of each day and the days before it, for ranges of several lengths.

    Each summary is sent to the days whose ranges it is in; there is one row
    for every day from the first to the last, without hits as well.
    """
    ends = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    every = ends.select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(None).cast("int").alias("age"), F.lit(None).cast("binary").alias("visitors"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1)))
    sent = stored.select("day", ages.alias("age"), "visitors").select(F.date_add("day", F.col("age")).alias("day"), "age", "visitors")
    merged = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("visitors")))), F.lit(0)).cast("long").alias(f"visitors_{days}d")
        for days in ranges
    ]
    return every.union(sent).groupBy("day").agg(*merged, F.count_if(F.col("age").isNull()).alias("within")).where("within > 0").drop("within")


def run_rolling_unique_visitors(spark: SparkSession, source_dir: str, destination_root: str | None = None) -> DataFrame:
    """Publish the summary of each day, then count from that table alone."""
    hits = raw_hits(spark, source_dir)
    path = f"{destination_root or published_root(spark, source_dir)}/visitor_days"
    refuse_input_destination(path, [source_dir])
    publish(visitor_days(hits), path)
    return rolling_unique_visitors(read_published(spark, path))
