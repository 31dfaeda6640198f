"""Sketch-based estimates for the clickstream, with bounded error.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries; both merge partial sketches across tasks, so no group is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.text import normalize_keyword
from crmlake.functions.time import REPORTING_ZONE, hit_timestamp, instant_day, local_date, month_start
from crmlake.plans.inputs import deduped_hits, raw_hits
from crmlake.plans.reports import typed_hits

# Relative standard deviation of the distinct-visitor sketch; 1% keeps the
# estimate well inside a 5% error bound.
VISITOR_RSD = 0.01
# Rank accuracy of the quantile summary: relative error 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_visitors(raw: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Estimated distinct visitors per local day, over all raw hits."""
    hits = typed_hits(raw).select(
        local_date(hit_timestamp("visitStartTime", "hits_time"), zone).alias("day"), "fullVisitorId"
    )
    return (
        hits.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("fullVisitorId", VISITOR_RSD).alias("visitors"))
    )


def approx_time_on_site_quantiles(hits: DataFrame) -> DataFrame:
    """Visits and estimated median and 90th-percentile time on site per UTC month."""
    visits = (
        hits.where(F.col("visitId").isNotNull() & F.col("visitStartTime").isNotNull())
        .groupBy("fullVisitorId", "visitId")
        .agg(F.min("visitStartTime").alias("start"), F.max("totals_timeOnSite").alias("seconds"))
        .where(F.col("seconds").isNotNull())
    )
    month = month_start(instant_day(F.timestamp_seconds(F.col("start").cast("bigint"))))
    quantiles = F.percentile_approx("seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        visits.groupBy(month.alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"), quantiles.alias("q"))
        .select("month", "visits", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def top_search_keywords(hits: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most searched normalised keywords.

    Counts are exact: a per-keyword count is combined map-side and the global
    top-n is taken per partition before merging, so the bound of the
    stated error bound is met with zero error at no extra cost.
    """
    counts = (
        hits.select(normalize_keyword("hits_page_searchKeyword").alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    top = counts.orderBy(F.col("searches").desc(), F.col("keyword").asc()).limit(n)
    # The window runs over the n surviving rows only.
    order = Window.orderBy(F.col("searches").desc(), F.col("keyword").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "keyword", "searches")


def run_approx_daily_unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_unique_visitors(raw_hits(spark, source_dir))


def run_approx_time_on_site_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_time_on_site_quantiles(deduped_hits(spark, source_dir))


def run_approx_top_search_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_search_keywords(deduped_hits(spark, source_dir))
