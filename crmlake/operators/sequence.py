"""Successor of each row within its key, without one task per key.

``lead()`` over ``Window.partitionBy(key)`` puts every row of a key in one
task, so a record or visit holding a third of all rows becomes one straggler.
Here rows are partitioned by key and a bucket of the ordering value, and
``lead()`` answers inside the bucket. Only the first and last rows of the
buckets meet per key, where the row after a bucket's last is the next one's first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    bucket_width: int,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``<prefix><column>`` for ``values`` taken from the next row of the same key.

    ``order`` is a numeric column, unique within a key; rows with a NULL
    order get no successor, NULL key parts count as equal. ``bucket_width``
    is in units of ``order`` and should hold many rows of a busy key.
    """
    carried = [order, *values]
    row = F.struct(*carried)
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    inside = Window.partitionBy(*keys, "__bucket").orderBy(order)
    linked = df.withColumn("__bucket", bucket).select(
        "*", F.lead(row).over(inside).alias("__next"), F.lag(order).over(inside).isNull().alias("__first")
    )
    middle = F.col("__next").isNotNull() & ~F.col("__first")
    borders = Window.partitionBy(*keys, F.when(middle, F.col("__bucket"))).orderBy(order)
    following = F.when(F.col(order).isNotNull(), F.coalesce("__next", F.lead(row).over(borders)))
    return linked.withColumn("__next", following).select(
        *df.columns, *[F.col(f"__next.{c}").alias(f"{prefix}{c}") for c in carried]
    )


def min_of_later(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    bucket_width: int,
    name: str = "later_min",
) -> DataFrame:
    """Add ``name``: the smallest ``value`` among rows of the same key with a greater ``order``.

    ``order`` is numeric and unique within a key. Within a bucket a running
    minimum over the following rows answers. The first row of each bucket
    carries the bucket's minimum; only these rows meet per key, and pass what
    the later buckets hold on to their own bucket. ``df`` is read once.
    """
    later_rows = (1, Window.unboundedFollowing)
    bucket = [*keys, "__bucket"]
    inside = Window.partitionBy(*bucket).orderBy(order)
    running = df.withColumn("__bucket", F.floor(F.col(order) / F.lit(bucket_width))).select(
        "*",
        F.min(value).over(inside.rowsBetween(*later_rows)).alias("__inside"),
        F.when(F.lag(order).over(inside).isNull(), F.struct(
            F.min(value).over(inside.rowsBetween(0, Window.unboundedFollowing)).alias("lowest")
        )).alias("__first"),
    )
    firsts = Window.partitionBy(*keys, F.when(F.col("__first").isNull(), F.col("__bucket"))).orderBy(order)
    later = running.withColumn("__later", F.min("__first.lowest").over(firsts.rowsBetween(*later_rows)))
    passed_on = F.min("__later").over(Window.partitionBy(*bucket))
    return later.select(*df.columns, F.least("__inside", passed_on).alias(name))
