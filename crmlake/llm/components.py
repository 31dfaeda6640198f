"""Connected components of a link table by alternating large-star and small-star.

Every round is an aggregation per node, which Spark combines before its
shuffle, and a join, which adaptive execution splits where one node has most
of the links (Kiveris et al., 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.storage import keep


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step on links (``high`` > ``low``)."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high").where(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return small.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` holds pairs of long ids in its first two columns, in any order;
    pairs with a NULL or of a node with itself are ignored. Returns ``node``
    and ``component``, without the components' smallest nodes themselves.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = keep(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = found
        links = keep(_stars(links))
