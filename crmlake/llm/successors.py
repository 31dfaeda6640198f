"""Each document with the text of the next one, by ranges of ids."""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.llm.storage import shuffle_partitions


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next greater id; the greatest id is followed by the smallest.

    Rows are dealt into ranges of ids. The first rows of a range are copied
    into the range before it, so that each range finds its successors alone.
    Rows that share an id follow one another in the order of their texts; one
    without an id comes first. An empty table stays empty.
    """
    least = F.lit(-(1 << 63))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(id_col).cast("long"), least).alias("id"))
    if keyed.isEmpty():
        return keyed.select("doc_id", "text", F.col("text").alias("next_text"))
    # Doubles only choose the ranges: long ids that are equal as doubles fall into one.
    parts = 4 * shuffle_partitions(docs)
    keyed = keyed.withColumn("rough", F.col("id").cast("double"))
    ranges = QuantileDiscretizer(numBuckets=parts, inputCol="rough", outputCol="range", relativeError=0.25 / parts).fit(keyed.select("rough"))
    # At most one row per range, so these joins and the window see a few hundred rows.
    heads = ranges.transform(keyed.select("id", "rough")).groupBy("range").agg(F.min("id").alias("head"))
    order = Window.orderBy("range")
    wrap = F.max("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("head", F.coalesce(F.lag("range").over(order), wrap).alias("before"))
    own = F.struct("range", F.lit(0).alias("copy"))
    copy = F.when(F.col("head").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(1).alias("copy")))
    placed = ranges.transform(keyed).join(F.broadcast(heads), F.col("id") == F.col("head"), "left")
    placed = placed.select("doc_id", "id", "text", F.explode(F.array_compact(F.array(own, copy))).alias("at"))
    following = Window.partitionBy("at.range").orderBy("at.copy", "id", "text")
    return placed.withColumn("next_text", F.lead("text").over(following)).where("at.copy = 0").select("doc_id", "text", "next_text")
