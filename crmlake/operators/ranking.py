"""Top-n rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, with their 1-based rank.

    ``order`` must break all ties for the ranks to be deterministic. The
    ``rank <= n`` filter becomes a partial window group limit before the
    shuffle, so no task ever holds more than ``n`` rows of a group per input
    partition.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= n)
