"""Pick one row per key: the newest version of a record, or one copy of a hit.

Both are a ``row_number`` filtered to 1. Catalyst turns that filter into a
partial ``WindowGroupLimit`` that runs before the shuffle, so each map task
sends at most one row per key. A hot key (the NULL id, or one record with a
third of all versions) is thus cut down map-side and never floods one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions._util import as_column

_RANK = "__version_rank"


def newest_first(*cols) -> list[Column]:
    """Descending order with NULL last, for version columns."""
    return [as_column(c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the whole first row per key under ``order``.

    NULL keys form one group. Rows tied on every order column are resolved
    arbitrarily, as any one of them is a correct answer.
    """
    window = Window.partitionBy(*[as_column(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], tie_break: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key; which duplicate survives is arbitrary.

    With ``tie_break`` the first row under that order is kept instead.
    """
    if tie_break:
        return latest_per_key(df, keys, tie_break)
    return df.dropDuplicates(list(keys))
