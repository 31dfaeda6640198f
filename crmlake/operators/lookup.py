"""Attach columns of a keyed table to a fact table by one equality key.

This is the join behind case owners, record types, accounts and contacts, and
behind hit-to-user resolution. Only the key and the wanted columns of the
lookup side are selected, so the scan of that side reads nothing else.

No broadcast hint is given: adaptive execution measures the lookup side at
run time and broadcasts it only when it is under
``spark.sql.autoBroadcastJoinThreshold``, falling back to a sort-merge join
(with skew splitting for hot keys) beyond that.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__lookup_key"


def attach(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    columns: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup`` on ``fact_key == lookup_key`` and add renamed columns.

    ``columns`` maps lookup column names to output names. An output name that
    already exists in ``facts`` is rejected rather than silently duplicated.
    NULL keys never match; duplicate lookup keys multiply fact rows.
    """
    existing = {c.lower() for c in facts.columns}
    clashes = [target for target in columns.values() if target.lower() in existing]
    if clashes:
        raise ValueError(f"lookup would duplicate existing columns: {clashes}")
    side = lookup.select(
        F.col(f"`{lookup_key}`").alias(_KEY),
        *[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()],
    )
    joined = facts.join(side, F.col(f"`{fact_key}`") == side[_KEY], how)
    return joined.drop(_KEY)
