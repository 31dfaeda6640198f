"""Cutting lineage between the steps of an operator.

A step that later steps read more than once, or that a loop builds on, is
written to the shared folder of ``spark.checkpoint.dir``, so that a lost
executor costs a read and not a recomputation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crmlake.session import ensure_checkpoint_dir


def keep(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
