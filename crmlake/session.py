"""Session settings the jobs rely on, and where they keep their tables.

Jobs run in UTC: time text is UTC and reports render local wall-clock time as
UTC-session timestamps. Published and intermediate tables go under the
shared folder the cluster names in ``spark.checkpoint.dir``, never under a
machine-local temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import zlib

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


# Settings every job relies on: UTC time, and adaptive execution, which picks
# broadcast joins from measured sizes and splits skewed join partitions (a hot
# or NULL key holding a large share of the rows) at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streams that must know every key they have seen keep that state on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job assumes."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs keep their tables under it.

    On a cluster the folder must be configured. A local session (tests, a
    laptop) that names none gets a fresh checkpoint folder of its own, which
    every later call of that session then finds again.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crmlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def source_label(source_dir: str) -> str:
    """Folder name for what is made from one source folder, different for each."""
    readable = re.sub(r"[^A-Za-z0-9._-]+", "_", source_dir.strip("/")) or "root"
    return f"{readable}-{zlib.crc32(source_dir.encode()):08x}"


def published_root(spark: SparkSession, source_dir: str) -> str:
    """Default folder for tables published from a source: each source has its own, so runs on others leave it alone."""
    return f"{shared_root(spark)}/published/{source_label(source_dir)}"
