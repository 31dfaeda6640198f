"""Streaming reads of raw tables and versioned result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.session import shared_root, source_label
from crmlake.sources.tables import read_history

VERSION_COLUMN = "batch"


def stream_folders(spark: SparkSession, name: str, source_dir: str, run: str | None) -> tuple[str, str]:
    """Where a stream keeps its tables and its checkpoint; each source, or named run, has its own."""
    base = f"{shared_root(spark)}/streams/{name}/{run or source_label(source_dir)}"
    return f"{base}/tables", f"{base}/checkpoint"


def stream_table(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a Parquet folder (or single file) as a stream with the merged schema of its current files.

    A folder is streamed as it is, partition folders included. A single
    file is given to the file source as a one-name glob, which it accepts.
    """
    current = read_history(spark, path)
    reader = spark.readStream.schema(current.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = current.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")):
        head, _, last = path.rstrip("/").rpartition("/")
        return reader.parquet(f"{head}/{{{last}}}")
    return reader.parquet(path)


def version_path(root: str, batch_id: int) -> str:
    """Folder of one version of a streamed table."""
    return f"{root}/{VERSION_COLUMN}={batch_id:012d}"


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version under ``root``."""
    newest = spark.read.parquet(root).agg(F.max(VERSION_COLUMN)).first()[0]
    return spark.read.parquet(version_path(root, newest))
