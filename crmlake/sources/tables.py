"""Reading raw extracts and publishing tables.

Raw histories are read with schema merging, because later extract files add
columns (new survey questions, for example); rows from older files get NULL
there. A column whose type differs between files fails the read, which is
the right outcome: the history is inconsistent and must be looked at.

Publishing replaces a dataset with Parquet. The number of files is a choice:
by default Spark writes one file per task, which scales with the data; a
fixed count (one file, ten files) is available for consumers that want it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source_dir: str, table: str) -> str:
    """Location of a raw table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read every version of an object, merging the schemas of all files."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_raw(spark: SparkSession, source_dir: str, table: str, merge_schema: bool = True) -> DataFrame:
    """Read a raw table of a source folder by name."""
    path = table_path(source_dir, table)
    return read_history(spark, path) if merge_schema else spark.read.parquet(path)


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole table registered in the session catalog, with the columns it declares."""
    return spark.table(f"{database}.{table}")


def read_catalog_history(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read every version of an object by table name, merging the schemas of all files.

    A catalog keeps the columns it was told when the table was registered, and
    later extract files may have more. So a Parquet table is read from its
    folder. Declared columns that no file has are NULL. Other tables and views
    are read as declared. Partitions are those of the folder's layout; ones
    registered at other places are not read.
    """
    declared = read_catalog_table(spark, database, table)
    described = _describe(spark, database, table)
    storage = " ".join(described.get(key, "") for key in ("Provider", "InputFormat")).lower()
    if "parquet" not in storage or "Location" not in described:
        return declared
    merged = read_history(spark, described["Location"])
    found = {name.lower() for name in merged.columns}
    absent = [field for field in declared.schema if field.name.lower() not in found]
    return merged.withColumns({field.name: F.lit(None).cast(field.dataType) for field in absent})


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`publish`."""
    return spark.read.parquet(path)


def _norm(path: str) -> str:
    stripped = path.split("://", 1)[-1] if "://" in path else path
    stripped = stripped[len("file:"):] if stripped.startswith("file:") else stripped
    return os.path.normpath(stripped)


def refuse_input_destination(destination: str, inputs: Iterable[str]) -> None:
    """Raise if a destination overlaps an input.

    Overwriting Parquet deletes before it writes, so publishing over (or
    inside, or around) a table or folder that the same plan reads would
    destroy or pollute it. Jobs pass their whole raw folder as an input.
    """
    dest = _norm(destination)
    for source in inputs:
        src = _norm(source)
        if dest == src or dest.startswith(src + os.sep) or src.startswith(dest + os.sep):
            raise ValueError(f"destination {destination!r} overlaps input {source!r}")


def publish(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the dataset at ``path`` with the rows of ``df`` as Parquet.

    ``files`` spreads rows round-robin over that many files; ``None`` keeps
    the plan's own partitioning, which is what scales.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)


def publish_catalog_table(df: DataFrame, database: str, table: str, files: int | None = None) -> None:
    """Replace a catalog table with the rows of ``df`` as Parquet; ``files`` as in :func:`publish`.

    A single file is written by a single task. All tasks first write the rows
    as a passing table of compressed columns, so that this task reads those
    and not every row as it is shuffled, which is several times as much.
    """
    name = f"{database}.{table}"
    if files != 1:
        out = df.repartition(files) if files else df
        out.write.format("parquet").mode("overwrite").saveAsTable(name)
        return
    spark, parts = df.sparkSession, f"{name}_parts_{uuid.uuid4().hex}"
    try:
        df.write.format("parquet").option("compression", "zstd").saveAsTable(parts)
        spark.table(parts).coalesce(1).write.format("parquet").mode("overwrite").saveAsTable(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {parts}")


def _describe(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    """What the catalog says of a table behind its columns: provider, location and so on."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{table}").collect()
    start = max(k for k, row in enumerate(rows) if row["col_name"].startswith("# Detailed"))
    return {row["col_name"]: row["data_type"] for row in rows[start:]}


def refuse_input_table(spark: SparkSession, database: str, table: str, inputs: Iterable[tuple[str, str]]) -> None:
    """Raise if a catalog table to be replaced is one of the inputs, by name or by place."""
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}"
    for source in inputs:
        if (database.lower(), table.lower()) == tuple(part.lower() for part in source):
            raise ValueError(f"destination {database}.{table} is an input")
        location = _describe(spark, *source).get("Location")
        if location:
            refuse_input_destination(folder, [location])
