"""Publishing jobs over a folder of raw tables.

The scheduled refresh publishes every CRM snapshot, then builds the
support-case report from the snapshots it has just written (not from the raw
history again) and the clickstream table from the published user snapshot.
Each table is built once per run. Overwriting is not atomic, so a destination
that overlaps any raw input is refused before anything is written; a rerun
after a stop simply rebuilds every table from the same inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crmlake.plans import entities as E
from crmlake.plans.entities import EntitySpec, snapshot
from crmlake.plans.reports import community_hits as build_community_hits
from crmlake.plans.reports import dedupe_hits as build_dedupe_hits
from crmlake.plans.reports import support_cases as build_support_cases
from crmlake.plans.reports import support_cases_enriched as build_support_cases_enriched
from crmlake.plans.snapshots import build_snapshot, publish_snapshot
from crmlake.session import prepare, published_root
from crmlake.sources.tables import (
    publish,
    publish_catalog_table,
    read_catalog_history,
    read_catalog_table,
    read_published,
    read_raw,
    refuse_input_destination,
    refuse_input_table,
)

HITS_TABLE = "web_hits"
PRODUCT_USERS_TABLE = "product_users"
# Consumers of the clickstream table expect about this many files.
CLICKSTREAM_FILES = 10


def _publish_counted(df: DataFrame, path: str, files: int | None = None) -> int:
    """Publish ``df`` and return its row count, measured during the write."""
    observation = Observation()
    publish(df.observe(observation, F.count(F.lit(1)).alias("rows")), path, files)
    return int(observation.get["rows"])


def support_cases(spark: SparkSession, source_dir: str, destination_root: str | None = None) -> DataFrame:
    """Publish the case, user and record-type snapshots, then the support-case report."""
    prepare(spark)
    root = destination_root or published_root(spark, source_dir)
    refuse_input_destination(root, [source_dir])
    published = {
        spec.name: publish_snapshot(spark, source_dir, spec, f"{root}/{spec.name}")
        for spec in (E.CASES, E.USERS, E.RECORD_TYPES)
    }
    report = build_support_cases(
        published[E.CASES.name], published[E.USERS.name], published[E.RECORD_TYPES.name]
    )
    dest = f"{root}/support_cases"
    publish(report, dest)
    return read_published(spark, dest)


def support_cases_enriched(spark: SparkSession, source_dir: str, destination_root: str | None = None) -> DataFrame:
    """Publish the support-case report with its account and contact columns."""
    prepare(spark)
    root = destination_root or published_root(spark, source_dir)
    snaps = {spec.name: build_snapshot(spark, source_dir, spec)
             for spec in (E.CASES, E.USERS, E.RECORD_TYPES, E.ACCOUNTS, E.CONTACTS)}
    report = build_support_cases_enriched(
        snaps[E.CASES.name], snaps[E.USERS.name], snaps[E.RECORD_TYPES.name],
        snaps[E.ACCOUNTS.name], snaps[E.CONTACTS.name],
    )
    dest = f"{root}/support_cases_enriched"
    refuse_input_destination(dest, [source_dir])
    publish(report, dest)
    return read_published(spark, dest)


def dedupe_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed raw hits, one row per hit key."""
    prepare(spark)
    return build_dedupe_hits(read_raw(spark, source_dir, HITS_TABLE, merge_schema=False))


def community_hits_frame(spark: SparkSession, source_dir: str, users: DataFrame | None = None) -> DataFrame:
    """The clickstream table as a lazy DataFrame."""
    prepare(spark)
    hits = read_raw(spark, source_dir, HITS_TABLE, merge_schema=False)
    product_users = read_raw(spark, source_dir, PRODUCT_USERS_TABLE, merge_schema=False)
    users = users if users is not None else build_snapshot(spark, source_dir, E.USERS)
    return build_community_hits(hits, users, product_users)


def community_hits(
    spark: SparkSession, source_dir: str, destination_root: str | None = None, files: int | None = CLICKSTREAM_FILES
) -> DataFrame:
    """Publish the deduplicated, timed and identified clickstream table.

    It is spread over ``files`` files; None keeps the plan's own partitioning.
    """
    root = destination_root or published_root(spark, source_dir)
    dest = f"{root}/community_hits"
    refuse_input_destination(dest, [source_dir])
    publish(community_hits_frame(spark, source_dir), dest, files)
    return read_published(spark, dest)


def _refresh(
    specs: Sequence[EntitySpec],
    read: Callable[[str], DataFrame],
    write: Callable[[DataFrame, str, bool], tuple],
    published: Callable[[str], DataFrame],
    parallel_tables: int,
) -> list[tuple]:
    """Publish every snapshot, then both reports from what was written; what ``write`` says of each table.

    The snapshots are independent, so up to ``parallel_tables`` of them are
    published at once from driver threads; Spark runs their jobs side by
    side, which keeps a large cluster busy while small tables finish. The
    reports start only after every snapshot has been written. ``write`` takes
    the rows, the table's name and whether it is the clickstream table.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        done = list(pool.map(lambda spec: write(snapshot(read(spec.table), spec), spec.name, False), specs))
    users = published(E.USERS.name)
    report = build_support_cases(published(E.CASES.name), users, published(E.RECORD_TYPES.name))
    done.append(write(report, "support_cases", False))
    clicks = build_community_hits(read(HITS_TABLE), users, read(PRODUCT_USERS_TABLE))
    done.append(write(clicks, "community_hits", True))
    return done


def refresh_all(spark: SparkSession, source_dir: str, destination_root: str | None = None,
                parallel_tables: int = 6, clickstream_files: int | None = CLICKSTREAM_FILES) -> DataFrame:
    """The scheduled run on a folder: every snapshot, then both reports.

    Returns one row per published table with the number of rows written.
    """
    prepare(spark)
    root = destination_root or published_root(spark, source_dir)
    # The raw folder is an input as a whole: nothing is published into it.
    refuse_input_destination(root, [source_dir])

    def write(df: DataFrame, name: str, clickstream: bool) -> tuple[str, int]:
        return name, _publish_counted(df, f"{root}/{name}", clickstream_files if clickstream else None)

    counts = _refresh(
        E.CRM_ENTITIES, lambda table: read_raw(spark, source_dir, table), write,
        lambda name: read_published(spark, f"{root}/{name}"), parallel_tables,
    )
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Every raw table that the run on catalog tables reads.
CATALOG_INPUTS = (*(spec.table for spec in E.ALL_ENTITIES), HITS_TABLE, PRODUCT_USERS_TABLE)


def refresh_from_catalog(
    spark: SparkSession, raw_database: str, domain_database: str, input_names: Mapping[str, str] | None = None,
    parallel_tables: int = 6, crm_files: int | None = 1, clickstream_files: int | None = CLICKSTREAM_FILES,
) -> DataFrame:
    """The scheduled run on catalog tables, knowledge-article versions included.

    Inputs are read from ``raw_database`` by name, with the columns of all
    their files; ``input_names`` maps a raw table to its name there where that
    differs. Each published table replaces
    the one of its name in ``domain_database``. CRM tables are written as one
    file each, as their consumers expect: pass another count, or None for the
    plan's own partitioning, where they are large. Returns one row per
    published table with its rows and data files.
    """
    prepare(spark)
    names = {table: (input_names or {}).get(table, table) for table in CATALOG_INPUTS}
    for name in (*(spec.name for spec in E.ALL_ENTITIES), "support_cases", "community_hits"):
        refuse_input_table(spark, domain_database, name, [(raw_database, source) for source in names.values()])

    def write(df: DataFrame, name: str, clickstream: bool) -> tuple[str, int, int]:
        publish_catalog_table(df, domain_database, name, clickstream_files if clickstream else crm_files)
        written = read_catalog_table(spark, domain_database, name)
        return name, written.count(), len(written.inputFiles())

    counts = _refresh(
        E.ALL_ENTITIES, lambda table: read_catalog_history(spark, raw_database, names[table]), write,
        lambda name: read_catalog_table(spark, domain_database, name), parallel_tables,
    )
    return spark.createDataFrame(counts, "table_name string, row_count bigint, file_count bigint")


def publish_snapshot_from_catalog(
    spark: SparkSession, spec: EntitySpec, raw_database: str, domain_database: str, raw_table: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Publish the current state of one CRM object from its catalog table, and read it by name.

    Columns that only later files have are published too, even if the catalog
    does not declare them yet.
    """
    prepare(spark)
    source = raw_table or spec.table
    refuse_input_table(spark, domain_database, spec.name, [(raw_database, source)])
    current = snapshot(read_catalog_history(spark, raw_database, source), spec)
    publish_catalog_table(current, domain_database, spec.name, files)
    return read_catalog_table(spark, domain_database, spec.name)
