"""Contact and article reports, erasure and the catalog refresh. All names, mails and texts are made up for the tests."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from crmlake.functions.parsing import parse_date
from crmlake.plans import entities as E
from crmlake.plans import jobs
from crmlake.plans.articles import article_suggestions
from crmlake.plans.contacts import contact_duplicates, visits_with_case
from crmlake.plans.erasure import erase_deleted_contacts
from crmlake.plans.inputs import current
from crmlake.sources.tables import publish_catalog_table, read_published, table_path


def test_dates_may_be_whole_months_or_carry_a_time(spark):
    texts = {
        " 2024-05-01 ": date(2024, 5, 1), "2024-05": date(2024, 5, 1), "2024-05-02T23:00:00.000-0500": date(2024, 5, 2),
        "2024-05-02 noon": date(2024, 5, 2), "2024-02-30": None, "2024-05-02x": None, "31-12-2020": None, "2024": None, "": None,
    }
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date("t")).collect()
    assert dict(map(tuple, parsed)) == texts


def test_contacts_are_grouped_through_shared_mails_and_users(spark):
    contacts = [
        ("a", " X@y.example", "U1", None), ("b", "x@Y.example ", "", None), ("c", None, "U1", False), ("d", "", "", None),
        ("e", "", None, None), ("f", "x@y.example", None, True), ("g", "z@y.example", "U2", None), ("B", "z@y.example", None, None),
    ]
    frame = spark.createDataFrame(contacts, "id string, email string, userid__c string, isdeleted boolean")
    groups = sorted(map(tuple, contact_duplicates(frame).collect()))
    assert groups == [("B", "B", 2), ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("g", "B", 2)]
    assert contact_duplicates(frame.limit(0)).count() == 0


def test_a_case_follows_a_visit_within_the_limit_both_ends_included(spark):
    opened = {"a": [100], "b": [50, 205], "c": [99, 301], "d": [200, 150], "e": []}
    cases = spark.createDataFrame([(c, t) for c, times in opened.items() for t in times], "contactid string, t long")
    visits = spark.createDataFrame([(f"v{c}{t}", 1, c, t) for c in opened for t in (0, 100, 105, 200)],
                                   "fullVisitorId string, visitId int, contactid string, t long")
    found = visits_with_case(visits.withColumn("start", F.timestamp_seconds("t")),
                             cases.withColumn("createddate", F.timestamp_seconds("t")), within=100)
    expected = {f"v{c}{t}": any(t <= o <= t + 100 for o in times) for c, times in opened.items() for t in (0, 100, 105, 200)}
    assert {r["fullVisitorId"]: r["led_to_case"] for r in found.collect()} == expected


def _closest_by_hand(cases, articles, n):
    def words(*parts):
        return Counter(re.findall(r"[^\W_]+", " ".join(p or "" for p in parts).lower()))

    docs = {i: words(t, b) for i, t, b in articles}
    spread = Counter(w for counts in docs.values() for w in counts)

    def vector(counts):
        weights = {w: c * math.log((1 + len(docs)) / (1 + spread[w])) for w, c in counts.items()}
        length = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / length for w, x in weights.items()} if length else {}

    vectors = {i: vector(counts) for i, counts in docs.items()}
    for case, subject, description in cases:
        own = vector(words(subject, description))
        scores = [(-round(sum(x * v.get(w, 0) for w, x in own.items()), 9), i) for i, v in vectors.items()]
        for rank, (score, article) in enumerate(sorted(s for s in scores if s[0] < 0)[:n], 1):
            yield case, rank, article, -score


def test_suggestions_equal_a_comparison_of_all_texts(spark):
    cases = [("c1", "Invoice fails", "VAT on the invoice, été 2024"), ("c2", None, "login"), ("c3", None, None), ("c4", "zebra", "")]
    articles = [("k1", "Invoice", "vat vat invoice"), ("k2", "Login", None), ("k3", "LOGIN", ""), ("k4", "Été", "a summer invoice"),
                ("k5", "The bank", "the invoice and the bank"), ("k6", "...", None)]
    case_rows = spark.createDataFrame(cases, "id string, subject string, description string")
    article_rows = spark.createDataFrame(articles + [("k7", "zebra", "zebra")], "id string, title string, body__c string")
    status = F.when(F.col("id") == "k7", "Draft").otherwise("Online")
    for block in (1, 2, 100):
        found = article_suggestions(
            case_rows.withColumn("closeddate", F.lit(None).cast("timestamp")), article_rows.withColumn("publishstatus", status),
            block_texts=block,
        )
        rows = sorted((c, r, a, round(s, 9)) for c, r, a, s in found.collect())
        assert rows == sorted(_closest_by_hand(cases, articles, 3))


def test_texts_are_not_copied_for_each_block_they_meet(spark, capsys):
    texts = spark.createDataFrame([(f"t{i}", f"word{i % 3} other", "text") for i in range(9)], "id string, a string, b string")
    cases = texts.select("id", F.col("a").alias("subject"), F.col("b").alias("description"), F.lit(None).alias("closeddate"))
    articles = texts.select("id", F.col("a").alias("title"), F.col("b").alias("body__c"), F.lit("Online").alias("publishstatus"))
    found = article_suggestions(cases, articles, block_texts=2)
    found.explain()
    assert "explode" not in capsys.readouterr().out
    # Each text is in three articles; the word that it shares with them is its only one with a weight.
    assert sorted((r["caseid"], r["rank"], r["articleid"]) for r in found.collect()) == [
        (f"t{i}", rank, f"t{i % 3 + 3 * (rank - 1)}") for i in range(9) for rank in (1, 2, 3)
    ]


def test_one_file_is_written_without_shuffling_all_rows_to_a_task(spark, scratch, monkeypatch):
    database = f"one_file_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    rows = spark.range(1000, numPartitions=4)

    def refuse(*_):
        raise AssertionError("all rows go through one shuffle partition")

    monkeypatch.setattr(type(rows), "repartition", refuse)
    for frame in (rows, rows.where("id < 10"), rows.where("id < 0")):  # Each replaces the one before.
        publish_catalog_table(frame, database, "numbers", 1)
        written = spark.table(f"{database}.numbers")
        assert sorted(written.collect()) == sorted(frame.collect()) and len(written.inputFiles()) == 1
    assert [table.name for table in spark.catalog.listTables(database)] == ["numbers"]


def test_deleted_contacts_leave_no_text_and_no_gap(spark, small_dir, scratch):
    counts = {r["table_name"]: r for r in erase_deleted_contacts(spark, small_dir, scratch).collect()}
    gone = {r["id"] for r in current(spark, small_dir, E.CONTACTS).where("isdeleted").collect()}
    before = {r["id"]: r for r in current(spark, small_dir, E.CASES).collect()}
    after = read_published(spark, f"{scratch}/{E.CASES.name}").collect()
    theirs = {r["id"] for r in after if r["contactid"] in gone}
    assert gone and len(after) == len(before) == counts[E.CASES.name]["row_count"]
    assert counts[E.CASES.name]["erased_rows"] == len(theirs) == counts["support_cases"]["erased_rows"]
    for row in after:
        texts = ("subject", "description", "solution__c") if row["id"] in theirs else ()
        assert all(row[t] is None for t in texts)
        assert all(row[c] == before[row["id"]][c] for c in ("status", "casenumber", "contactid"))
        assert texts or row["subject"] == before[row["id"]]["subject"]
    comments = read_published(spark, f"{scratch}/{E.CASE_COMMENTS.name}").where(F.col("commentbody").isNotNull())
    assert not theirs & {r["parentid"] for r in comments.collect()}
    contacts = read_published(spark, f"{scratch}/{E.CONTACTS.name}").where("isdeleted")
    assert contacts.where("coalesce(firstname, lastname, email) is not null").count() == 0


def test_refresh_reads_and_publishes_by_name(spark, small_dir, scratch):
    run = uuid.uuid4().hex
    raw, domain = f"raw_{run}", f"domain_{run}"
    for database in (raw, domain):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    for table in jobs.CATALOG_INPUTS:
        name = "cases" if table == "object_case" else table
        if table != "object_account":
            spark.catalog.createTable(f"{raw}.{name}", path=table_path(small_dir, table), source="parquet")
    # A later file has a column that the catalog does not declare; one declared column is in no file.
    accounts, folder = spark.read.parquet(table_path(small_dir, "object_account")), f"{scratch}/accounts"
    accounts.where("ingestionyear < 2022").write.parquet(folder)
    accounts.where("ingestionyear >= 2022").withColumn("region__c", F.col("billingcity")).write.mode("append").parquet(folder)
    declared = accounts.withColumn("retired__c", F.lit("")).schema
    spark.catalog.createTable(f"{raw}.object_account", path=folder, source="parquet", schema=declared)
    for _ in range(2):  # The second run replaces the tables of the first.
        done = jobs.refresh_from_catalog(spark, raw, domain, {"object_case": "cases"}).collect()
    assert len(done) == 13
    for table, rows, files in done:
        assert spark.table(f"{domain}.{table}").count() == rows > 0
        assert files == (10 if table == "community_hits" else 1)
    published = spark.table(f"{domain}.{E.ACCOUNTS.name}")
    assert published.where("region__c = billingcity").count() > 0 and published.where("retired__c is not null").count() == 0
    with pytest.raises(ValueError):
        jobs.refresh_from_catalog(spark, domain, domain, {t: "snapshot_cases" for t in jobs.CATALOG_INPUTS})
