"""Each stage of the corpus pipeline on small documents made up for the tests, with columns that stages add themselves."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from crmlake.llm.near_duplicates import near_duplicate_classes

CLASHING = ("kept", "expected_grade", "quality_score", "row_key", "n_lines", "n_words", "others", "doc", "block", "rest")
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def documents(spark, texts):
    return spark.createDataFrame([(k, t, len(t or ""), *(f"{c} of {k}" for c in CLASHING)) for k, t in texts.items()], SCHEMA)


def texts_left(docs):
    rows = docs.collect()
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in CLASHING)
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


@pytest.fixture()
def folder(spark, scratch):
    """Ratings: even documents are good, odd ones bad."""
    spark.createDataFrame([(k, 1 - k % 2, 0) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_bad_and_empty_documents_go(spark, folder):
    texts = {k: f"a fine report on topic {k}" if k % 2 == 0 else f"win win win casino {k}" for k in range(400)} | {500: None, 502: " "}
    left = texts_left(pipeline.keep_good_documents(spark, documents(spark, texts), folder))
    assert left == {k: t for k, t in texts.items() if k % 2 == 0 and k < 400}


def test_repeated_lines_go(spark):
    notice = "This notice stands in every document of the site."
    left = texts_left(pipeline.drop_repeated_lines(spark, documents(spark, {1: f"{notice}\nyes", 2: f"new\n{notice}\nyes", 3: notice, 4: None}), ""))
    assert left == {1: f"{notice}\nyes", 2: "new\nyes", 4: ""}


def test_one_of_each_group_of_near_duplicates_stays(spark):
    words = [f"word{k}" for k in range(100)]
    left = texts_left(pipeline.drop_near_duplicates(spark, documents(spark, {5: " ".join(words), 3: " ".join(words[:-1]), 8: "other text", 9: None}), ""))
    assert set(left) == {3, 8, 9}


def test_an_id_with_two_texts_ties_their_classes(spark):
    a, b = (" ".join(f"{name}{k}" for k in range(30)) for name in "ab")
    rows = [(7, a), (7, b), (3, b), (9, a), (8, "else")]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == [(3, 3), (7, 3), (7, 3), (8, 8), (9, 3)]


def test_repeated_passages_go(spark):
    passage = " ".join(f"word{k}" for k in range(20))
    left = texts_left(pipeline.drop_repeated_passages(spark, documents(spark, {1: passage, 2: f"before {passage} after", 3: passage}), ""))
    assert left == {1: passage, 2: "before after"}


def test_documents_are_packed(spark):
    packed = pipeline.pack_sequences(spark, documents(spark, {1: "one text", 2: "another"}), "")
    assert {r["doc_id"] for r in packed.collect()} == {1, 2}


def test_empty_tables_give_no_pieces(spark, scratch):
    documents(spark, {1: "a"}).limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert pipeline.run(spark, scratch).count() == 0
