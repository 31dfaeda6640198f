"""Embedding links against all pairs, and held-out accuracy of the language and quality models."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from crmlake.llm.embedding_neighbours import _recall, linked_embeddings
from crmlake.llm.language import LanguageModel, fit_languages, predict_languages
from crmlake.llm.quality import fit_quality, quality_scores, rated_sample


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for centre in rng.standard_normal((40, 16)):
        rows += [(centre + 0.1 * rng.standard_normal(16)).tolist() for _ in range(int(rng.integers(1, 20)))]
    rows += [rows[0], [2 * x for x in rows[0]], None, [], [0.0] * 16, [math.nan] * 16, [None, *rows[0][1:]]]
    ids = rng.permutation(len(rows)).tolist()
    got = {r["vec_id"]: r for r in linked_embeddings(spark.createDataFrame(list(zip(ids, rows)), "vec_id long, embedding array<double>")).collect()}
    units = {k: np.array(v) / np.linalg.norm(v) for k, v in zip(ids, rows[:-5])}
    linked = {k: {o for o in units if o != k and units[o] @ units[k] >= 0.9} for k in units}
    label = {k: k for k in ids}
    for _ in range(len(ids)):
        new = {k: min([label[k], *(label[o] for o in linked.get(k, ()))]) for k in ids}
        if new == label:
            break
        label = new
    assert {k: (r["n_links"], r["component_id"], r["kept"]) for k, r in got.items()} == {
        k: (len(linked.get(k, ())), label[k], label[k] == k) for k in ids
    }


def test_links_between_tight_groups_join_them(spark):
    """Each vector has more neighbours in its own group than a list has room for."""
    rng = np.random.default_rng(2)
    angles = np.repeat(np.arange(4) * math.acos(0.92), 40)  # a chain: only neighbouring groups are linked
    vectors = np.column_stack([np.cos(angles), np.sin(angles), 0.01 * rng.standard_normal((160, 14)) / 4])
    vectors = np.vstack([vectors, np.column_stack([np.zeros((30, 2)), 1 + 0.01 * rng.standard_normal((30, 14))])])
    got = linked_embeddings(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (units @ units.T >= 0.9).sum(1) - 1
    assert links.tolist() == [79] * 40 + [119] * 80 + [79] * 40 + [29] * 30
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()} == {k: (n, 0 if k < 160 else 160) for k, n in enumerate(links)}


def test_recall_is_not_decided_by_one_large_group(spark):
    # 600 vectors close to one direction, whose links are all found, and ten pairs elsewhere, whose links are not
    vectors = np.zeros((620, 12))
    vectors[:600, 0], vectors[:600, 1] = 1, np.arange(600) / 10_000
    vectors[np.arange(600, 620), 2 + np.arange(20) // 2] = 1
    vectors[600::2, 1] = 0.1
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(k, v.tobytes(), 1) for k, v in enumerate(vectors)], "node long, unit binary, copies long")
    hot = [(k, 0, 599) for k in range(600)]
    pairs = [(k, k - k % 2, 1) for k in range(600, 620)]
    schema = "node long, component long, links long"
    assert _recall(table, spark.createDataFrame(hot, schema), 0.9, 1000) == 0
    assert _recall(table, spark.createDataFrame(hot + pairs, schema), 0.9, 1000) == 1


def test_languages_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("lang is not null")
    model = fit_languages(docs.where("doc_id % 4 != 0"))
    predicted = predict_languages(docs.where("doc_id % 4 = 0"), model).join(docs, "doc_id")
    assert predicted.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = predict_languages(spark.createDataFrame([(1, None), (2, ""), (3, "123 !?")], "doc_id long, text string"), model)
    assert {tuple(r)[1:] for r in odd.collect()} == {("und", 0.0)}
    assert predict_languages(docs.limit(3), LanguageModel()).first()["lang_pred"] == "und"


def test_quality_of_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    rated = rated_sample(docs, labels)
    model = fit_quality(rated.where("doc_id % 4 != 0"))
    scores = rated.where("doc_id % 4 = 0").select("grade", quality_scores("text", model).alias("s"))
    kept = {r["good"]: r["kept"] for r in scores.groupBy((F.col("grade") == 2).alias("good")).agg(F.avg((F.col("s.top_chance") >= 0.5).cast("int")).alias("kept")).collect()}
    assert kept[True] > 0.95 and kept[False] < 0.5
    empty = fit_quality(rated.limit(0))
    assert docs.limit(2).select(quality_scores("text", empty)["top_chance"]).first()[0] == 1.0
