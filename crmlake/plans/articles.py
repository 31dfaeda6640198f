"""Knowledge articles: how much they are read, and which ones fit an open case."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parsing import parse_int
from crmlake.operators.graph import materialize
from crmlake.operators.ranking import top_n_per_group
from crmlake.plans import entities as E
from crmlake.plans.inputs import current, raw_hits

ARTICLE_PAGES = "/articles/"
# Texts per block of the comparison, and words per step within a pair of blocks.
BLOCK_TEXTS = 1024
BLOCK_WORDS = 4096
# Blocks of cases and of articles that one task compares.
CASE_BLOCKS, ARTICLE_BLOCKS = 4, 32
# More than sums of the same weights in another order can differ by.
ROUNDING = 1e-11


def published(articles: DataFrame) -> DataFrame:
    return articles.where(F.col("publishstatus") == "Online")


def article_usage(articles: DataFrame, hits: DataFrame) -> DataFrame:
    """Reads, rating and review date of every published article.

    ``hits`` are raw; repeated exports of a hit count once. Articles that
    share a page name each get all hits of that page.
    """
    keys = [parse_int("visitId").alias("visit"), F.col("fullVisitorId"), parse_int("hits_hitNumber").alias("hit")]
    read = (
        hits.where((F.col("hits_page_pagePathLevel3") == ARTICLE_PAGES) & F.col("hits_page_pagePathLevel4").startswith("/"))
        .groupBy(F.expr("substring(hits_page_pagePathLevel4, 2)").alias("urlname"))
        .agg(F.count_distinct(F.struct(*keys)).alias("hits"), F.count_distinct("fullVisitorId").alias("visitors"))
    )
    return published(articles).join(read, "urlname", "left").select(
        "id", "title",
        F.col("viewcount__c").alias("view_count"),
        F.col("averagerating__c").alias("average_rating"),
        F.col("nextreviewdate__c").alias("next_review"),
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("visitors", F.lit(0)).alias("visitors"),
    )


def run_article_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return article_usage(current(spark, source_dir, E.ARTICLE_VERSIONS), raw_hits(spark, source_dir))


def _word_counts(texts: DataFrame, *parts: str) -> DataFrame:
    """How often each word (a run of letters and digits, lower-cased) occurs in each text."""
    text = F.concat_ws(" ", *[F.coalesce(part, F.lit("")) for part in parts])
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return texts.select("id", F.explode(words).alias("word")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"))


def _unit_vectors(counts: DataFrame, spread: DataFrame, articles: int) -> DataFrame:
    """One row per text: hashed words and their weights, scaled to length 1.

    A word weighs more the fewer articles have it. Words are told apart by
    64-bit hashes from here on.
    """
    rarity: Column = F.log(F.lit(1.0 + articles) / (1 + F.coalesce("articles", F.lit(0))))
    weighted = counts.join(spread, "word", "left").select(
        "id", F.xxhash64("word").alias("word"), (F.col("n") * rarity).alias("weight")
    )
    vectors = weighted.where("weight > 0").groupBy("id").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
        F.collect_list(F.struct("word", "weight")).alias("terms"),
    )
    return vectors.select(
        "id", F.col("terms.word").alias("words"), F.transform("terms.weight", lambda w: w / F.col("length")).alias("weights")
    )


def _packed(texts: pd.DataFrame) -> pd.DataFrame:
    """A block of texts as one row: their ids, the words they have, and per text and word a weight."""
    vocabulary, columns = np.unique(np.concatenate(texts["words"].to_numpy()), return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), texts["words"].map(len))
    arrays = {"vocabulary": vocabulary, "rows": rows.astype(np.int32), "columns": columns.astype(np.int32),
              "weights": np.concatenate(texts["weights"].to_numpy())}
    return pd.DataFrame({"ids": [texts["id"].tolist()]} | {name: [array.tobytes()] for name, array in arrays.items()})


def _blocks(vectors: DataFrame, texts: int, block_texts: int, task_blocks: int) -> DataFrame:
    """The vectors in blocks of about ``block_texts``, one row each, with ``task_blocks`` of them per partition."""
    count = max(1, math.ceil(texts / block_texts))
    blocks = vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count))).applyInPandas(
        _packed, "ids array<string>, vocabulary binary, rows binary, columns binary, weights binary"
    )
    return materialize(blocks.repartition(math.ceil(count / task_blocks)))


def _unpacked(block: dict) -> dict:
    kinds = {"vocabulary": np.int64, "rows": np.int32, "columns": np.int32, "weights": np.float64}
    return {"ids": np.array(block["ids"], object)} | {name: np.frombuffer(block[name], kind) for name, kind in kinds.items()}


def _matrix(block: dict, words: np.ndarray) -> np.ndarray:
    """Weights of the sorted ``words`` in each text of the block."""
    places = np.searchsorted(words, block["vocabulary"]).clip(max=len(words) - 1)
    known = (words[places] == block["vocabulary"])[block["columns"]]
    matrix = np.zeros((len(block["ids"]), len(words)))
    matrix[block["rows"][known], places[block["columns"][known]]] = block["weights"][known]
    return matrix


def _scores(cases: dict, articles: dict) -> np.ndarray:
    """Cosine of every case with every article."""
    shared = np.intersect1d(cases["vocabulary"], articles["vocabulary"], assume_unique=True)
    scores = np.zeros((len(cases["ids"]), len(articles["ids"])))
    # A slice of the vocabulary at a time keeps the matrices small, however long the texts.
    for start in range(0, len(shared), BLOCK_WORDS):
        words = shared[start : start + BLOCK_WORDS]
        scores += _matrix(cases, words) @ _matrix(articles, words).T
    return scores


def _closer(best: pd.DataFrame, cases: dict, articles: dict, n: int) -> pd.DataFrame:
    """The ``n`` closest articles of each case among those found so far and a block of others."""
    scores = _scores(cases, articles)
    # A case that has n articles already takes only others that are at least as close as the last of them.
    last = best.groupby("case")["score"].agg(["size", "min"])
    last = last["min"][last["size"] == n]
    least = np.zeros(len(scores))
    least[last.index] = last
    if len(last) < len(scores) and scores.shape[1] > n:
        least = np.maximum(least, np.partition(scores, -n, axis=1)[:, -n])
    case, article = np.nonzero(scores >= least[:, None] - ROUNDING)
    # Equal texts must tie, whatever the order of summation.
    found = pd.DataFrame({"case": case, "articleid": articles["ids"][article], "score": scores[case, article].round(12)})
    found = found[found["score"] > 0]
    if found.empty:
        return best
    ranked = pd.concat([best, found]).sort_values(["case", "score", "articleid"], ascending=[True, False, True])
    return ranked.groupby("case").head(n)


def _closest(n: int):
    """Compare pairs of blocks; the ``n`` closest articles of each case, for each run of pairs with the same cases."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((batch["cases"][k].as_py(), batch["articles"][k].as_py()) for batch in batches for k in range(len(batch)))
        for _, run in groupby(pairs, lambda pair: pair[0]["ids"]):
            best, cases = pd.DataFrame({"case": np.array([], int), "articleid": np.array([], object), "score": np.array([], float)}), None
            for case_block, article_block in run:
                cases = cases or _unpacked(case_block)
                best = _closer(best, cases, _unpacked(article_block), n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cases["ids"][best["case"]], pa.string()), pa.array(best["articleid"], pa.string()), pa.array(best["score"], pa.float64())],
                ["caseid", "articleid", "score"],
            )

    return compare


def article_suggestions(cases: DataFrame, articles: DataFrame, n: int = 3, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """The ``n`` published articles whose text is closest to each open case.

    Closeness is the cosine of word weights. Support texts share most of
    their words, so looking articles up by word would list nearly every pair
    many times over; instead blocks of cases meet blocks of articles, and
    only the closest are written out. Each block is stored once: the tasks
    read the blocks that they compare, so no text is copied for each pair.
    """
    online = published(articles).select("id", "title", "body__c")
    article_words = materialize(_word_counts(online, "title", "body__c"))
    spread = article_words.groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
    total = online.count()
    open_cases = cases.where(F.col("closeddate").isNull())
    case_vectors = materialize(_unit_vectors(_word_counts(open_cases, "subject", "description"), spread, total))
    article_vectors = _unit_vectors(article_words, spread, total)

    left = _blocks(case_vectors, case_vectors.count(), block_texts, CASE_BLOCKS).select(F.struct("*").alias("cases"))
    right = _blocks(article_vectors, total, block_texts, ARTICLE_BLOCKS).select(F.struct("*").alias("articles"))
    close = left.crossJoin(right).mapInArrow(_closest(n), "caseid string, articleid string, score double")
    ranked = top_n_per_group(close, ["caseid"], [F.col("score").desc(), F.col("articleid").asc()], n)
    return ranked.select("caseid", "rank", "articleid", "score")


def run_article_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return article_suggestions(current(spark, source_dir, E.CASES), current(spark, source_dir, E.ARTICLE_VERSIONS))
