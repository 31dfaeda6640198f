"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns documents with
the same columns, except the last, which returns the pieces of the sequences.
``run`` writes each stage's result as Parquet and reads it again for the next.
Other columns pass through, whatever their names. Empty tables give no pieces.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.near_duplicates import near_duplicate_classes
from crmlake.llm.packing import pack_documents
from crmlake.llm.queries import read_table, with_quality
from crmlake.llm.repeated_lines import remove_repeated_lines
from crmlake.llm.repeated_passages import remove_repeated_passages
from crmlake.llm.storage import keep
from crmlake.llm.vocabulary import vocabulary_path
from crmlake.session import shared_root


def _bundled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the other columns as one, so that none has the name of a column that a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0)).alias("others"))


def _unbundled(bundled: DataFrame, docs: DataFrame, cleaned: bool = False) -> DataFrame:
    """The columns of ``docs`` in their order; ``n_chars`` follows a cleaned text."""
    columns = {c: F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns}
    if cleaned and "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return bundled.select(*(column.alias(c) for c, column in columns.items()))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, those of low quality and those without a word."""
    return _unbundled(with_quality(_bundled(docs), read_table(spark, sf_dir, "labels")).where("kept"), docs)


def _unless_emptied(cleaned: DataFrame, total: str, removed: str) -> DataFrame:
    """Without the documents that lost everything."""
    return cleaned.where(F.col(removed).isin(0) | (F.col(removed) < F.col(total)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long line, and each run of short ones, where it comes first."""
    return _unbundled(_unless_emptied(remove_repeated_lines(_bundled(docs)), "n_lines", "n_removed_lines"), docs, cleaned=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its five-word shingles, that of smallest id.

    Rows have keys of their own here, so that those of one id, or without any, are told apart.
    """
    keyed = keep(_bundled(docs).withColumn("row_key", F.monotonically_increasing_id()))
    classes = near_duplicate_classes(keyed.select("row_key", "text"), id_col="row_key", size=5)
    placed = classes.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key"))
    kept = placed.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return _unbundled(keyed.join(kept, "row_key", "left_semi"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each passage of 13 words or more in the first document that has it."""
    return _unbundled(_unless_emptied(remove_repeated_passages(_bundled(docs)), "n_words", "n_removed"), docs, cleaned=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Results go to a new folder under the shared one."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
