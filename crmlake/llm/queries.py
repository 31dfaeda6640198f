"""The operators of this package over the tables of a corpus folder, reduced to ids, counts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.embedding_neighbours import linked_embeddings
from crmlake.llm.exact_duplicates import exact_duplicates
from crmlake.llm.language import fit_languages, predict_languages
from crmlake.llm.near_duplicates import near_duplicate_classes
from crmlake.llm.packing import pack_documents
from crmlake.llm.quality import fit_quality, quality_scores, rated_sample
from crmlake.llm.repeated_lines import remove_repeated_lines
from crmlake.llm.repeated_passages import remove_repeated_passages
from crmlake.llm.tokenizer import decode_ids, encode_texts
from crmlake.llm.vocabulary import vocabulary_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of near-duplicates and the component of every embedding."""
    return linked_embeddings(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; ``held_out`` marks the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good, and whether that is enough to keep it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_quality(docs, read_table(spark, sf_dir, "labels")).drop("text")


def with_quality(docs: DataFrame, labels: DataFrame, chance: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``top_chance`` and ``kept``, by a model fitted to labelled documents among ``docs``.

    A document without any word is not kept. Columns of these names are replaced.
    """
    model = fit_quality(rated_sample(docs, labels))
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("expected_grade", "top_chance", "kept")))
    scored = docs.select(own.alias("own"), quality_scores("text", model).alias("score"))
    kept = (F.col("score.top_chance") >= chance) & F.coalesce(F.btrim("own.text") != "", F.lit(False))
    return scored.select("own.*", "score.expected_grade", "score.top_chance", kept.alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that came before, and how many lines it lost."""
    return remove_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates of every document; ``kept`` marks the one that stays."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document an earlier one already has in a passage, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, sf_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of each document's ids, and a digest of what they decode to."""
    path = vocabulary_path("word_bpe_49k.json")
    decoded = decode_ids(encode_texts(read_table(spark, sf_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of every document; ``kept`` marks the one that stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
