"""Exact duplicates of whole texts, found by recipes of content-defined chunks.

A text is cut where its own content says so: behind the first end of a sentence
or line after some hundred characters. Its recipe is the ordered list of its
chunks' identifiers. An identifier is a 64-bit hash, verified over the whole
corpus: where two different chunks share one, their SHA-256 digests tell them
apart. Texts are equal if their recipes are, so only recipes are shuffled and
compared, never the texts. Everything here is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.storage import keep

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: A chunk ends at the first sentence end after 512 characters, or else after 4,096.
CHUNK = r"(?s).{511,4094}?[.!?。！？]|.{1,4096}"


def normalised(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def chunk_recipes(docs: DataFrame, id_col: str, text_col: str, identify: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``doc``, ``row`` (a key of its own for each row), ``text_sha256`` and ``chunks``: identifier and digest of each, in order."""
    text = docs.select(F.col(id_col).alias("doc"), normalised(F.col(text_col)).alias("text"))
    chunks = F.transform(
        F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
        lambda chunk: F.struct(identify(chunk).alias("name"), F.unhex(F.sha2(chunk, 256)).alias("digest")),
    )
    return keep(text.select("doc", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks")))


def _with_shared_names_told_apart(recipes: DataFrame) -> DataFrame:
    """Add ``digests``: those, in order, of a row's chunks whose identifier stands for several chunks."""
    none = F.array().cast("array<binary>")
    known = recipes.select(F.explode("chunks").alias("chunk")).select("chunk.*").distinct()
    shared = keep(known.groupBy("name").count().where("count > 1").select("name"))
    if shared.isEmpty():
        return recipes.withColumn("digests", none)
    chunks = recipes.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
    told = chunks.join(shared, "name").groupBy("row").agg(ordered.alias("digests"))
    return recipes.join(told, "row", "left").withColumn("digests", F.coalesce("digests", none))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identify: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Group of equal texts of every row, and whether the row is the one that stays.

    Texts are equal if they are the same after each run of ASCII white space
    became one space; NULL is an empty text. Of equal texts the row with the
    smallest id stays, one without an id only if no other has one, and of rows
    that share this id any one.

    Returns a row per row of ``docs``: ``doc_id``, ``keep_id`` (id of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. An empty table gives no rows; other columns are left out. ``identify``
    gives a chunk's identifier.
    """
    recipes = chunk_recipes(docs, id_col, text_col, identify)
    told = _with_shared_names_told_apart(recipes)
    keyed = told.select("doc", "row", "text_sha256", F.struct("chunks.name", "digests").alias("recipe"))
    first = F.min(F.struct(F.col("doc").isNull().alias("missing"), "doc", "row"))
    # Written first, so that the join below can split a group with many rows.
    groups = keep(keyed.groupBy("recipe").agg(first.alias("first"), F.count("*").alias("group_size")))
    return keyed.join(groups, "recipe").select(
        F.col("doc").alias("doc_id"),
        F.col("first.doc").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
