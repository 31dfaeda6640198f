"""Hard negatives for contrastive training, by an R-tree packed sort-tile-recursively.

A hard negative of an anchor and a positive is of another label and scores high
against the anchor, but not as high as the positive. Scores are inner products
of vectors of whole numbers, so they are exact.

Spark sorts the vectors into slabs by their first component. Each slab is cut
into trees of some thousand vectors, and each tree into pages by the following
components. A page's bounding box gives the least and the greatest score that
any of its vectors can have. Each query takes the pages of a tree in order of
their greatest score. It skips those outside its window of scores, and stops at
one that lies strictly below its k-th best so far. Queries travel in blocks and
meet each tree once; the best of all trees are put together by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.llm.storage import keep, shuffle_partitions

BLOCK_ROWS = 512  # queries that travel together
PACKED = "number long, width int, ids binary, labels binary, vectors binary, pages binary"
_LONG = (1 << 63) - 1
_EXACT = float(1 << 53)


def _tiles(values: np.ndarray, rows: np.ndarray, component: int, size: int) -> list[np.ndarray]:
    """Sort by one component, cut into slabs of whole pages, and go on with the next component in each."""
    pages, left = -(-len(rows) // size), values.shape[1] - component
    if pages <= 1 or left <= 0:
        return [rows[k : k + size] for k in range(0, len(rows), size)]
    slabs = max(2, int(np.ceil(pages ** (1 / left))))
    rows = rows[np.argsort(values[rows, component], kind="stable")]
    step = -(-pages // slabs) * size
    return [tile for k in range(0, len(rows), step) for tile in _tiles(values, rows[k : k + step], component + 1, size)]


def _packer(page_rows: int, most_bytes: int, most_rows: int | None = None):
    """Rounds vectors down and packs them, with ids and labels, into a row per tree or block; shorter ones end in zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, labels, vectors, held = TaskContext.get().partitionId() << 33, [], [], [], 0

        def packed() -> pa.RecordBatch:
            width = max(map(len, vectors))
            values = np.zeros((len(vectors), width))
            for k, vector in enumerate(vectors):
                values[k, : len(vector)] = vector
            tiles = _tiles(values, np.arange(len(values)), 1, page_rows)
            order, ends = np.concatenate(tiles), np.cumsum([len(t) for t in tiles])
            columns = [np.array(ids, "<i8")[order], np.array(labels, "<i8")[order], values[order], ends.astype("<i8")]
            return pa.RecordBatch.from_pylist(
                [dict(zip(("number", "width", "ids", "labels", "vectors", "pages"), (number, width, *(c.tobytes() for c in columns))))],
                pa.schema([("number", pa.int64()), ("width", pa.int32()), *((c, pa.binary()) for c in ("ids", "labels", "vectors", "pages"))]),
            )

        for batch in batches:
            for key, label, vector in zip(*(batch.column(k).to_pylist() for k in (0, 1)), batch.column(2)):
                ids.append(key)
                labels.append(label)
                vectors.append(np.floor(vector.values.to_numpy(zero_copy_only=False)))
                held += 8 * len(vectors[-1])
                if len(ids) == most_rows or held >= most_bytes:
                    yield packed()
                    number, ids, labels, vectors, held = number + 1, [], [], [], 0
        if ids:
            yield packed()

    return pack


def _unpack(width: int, ids: bytes, labels: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(labels, "<i8"), np.frombuffer(vectors, "<f8").reshape(len(ids), width)


def _whole(values: np.ndarray) -> np.ndarray:
    """Whole numbers of any size, for products that a double can't hold."""
    return np.array([[int(x) for x in row] for row in values], object).reshape(values.shape)


def search_tree(queries, tree, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a tree for each query: number of the query, score and id.

    ``queries`` is (ids, labels, vectors, least score, greatest score), ``tree``
    (ids, labels, vectors, ends of pages). Ties go to the smaller id.
    """
    own, wanted, vectors, low, high = queries
    ids, labels, values, ends = tree
    width = max(vectors.shape[1], values.shape[1])
    vectors, values = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, values))
    if width * np.abs(vectors).max(initial=0) * np.abs(values).max(initial=0) >= _EXACT:
        vectors, values = _whole(vectors), _whole(values)
    starts, count = np.append(0, ends[:-1]), len(own)
    least, greatest = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    bound = up @ greatest.T + down @ least.T
    inside = (bound >= low[:, None]) & (up @ least.T + down @ greatest.T <= high[:, None])
    queue = np.argsort(np.where(inside, -bound, np.inf), axis=1, kind="stable")
    kth = np.full(count, -np.inf, bound.dtype)
    best = [np.empty(0, np.int64), np.empty(0, bound.dtype), np.empty(0, np.int64)]
    for step in range(len(ends)):
        page = queue[:, step]
        open_ = np.flatnonzero(inside[np.arange(count), page] & (bound[np.arange(count), page] >= kth))
        if not len(open_):
            break
        found = [best]
        for one in np.unique(page[open_]):
            rows, inner = open_[page[open_] == one], slice(starts[one], ends[one])
            scores = vectors[rows] @ values[inner].T
            fits = (scores >= np.maximum(low, kth)[rows, None]) & (scores <= high[rows, None])
            fits &= ((wanted[rows, None] == labels[None, inner]) == same_label) & (own[rows, None] != ids[None, inner])
            at, which = np.nonzero(fits)
            found.append([rows[at], scores[at, which], ids[inner][which]])
        query, score, match = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((match, -score, query))
        query, score, match = query[order], score[order], match[order]
        first = np.searchsorted(query, np.arange(count))
        stays = np.arange(len(query)) - first[query] < k
        best = [query[stays], score[stays], match[stays]]
        full = np.flatnonzero(np.bincount(best[0], minlength=count) == k)
        kth[full] = best[1][np.searchsorted(best[0], full) + k - 1]
    return best[0], best[1], best[2]


def _searcher(k: int, same_label: bool, percent: tuple[int, int]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors = _unpack(row["width"], row["ids"], row["labels"], row["vectors"])
                tree = *_unpack(*(row[f"tree_{c}"] for c in ("width", "ids", "labels", "vectors"))), np.frombuffer(row["tree_pages"], "<i8")
                at = np.array([w["at"] for w in row["wants"]])
                low = np.array([-np.inf if w["score"] is None else -(-percent[0] * w["score"] // 100) for w in row["wants"]])
                high = np.array([np.inf if w["score"] is None else percent[1] * w["score"] // 100 for w in row["wants"]])
                want, score, match = search_tree((ids[at], labels[at], vectors[at], low, high), tree, k, same_label)
                score = [min(max(int(s), -_LONG - 1), _LONG) for s in score]
                columns = [np.full(len(want), row["number"]), want, at[want], ids[at[want]], np.array(score, np.int64), match]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "want", "at", "anchor", "score", "match"])

    return search


def _best(blocks: DataFrame, trees: DataFrame, k: int, same_label: bool, percent: tuple[int, int] = (0, 0)) -> DataFrame:
    """The ``k`` best matches in all trees of each of a block's ``wants``, ranked."""
    # Trees are dealt into as many shares as there are trees, and each block of queries goes to every share.
    shares = max(trees.count(), 1)
    tasks = max(shares, shuffle_partitions(trees))
    dealt = trees.select(F.pmod(F.xxhash64("number"), F.lit(shares)).alias("share"), *(F.col(c).alias(f"tree_{c}") for c in trees.columns))
    sent = blocks.withColumn("share", F.explode(F.expr(f"sequence(0L, {shares - 1}L)")))
    pairs = dealt.repartition(tasks, "share").join(sent, "share").drop("share", "tree_number")
    found = pairs.mapInArrow(_searcher(k, same_label, percent), "number long, want long, at long, anchor long, score long, match long")
    order = Window.partitionBy("number", "want").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    page_rows: int = 256,
    tree_bytes: int = 4 << 20,
) -> DataFrame:
    """The best-scoring vectors of other labels within a window below each positive's score.

    ``anchors`` says which rows are anchors. Components are multiplied by
    ``scale`` and rounded down; a score is the inner product of the results. The
    positives of an anchor are the ``positives`` other rows of its label with
    the highest scores. Its negatives, for each of them, are the ``negatives``
    best rows of other labels whose score is between the two ``percent`` of the
    positive's. Equal scores are ordered by id.
    A page of the trees has up to ``page_rows`` vectors, a tree ``tree_bytes``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL id, label or
    vector, or with a component that is NULL or not finite, take no part.
    Shorter vectors count as if they ended in zeros. Rows that share an id are
    compared on their own, but never with one another. Scores beyond 64 bits
    count as the last one. An empty table, or one without anchors, gives no rows.
    """
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * F.lit(float(scale)))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("vector"), anchors.alias("anchor")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    # The hash deals vectors that share their first component over several slabs.
    slabs = rows.repartitionByRange(shuffle_partitions(rows), F.try_element_at("vector", F.lit(1)), F.xxhash64("id"))
    trees = keep(slabs.select("id", "label", "vector").mapInArrow(_packer(page_rows, tree_bytes), PACKED))
    blocks = keep(rows.where("anchor").select("id", "label", "vector").mapInArrow(_packer(page_rows, tree_bytes, BLOCK_ROWS), PACKED).drop("pages"))

    every = F.sequence(F.lit(0), (F.octet_length("ids") / 8).cast("int") - 1)
    anything = F.transform(every, lambda k: F.struct(k.cast("long").alias("at"), F.lit(None).cast("long").alias("score")))
    near = _best(blocks.withColumn("wants", anything), trees, positives, same_label=True)
    wants = F.array_sort(F.collect_list(F.struct("at", "rank", "score", F.col("match").alias("positive"))))
    near = keep(near.groupBy("number").agg(wants.alias("wants")))
    far = _best(blocks.join(near, "number"), trees, negatives, same_label=False, percent=percent)
    pairs = near.select("number", F.posexplode("wants").alias("want", "found"))
    return far.join(pairs, ["number", "want"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("found.positive").alias("positive_id"),
        "rank",
        F.col("match").alias("negative_id"),
        F.col("found.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
