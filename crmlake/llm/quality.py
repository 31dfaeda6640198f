"""Quality of documents on an ordered scale, by a cumulative-link regression.

Every word, number and run of signs of a text is hashed to a slot with a
weight. The sum of a text's weights is its place on one scale, which ordered
thresholds cut into grades. So one set of weights serves all grades, and a text
has both an expected grade and a probability of reaching each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.arrays import span_hashes, text_slices

SLOTS = 1 << 18
SHAPES = 64  # the first slots, for shares of kinds of tokens

_KIND = np.full(256, 3, np.uint8)  # signs
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KIND[0x30:0x3A] = 2


def _tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot, kind and row of each run of letters, digits or signs."""
    kind = _KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    filled = kind[starts] > 0 if len(starts) else np.empty(0, bool)
    starts, ends = starts[filled], ends[filled]
    slots = span_hashes(data, starts, ends, lower=True) % np.uint64(SLOTS - SHAPES) + np.uint64(SHAPES)
    return slots.astype(np.int64), kind[starts], np.searchsorted(offsets, starts, "right") - 1


def _features(offsets: np.ndarray, data: np.ndarray, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of each distinct feature, by row; only of the slots marked in ``used``."""
    rows = len(offsets) - 1
    slots, kind, row = _tokens(offsets, data)
    total = np.maximum(np.bincount(row, minlength=rows), 1)
    repeats = np.append(False, (slots[1:] == slots[:-1]) & (row[1:] == row[:-1])) if len(slots) else np.empty(0, bool)
    shapes = [np.minimum(np.log2(total).astype(np.int64), 15)]
    for flags in (repeats, kind == 2, kind == 3):
        shapes.append(16 * len(shapes) + np.minimum(15 * np.bincount(row[flags], minlength=rows) // total, 15))
    if used is not None:
        row, slots = row[used[slots]], slots[used[slots]]
    keys = np.unique(np.concatenate([row * SLOTS + slots, *(np.arange(rows) * SLOTS + shape for shape in shapes)]))
    row, slots = keys // SLOTS, keys % SLOTS
    return (row, slots) if used is None else (row[used[slots]], slots[used[slots]])


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, places: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each place on the scale."""
        return _logistic(places[:, None] - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = []
        for _, offsets, data in text_slices(batch.column(1)):
            row, slot = _features(offsets, data)
            slots += [part.astype("<i4").tobytes() for part in np.split(slot, np.searchsorted(row, np.arange(1, len(offsets) - 1)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.binary())], ["grade", "slots"])


def fit_quality(rated: DataFrame, grade_col: str = "grade", text_col: str = "text", steps: int = 400, penalty: float = 1e-3, evidence: float = 25.0) -> QualityModel:
    """Fit weights and thresholds to rated texts, with grades 0, 1, ... in rising order.

    The caller bounds the number of rows: their distinct slots come to the
    driver. Slots whose spread over the grades could be chance (chi-squared
    under ``evidence``) have no weight. Rows without grade or text are left out.
    """
    rows = rated.where(F.col(grade_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(grade_col).cast("int"), text_col)
    table = rows.mapInArrow(_extract, "grade int, slots binary").toArrow()
    grades = table["grade"].combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(grades):
        return QualityModel(np.zeros(SLOTS), np.zeros(0))
    sizes = np.array([len(x.as_py()) // 4 for x in table["slots"]])
    slots = np.frombuffer(b"".join(x.as_py() for x in table["slots"]), "<i4").astype(np.int64)
    row, top = np.repeat(np.arange(len(grades)), sizes), int(grades.max())

    share = np.bincount(grades, minlength=top + 1) / len(grades)
    seen = np.stack([np.bincount(slots[grades[row] == g], minlength=SLOTS) for g in range(top + 1)])
    expected = share[:, None] * seen.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = np.where(expected > 0, (seen - expected) ** 2 / expected, 0).sum(axis=0)
    used = np.flatnonzero(spread > evidence)
    place = np.full(SLOTS, -1)
    place[used] = np.arange(len(used))
    row, column = row[place[slots] >= 0], place[slots][place[slots] >= 0]

    # Adam on the log-likelihood. The gaps between thresholds are exponentials, which keeps them in order.
    below = np.clip(np.cumsum(share)[:-1], 1e-3, 1 - 1e-3)
    start = np.log(below / (1 - below))
    values = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square, n, d = np.zeros(len(values)), np.zeros(len(values)), len(grades), len(used)
    for step in range(1, steps + 1):
        scale = np.bincount(row, values[:d][column], minlength=n)
        thresholds = np.concatenate([[-np.inf], np.cumsum(np.append(values[d : d + 1], np.exp(values[d + 1 :]))), [np.inf]]) if top else np.array([-np.inf, np.inf])
        high, low = _logistic(thresholds[grades + 1] - scale), _logistic(thresholds[grades] - scale)
        likely = np.maximum(high - low, 1e-9)
        slope = np.bincount(column, (high + low - 1)[row], minlength=d) / n - penalty * values[:d]
        edge = np.bincount(grades, high * (1 - high) / likely, minlength=top + 1)[:top] - np.bincount(grades, low * (1 - low) / likely, minlength=top + 1)[1:]
        tail = np.cumsum(edge[::-1])[::-1] / n
        gradient = np.concatenate([slope, tail[:1], tail[1:] * np.exp(values[d + 1 :])])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[used] = values[:d]
    return QualityModel(weights, np.cumsum(np.append(values[d : d + 1], np.exp(values[d + 1 :]))) if top else np.zeros(0))


def quality_scores(text_col: str, model: QualityModel) -> Column:
    """``expected_grade`` and ``top_chance`` (probability of the highest grade) of a text column, as a struct.

    NULL is an empty text. Without any rated text every document is of grade 0 with chance 1.
    """
    used = model.weights != 0

    @F.arrow_udf("expected_grade double, top_chance double")
    def score(texts: pa.Array) -> pa.Array:
        chances = [np.ones((0, max(len(model.thresholds), 1)))]
        for _, offsets, data in text_slices(texts):
            row, slots = _features(offsets, data, used)
            chances.append(model.chances(np.bincount(row, model.weights[slots], minlength=len(offsets) - 1)) if len(model.thresholds) else np.ones((len(offsets) - 1, 1)))
        found = np.concatenate(chances)
        grade = found.sum(axis=1) if len(model.thresholds) else np.zeros(len(found))
        return pa.StructArray.from_arrays([pa.array(grade), pa.array(found[:, -1])], ["expected_grade", "top_chance"])

    return score(F.col(text_col))


def rated_sample(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """Texts with a grade: 0 toxic, 1 of low quality, 2 good. About ``rows`` of the labelled documents, chosen by a hash of the id.

    Of several labels of one document the worst counts.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    graded = labels.groupBy("doc_id").agg(F.min(grade).alias("grade")).where("grade is not null")
    part = min(1.0, rows / max(graded.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)
    return docs.where(chosen).select("doc_id", "text").join(graded.where(chosen), "doc_id")
