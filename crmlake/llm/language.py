"""Language identification by n-grams in a bit-sliced Bloom filter.

Each slot of the filter holds one bit per language. A probe reads an n-gram's
slots and combines them, which gives all languages that contain the n-gram at
once. A text's language is the one that has most of its n-grams, after the
expected share of false hits of each language is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.llm.arrays import text_slices
from crmlake.llm.storage import keep

UNDETERMINED = "und"
GRAM = 4  # bytes
SLOT_BITS = 20
_FACTORS = (0x7FEB352D, 0x68E31DA5, 0x5851F42D)  # odd numbers, one for each slot of an n-gram

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _letter in range(26):
    _LETTERS[[0x41 + _letter, 0x61 + _letter]] = 0x61 + _letter


def _grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of some rows as numbers, and each one's row. What is no letter is one space."""
    letters = _LETTERS[data]
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 0x20) | (letters[:-1] != 0x20)
    bounds = np.append(0, np.cumsum(keep))[offsets]
    letters = letters[keep].astype(np.uint64)
    count = max(len(letters) - GRAM + 1, 0)
    grams = np.zeros(count, np.uint64)
    for k in range(GRAM):
        grams |= letters[k : k + count] << np.uint64(8 * k)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))[:count]
    inside = np.arange(count) + GRAM <= bounds[1:][row]
    return grams[inside], row[inside]


def _slots(grams: np.ndarray, factor: int) -> np.ndarray:
    return ((grams * np.uint64(factor)) & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - SLOT_BITS)


@dataclass
class LanguageModel:
    """``masks``: a 64-bit word per slot for every 64 languages. The languages are in order of their training text."""

    languages: list[str] = field(default_factory=list)
    masks: np.ndarray = field(default_factory=lambda: np.zeros((0, 1 << SLOT_BITS), np.uint64))

    def false_hits(self) -> np.ndarray:
        """Chance that an n-gram which a language lacks passes for one that it has."""
        set_bits = [np.count_nonzero(self.masks[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(self.languages))]
        return (np.array(set_bits) / (1 << SLOT_BITS)) ** len(_FACTORS)

    def hits(self, grams: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """How many of each row's n-grams each language has."""
        found = np.zeros((rows, len(self.languages)), np.int64)
        slots = [_slots(grams, factor) for factor in _FACTORS]
        for word, masks in enumerate(self.masks):
            both = masks[slots[0]]
            for more in slots[1:]:
                both &= masks[more]
            for k in range(64 * word, min(64 * word + 64, len(self.languages))):
                found[:, k] = np.bincount(row[(both >> np.uint64(k % 64) & np.uint64(1)).astype(bool)], minlength=rows)
        return found


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-grams of each language in a task's texts, with their numbers."""
    names: dict[str, int] = {}
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)

    for batch in batches:
        codes = np.array([names.setdefault(lang, len(names)) for lang in batch.column(0).to_pylist()], np.uint64)
        for begin, offsets, data in text_slices(batch.column(1)):
            grams, row = _grams(offsets, data)
            parts.append(np.unique(grams | codes[begin + row] << np.uint64(32), return_counts=True))
            if len(parts) > 32:
                parts = [merged()]
    if parts:
        keys, numbers = merged()
        lang = pa.array(list(names), pa.string()).take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
        columns = [lang, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(numbers)]
        for k in range(0, len(keys), 50_000):
            yield pa.RecordBatch.from_arrays([c.slice(k, 50_000) for c in columns], ["lang", "gram", "n"])


def fit_languages(texts: DataFrame, lang_col: str = "lang", text_col: str = "text", share: float = 0.5, least: float = 1e-6) -> LanguageModel:
    """Learn the languages of labelled texts; rows without a language or text are left out.

    A language contains an n-gram that makes up ``least`` of its text and is at
    least ``share`` as frequent there as in the language that uses it most. All
    texts are counted. What reaches the driver is the filter, which has a fixed size
    for every 64 languages, and the list of languages.
    """
    labelled = texts.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    counts = labelled.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counts = keep(counts)
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    if not languages:
        return LanguageModel()
    facts = F.create_map(*(x for k, lang in enumerate(languages) for x in (F.lit(lang), F.struct(F.lit(k).alias("k"), F.lit(float(totals[lang])).alias("all")))))
    rates = counts.withColumn("of", facts[F.col("lang")]).select("gram", "of.k", (F.col("n") / F.col("of.all")).alias("rate"))
    chosen = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where((F.col("rate") >= share * F.col("most")) & (F.col("rate") >= least))
    slots = F.array(*(F.shiftright((F.col("gram") * factor).bitwiseAND(0xFFFFFFFF), 32 - SLOT_BITS) for factor in _FACTORS))
    filled = (
        chosen.select(F.explode(slots).alias("slot"), F.floor(F.col("k") / 64).alias("word"), F.expr("shiftleft(1L, k % 64)").alias("bit"))
        .groupBy("word", "slot").agg(F.bit_or("bit").alias("mask")).toArrow()
    )
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    word, slot, mask = (filled[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("word", "slot", "mask"))
    masks[word, slot] = mask.view(np.uint64)
    return LanguageModel(languages, masks)


def _predictor(model: LanguageModel):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        letter, rate = regex.compile(r"\p{L}"), model.false_hits()
        for batch in batches:
            langs, scores = [], []
            for begin, offsets, data in text_slices(batch.column(1)):
                rows = len(offsets) - 1
                grams, row = _grams(offsets, data)
                total = np.bincount(row, minlength=rows)[:, None]
                texts = batch.column(1).slice(begin, rows)
                real = np.maximum(model.hits(grams, row, rows) - total * rate, 0) / (1 - rate) if model.languages else np.zeros((rows, 1))
                best = real.argmax(axis=1)
                score = real.max(axis=1) / np.maximum(real.sum(axis=1), 1e-9)
                for k, text in enumerate(texts):
                    known = bool(model.languages) and text.is_valid and letter.search(text.as_py()) is not None
                    langs.append(model.languages[best[k]] if known else UNDETERMINED)
                    scores.append(float(score[k]) if known else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every whole text.

    The score is the language's share of all languages' hits, 0 to 1. A text
    that is NULL or has no letter is ``und``, with score 0.
    """
    return docs.select(id_col, text_col).mapInArrow(_predictor(model), f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)
