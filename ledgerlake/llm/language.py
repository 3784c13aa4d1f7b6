"""Language of texts by bit-sliced Bloom filters over byte n-grams.

One table of slots serves all languages: a slot holds a bitmask with a bit
for each language, so two look-ups and an AND give every language that
contains an n-gram.  A text's share of n-grams found in a language is
corrected for the filter's false positives, and the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import mix, text_slices

UNKNOWN = "und"
GRAM = 5
#: Bounds of what the filters are fitted on: documents and distinct n-grams of each language.
SAMPLE_DOCUMENTS = 1000
MOST_GRAMS = 1 << 16
SLOT_BITS = 20
#: An n-gram is left out of a language where it is this many times rarer than in another.
RARER = 8
LEAST_SHARE = 0.02


class LanguageFilter(NamedTuple):
    """``slots[lane, slot]`` has bit b set if language 8 * lane + b may contain the n-gram."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of the n-gram at each byte; a text's end is filled up with spaces."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    place = np.arange(len(data))
    total = data.astype(np.uint64)
    for k in range(1, GRAM):
        later = np.full(len(data), 32, dtype=np.uint8)
        later[:-k] = data[k:]
        total = total << np.uint64(8) | np.where(place + k < ends, later, 32).astype(np.uint64)
    return mix(total)


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return ((grams & mask).astype(np.int64),
            (grams >> np.uint64(SLOT_BITS) & mask).astype(np.int64))


def learn(labelled: DataFrame, seed: int = 0) -> LanguageFilter:
    """Fit the filters on rows of text and lang.

    At most about ``SAMPLE_DOCUMENTS`` rows of each language are drawn.  Rows
    without text or language are left out; without any row the result knows
    no language.
    """
    labelled = labelled.select("text", "lang").dropna()
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    lanes = max(1, -(-len(languages) // 8))
    slots = np.zeros((lanes, 1 << SLOT_BITS), dtype=np.uint8)
    if languages:
        shares = {name: min(1.0, SAMPLE_DOCUMENTS / n) for name, n in rows.items()}

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = np.array(batch["lang"].to_pylist(), dtype=object)
                for first, end, data, offsets in text_slices(batch["text"]):
                    grams, owner = _grams(data, offsets), np.repeat(names[first:end],
                                                                   np.diff(offsets))
                    for name in set(names[first:end]):
                        found, times = np.unique(grams[owner == name], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(found), pa.string()),
                             pa.array(found.view(np.int64)), pa.array(times, pa.int64())],
                            names=["lang", "gram", "times"])

        found = (labelled.sampleBy("lang", shares, seed)
                 .mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram")
                 .agg(F.sum("times").alias("times")).where("times > 1").toPandas())
        found["share"] = found["times"] / found.groupby("lang")["times"].transform("sum")
        most = found.groupby("gram")["share"].transform("max")
        found = found[found["share"] * RARER >= most].sort_values(
            ["times", "gram"], ascending=[False, True]).groupby("lang").head(MOST_GRAMS)
        for k, name in enumerate(languages):
            grams = found["gram"][found["lang"] == name].to_numpy(np.int64).view(np.uint64)
            for slot in _slots(grams):
                slots[k // 8, slot] |= np.uint8(1 << k % 8)
    filled = np.array([np.mean(slots[k // 8] >> k % 8 & 1) for k in range(len(languages))])
    return LanguageFilter(languages, slots, filled ** 2)


def language_shares(model: LanguageFilter, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Corrected share of each text's n-grams (rows) that each language (columns) contains."""
    first, second = _slots(_grams(data, offsets))
    sizes = np.diff(offsets)
    full = sizes > 0
    shares = np.zeros((len(sizes), len(model.languages)))
    for lane, slots in enumerate(model.slots):
        masks = slots[first] & slots[second]
        for bit in range(min(8, len(model.languages) - 8 * lane)):
            if full.any():
                hits = np.add.reduceat(masks >> np.uint8(bit) & np.uint8(1),
                                       offsets[:-1][full], dtype=np.int64)
                shares[full, 8 * lane + bit] = hits / sizes[full]
    wrong = model.false_positives
    return np.clip((shares - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)


def _decide(model: LanguageFilter, batch: pa.RecordBatch) -> tuple[list, np.ndarray, np.ndarray]:
    """Language, score and share of known n-grams of each row of text and has_letter."""
    names, scores, known = [], np.zeros(len(batch)), np.zeros(len(batch))
    letters = batch["has_letter"].to_numpy(zero_copy_only=False)
    for first, end, data, offsets in text_slices(batch["text"]):
        if not model.languages:
            names += [UNKNOWN] * (end - first)
            continue
        shares = language_shares(model, data, offsets)
        best = shares.argmax(axis=1)
        top = shares[np.arange(len(best)), best]
        good = letters[first:end]
        names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, good)]
        scores[first:end] = np.where(good, top / np.maximum(shares.sum(axis=1), 1e-9), 0)
        known[first:end] = top
    return names, scores, known


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Language of each document: doc_id, lang_pred and score from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0.  Each row
    is decided alone, from its whole text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, _ = _decide(shared.value, batch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", _has_letter().alias("has_letter")).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")


def drop_unknown(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """The documents in a known language, with all their columns.

    Texts without a letter go, and those of whose n-grams no language
    contains ``LEAST_SHARE``.  If the model knows no language, only texts
    without a letter go.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def known(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, pa.array([True] * len(text))],
                                           names=["text", "has_letter"])
        return pa.array(_decide(shared.value, batch)[2] >= LEAST_SHARE)

    rows = documents.where(_has_letter())
    if not model.languages:
        return rows
    return rows.where(F.arrow_udf(known, "boolean")("text"))
