"""Benchmark items that occur in documents, also when edited.

Runs of three words are seeds.  Wherever a document has any seed of an item,
the words around it are aligned with the item by Smith-Waterman: one point
for an equal word, minus one for a changed, missing or added word.  The best
alignment, divided by the item's length, is the similarity.  All seeds count,
since an edited copy may have kept only those that are frequent elsewhere.

White space, ASCII punctuation and the case of A-Z do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import shingles, split_words, text_slices

SEED_WORDS = 3
LEAST_SIMILARITY = 0.5
#: Benchmark items held by each task at a time; more are taken in further blocks.
BLOCK_ITEMS = 20_000
#: Cells of the alignment table that are worked on together.
CELLS = 1 << 21

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


class ItemSeeds(NamedTuple):
    """Items' words, item k at bounds[k] to bounds[k + 1], and the seeds that lead to them."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = split_words(_PLAIN[data], offsets)
    return found.hashes, found.bounds


def _seeds(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each seed; none crosses from one text to the next."""
    if len(words) < SEED_WORDS:
        return words[:0], np.zeros(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.flatnonzero(owner[SEED_WORDS - 1:] == owner[:len(owner) - SEED_WORDS + 1])
    return shingles(words, SEED_WORDS)[place], place


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a sorted table has."""
    if not len(table):
        return np.zeros(len(keys), dtype=bool)
    return table[np.minimum(np.searchsorted(table, keys), len(table) - 1)] == keys


def item_seeds(benchmark: DataFrame) -> Iterator[ItemSeeds]:
    """Seeds of the benchmark's items (item_id, text), in blocks of bounded size.

    Items with fewer words than a seed have none and are never found.
    """
    total = benchmark.count()
    blocks = max(1, -(-total // BLOCK_ITEMS))
    numbered = benchmark.select("item_id", "text").withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).orderBy("item_id", "text").toArrow()
        ids, words, bounds = rows["item_id"].to_pylist(), [], [0]
        for _, _, data, offsets in text_slices(rows["text"].combine_chunks()):
            found, cuts = _plain_words(data, offsets)
            words.append(found)
            bounds += (cuts[1:] + bounds[-1]).tolist()
        words = np.concatenate([*words, np.zeros(0, np.uint64)])
        bounds = np.array(bounds)
        seeds, place = _seeds(words, bounds)
        item = np.searchsorted(bounds, place, "right") - 1
        order = np.argsort(seeds, kind="stable")
        yield ItemSeeds(ids, words, bounds, seeds[order], item[order],
                        place[order] - bounds[item[order]])


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of items with the same row of windows, and its end.

    Zeros fill up short rows and match nothing.
    """
    rows, width = windows.shape
    column = np.arange(width + 1)
    line = np.zeros((rows, width + 1), dtype=np.int32)
    best, end = np.zeros(rows, dtype=np.int32), np.zeros(rows, dtype=np.int64)
    for word in items.T:
        same = (windows == word[:, None]) & (word[:, None] != 0)
        fresh = np.maximum(line - 1, 0)
        fresh[:, 1:] = np.maximum(fresh[:, 1:], line[:, :-1] + np.where(same, 1, -1))
        line = np.maximum.accumulate(fresh + column, axis=1) - column
        top = line.argmax(axis=1)
        score = line[np.arange(rows), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
    return best, end


def _gather(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows of words from start to end, filled up with zeros."""
    place = start[:, None] + np.arange(max(1, int((end - start).max())))
    return np.where(place < end[:, None], words[np.minimum(place, len(words) - 1)], 0)


def find_items(index: ItemSeeds, text: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of a text column with an item's place, similarity and last word in the text.

    An item that occurs several times in a text is given once, at its best.
    """
    for first, _, data, offsets in text_slices(text):
        words, bounds = _plain_words(data, offsets)
        seeds, place = _seeds(words, bounds)
        hit = _find(index.seeds, seeds)
        seeds, place = seeds[hit], place[hit]
        low = np.searchsorted(index.seeds, seeds)
        count = np.searchsorted(index.seeds, seeds, "right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        place = np.repeat(place, count)
        item = index.item[entry]
        size = index.bounds[item + 1] - index.bounds[item]
        begin = place - index.place[entry]
        owner = np.searchsorted(bounds, place, "right") - 1
        # Hits of an item within half its length share a window.  Edits move an occurrence that
        # is similar enough by half a length more, so the window reaches a whole length beyond.
        near = begin // np.maximum(size // 2, 1)
        _, kept = np.unique(np.stack([owner, item, near]), axis=1, return_index=True)
        kept = kept[np.argsort(size[kept], kind="stable")]
        found = []
        while len(kept):
            longest = size[kept[-1]]
            batch, kept = (kept[-max(1, CELLS // (3 * longest + 1)):],
                           kept[:-max(1, CELLS // (3 * longest + 1))])
            slack = size[batch] + 1
            start = np.maximum(begin[batch] - slack, bounds[owner[batch]])
            end = np.minimum(begin[batch] + size[batch] + slack, bounds[owner[batch] + 1])
            items = _gather(index.words, index.bounds[item[batch]], index.bounds[item[batch] + 1])
            score, last = align(items, _gather(words, start, end))
            found.append(np.stack([owner[batch], item[batch], score / size[batch],
                                   start + last - 1 - bounds[owner[batch]]]))
        if found:
            found = np.concatenate(found, axis=1)
            found = found[:, found[2] >= LEAST_SIMILARITY]
            found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
            _, best = np.unique(found[:2], axis=1, return_index=True)
            rows, items, similarity, last = found[:, np.sort(best)]
            yield first + rows.astype(int), items.astype(int), similarity, last.astype(np.int64)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, last_word.

    ``last_word`` is the place (from 0) where the occurrence ends.  Null and
    empty texts have no items; repeated documents and repeated items give
    repeated rows.
    """
    kinds = [frame.schema[name].dataType.simpleString()
             for frame, name in ((documents, "doc_id"), (benchmark, "item_id"))]
    result = None
    for index in item_seeds(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids = pa.array(shared.value.ids)
            for batch in batches:
                for rows, items, similarity, last in find_items(shared.value, batch["text"]):
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(rows)), ids.take(pa.array(items)),
                         pa.array(similarity), pa.array(last)],
                        names=["doc_id", "item_id", "similarity", "last_word"])

        found = documents.select("doc_id", "text").mapInArrow(
            find, f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, last_word long")
        result = found if result is None else result.unionAll(found)
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    kept = documents
    for index in item_seeds(benchmark):
        kept = kept.where(F.arrow_udf(_without_items(documents, index), "boolean")("text"))
    return kept


def _without_items(documents: DataFrame, index: ItemSeeds):
    """Function that tells of each text whether it has none of the items."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def clean(text: pa.Array) -> pa.Array:
        result = np.ones(len(text), dtype=bool)
        for rows, *_ in find_items(shared.value, text):
            result[rows] = False
        return pa.array(result)

    return clean
