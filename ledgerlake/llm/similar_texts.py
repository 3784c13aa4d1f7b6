"""Texts whose sets of word n-grams are similar, joined by PartEnum signatures.

Two sets whose Jaccard similarity is high enough differ in at most k
elements, where k follows from their sizes.  The domain of n-grams is cut
into groups of three parts.  Of any k // 2 + 1 groups some has at most one
difference, and two of its parts have none.  A set's signatures are all
pairs of parts of a group; similar sets share one.  As k depends on size,
sets are taken by bands of size, and a set that can be similar to smaller
ones of the band below signs for that band as well.

Equal sets count once.  Signatures join sets to families, many of which only
share some lines.  Sketches of a few bytes then part sets that are certainly
not similar, and only what they leave together is compared in full.  Both use
matrix products over blocks of sets, which give out one link for each set and
not each similar pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.words import mix, shingles, split_words, text_slices
from ledgerlake.session import checkpoint_dir

WORDS, PERCENT = 5, 80
BAND_GROWTH = 1.5
#: A pair of parts may be empty and is then no signature.  One group in so many is spare, and a
#: set signs again, at most so often in all, while too few of its groups have all three pairs.
SPARE, TRIES = 8, 3
#: Bits of the shortest sketches; large sets have at least as many bits as elements.
SKETCH_BITS = 1024
#: Sets in a block when sketches and when whole sets are compared; columns of a matrix product.
SKETCH_SETS, BLOCK_SETS, COLUMNS = 1024, 256, 4096
#: About so many sets of a family are compared with all others first.
VISITORS = 16


@cache
def _bands(size: int, percent: int) -> list[tuple[int, int]]:
    """Number and allowed differences of each band that a set of this size signs for."""
    result, number, low = [], 0, 1
    while low <= size:
        high = int(low * BAND_GROWTH) + 1
        # The smaller set of a pair lies in the band, the larger one at most percent above it.
        if percent * size <= 100 * (high - 1):
            result.append((number, (100 - percent) * (high - 1) // percent))
        number, low = number + 1, high
    return result


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of distinct hashes; none where only equal sets are similar."""
    result = [np.zeros(0, dtype=np.uint64)]
    for band, differences in _bands(len(elements), percent):
        needed = differences // 2 + 1
        groups = needed + needed // SPARE
        for attempt in range(TRIES if differences else 0):
            salt = mix(np.array([band * TRIES + attempt], dtype=np.uint64) + np.uint64(1))
            hashes = mix(elements ^ salt)
            sums = np.zeros(3 * groups, dtype=np.uint64)
            np.add.at(sums, (hashes % np.uint64(3 * groups)).astype(np.int64), hashes)
            first = sums.reshape(groups, 3)
            second = np.roll(first, 1, axis=1)
            place = np.arange(3 * groups, dtype=np.uint64).reshape(groups, 3)
            signed = mix(mix(first + place) + second * np.uint64(3) + salt)
            filled = (first != 0) | (second != 0)
            result.append(signed[filled])
            if filled.all(axis=1).sum() >= needed:
                break
    return np.concatenate(result)


def _sets(text: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Distinct n-grams of each row."""
    for first, end, data, offsets in text_slices(text):
        found = split_words(data, offsets)
        for k in range(end - first):
            yield np.unique(shingles(found.hashes[found.bounds[k]:found.bounds[k + 1]], words))


def _set_id(elements: np.ndarray) -> int:
    """A 64-bit id of a set, also by its size."""
    total = np.array([elements.sum(dtype=np.uint64)]) + np.uint64(len(elements))
    return int(mix(total).view(np.int64)[0])


def _sketch(elements: np.ndarray) -> bytes:
    """For each of some bins whether the set has an odd number of elements there.

    Sketches of two sets differ in at most as many bits as the sets do in elements.
    Their number of bins is a power of two, so a long one folds to any shorter length.
    """
    size = max(SKETCH_BITS, 1 << (len(elements) - 1).bit_length())
    bins = (elements % np.uint64(size)).astype(np.int64)
    return np.packbits(np.bincount(bins, minlength=size) & 1 == 1).tobytes()


def _set_ids(documents: DataFrame, words: int) -> DataFrame:
    """Each row's doc_id, n_shingles, set_id and sketch; the last two are null for an empty set."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(x), _set_id(x), _sketch(x)) if len(x) else (0, None, None)
                     for x in _sets(batch["text"], words)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array([i for _, i, _ in found], pa.int64()),
                 pa.array([x for _, _, x in found], pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        name, f"doc_id {kind}, n_shingles long, set_id long, sketch binary")


def _signed(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Signatures of all sets: set_id, signatures; equal sets of a task sign once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids, signed = [], []
                for elements in _sets(batch["text"].slice(at, 500), words):
                    name = _set_id(elements) if len(elements) else None
                    if name is not None and name not in done:
                        done.add(name)
                        ids.append(name)
                        signed.append(signatures(elements, percent).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(signed, pa.list_(pa.int64()))],
                    names=["set_id", "signatures"])

    return documents.select("text").mapInArrow(sign, "set_id long, signatures array<long>")


def _met_sets(rows: DataFrame) -> DataFrame:
    """Each set that shares a signature, with the first set that has it: a, b.

    Sorted by signature, rows of one signature pass by one after another.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first = None, np.zeros(1, dtype=np.int64)
        for batch in batches:
            keys, sets = batch["signature"].to_numpy(), batch["set_id"].to_numpy()
            if not len(keys):
                continue
            starts = np.append(key is None or keys[0] != key, keys[1:] != keys[:-1])
            firsts = np.append(first, sets[starts])[np.cumsum(starts)]
            key, first = keys[-1], firsts[-1:]
            met = sets != firsts
            yield pa.RecordBatch.from_arrays([pa.array(sets[met]), pa.array(firsts[met])],
                                             names=["a", "b"])

    return (rows.select(F.explode("signatures").alias("signature"), "set_id")
            .repartition("signature").sortWithinPartitions("signature", "set_id")
            .mapInArrow(meet, "a long, b long"))


def _elements(documents: DataFrame, rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The n-grams of the wanted sets, read again from one document of each: set_id, elements."""
    chosen = rows.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(
        F.min("doc_id").alias("chosen_id"))
    texts = documents.select("doc_id", "text").join(
        chosen.select("chosen_id").distinct(), F.col("doc_id").eqNullSafe(F.col("chosen_id")),
        "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [x for x in _sets(batch["text"].slice(at, 500), words) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(x) for x in found], pa.int64()),
                     pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
                    names=["set_id", "elements"])

    return (texts.select("text").mapInArrow(read, "set_id long, elements array<long>")
            .join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]))


def _least_linked(names: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Each set with the smallest it is joined to by links, where that is another: a, b."""
    np.fill_diagonal(linked, True)
    least = names.copy()
    while True:
        after = np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        if (after == least).all():
            break
        least = after
    joined = least != names
    return pa.table({"a": names[joined], "b": least[joined]})


def _compare_sketches(table: pa.Table, percent: int) -> pa.Table:
    """Links among sets of a table whose sizes and sketches allow that they are similar."""
    sizes = table["n_shingles"].to_numpy()
    sketches = [np.frombuffer(x, dtype=np.uint8) for x in table["sketch"].to_pylist()]
    lengths = np.array([len(x) for x in sketches])
    linked = np.minimum(sizes[:, None], sizes) * 100 >= np.maximum(sizes[:, None], sizes) * percent
    allowed = (sizes[:, None] + sizes) * (100.0 - percent) / (100.0 + percent) + 0.01
    for length in np.unique(lengths):
        # Each two sets are compared at the length of the shorter sketch.
        rows = np.flatnonzero(lengths >= length)
        folded = np.stack([np.bitwise_xor.reduce(sketches[k].reshape(-1, length)) for k in rows])
        common = np.zeros((len(rows), len(rows)), dtype=np.float32)
        for low in range(0, length, COLUMNS // 8):
            bits = np.unpackbits(folded[:, low:low + COLUMNS // 8], axis=1).astype(np.float32)
            common += bits @ bits.T
        ones = common.diagonal()
        shortest = np.minimum(lengths[rows][:, None], lengths[rows]) == length
        place = np.ix_(rows, rows)
        linked[place] &= ~shortest | (ones[:, None] + ones - 2 * common <= allowed[place])
    return _least_linked(table["set_id"].to_numpy(), linked)


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links among the similar sets of a table.

    Sets and elements make up a matrix of zeros and ones; its product with
    itself, taken over some columns at a time, counts common elements.
    """
    names = table["set_id"].to_numpy()
    elements = table["elements"].combine_chunks()
    owner = np.repeat(np.arange(len(names)), np.diff(elements.offsets.to_numpy()))
    sizes = np.bincount(owner, minlength=len(names))
    _, column, times = np.unique(elements.flatten().to_numpy(), return_inverse=True,
                                 return_counts=True)
    column, owner = column[times[column] > 1], owner[times[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(names), len(names)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + COLUMNS)))
        matrix = np.zeros((len(names), COLUMNS), dtype=np.float32)
        matrix[owner[part], column[part] - low] = 1
        common += matrix @ matrix.T
    either = sizes[:, None] + sizes - common
    return _least_linked(names, common * 100.0 >= either * float(percent))


def _visits(sets: DataFrame, size: int) -> DataFrame:
    """Groups in which each guest of a family meets all its sets: set_id, family, block, room.

    ``sets`` has set_id, family and guest.  Sets are dealt into blocks and
    guests also into rooms, of about ``size`` each; every two make up a group.
    """
    counts = sets.groupBy("family").agg(
        F.ceil(F.count("*") / size).alias("blocks"),
        F.greatest(F.lit(1), F.ceil(F.count_if("guest") / size)).alias("rooms"))
    placed = sets.join(counts, "family").withColumns({
        "block": F.pmod(F.xxhash64("set_id"), F.col("blocks")),
        "room": F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("rooms"))})

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    return placed.select("set_id", "family", "block", each("rooms").alias("room")).unionAll(
        placed.where("guest").select("set_id", "family", each("blocks").alias("block"), "room")
    ).distinct()


def _close_sets(families: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Families cut up where sketches show that sets are not similar: set_id, family.

    Sizes are classed so that similar sets are at most one class apart, and
    the sets of a class meet only each other and those of the class above.
    """
    sketches = rows.join(families, "set_id").groupBy("set_id", "family").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")).checkpoint()
    step = math.log(100 / percent) + 0.001
    own = F.floor(F.log("n_shingles") / step)
    sets = sketches.select("set_id", "family", own.alias("own"), F.explode(
        F.array(own, own - 1)).alias("class")).select(
        "set_id", F.struct("family", "class").alias("family"),
        (F.col("own") == F.col("class")).alias("guest"))
    groups = sketches.drop("family").join(_visits(sets, SKETCH_SETS), "set_id").groupBy(
        "family", "block", "room")

    def compare(table: pa.Table) -> pa.Table:
        return _compare_sketches(table, percent)

    return components(groups.applyInArrow(compare, "a long, b long")).select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))


def _linked_sets(families: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Component of each set that is linked with another: node, component.

    All sets of a family are compared with a few of them, which links most
    sets of a large one.  Those outside its largest component are then
    compared with all others.
    """
    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, percent)

    def links(sets: DataFrame) -> DataFrame:
        return elements.join(_visits(sets, BLOCK_SETS), "set_id").groupBy(
            "family", "block", "room").applyInArrow(compare, "a long, b long").checkpoint()

    members = F.count("*").over(Window.partitionBy("family"))
    sets = families.withColumn("members", members).checkpoint()
    visitor = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("members")) < VISITORS
    found = links(sets.select("set_id", "family", visitor.alias("guest")))
    parts = components(found)
    large = sets.where(F.col("members") > BLOCK_SETS)
    large = large.join(parts, large["set_id"] == parts["node"], "left").select(
        "set_id", "family", F.coalesce("component", "set_id").alias("part"))
    main = large.groupBy("family", "part").count().groupBy("family").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts"))
    rest = large.join(main.where("parts > 1"), "family").select(
        "set_id", "family", (F.col("part") != F.col("main")).alias("guest")).checkpoint()
    return parts if rest.isEmpty() else components(found.unionAll(links(rest)))


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by similar n-gram sets: doc_id, n_shingles, component_id.

    Two documents link when their sets' intersection is at least ``percent``
    per cent of the union.  ``component_id`` is the smallest doc_id that
    links lead to.  A text with fewer words than an n-gram is one n-gram;
    texts without words have none and link with nothing.  Each row gets a
    result, also repeated ones.
    """
    checkpoint_dir(documents.sparkSession)
    # Signatures outweigh the texts, so they are only shuffled and never stored as well.
    families = components(_met_sets(_signed(documents, words, percent))).select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))
    rows = _set_ids(documents, words).checkpoint()
    families = _close_sets(families, rows, percent)
    elements = _elements(documents, rows, families.select("set_id"), words).checkpoint()
    parts = _linked_sets(families, elements, percent)
    rows = rows.join(parts, rows["set_id"] == parts["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    least = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def drop_similar(documents: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns."""
    dropped = similar_groups(documents).where("doc_id != component_id").select(
        F.col("doc_id").alias("_dropped"))
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")
