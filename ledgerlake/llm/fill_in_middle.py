"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two drawn places into a prefix, a middle and a suffix, and
the middle moves to the end behind marks.  The places count code points, but
UTF-8 text is a row of bytes.  So eight bytes at a time are read as one
number: plain arithmetic marks the bytes that end a code point, a bit count
tells how many there are, a search in the running counts finds the word that
holds the wanted one, and arithmetic again finds its byte.  All texts of a
batch are cut by the same few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

PLACES = StructType([StructField(name, LongType()) for name in (
    "n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")])

_TOP = np.uint64(0x8080808080808080)
_ONES = np.uint64(0x0101010101010101)


class UnitIndex(NamedTuple):
    """Bytes that end a code point, as top bits of words of eight bytes, and their running count."""

    ends: np.ndarray
    counts: np.ndarray

    def before(self, offset: np.ndarray) -> np.ndarray:
        """Code points that end before each byte offset."""
        word = offset >> 3
        kept = (np.uint64(1) << (8 * (offset & 7)).astype(np.uint64)) - np.uint64(1)
        inside = np.bitwise_count(self.ends[word] & kept)
        return self.counts[word] - np.bitwise_count(self.ends[word]) + inside

    def end_of(self, unit: np.ndarray) -> np.ndarray:
        """Byte offset behind each code point, counted from 1."""
        word = np.minimum(np.searchsorted(self.counts, unit), len(self.counts) - 1)
        ends = self.ends[word]
        place = (unit - self.counts[word] + np.bitwise_count(ends)).astype(np.uint64)
        # Byte k of the product counts the ends in bytes 0 to k.
        running = (ends >> np.uint64(7)) * _ONES
        earlier = ((place - np.uint64(1)) * _ONES + _TOP - running) & _TOP
        return 8 * word + np.bitwise_count(earlier) + 1


def index_units(data: np.ndarray) -> UnitIndex:
    """Index the code points of UTF-8 bytes."""
    padded = np.zeros(len(data) // 8 * 8 + 16, dtype=np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    # Bytes 10xxxxxx continue a code point; all others start one, so the byte before them ends one.
    starts = (words & ~(words << np.uint64(1)) & _TOP) ^ _TOP
    following = np.append(starts[1:], _TOP)
    ends = (starts >> np.uint64(8)) | (following << np.uint64(56))
    return UnitIndex(ends, np.cumsum(np.bitwise_count(ends), dtype=np.int64))


def cut_places(text: pa.Array, first: np.ndarray, second: np.ndarray) -> dict[str, np.ndarray]:
    """Length of each text and where two draws cut it, in code points and in bytes.

    A draw counts modulo the length plus one, and the smaller of both comes first.
    """
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    index = index_units(data)
    units = index.before(offsets)
    begin, length = units[:-1], np.diff(units)
    one, two = first % (length + 1), second % (length + 1)
    low, high = np.minimum(one, two), np.maximum(one, two)

    def byte(cut):
        return np.where(cut > 0, index.end_of(np.maximum(begin + cut, 1)) - offsets[:-1], 0)

    return {"n": length, "prefix_chars": low, "middle_chars": high - low,
            "prefix_bytes": byte(low), "middle_bytes": byte(high) - byte(low)}


@F.arrow_udf(PLACES)
def _cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = cut_places(text, first.to_numpy(), second.to_numpy())
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in found.values()],
                                      names=list(found))


def _draw(seed: int, place: int) -> Column:
    """One of the numbers below 2**32 that belong to a document and never change."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"),
                                                         F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Rearranged texts: doc_id, n, form, prefix_chars, middle_chars, output.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain, where the text stays as it is: for ``plain_percent`` of the
    documents, for empty and null texts, and for texts that hold one of the
    marks, which keeps every output reversible.  Cuts depend on the seed and
    doc_id alone, so a rerun gives the same; repeated rows are cut alike.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("cut", _cut("text", _draw(seed, 0), _draw(seed, 1)))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (_draw(seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm") \
        .otherwise("psm")
    data, at, size = F.col("text").cast("binary"), F.col("cut.prefix_bytes"), F.col(
        "cut.middle_bytes")
    prefix = F.substring(data, F.lit(1), at)
    middle = F.substring(data, at + 1, size)
    suffix = F.substring(data, at + size + 1, F.octet_length("text"))
    p, s, m = (F.lit(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE))
    output = F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle)) \
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(data)
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        output.cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "<[PSM]>")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
