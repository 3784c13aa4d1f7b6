"""Runs of lines that occur again, found by a suffix array over line ids.

A document is a sequence of line ids, and each line begins a suffix.
Suffixes are ranked by their first line, then by two lines, and so on: the
rank of a longer prefix follows from the ranks of the shorter ones at its
first and second line.  Suffixes of equal rank share a longest common prefix
of at least that length, so each rank that occurs twice is an interval of the
suffix array, and marks a repeated run.  All copies of a run but the first
are deleted if it has ``least_lines`` lines, or fewer with ``least_words``
words in all.  Copies may overlap, as in a line that repeats many times in a
row; lines that belong to a first copy stay.

Deleting needs no deeper order than ``least_lines``: a longer repeated run
is the union of its windows of that length, and each of those is repeated
too.  A suffix whose prefix occurs once is settled and takes no further part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

LEAST_LINES = 3
#: Words from which a run of fewer lines is deleted too.
LEAST_WORDS = 50


def text_lines(text: Column) -> Column:
    """Lines of a text, blank ones together with the line before; null counts as empty."""
    return F.split(F.coalesce(text, F.lit("")), r"\n(?=[^\n]*\S)", -1)


def _rank(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Put ``rank`` in place of the keys; suffixes whose keys occur once go.

    Counts are combined before the exchange and the distinct keys sorted by
    range, so a frequent key is one row.  A rank is the key's partition and
    row there, which follows the order without a sum over all partitions.
    """
    repeated = suffixes.groupBy(*keys).agg(F.count("*").alias("times")).where("times > 1")
    ranks = (repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
             .select(*keys, F.monotonically_increasing_id().alias("new_rank")).checkpoint())
    return suffixes.join(ranks, list(keys)).select(
        "doc_id", "mark", "place", "line_words", "words", F.col("new_rank").alias("rank"))


def _runs_of(suffixes: DataFrame, length: int) -> DataFrame:
    return suffixes.select("doc_id", "mark", "place", "rank", F.lit(length).alias("length"))


def repeated_runs(documents: DataFrame, least_lines: int = LEAST_LINES,
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """Later copies of repeated runs: doc_id, mark and ``runs`` of first and last line.

    The first copy is that with the smallest doc_id (null last), then the
    smallest ``mark``, which is a hash of the text, and line.  Rows that repeat as a
    whole count as one.  Lines are equal when they are without outer blanks.
    """
    checkpoint_dir(documents.sparkSession)
    line = F.trim(F.regexp_replace("content", r"\s+$", ""))
    size = F.regexp_count("content", F.lit(r"\S+")).cast("long")
    # Two 64-bit hashes make up a line's id, so different lines do not meet.
    suffixes = documents.select(
        "doc_id", F.xxhash64("text").alias("mark"),
        F.posexplode(text_lines(F.col("text"))).alias("place", "content")).select(
        "doc_id", "mark", "place", F.xxhash64(line).alias("id"),
        F.xxhash64(F.lit(1), line).alias("other_id"), size.alias("line_words"),
        size.alias("words")).checkpoint()
    suffixes = _rank(suffixes, "id", "other_id")
    ahead = Window.partitionBy("doc_id", "mark").orderBy("place").rangeBetween(1, 1)
    found = []
    for length in range(1, least_lines):
        pairs = suffixes.withColumns({"next_rank": F.first("rank").over(ahead),
                                      "next_words": F.first("words").over(ahead)}).checkpoint()
        found.append(_runs_of(pairs.where(F.col("words") >= least_words), length))
        longer = pairs.where("next_rank is not null").withColumn(
            "words", F.col("line_words") + F.col("next_words"))
        suffixes = _rank(longer, "rank", "next_rank")
    found = reduce(DataFrame.unionAll, [*found, _runs_of(suffixes.checkpoint(), least_lines)])
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark", "place")
    first = found.groupBy("length", "rank").agg(F.min(at).alias("first"))
    # All that follows is by text, so its rows move once.
    copies = found.join(first, ["length", "rank"]).select(
        "doc_id", "mark", "place", "length", (at == F.col("first")).alias("is_first")).repartition(
        "doc_id", "mark")
    lines = copies.select("doc_id", "mark", "is_first", F.explode(F.sequence(
        "place", F.col("place") + F.col("length") - 1)).alias("line"))
    later = lines.groupBy("doc_id", "mark", "line").agg(
        F.bool_or("is_first").alias("is_first")).where("not is_first")
    # Lines in a row are as far from their row numbers.
    in_text = Window.partitionBy("doc_id", "mark").orderBy("line")
    runs = later.withColumn("run", F.col("line") - F.row_number().over(in_text)).groupBy(
        "doc_id", "mark", "run").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    return runs.groupBy("doc_id", "mark").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def drop_repeated_lines(documents: DataFrame, least_lines: int = LEAST_LINES,
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with later copies of repeated runs deleted from their texts.

    All columns stay, and ``removed_lines`` is added.  Null texts stay null;
    a text of which all lines go is empty.
    """
    runs = repeated_runs(documents, least_lines, least_words).select(
        F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), F.col("runs").alias("_runs"))
    same = (documents["doc_id"].eqNullSafe(F.col("_id"))
            & (F.xxhash64(documents["text"]) == F.col("_mark")))
    rows = documents.join(runs, same, "left").withColumn("_lines", text_lines(F.col("text")))
    # What stays lies before the first run, between runs, and after the last.
    edges = F.sequence(F.lit(0), F.size("_runs"))
    kept = F.flatten(F.transform(edges, lambda k: F.slice(
        "_lines", F.coalesce(F.get("_runs", k - 1)["last"] + 2, F.lit(1)),
        F.coalesce(F.get("_runs", k)["first"], F.size("_lines"))
        - F.coalesce(F.get("_runs", k - 1)["last"] + 1, F.lit(0)))))
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return rows.withColumns({
        "text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "removed_lines": F.coalesce(removed, F.lit(0)).cast("long"),
    }).drop("_id", "_mark", "_runs", "_lines")
