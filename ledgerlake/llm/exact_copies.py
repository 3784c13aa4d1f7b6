"""Exact copies, found by sorting contents.

Two texts are copies when they are equal without their white space.  Rows
are range-partitioned by content with sampled splitters and sorted, so
copies stand next to each other and full comparisons of neighbours find
them.  Large groups of copies are cut into slices by row, so that a content
shared by a third of all rows spreads over many partitions; the slices'
leaders then meet by the content's SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

SLICES = 64
HEAD = 16


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def copy_groups(documents: DataFrame) -> DataFrame:
    """Group of each row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most code points stays, then the one
    with the smallest doc_id (null last).  Exactly one row of a group is
    ``kept``, also when whole rows repeat.  Empty and null texts are equal.
    """
    checkpoint_dir(documents.sparkSession)
    length = F.length(F.coalesce("text", F.lit("")))
    rows = documents.select(
        "doc_id", length.alias("length"), normalised(F.col("text")).alias("content"),
        F.pmod(F.xxhash64("doc_id", length), F.lit(SLICES)).alias("slice"))
    # Splitters are sampled on the driver, so they hold a content's head and hash, not all of it.
    rows = rows.withColumns({"head": F.left("content", F.lit(HEAD)),
                             "mark": F.xxhash64("content")})
    best_first = [F.desc("length"), F.asc_nulls_last("doc_id")]
    in_slice = Window.partitionBy("head", "mark", "slice", "content").orderBy(*best_first)
    rows = (rows.repartitionByRange("head", "mark", "slice")
            .withColumn("place", F.row_number().over(in_slice))
            .select("doc_id", "length", "slice", "place",
                    F.sha2("content", 256).alias("text_sha256"))
            .checkpoint())
    sizes = rows.groupBy("text_sha256", "slice").agg(F.count("*").alias("members"))
    slices = rows.where("place = 1").drop("place").join(sizes, ["text_sha256", "slice"])
    group = Window.partitionBy("text_sha256")
    slices = slices.select(
        "text_sha256", "slice",
        F.first("doc_id").over(group.orderBy(*best_first, "slice")).alias("keep_id"),
        F.sum("members").over(group).alias("group_size"),
        (F.row_number().over(group.orderBy(*best_first, "slice")) == 1).alias("leads"))
    return rows.join(slices, ["text_sha256", "slice"]).select(
        "doc_id", "keep_id", "group_size", (F.col("leads") & (F.col("place") == 1)).alias("kept"),
        "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    kept = copy_groups(documents).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    names = documents.columns
    rows = documents.withColumn("_text", F.sha2(normalised(F.col("text")), 256))
    same = rows["doc_id"].eqNullSafe(kept["_kept_id"]) & (rows["_text"] == kept["_kept_text"])
    return (rows.join(kept, same, "left_semi")
            .dropDuplicates(["doc_id", "_text"]).select(*names))
