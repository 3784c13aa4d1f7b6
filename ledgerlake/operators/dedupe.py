"""Keep one row per business key.

The newest extract of a key wins (greatest ``updated_at``, NULL lowest).
It is written as ``row_number() == 1`` over the key: Spark plans that as a
group limit that first keeps one row per key inside every input partition
(before the shuffle), so a key repeated millions of times, copies
included, is collapsed map-side instead of landing whole in one task, and
the columns a job does not read are never scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FLOOR = "0001-01-01 00:00:00"
#: Up to so many keys are sent to all tasks.
MOVED_KEYS = 100_000


def latest_per_key(df: DataFrame, keys: str | list[str],
                   order_col: str = "updated_at") -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Rows tied on the key and ``order_col`` are copies, so which copy wins
    does not matter.  Column order and types are preserved.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rank = F.coalesce(F.col(order_col), F.lit(_FLOOR).cast("timestamp"))
    w = Window.partitionBy(*keys).orderBy(rank.desc())
    return (df.withColumn("_dedupe_rn", F.row_number().over(w))
              .where(F.col("_dedupe_rn") == 1).drop("_dedupe_rn"))


def latest_by_part(df: DataFrame, key: str, part: str, shares: int,
                   order_col: str = "updated_at") -> DataFrame:
    """:func:`latest_per_key` with the rows of a part in at most ``shares`` tasks.

    Whole rows are shuffled once, by part, and not by key as well.  Keys whose
    versions lie in several parts are found by their narrow columns first.
    """
    rank = F.coalesce(F.col(order_col), F.lit(_FLOOR).cast("timestamp"))
    moved = df.groupBy(F.col(key).alias("_key")).agg(
        F.min(part).alias("_first"), F.max(part).alias("_last"),
        F.max(F.struct(rank.alias("at"), F.col(part).alias("part"))).alias("_latest"),
    ).where("_first != _last").select("_key", F.col("_latest.part").alias("_part")).checkpoint()
    count = moved.count()
    if count > MOVED_KEYS:
        return latest_per_key(df, key, order_col).hint("rebalance", F.col(part))
    if count:
        older = F.col(key).eqNullSafe(F.col("_key")) & (F.col(part) != F.col("_part"))
        df = df.join(F.broadcast(moved), older, "left_anti")
    share = F.pmod(F.xxhash64(key), F.lit(shares))
    placed = df.withColumn("_share", share).repartition(part, "_share")
    return latest_per_key(placed, [part, "_share", key], order_col).drop("_share")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies counted once (a hash aggregate with partial combine)."""
    return df.dropDuplicates()


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """Collapse redelivered copies that share an id (copies are identical)."""
    return df.dropDuplicates([key])
