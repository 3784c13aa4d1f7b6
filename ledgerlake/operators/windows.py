"""Trailing time-window counts that survive skewed keys.

A plain ``Window.partitionBy(key).orderBy(t).rangeBetween(-w, 0)`` sends
every event of a key to one task; a customer owning a tenth of all
transactions would then be one enormous sort.  Here the same exact result
is computed in bounded pieces:

1. events are pre-aggregated per key and whole epoch second (partial
   aggregation, so a hot key shrinks map-side);
2. each per-second row is placed in its own time bucket of width ``w`` and,
   as context, in the following bucket;
3. a range window runs per (key, bucket), so a partition holds at most
   ``2 * w`` per-second rows no matter how hot the key is;
4. the per-second totals are joined back on (key, second), which hashes on
   the second too and so spreads a hot key over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_counts(df: DataFrame, key: str, ts_col: str, seconds: int,
                    value_col: str | None = None,
                    count_name: str = "window_count",
                    sum_name: str | None = None, exact_time: bool = False,
                    day_shares: int = 0) -> DataFrame:
    """Add, per row, how many rows of the same ``key`` fall in [s - seconds, s].

    ``s`` is the row's whole epoch second; rows in the same second (peers)
    are included.  With ``value_col`` and ``sum_name`` the sum of that
    column over the same frame is added too.  Rows with a NULL time or key
    get NULL counts.  With ``exact_time`` the frame is [t - seconds, t] on
    microsecond timestamps instead of whole seconds.

    With ``day_shares`` the rows of a day come out in at most so many tasks,
    ready to be stored by day: whole rows are then shuffled once and not for
    the counts and the days apart.
    """
    if exact_time:
        sec = F.unix_micros(F.col(ts_col))
        seconds = int(seconds) * 1_000_000
    else:
        sec = F.unix_timestamp(F.col(ts_col))
    keyed = df.withColumn("_w_sec", sec)

    aggs = [F.count(F.lit(1)).alias("_w_n")]
    if value_col is not None:
        aggs.append(F.sum(F.col(value_col)).alias("_w_v"))
    per_second = (keyed.where(F.col("_w_sec").isNotNull() & F.col(key).isNotNull())
                       .groupBy(key, "_w_sec").agg(*aggs))

    own = F.floor(F.col("_w_sec") / F.lit(seconds)).cast("long")
    # Each second sits in its own bucket and, as context, in the next one.
    placed = per_second.select("*", F.explode(F.array(own, own + 1)).alias("_w_bucket"))
    placed = placed.withColumn("_w_own", F.col("_w_bucket") == own)
    frame = (Window.partitionBy(key, "_w_bucket").orderBy("_w_sec")
                   .rangeBetween(-seconds, 0))
    totals = placed.withColumn("_w_cnt", F.sum("_w_n").over(frame))
    cols = [key, "_w_sec", F.col("_w_cnt").alias(count_name)]
    if value_col is not None and sum_name:
        totals = totals.withColumn("_w_sum", F.sum("_w_v").over(frame))
        cols.append(F.col("_w_sum").alias(sum_name))
    totals = totals.where("_w_own").select(*cols)

    added = [count_name] + ([sum_name] if value_col is not None and sum_name else [])
    if day_shares:
        # Rows and totals are dealt out by day alone, which a join on key and second can't be.
        second = F.timestamp_micros("_w_sec") if exact_time else F.timestamp_seconds("_w_sec")
        both = keyed.withColumn("_w_row", F.lit(True)).unionByName(
            totals, allowMissingColumns=True).withColumns({
                "_w_day": F.to_date(second),
                "_w_share": F.pmod(F.xxhash64(key, F.hour(second)), F.lit(day_shares))})
        same = Window.partitionBy("_w_day", "_w_share", key, "_w_sec")
        joined = both.repartition("_w_day", "_w_share").withColumns(
            {name: F.max(name).over(same) for name in added}).where("_w_row")
    else:
        joined = keyed.join(totals, [key, "_w_sec"], "left")
    return joined.select(*df.columns, *added)
