"""Running totals and exact percentiles of groups of any size.

A window over a group sorts all of it in one task.  Here rows are counted
per value first, value ranges are dealt to tasks, and each range starts from
the total of the ranges before it, so a group that owns most rows spreads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir


def _same(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Columns of two tables that agree, where null equals null."""
    return reduce(lambda a, b: a & b, (left[x].eqNullSafe(right[y]) for x, y in columns.items()))


def running_totals(rows: DataFrame, groups: list[str], order: Column,
                   totals: dict[str, str]) -> DataFrame:
    """Add sums over each row and all before it in its group: ``totals`` names them by column.

    ``order`` has to differ between the rows of a group.
    """
    checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*groups, order).withColumn(
        "_range", F.spark_partition_id()).checkpoint()
    upto = Window.partitionBy("_range", *groups).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    # One row for each group and range: few, however many rows a group has.
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = placed.groupBy("_range", *groups).agg(
        *[F.sum(column).alias(f"_{name}") for name, column in totals.items()])
    parts = parts.select(
        *[F.col(c).alias(f"_of_{c}") for c in ("_range", *groups)],
        *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}")
          for name in totals])
    placed = placed.withColumns({name: F.sum(column).over(upto)
                                 for name, column in totals.items()})
    joined = placed.join(parts, _same(placed, parts, {
        c: f"_of_{c}" for c in ("_range", *groups)}))
    return joined.select(*rows.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name)
                                          for name in totals])


def exact_percentile(rows: DataFrame, groups: list[str], value: str, share: float,
                     name: str) -> DataFrame:
    """The percentile of each group's non-null values, linear between neighbouring ranks.

    Groups without values have no row.  The rank is ``share * (n - 1)``, from 0.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("_rows"))
    sizes = counts.groupBy(*groups).agg(F.sum("_rows").alias("_size"))
    sizes = sizes.withColumnsRenamed({g: f"_size_{g}" for g in groups})
    ranked = running_totals(counts, groups, F.col(value), {"_upto": "_rows"})
    ranked = ranked.join(sizes, _same(ranked, sizes, {g: f"_size_{g}" for g in groups}))
    rank = F.lit(share) * (F.col("_size") - 1)
    found = ranked.groupBy(*groups).agg(
        F.min(F.when(F.col("_upto") > F.floor(rank), F.col(value))).alias("_low"),
        F.min(F.when(F.col("_upto") > F.ceil(rank), F.col(value))).alias("_high"),
        F.first(rank - F.floor(rank)).alias("_between"))
    low, high = F.col("_low").cast("double"), F.col("_high").cast("double")
    return found.select(*groups, (low + (high - low) * F.col("_between")).alias(name))
