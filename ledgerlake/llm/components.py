"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

#: A task takes at least so many edges, unless some cores would have nothing to do then.
EDGES_IN_TASK = 500_000


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node can reach: node, component.

    ``edges`` has the columns a and b; each edge joins both ways.  Edges are
    rewritten until every node hangs on the smallest of its component:
    larger neighbours of a node move to its smallest neighbour, then a node
    and its smaller neighbours do.  That takes a number of rounds about the
    logarithm of the longest path.  Smallest neighbours are combined before
    any exchange, so a node with very many neighbours is no burden.

    Each task of an exchange writes files of its own, which outweigh the edges
    of a small graph.  So the number of tasks follows the number of edges.
    """
    checkpoint_dir(edges.sparkSession)
    cores = edges.sparkSession.sparkContext.defaultParallelism
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b").distinct().checkpoint()
    while True:
        tasks = max(cores, edges.count() // EDGES_IN_TASK)
        both = edges.coalesce(tasks).select(F.inline(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b"))
        larger = larger.where("a != b").unionAll(
            least.where("a != least").select("a", F.col("least").alias("b"))).coalesce(
            tasks).distinct().coalesce(tasks)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.where("a != b").unionAll(
            least.select("a", F.col("least").alias("b"))).coalesce(
            tasks).distinct().coalesce(tasks).checkpoint()
        # Done when no node has two smaller neighbours and none of those hangs on another.
        ends = edges.select(F.inline(F.array(
            F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
            F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")),
        ))).groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
        if ends.where("smaller > 1 OR smaller = 1 AND larger = 1").isEmpty():
            break
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionAll(roots)
