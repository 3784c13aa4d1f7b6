"""Writing the silver layer once so that gold jobs read it.

Silver transactions are written partitioned by UTC day and clustered by
customer inside each day: a gold job that asks for the last 30 days then
reads 30 partitions, and its customer joins read sorted runs.  Rows are
unique per id in every silver table, so predicates on silver columns are
safe to push into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.common import SILVER_TABLES, Layers
from ledgerlake.sources.loaders import write_overwrite


def write_silver(spark: SparkSession, source_dir: str, target_dir: str, as_of=None) -> dict:
    """Write the five silver tables under ``target_dir``; returns their paths."""
    layers = Layers(spark, source_dir, as_of)
    paths = {}
    for attr, name in SILVER_TABLES.items():
        path = os.path.join(target_dir, name)
        df = getattr(layers, attr)
        if attr == "transactions":
            (df.withColumn("transaction_day", F.to_date("transaction_date"))
               .repartition(F.col("transaction_day"))
               .sortWithinPartitions("customer_id", "transaction_date")
               .write.mode("overwrite").partitionBy("transaction_day").parquet(path))
        else:
            write_overwrite(df, path)
        paths[name] = path
    return paths
