"""Later loads, late changes and old extracts neither lose rows nor bring any back."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from ledgerlake.operators import dedupe, history
from ledgerlake.operators.dedupe import latest_per_key
from ledgerlake.operators.windows import trailing_counts
from ledgerlake.sources import loaders


def test_second_load_of_a_day_adds_its_rows(spark, sf0001, scratch):
    rows = spark.read.parquet(os.path.join(sf0001, "bank_transactions.parquet")).where(
        "transaction_date is not null").orderBy("transaction_id").limit(6).withColumn(
        "transaction_date", F.lit(dt.datetime(2024, 5, 1)))
    bad = rows.limit(1).withColumn("customer_id", F.lit(None).cast("string"))
    target, quarantine = f"{scratch}/bronze", f"{scratch}/rejected"
    for name, part in (("one", rows.limit(5)), ("two", rows.subtract(rows.limit(5)))):
        part.unionByName(bad).coalesce(1).write.parquet(f"{scratch}/{name}")
    for name, count in (("one", 5), ("two", 6), ("two", 6), ("one", 6)):
        loaded = loaders.load_bronze_transactions(spark, f"{scratch}/{name}", target, quarantine)
        assert loaded.count() == count
    assert spark.read.parquet(quarantine).count() == 2


def test_old_extract_does_not_reopen_a_closed_customer(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    states = spark.createDataFrame([("c", "old@x", day[0])], "id string, email string, at timestamp")
    first = history.scd2_merge(None, states, "id", ["email"], ["id", "email"], "at", "sk")
    closed = first.withColumn("effective_to", F.lit(day[3])).withColumn("is_current", F.lit(False))
    again = history.scd2_merge(closed, states, "id", ["email"], ["id", "email"], "at", "sk")
    assert again.where("is_current").count() == 0 and again.count() == 1
    newer = states.withColumn("at", F.lit(day[4]))
    assert history.scd2_merge(closed, newer, "id", ["email"], ["id", "email"], "at", "sk").where(
        "is_current").count() == 1


def test_latest_rows_by_part_are_those_by_key(spark, monkeypatch):
    # Made-up versions: "b" moves to an earlier day, "c" has no day at first, one key is missing.
    versions = spark.createDataFrame(
        [("a", "1", 1), ("a", "1", 2), ("b", "3", 1), ("b", "2", 5), ("b", "3", 4), ("c", "x", None),
         ("c", "4", 3), (None, "1", 1), (None, "2", 2)], "id string, part string, n int").withColumn(
        "updated_at", F.timestamp_seconds("n"))
    expected = sorted(latest_per_key(versions, "id").collect(), key=str)
    for most in (dedupe.MOVED_KEYS, 0):
        monkeypatch.setattr(dedupe, "MOVED_KEYS", most)
        found = dedupe.latest_by_part(versions, "id", "part", 2)
        assert sorted(found.collect(), key=str) == expected
        assert found.columns == versions.columns


def test_trailing_counts_by_day_shuffle_whole_rows_once(spark):
    rows = spark.createDataFrame(
        [(k % 3 or None, k * 20_000, float(k), "wide") for k in range(40)] + [(1, None, 1.0, "wide")],
        "customer_id int, s int, amount double, note string").withColumn(
        "at", F.timestamp_seconds("s"))

    def counted(**how):
        return trailing_counts(rows, "customer_id", "at", 86400, "amount", sum_name="total", **how)

    by_day = counted(day_shares=2)
    assert sorted(by_day.collect(), key=str) == sorted(counted().collect(), key=str)
    # Rows leave the only shuffle that has all columns by day, so each day is in two tasks at most.
    tasks = by_day.select(F.to_date("at").alias("day"), F.spark_partition_id().alias("task"))
    tasks = tasks.groupBy("day").agg(F.count_distinct("task").alias("tasks"))
    assert tasks.agg(F.max("tasks")).first()[0] <= 2
