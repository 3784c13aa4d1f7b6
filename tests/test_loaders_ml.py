"""Raw-file loading with quarantine and idempotence; model split and scoring."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerlake.sources import loaders

UTC = _dt.timezone.utc


def test_bronze_transaction_load_quarantines_and_is_idempotent(spark, sf0001, scratch):
    raw_dir = os.path.join(scratch, "raw")
    src = spark.read.parquet(os.path.join(sf0001, "bank_transactions.parquet"))
    # Made-up damaged rows: a missing id, and an amount that is not a number.
    bad = src.limit(2).withColumn("customer_id", F.lit(None).cast("string"))
    odd = src.limit(1).withColumn("amount", F.lit("n/a"))
    src.write.parquet(os.path.join(raw_dir, "a"))
    bad.write.parquet(os.path.join(raw_dir, "b"))
    raw = spark.read.parquet(os.path.join(raw_dir, "a")).unionByName(
        spark.read.parquet(os.path.join(raw_dir, "b")))
    ok, q = loaders.bronze_transactions(raw)
    assert ok.count() == src.count() and q.count() == 2
    assert {r.failed_rule for r in q.collect()} == {"customer_id_not_null"}
    conformed = loaders.conform(odd, loaders.struct_type("bank_transactions"))
    assert conformed.first().amount is None
    target, quarantine = os.path.join(scratch, "bronze"), os.path.join(scratch, "quarantine")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    first = loaders.load_bronze_transactions(spark, os.path.join(raw_dir, "*"), target, quarantine)
    n1 = first.count()
    again = loaders.load_bronze_transactions(spark, os.path.join(raw_dir, "*"), target, quarantine)
    assert again.count() == n1 == src.count()
    assert "transaction_day" in again.columns


def test_a_refilled_landing_folder_adds_its_rows(spark, sf0001, scratch):
    rows = spark.read.parquet(os.path.join(sf0001, "bank_transactions.parquet"))
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    half = F.pmod(F.xxhash64("transaction_id", "updated_at"), F.lit(2))
    for part in (0, 1):  # both halves have rows of the same days
        rows.where(half == part).coalesce(1).write.mode("overwrite").parquet(landing)
        loaded = loaders.load_bronze_transactions(spark, landing, target,
                                                  os.path.join(scratch, "rejected"))
    assert loaded.count() == rows.count()


def test_a_filter_on_either_key_needs_few_files(spark, scratch):
    rows = spark.range(40_000).select(
        F.format_string("C%05d", F.pmod(F.xxhash64("id"), F.lit(1000))).alias("customer"),
        F.date_add(F.lit("2024-01-01"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(365)).cast("int"))
        .alias("day"))
    loaders.write_for_lookups(rows, scratch + "/t", ["customer", "day"], files=64)
    stored = spark.read.parquet(scratch + "/t")
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 40_000
    ranges = stored.groupBy(F.col("_metadata.file_name")).agg(
        F.min("customer").alias("c0"), F.max("customer").alias("c1"), F.min("day").alias("d0"),
        F.max("day").alias("d1")).toPandas()
    one = _dt.date(2024, 6, 6)
    assert ((ranges.c0 <= "C00500") & (ranges.c1 >= "C00500")).sum() <= len(ranges) / 4
    assert ((ranges.d0 <= one) & (ranges.d1 >= one)).sum() <= len(ranges) / 4


def test_audit_load_appends_each_id_once(spark, sf0001, scratch):
    src = os.path.join(sf0001, "audit_log.parquet")
    target, quarantine = os.path.join(scratch, "audit"), os.path.join(scratch, "q")
    first = loaders.load_audit_log(spark, src, target, quarantine).count()
    second = loaders.load_audit_log(spark, src, target, quarantine).count()
    stored = spark.read.parquet(target)
    assert second == 0
    assert stored.count() == stored.select("audit_id").distinct().count() == first


def test_instant_payment_load_checks_network_and_redeliveries(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "instant_payments.parquet"))
    weird = raw.limit(1).withColumn("payment_network", F.lit("rtp"))
    ok, bad = loaders.bronze_instant_payments(raw.unionByName(weird))
    assert ok.count() == raw.select("transaction_id").distinct().count()
    assert bad.where("failed_rule = 'payment_network_known'").count() >= 1


def test_conform_table_defaults_generated_and_checks(spark):
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL("id string, available double, pending double, "
                                "total double, status string")
    # Made-up rows: a missing status, a negative balance and a missing id.
    raw = spark.createDataFrame([("a", "10.5", 2.0, None), ("b", "-1", 0.0, "OPEN"),
                                 (None, "1", 1.0, "OPEN")],
                                "id string, available string, pending double, status string")
    ok, bad = loaders.conform_table(raw, schema, defaults={"status": "ACTIVE"},
                                    required=["id"], checks={"non_negative": "available >= 0"},
                                    generated={"total": "available + pending"})
    rows = {r.id: r for r in ok.collect()}
    assert set(rows) == {"a"} and rows["a"].total == 12.5 and rows["a"].status == "ACTIVE"
    assert {r.failed_rule for r in bad.collect()} == {"id_not_null", "non_negative"}
