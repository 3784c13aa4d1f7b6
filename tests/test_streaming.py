"""Streams equal their batch form: several micro-batches, late and out-of-order
rows, and a restart from the checkpoint."""

from __future__ import annotations

import datetime as _dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerlake.streaming import cdc, realtime


def _write_chunks(spark, df, folder, n, order_col, start=0):
    """Write ``df`` as ``n`` files in arrival order (by ``order_col``)."""
    pdf = df.toPandas().sort_values(order_col, kind="stable").reset_index(drop=True)
    size = (len(pdf) + n - 1) // n
    for i in range(n):
        part = pdf.iloc[i * size:(i + 1) * size]
        if len(part):
            spark.createDataFrame(part, df.schema).coalesce(1).write.mode("overwrite") \
                 .parquet(os.path.join(folder, f"part-{start + i:04d}"))
    return pdf


def _run_scoring(spark, src, out, alerts, ckpt):
    realtime.start_scoring(spark, f"{src}/*", out, f"{ckpt}/scores", max_files=1,
                           available_now=True).awaitTermination()
    for query in realtime.start_alerts(spark, out, alerts, f"{ckpt}/follow", f"{alerts}-messages",
                                       available_now=True):
        query.awaitTermination()


@pytest.fixture(scope="module")
def bronze(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "bank_transactions.parquet"))


def test_transaction_change_stream_equals_batch(spark, bronze, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_chunks(spark, bronze, src, 4, "created_at")
    q = cdc.stream_transactions(spark, f"{src}/*", out, ckpt, max_files=1, available_now=True)
    q.awaitTermination()
    streamed = spark.read.parquet(out).drop("stream_processed_at", "transaction_day")
    batch = cdc.transaction_changes(bronze).drop("stream_processed_at")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_customer_change_stream_equals_batch(spark, sf0001, scratch):
    feed = spark.read.parquet(os.path.join(sf0001, "customer_cdc.parquet"))
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_chunks(spark, feed, src, 3, "_commit_version")
    q = cdc.stream_customers(spark, f"{src}/*", out, ckpt, max_files=1, available_now=True)
    q.awaitTermination()
    streamed = spark.read.parquet(out).drop("stream_processed_at")
    batch = cdc.customer_changes(feed).drop("stream_processed_at")
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert batch.exceptAll(streamed.select(*batch.columns)).count() == 0


def test_customer_upsert_stream_equals_batch_after_restart(spark, sf0001, scratch):
    from ledgerlake.operators.history import apply_changes_batch
    feed = spark.read.parquet(os.path.join(sf0001, "customer_cdc.parquet"))
    src, target, ckpt = (os.path.join(scratch, d) for d in ("src", "state", "ckpt"))
    os.makedirs(src)
    # Arrival order is not version order: files are cut by a hash of the row.
    pdf = feed.toPandas()
    pdf["_k"] = pd.util.hash_pandas_object(pdf[["customer_id", "_change_type"]],
                                           index=False) % 4
    for i in range(4):
        part = pdf[pdf._k == i].drop(columns="_k")
        spark.createDataFrame(part, feed.schema).coalesce(1).write.parquet(
            os.path.join(src, f"p{i}"))
        if i == 1:
            q = cdc.start_customer_upserts(spark, f"{src}/*", target, ckpt, max_files=1,
                                           available_now=True)
            q.awaitTermination()
    q = cdc.start_customer_upserts(spark, f"{src}/*", target, ckpt, max_files=1,
                                   available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(cdc.current_state_path(spark, target))
    want = apply_changes_batch(feed)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_clustered_rewrite_keeps_rows(spark, sf0001, scratch):
    from ledgerlake.sources.loaders import write_clustered
    src = spark.read.parquet(os.path.join(sf0001, "bank_transactions.parquet"))
    out = os.path.join(scratch, "clustered")
    write_clustered(src, out, ["customer_id", "transaction_date"], files=4)
    back = spark.read.parquet(out)
    assert back.count() == src.count() and back.exceptAll(src).count() == 0
    # Each file holds a contiguous customer range.
    ranges = back.groupBy(F.input_file_name().alias("f")).agg(
        F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).orderBy("lo").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo


@pytest.mark.parametrize("table", ["accounts", "loans"])
def test_account_and_loan_streams_equal_batch(spark, sf0001, scratch, table):
    src_df = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_chunks(spark, src_df, src, 3, "created_at")
    start = cdc.stream_accounts if table == "accounts" else cdc.stream_loans
    q = start(spark, f"{src}/*", out, ckpt, max_files=1, available_now=True)
    q.awaitTermination()
    streamed = spark.read.parquet(out).drop("stream_processed_at")
    batch = (cdc.account_changes(src_df) if table == "accounts"
             else cdc.loan_changes(src_df)).drop("stream_processed_at")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
