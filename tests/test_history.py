"""Type-2 history, change feeds and surrogate keys."""

from __future__ import annotations

import datetime as _dt
import random

from pyspark.sql import functions as F

from ledgerlake.operators import history

UTC = _dt.timezone.utc


def ts(*a):
    return _dt.datetime(*a, tzinfo=UTC)


STATES = [
    {"customer_id": "C1", "email": "a@x.io", "occupation": "x", "updated_at": ts(2024, 1, 1)},
    {"customer_id": "C1", "email": "a@x.io", "occupation": "y", "updated_at": ts(2024, 2, 1)},
    {"customer_id": "C1", "email": "b@x.io", "updated_at": ts(2024, 3, 1)},
    {"customer_id": "C1", "email": "b@x.io", "updated_at": ts(2024, 3, 1)},  # exact copy
    {"customer_id": "C1", "email": "a@x.io", "updated_at": ts(2024, 4, 1)},
    {"customer_id": "C1", "email": None, "updated_at": ts(2024, 5, 1)},
    {"customer_id": "C2", "email": "c@x.io", "updated_at": ts(2024, 1, 5)},
]


def test_history_has_no_gaps_or_overlaps_at_scale(spark, sf001):
    import os
    src = spark.read.parquet(os.path.join(sf001, "customers.parquet"))
    dim = history.scd2_customer(src)
    rows = dim.select("customer_id", "effective_from", "effective_to", "is_current").toPandas()
    for _, g in rows.sort_values(["customer_id", "effective_from"]).groupby("customer_id"):
        assert g["is_current"].sum() == 1
        froms, tos = list(g["effective_from"]), list(g["effective_to"])
        for i in range(len(g) - 1):
            assert tos[i] == froms[i + 1]
    assert dim.select("customer_sk").distinct().count() == dim.count()


def test_surrogate_keys_are_dense_unique_and_repeatable(spark):
    rnd = random.Random(3)
    rows = [(f"K{rnd.randint(0, 10**6):07d}", rnd.randint(0, 100)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").dropDuplicates(["k"])
    a = {r.k: r.sk for r in history.assign_surrogate_keys(df.repartition(7), ["k"], "sk", 10)
         .collect()}
    b = {r.k: r.sk for r in history.assign_surrogate_keys(df.repartition(3), ["k"], "sk", 10)
         .collect()}
    assert sorted(a.values()) == list(range(10, 10 + len(a)))
    assert a == b


def test_facts_have_as_many_rows_as_their_source(spark, sf001):
    from ledgerlake.operators import star
    from ledgerlake.plans.common import Layers
    layers = Layers(spark, sf001)
    dim_c = history.scd2_customer(layers.bronze.customers)
    dim_a = history.scd2_account(layers.bronze.accounts)
    txns = layers.transactions_lean
    merch = star.dim_merchant(txns)
    fact = star.fact_transactions(txns, dim_c, dim_a, merch)
    assert fact.count() == txns.count() == fact.select("transaction_id").distinct().count()
    usage = star.fact_credit_card_usage(txns, layers.cards)
    assert usage.count() == txns.where(F.col("card_last_4").isNotNull()).count()
    loans = star.fact_loan_performance(layers.loans, dim_c)
    assert loans.count() == layers.loans.count()
    assert merch.count() == merch.select("merchant_id").distinct().count()
