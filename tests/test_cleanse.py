"""Silver cleaning rules on hand-built rows, including edges and NULLs."""

from __future__ import annotations

import datetime as _dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators import cleanse
from ledgerlake.operators.windows import trailing_counts

UTC = _dt.timezone.utc


def ts(*a):
    return _dt.datetime(*a, tzinfo=UTC)


def test_trailing_counts_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(7)
    base = ts(2024, 1, 1)
    rows = []
    for i in range(600):
        cust = "HOT" if i % 3 else f"C{rnd.randint(0, 20)}"
        sec = rnd.randint(0, 4 * 86400)
        rows.append((f"T{i}", cust, base + _dt.timedelta(seconds=sec, microseconds=rnd.randint(0, 999999)),
                     float(rnd.randint(1, 100))))
    rows.append(("TN", "C1", None, 5.0))
    rows.append(("TK", None, base, 5.0))
    df = spark.createDataFrame(rows, "id string, k string, t timestamp, v double")
    fast = trailing_counts(df, "k", "t", 86400, value_col="v", count_name="n", sum_name="s")
    w = (Window.partitionBy("k").orderBy(F.unix_timestamp("t")).rangeBetween(-86400, 0))
    slow = df.select("id", F.when(F.col("t").isNotNull() & F.col("k").isNotNull(),
                                  F.count(F.lit(1)).over(w)).alias("n"),
                     F.when(F.col("t").isNotNull() & F.col("k").isNotNull(),
                            F.sum("v").over(w)).alias("s"))
    a = {r.id: (r.n, r.s) for r in fast.collect()}
    b = {r.id: (r.n, r.s) for r in slow.collect()}
    assert a == b


def test_transactions_known_to_be_unique_are_not_deduplicated_again(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/bank_transactions.parquet")
    once = raw.dropDuplicates(["transaction_id"]).checkpoint()
    lean = cleanse.transactions_clean(once, unique=True)
    assert "_dedupe_rn" not in lean._jdf.queryExecution().toString()
    whole = cleanse.transactions_clean(once)
    assert lean.count() == whole.count() > 0
    columns = ["transaction_id", "transactions_24h", "merchant_name_clean"]
    assert lean.select(columns).exceptAll(whole.select(columns)).isEmpty()
