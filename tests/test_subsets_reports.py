"""Subsets of silver tables, repayment, and keys in exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators import history
from ledgerlake.plans import privacy, products, silver
from ledgerlake.sources.tables import read_table


def test_premium_customers_match_their_rule(spark, sf0001):
    everyone = silver.silver_customers(spark, sf0001).select(
        "customer_id", "customer_segment", "credit_score").collect()
    wanted = {r.customer_id for r in everyone
              if r.customer_segment in ("Premium", "Gold") and (r.credit_score or 0) >= 700}
    got = silver.customers_premium(spark, sf0001).select("customer_id").collect()
    assert {r.customer_id for r in got} == wanted


def test_repayment_ends_when_the_debt_is_paid(spark, sf0001):
    rows = products.revenue_based_repayment(spark, sf0001, principal=50.0).orderBy(
        "merchant_id", "sales_day").collect()
    assert rows
    before = {}
    for r in rows:
        total, paid = before.get(r.merchant_id, (0.0, 0.0))
        total += r.daily_sales * 0.1
        assert abs(r.total_repaid - min(total, 60.0)) < 1e-6
        assert r.repayment == r.total_repaid - paid
        assert r.remaining_balance >= 0
        before[r.merchant_id] = total, r.total_repaid


def test_exports_hold_the_keys_of_the_dimension(spark, sf0001):
    keys = {r.customer_id: r.customer_sk for r in history.scd2_customer(
        read_table(spark, sf0001, "customers")).where("is_current").collect()}
    got = privacy.export_customer_data(spark, sf0001).where("source_table = 'dim_customer'").select(
        "customer_id", F.get_json_object("record_json", "$.customer_sk").alias("key")).collect()
    assert got
    assert all(int(r.key) == keys[r.customer_id] for r in got)
