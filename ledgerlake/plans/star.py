"""Star schema, type-2 history and change-feed jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import history, star
from ledgerlake.operators.dedupe import latest_per_key
from ledgerlake.plans.common import Layers


def dim_date(spark: SparkSession, source_dir: str, as_of=None, start="2020-01-01",
             end="2030-12-31") -> DataFrame:
    """Calendar dimension covering [start, end] and every transaction day."""
    layers = Layers(spark, source_dir, as_of)
    return star.dim_date(spark, start, end, layers.bronze.bank_transactions)


def dim_merchant(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Merchant dimension from silver transactions with a risk class."""
    return star.dim_merchant(Layers(spark, source_dir, as_of).transactions_lean, as_of)


def dim_branch(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Branch dimension from the branch ids of silver accounts."""
    return star.dim_branch(Layers(spark, source_dir, as_of).accounts, as_of)


def dim_product(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The fixed five-row product dimension with the number of holdings of each type."""
    layers = Layers(spark, source_dir, as_of)
    return star.dim_product(spark, as_of,
                            star.holdings(layers.accounts, layers.loans, layers.cards))


def scd2_customer(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Type-2 customer dimension merged from every bronze customer extract."""
    return history.scd2_customer(Layers(spark, source_dir, as_of).bronze.customers)


def scd2_account(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Type-2 account dimension merged from every bronze account extract."""
    return history.scd2_account(Layers(spark, source_dir, as_of).bronze.accounts)


def scd2_as_of_join(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each silver transaction with the customer version valid at its time."""
    layers = Layers(spark, source_dir, as_of)
    dim = history.scd2_customer(layers.bronze.customers)
    return history.scd2_as_of_join(layers.transactions_lean, dim)


def scd2_version_stats(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Total, current and historical versions of the customer dimension."""
    return history.scd2_version_stats(scd2_customer(spark, source_dir, as_of))


def apply_customer_changes(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Current-state customers after applying the whole change feed."""
    return history.apply_changes_batch(Layers(spark, source_dir, as_of).bronze.customer_cdc)


def scd2_customer_from_changes(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Type-2 customer history built from the change feed."""
    return history.scd2_customer_from_changes(Layers(spark, source_dir, as_of).bronze.customer_cdc)


def read_customer_changes(spark: SparkSession, source_dir: str, as_of=None,
                          from_version: int = 1) -> DataFrame:
    """Change-feed rows from a commit version onward (a pushed-down filter)."""
    cdc = Layers(spark, source_dir, as_of).bronze.customer_cdc
    return cdc.where(F.col("_commit_version") >= F.lit(from_version))


def snapshot_changes(spark: SparkSession, source_dir: str, as_of=None,
                     cutoff="2024-07-01T00:00:00+00:00", version: int = 1) -> DataFrame:
    """Change feed between the customer master before ``cutoff`` and now."""
    from ledgerlake.functions.rules import ts_lit
    customers = Layers(spark, source_dir, as_of).bronze.customers
    old = latest_per_key(customers.where(F.col("updated_at") < ts_lit(cutoff)), "customer_id")
    new = latest_per_key(customers, "customer_id")
    return history.snapshot_changes(old, new, "customer_id", version, as_of)


def _dims(layers: Layers):
    dim_c = history.scd2_customer(layers.bronze.customers)
    dim_a = history.scd2_account(layers.bronze.accounts)
    merch = star.dim_merchant(layers.transactions_lean, layers.as_of)
    return dim_c, dim_a, merch


def fact_transactions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Transaction fact with date key and current customer/account keys."""
    layers = Layers(spark, source_dir, as_of)
    dim_c, dim_a, merch = _dims(layers)
    return star.fact_transactions(layers.transactions_lean, dim_c, dim_a, merch)


def fact_account_daily_snapshot(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per account, customer and active day: activity and balance range."""
    return star.fact_account_daily_snapshot(Layers(spark, source_dir, as_of).transactions)


def fact_loan_performance(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Loan fact with principal and interest paid and the current customer key."""
    layers = Layers(spark, source_dir, as_of)
    return star.fact_loan_performance(layers.loans, history.scd2_customer(layers.bronze.customers))


def fact_credit_card_usage(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Card spend matched to the owner's card by last four digits."""
    layers = Layers(spark, source_dir, as_of)
    return star.fact_credit_card_usage(layers.transactions_lean, layers.cards)


def star_spend_report(spark: SparkSession, source_dir: str, as_of=None,
                      year: int = 2024) -> DataFrame:
    """Spend by day, month, segment and merchant category from the star schema."""
    layers = Layers(spark, source_dir, as_of)
    dim_c = history.scd2_customer(layers.bronze.customers)
    merch = star.dim_merchant(layers.transactions_lean, layers.as_of)
    # The report reads no account key, so the account lookup is skipped.
    fact = star.fact_transactions(layers.transactions_lean, dim_c, None, merch)
    dates = star.dim_date(spark, events=layers.bronze.bank_transactions)
    return star.star_spend_report(fact, dates, dim_c, merch, year)
