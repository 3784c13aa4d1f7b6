"""Instant payments, merchant settlement, custody and social-sentiment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import payments, social
from ledgerlake.plans.common import Layers
from ledgerlake.sources.tables import BankTables


def instant_payment_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Daily outcomes, volume and processing time per network over 30 days."""
    return payments.instant_payment_metrics(BankTables(spark, source_dir).instant_payments, as_of)


def payment_live_status(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Money in flight and last-hour throughput of instant payments."""
    return payments.payment_live_status(BankTables(spark, source_dir).instant_payments, as_of)


def payment_fraud_rules(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The stored payment fraud rules evaluated on every payment."""
    return payments.payment_fraud_rules(BankTables(spark, source_dir).instant_payments)


def payment_status_history(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each payment's status steps with durations and illegal-step flags."""
    return payments.payment_status_history(BankTables(spark, source_dir).instant_payments)


def merchant_settlement(spark: SparkSession, source_dir: str, as_of=None,
                        schedule: str = "T+2") -> DataFrame:
    """Merchant payouts by payout date after the card fee."""
    return payments.merchant_settlement(Layers(spark, source_dir, as_of).transactions_lean, schedule)


def high_risk_crypto_transactions(spark: SparkSession, source_dir: str,
                                  as_of=None) -> DataFrame:
    """Custody transactions flagged high risk, riskiest first."""
    return payments.high_risk_crypto_transactions(
        BankTables(spark, source_dir).crypto_transactions)


def daily_crypto_volume(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Confirmed custody volume per day, currency and type in exact decimals."""
    return payments.daily_crypto_volume(BankTables(spark, source_dir).crypto_transactions)


def post_sentiment(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Financial sentiment of each social post by phrase counts."""
    return social.post_sentiment(BankTables(spark, source_dir).social_posts)


def financial_keywords(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The financial phrases found in each social post."""
    return social.financial_keywords(BankTables(spark, source_dir).social_posts)
