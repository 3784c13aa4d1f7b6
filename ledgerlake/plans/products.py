"""Product-line jobs whose inputs Spark derives from the bronze tables:
alternative credit from social posts, custody withdrawals from the wallet
registry, cost from the audit trail's cluster sessions, the PII registry
from the table catalogue, and pay-later schedules for card purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import (
    altcredit, costs, custody, embedded, partners, portfolios, registry, social,
)
from ledgerlake.plans.common import Layers
from ledgerlake.plans.monitoring import MONITORED_TABLES


def alt_credit_scoring(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Six components, a 300-850 alternative score, tier and explanation per customer."""
    layers = Layers(spark, source_dir, as_of)
    posts = layers.bronze.social_posts
    profiles = altcredit.profiles_from_posts(posts, as_of)
    scored = social.post_sentiment(posts).join(
        social.unique_posts(posts).select("post_id", altcredit.gambling_mentions(posts)
                                          .alias("gambling_mentions")), "post_id")
    rollup = altcredit.social_profile_rollup(profiles, scored)
    score = altcredit.alt_credit_score(altcredit.alt_credit_components(rollup))
    return altcredit.explain_credit_score(score)


def adverse_action_notices(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Adverse-action notices for customers with negative score factors."""
    return altcredit.adverse_action_notices(alt_credit_scoring(spark, source_dir, as_of), as_of)


def _wallets(layers: Layers) -> DataFrame:
    return custody.latest_wallets(layers.bronze.crypto_wallets)


def wallet_custody_operations(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pending withdrawals decided in order per wallet against its registered balance."""
    layers = Layers(spark, source_dir, as_of)
    txns = layers.bronze.crypto_transactions
    requests = txns.where((F.col("transaction_type") == "WITHDRAWAL")
                          & (F.col("status") == "PENDING"))
    return custody.process_withdrawals(requests, _wallets(layers))


def withdrawal_limits(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Daily withdrawal-limit check of every pending withdrawal."""
    layers = Layers(spark, source_dir, as_of)
    txns = layers.bronze.crypto_transactions
    requests = txns.where((F.col("transaction_type") == "WITHDRAWAL")
                          & (F.col("status") == "PENDING"))
    return custody.check_withdrawal_limit(requests, _wallets(layers), txns)


def crypto_holdings(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Active wallets of current customers with USD totals."""
    from ledgerlake.operators.history import scd2_customer
    layers = Layers(spark, source_dir, as_of)
    return custody.customer_crypto_holdings(_wallets(layers),
                                            scd2_customer(layers.bronze.customers))


def cluster_cost_reports(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Priced cluster sessions (per cluster, user and day) from the audit trail."""
    layers = Layers(spark, source_dir, as_of)
    usage = costs.usage_from_audit(layers.bronze.audit_log)
    return costs.cluster_usage_cost(usage, costs.node_rates(spark))


def top_cost_users(spark: SparkSession, source_dir: str, as_of=None, days: int = 30,
                   k: int = 10) -> DataFrame:
    """Highest-cost users of the last ``days`` days."""
    return costs.top_cost_users(cluster_cost_reports(spark, source_dir, as_of), as_of, days, k)


def cost_summary(spark: SparkSession, source_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Total and mean cost, clusters and users of the last ``days`` days, in one row."""
    return costs.cost_summary(cluster_cost_reports(spark, source_dir, as_of), as_of, days)


def long_running_usage(spark: SparkSession, source_dir: str, as_of=None,
                       hours: float = 8.0) -> DataFrame:
    """Sessions of the last week above ``hours``, and whether they call for an alert."""
    return costs.long_running_usage(cluster_cost_reports(spark, source_dir, as_of), as_of, hours)


def _catalog(layers: Layers) -> DataFrame:
    return registry.catalog_from_tables({n: layers.bronze.table(n) for n in MONITORED_TABLES})


def pii_registry_reports(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """PII columns per table with types, highest sensitivity and special category."""
    reg = registry.build_registry(_catalog(Layers(spark, source_dir, as_of)))
    return registry.pii_columns_by_table(reg)


def pii_by_classification(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """PII columns by class, type and sensitivity."""
    return registry.pii_by_classification(
        registry.build_registry(_catalog(Layers(spark, source_dir, as_of))))


def pii_special_category(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Columns with data of a special category, with consent and retention rules."""
    return registry.pii_special_category(
        registry.build_registry(_catalog(Layers(spark, source_dir, as_of))))


def pii_registry_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Totals of tables and columns with PII, in one row."""
    return registry.pii_registry_summary(
        registry.build_registry(_catalog(Layers(spark, source_dir, as_of))))


def classified_columns(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Every catalogue column with its PII classification (if any)."""
    cat = _catalog(Layers(spark, source_dir, as_of))
    return registry.classify_columns(cat, registry.build_registry(cat))


def embedded_finance_schedules(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Four fortnightly pay-later instalments for every completed purchase."""
    txns = Layers(spark, source_dir, as_of).transactions_lean
    purchases = txns.where((F.col("status") == "Completed")
                           & (F.col("transaction_type") == "Purchase"))
    return embedded.bnpl_schedule(purchases)


def payment_splits(spark: SparkSession, source_dir: str, as_of=None,
                   platform_pct: float = 5.0) -> DataFrame:
    """Platform, third-party and seller shares of completed merchant purchases."""
    txns = Layers(spark, source_dir, as_of).transactions_lean
    sales = txns.where((F.col("status") == "Completed") & (F.col("transaction_type") == "Purchase")
                       & F.col("merchant_id").isNotNull())
    return embedded.split_payments(sales, platform_pct)


def revenue_based_repayment(spark: SparkSession, source_dir: str, as_of=None,
                            principal: float = 1000.0, factor_rate: float = 1.2,
                            repayment_percent: float = 10.0) -> DataFrame:
    """Repayment of each merchant's working capital from a share of daily card sales."""
    txns = Layers(spark, source_dir, as_of).transactions_lean
    sales = txns.where((F.col("status") == "Completed") & (F.col("transaction_type") == "Purchase")
                       & F.col("merchant_id").isNotNull())
    daily = sales.groupBy("merchant_id", F.to_date("transaction_date").alias("sale_date")).agg(
        F.sum(F.col("amount").cast("decimal(28,10)")).cast("double").alias("sales"))
    financing = daily.groupBy("merchant_id").agg(
        F.min("sale_date").alias("start_date"), F.lit(principal).alias("principal"),
        F.lit(factor_rate).alias("factor_rate"), F.lit(repayment_percent).alias("repayment_pct"))
    return embedded.revenue_based_repayment(financing, daily).select(
        "merchant_id", F.col("sale_date").alias("sales_day"), F.col("sales").alias("daily_sales"),
        "repayment", F.col("cumulative_repaid").alias("total_repaid"),
        F.col("remaining_owed").alias("remaining_balance"))


def cold_storage_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Active cold wallets by blockchain and currency."""
    return custody.cold_storage_summary(_wallets(Layers(spark, source_dir, as_of)))


def api_performance_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Partner API calls by partner and day, with exact response percentiles."""
    return partners.api_performance_metrics(Layers(spark, source_dir, as_of).bronze.api_usage_log)


def api_rate_limit_breaches(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Minutes and days in which a partner called more often than allowed."""
    return partners.api_rate_limit_breaches(Layers(spark, source_dir, as_of).bronze.api_usage_log)


def rebalance_trades(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Orders that restore the targets of portfolios that drifted from them."""
    return portfolios.rebalance_trades(
        Layers(spark, source_dir, as_of).bronze.investment_portfolios)


def tax_loss_harvest(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Holdings worth selling to realise a tax loss."""
    return portfolios.tax_loss_harvest(
        Layers(spark, source_dir, as_of).bronze.investment_portfolios, as_of)


def investment_goals(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Whether each portfolio reaches its savings goal in time."""
    return portfolios.investment_goals(
        Layers(spark, source_dir, as_of).bronze.investment_portfolios, as_of)
