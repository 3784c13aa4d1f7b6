"""Gold marts: customer 360, fraud analytics, summaries and service lookups.

Jobs with a ``silver_dir`` read stored silver tables there instead of cleaning
the raw tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import cleanse, customer, fraud, service, summaries
from ledgerlake.plans.common import Layers


# ------------------------------------------------------------ customer mart

def customer_account_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per-customer rollup of silver accounts."""
    return customer.customer_account_metrics(Layers(spark, source_dir, as_of).accounts)


def customer_transaction_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per-customer rollup of the last 90 days of silver transactions."""
    return customer.customer_transaction_metrics(
        Layers(spark, source_dir, as_of).transactions_lean, as_of)


def customer_loan_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per-customer rollup of silver loans."""
    return customer.customer_loan_metrics(Layers(spark, source_dir, as_of).loans)


def customer_card_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per-customer rollup of silver credit cards."""
    return customer.customer_card_metrics(Layers(spark, source_dir, as_of).cards)


def build_customer_360(layers: Layers) -> DataFrame:
    unscored = customer.customer_360_unscored(
        layers.customers,
        customer.customer_account_metrics(layers.accounts),
        customer.customer_transaction_metrics(layers.transactions_lean, layers.as_of),
        customer.customer_loan_metrics(layers.loans),
        customer.customer_card_metrics(layers.cards))
    return customer.customer_scores(unscored)


# Headline columns of customer 360, shown first; every other input column follows.
CUSTOMER_360_HEADLINE = [
    "customer_id", "credit_score", "annual_income", "customer_tenure_years", "total_accounts",
    "total_account_balance", "active_accounts", "dormant_accounts", "transactions_90d",
    "transaction_volume_90d", "avg_fraud_score", "net_flow_90d", "total_loans",
    "total_loan_balance", "total_monthly_loan_payment", "active_loans", "delinquent_loans",
    "avg_loan_risk_score", "total_credit_cards", "total_credit_limit",
    "total_credit_card_balance", "delinquent_credit_cards", "total_minimum_payment",
    "total_assets", "total_liabilities", "net_worth", "total_monthly_obligations",
    "debt_to_income_ratio", "product_count", "is_multi_product", "estimated_lifetime_value",
    "risk_composite_score", "customer_health_score", "churn_risk_score", "customer_value_tier",
    "engagement_level", "relationship_strength"]


def customer_360(spark: SparkSession, source_dir: str, as_of=None,
                 silver_dir: str | None = None) -> DataFrame:
    """Every silver customer with all rollups, wealth, obligations, value and scores."""
    c360 = build_customer_360(Layers(spark, source_dir, as_of, silver_dir))
    rest = [c for c in c360.columns if c not in CUSTOMER_360_HEADLINE]
    return c360.select(*CUSTOMER_360_HEADLINE, *rest)


def customer_scores(spark: SparkSession, source_dir: str, as_of=None,
                    silver_dir: str | None = None) -> DataFrame:
    """The six score columns of customer 360."""
    return customer_360(spark, source_dir, as_of, silver_dir).select(
        "customer_id", *customer.SCORE_COLUMNS)


def customer_distribution(spark: SparkSession, source_dir: str, as_of=None,
                          silver_dir: str | None = None) -> DataFrame:
    """Customer counts per value tier, engagement, relationship and churn band."""
    return customer.customer_distribution(customer_360(spark, source_dir, as_of, silver_dir))


def customer_base_profile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Rows, distinct customers, mean score and subprime rows of the raw extract."""
    return customer.customer_base_profile(Layers(spark, source_dir, as_of).bronze.customers)


def customer_financial_summary(spark: SparkSession, source_dir: str, as_of=None,
                               ids: DataFrame | None = None) -> DataFrame:
    """Financial summary fields for a set of customers (default: privacy subjects)."""
    from ledgerlake.plans.common import SubjectLayers
    bronze = Layers(spark, source_dir, as_of).bronze
    wanted = ids if ids is not None else bronze.privacy_requests.select("customer_id")
    layers = SubjectLayers(spark, source_dir, wanted, as_of)
    return customer.customer_financial_summary(build_customer_360(layers), wanted)


def segment_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Risk rating and segment recomputed from score and tenure."""
    return customer.segment_customers(Layers(spark, source_dir, as_of).customers, as_of)


def standardize_contacts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Email validity and 3-3-4 phone formatting of silver customers."""
    return customer.standardize_contacts(Layers(spark, source_dir, as_of).customers)


# --------------------------------------------------------------- fraud mart

def fraud_alerts(spark: SparkSession, source_dir: str, as_of=None,
                 silver_dir: str | None = None) -> DataFrame:
    """One alert per suspicious silver transaction, with reasons and action."""
    layers = Layers(spark, source_dir, as_of, silver_dir)
    return fraud.fraud_alerts(layers.transactions, layers.customers, layers.accounts, as_of)


def customer_fraud_profiles(spark: SparkSession, source_dir: str, as_of=None,
                            silver_dir: str | None = None) -> DataFrame:
    """Per-customer fraud exposure, category, flags and composite."""
    layers = Layers(spark, source_dir, as_of, silver_dir)
    return fraud.customer_fraud_profiles(layers.transactions, layers.customers)


def fraud_analytics_daily(spark: SparkSession, source_dir: str, as_of=None,
                          silver_dir: str | None = None) -> DataFrame:
    """Daily fraud counts, volumes, customers and rates, newest day first."""
    return fraud.fraud_analytics_daily(
        Layers(spark, source_dir, as_of, silver_dir).transactions_lean)


def merchant_fraud_analysis(spark: SparkSession, source_dir: str, as_of=None,
                            silver_dir: str | None = None) -> DataFrame:
    """Merchants with at least ten transactions rated by fraud rate."""
    return fraud.merchant_fraud_analysis(
        Layers(spark, source_dir, as_of, silver_dir).transactions_lean)


def top_high_risk_merchants(spark: SparkSession, source_dir: str, as_of=None,
                            k: int = 10) -> DataFrame:
    """The k riskiest 'High Risk' merchants."""
    return fraud.top_high_risk_merchants(
        merchant_fraud_analysis(spark, source_dir, as_of), k)


def score_fraud_rules(spark: SparkSession, source_dir: str, as_of=None,
                      silver_dir: str | None = None) -> DataFrame:
    """The simple service fraud rule applied to every silver transaction."""
    return fraud.score_fraud_rules(Layers(spark, source_dir, as_of, silver_dir).transactions_lean)


# ---------------------------------------------------------------- summaries

def transactions_summary_daily(spark: SparkSession, source_dir: str, as_of=None,
                               silver_dir: str | None = None) -> DataFrame:
    """Completed non-fraud activity per customer, account and UTC day."""
    txns = Layers(spark, source_dir, as_of, silver_dir).transactions_lean
    completed = cleanse.transactions_completed(txns)
    return summaries.transactions_summary_daily(completed)


def running_balance(spark: SparkSession, source_dir: str, as_of=None,
                    opening: DataFrame | None = None) -> DataFrame:
    """Balance after each completed transaction from an opening balance (default 0)."""
    txns = Layers(spark, source_dir, as_of).transactions_lean
    completed = txns.where(F.col("status") == "Completed")
    return summaries.running_balance(completed, opening)


def loans_portfolio_summary(spark: SparkSession, source_dir: str, as_of=None,
                            silver_dir: str | None = None) -> DataFrame:
    """Loan book by type and cleaned status."""
    return summaries.loans_portfolio_summary(Layers(spark, source_dir, as_of, silver_dir).loans)


def credit_cards_portfolio_summary(spark: SparkSession, source_dir: str, as_of=None,
                                   silver_dir: str | None = None) -> DataFrame:
    """Card book by type and status."""
    return summaries.credit_cards_portfolio_summary(
        Layers(spark, source_dir, as_of, silver_dir).cards)


def transaction_type_daily(spark: SparkSession, source_dir: str, as_of=None,
                           silver_dir: str | None = None) -> DataFrame:
    """Daily totals by transaction type over the last 30 days."""
    txns = Layers(spark, source_dir, as_of, silver_dir).transactions_lean
    return summaries.transaction_type_daily(txns, as_of)


def account_accruals(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Available balance and year-to-date interest recomputed per account."""
    return summaries.account_accruals(Layers(spark, source_dir, as_of).accounts, as_of)


def card_terms(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Card tier, available credit, utilisation and minimum payment recomputed."""
    layers = Layers(spark, source_dir, as_of)
    return service.card_terms(layers.cards, layers.customers)


def loan_terms(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Amortised payment, elapsed balance and debt-to-income recomputed."""
    layers = Layers(spark, source_dir, as_of)
    return service.loan_terms(layers.loans, layers.customers, as_of)


# ------------------------------------------------------- service lookups

def lookup_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Resolve privacy-request emails to customers."""
    layers = Layers(spark, source_dir, as_of)
    return service.lookup_customers(layers.bronze.privacy_requests, layers.customers)


def customer_holdings(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Every customer's accounts, active cards and open loans."""
    layers = Layers(spark, source_dir, as_of)
    return service.customer_holdings(layers.accounts, layers.cards, layers.loans)


def recent_transactions(spark: SparkSession, source_dir: str, as_of=None, days: int = 30,
                        k: int = 20) -> DataFrame:
    """Each customer's latest k transactions of the last ``days`` days."""
    return service.recent_transactions(Layers(spark, source_dir, as_of).transactions_lean,
                                       as_of, days, k)


def recent_fraud_alerts(spark: SparkSession, source_dir: str, as_of=None,
                        k: int = 5) -> DataFrame:
    """Each customer's latest k fraud alerts."""
    return service.recent_fraud_alerts(fraud_alerts(spark, source_dir, as_of), k)


def classify_intents(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Banking intent of every user message, by keyword."""
    conv = Layers(spark, source_dir, as_of).bronze.conversations
    return service.classify_intents(conv.where(F.col("role") == "user"))


def customer_holdings_by_email(spark: SparkSession, source_dir: str, as_of=None,
                               emails: DataFrame | None = None) -> DataFrame:
    """Products of the customer behind each email address.

    ``emails`` has the column customer_email; by default it holds the
    addresses of all privacy requests.
    """
    layers = Layers(spark, source_dir, as_of)
    wanted = emails if emails is not None else layers.bronze.privacy_requests
    return service.holdings_by_email(wanted, layers.customers, service.customer_holdings(
        layers.accounts, layers.cards, layers.loans))
