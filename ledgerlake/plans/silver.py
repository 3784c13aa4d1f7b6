"""Silver cleaning jobs and their subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import cleanse
from ledgerlake.operators.expectations import expectation_metrics as _metrics
from ledgerlake.sources.tables import BankTables


def silver_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Deduplicated, cleaned customers with tenure, value and band columns."""
    return cleanse.customers_clean(BankTables(spark, source_dir).customers, as_of)


def silver_accounts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Deduplicated accounts with age, dormancy, health and activity bands."""
    return cleanse.accounts_clean(BankTables(spark, source_dir).accounts, as_of)


def silver_transactions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Deduplicated transactions with calendar fields, risk flags and 24-hour velocity."""
    return cleanse.transactions_clean(BankTables(spark, source_dir).bank_transactions, as_of)


def silver_loans(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Deduplicated loans with ageing, delinquency and default-risk bands."""
    return cleanse.loans_clean(BankTables(spark, source_dir).loans, as_of)


def silver_credit_cards(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Deduplicated cards with expiry, utilisation, payment and health bands."""
    return cleanse.credit_cards_clean(BankTables(spark, source_dir).credit_cards, as_of)


def expectation_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Passed and failed rows per named rule for the five silver jobs."""
    tables = BankTables(spark, source_dir)
    parts = []
    for dataset, (table, derive, rules) in cleanse.SILVER_JOBS.items():
        if derive is cleanse.transactions_derived:
            # No rule reads the velocity columns, so the window is skipped.
            rows = derive(tables.table(table), as_of, velocity=False)
        else:
            rows = derive(tables.table(table), as_of)
        parts.append(_metrics(rows, rules, dataset))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accounts_at_risk(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Accounts with overdraft risk, dormancy or a balance below the minimum."""
    df = cleanse.accounts_at_risk(silver_accounts(spark, source_dir, as_of))
    return df.drop("account_age_years", "balance_category", "account_health_score",
                   "monthly_activity_level", "silver_updated_at")


def transactions_fraud_flagged(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Silver transactions raised by fraud, score, velocity or size abroad."""
    df = cleanse.transactions_fraud_flagged(silver_transactions(spark, source_dir, as_of))
    keep = [c for c in BankTables(spark, source_dir).bank_transactions.columns]
    return df.select(*keep, "transactions_24h", "has_high_velocity", "fraud_reason")


def credit_cards_high_risk(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cards at risk, over 90% utilised, delinquent or paid at the minimum."""
    df = cleanse.credit_cards_high_risk(silver_credit_cards(spark, source_dir, as_of))
    keep = BankTables(spark, source_dir).credit_cards.columns
    return df.select(*keep, "is_at_risk", "paying_minimum_only", "risk_factors")


def loans_delinquent(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Delinquent, defaulted or past-due loans graded by severity."""
    df = cleanse.loans_delinquent(silver_loans(spark, source_dir, as_of))
    keep = BankTables(spark, source_dir).loans.columns
    return df.select(*keep, "loan_status_clean", "severity")


def customers_kyc_validated(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Active customers whose identity is verified."""
    return cleanse.customers_kyc_validated(silver_customers(spark, source_dir, as_of))


def customers_premium(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Premium and gold customers with a credit score of 700 or more."""
    return cleanse.customers_premium(silver_customers(spark, source_dir, as_of))


def accounts_active(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Active accounts that are not dormant."""
    return cleanse.accounts_active(silver_accounts(spark, source_dir, as_of))


def loans_active(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Loans still being repaid."""
    return cleanse.loans_active(silver_loans(spark, source_dir, as_of))


def credit_cards_active(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cards in use."""
    return cleanse.credit_cards_active(silver_credit_cards(spark, source_dir, as_of))
